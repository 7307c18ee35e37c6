"""Convert raw documents to token ids for training in five stages.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All but the last preserve the columns of ``docs``, including
any beyond ``doc_id``, ``text`` and ``lang``. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from stowline.llm.byte_bpe import ByteBpe
from stowline.llm.contamination import find_benchmark_items
from stowline.llm.language import UNDETERMINED, identify_language, train_profiles
from stowline.llm.near_duplicates import group_near_duplicates
from stowline.llm.queries import read_corpus_table, resolve_tokenizer_file
from stowline.llm.repeats import remove_repeated_bytes
from stowline.runtime import materialize_steps, repartition_if_few_files
from stowline.session import build_session

# Text in a script not covered by any profile scores near 0; known languages score well above this.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Language profiles are trained on the documents with a ``lang`` label. If there are none, only
    null texts and texts without letters are dropped. No columns are modified.
    """

    def filter_by_language(df: DataFrame) -> DataFrame:
        profiles = train_profiles(df)
        if not profiles.languages:
            return df.filter(col("text").rlike(r"\p{L}"))
        is_known = (col("lang_pred") != UNDETERMINED) & (
            col("score") >= MIN_LANGUAGE_SCORE
        )
        return identify_language(df, profiles).filter(is_known)

    return _apply_preserving_columns(docs, filter_by_language)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of exact and near duplicates."""
    return _apply_preserving_columns(
        docs, lambda df: group_near_duplicates(df).filter("kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and update ``n_chars``.

    A character is removed entirely if any of its bytes is. Documents reduced to whitespace are
    dropped. Rows with nothing removed are unchanged, even if their text is null or empty.
    """

    def deduplicate_substrings(df: DataFrame) -> DataFrame:
        new_text = col("kept_bytes").cast("string")
        is_unchanged = col("n_removed") == 0
        result = remove_repeated_bytes(df, whole_characters=True).filter(
            is_unchanged | new_text.rlike(r"\S")
        )
        for name, value in (("text", new_text), ("n_chars", length(new_text))):
            if name in df.columns:
                value = value.cast(df.schema[name].dataType)
                result = result.withColumn(
                    name, when(is_unchanged, col(name)).otherwise(value)
                )
        return result

    return _apply_preserving_columns(docs, deduplicate_substrings)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs,
        lambda df: find_benchmark_items(df, benchmark_df).filter(
            "size(benchmark_items) = 0"
        ),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens.

    ``round_trip`` indicates whether decoding the ids reproduces the original bytes exactly.
    """
    bpe = ByteBpe(spark, resolve_tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded_df = bpe.encode_verified(repartition_if_few_files(docs, "doc_id"))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` with passthrough columns temporarily renamed so it cannot overwrite them."""
    aliases = [
        name if name in ("doc_id", "text", "lang", "n_chars") else f"extra{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        step(repartition_if_few_files(docs.toDF(*aliases), "doc_id"))
        .select(*aliases)
        .toDF(*docs.columns)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
