"""Report queries that each run a corpus operator over the full tables in a folder."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from stowline.llm.byte_bpe import ByteBpe, iter_id_lists
from stowline.llm.contamination import find_benchmark_items
from stowline.llm.embedding_duplicates import group_similar_vectors
from stowline.llm.language import identify_language, train_profiles
from stowline.llm.near_duplicates import group_near_duplicates
from stowline.llm.repeats import remove_repeated_bytes
from stowline.llm.sharding import write_shards
from stowline.llm.substrings import remove_repeated_windows
from stowline.llm.texts import text_bytes
from stowline.llm.token_counts import count_tokens
from stowline.llm.toxicity import score_toxicity, train_toxicity
from stowline.runtime import new_intermediate_folder, repartition_if_few_files
from stowline.sources.tables import table_path

CONTEXT_TOKENS = 1024
SHARDS = 40
RECORD_HEADER_BYTES = 16
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def resolve_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Flag the third of ``doc_id`` values held out from training. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    docs = read_corpus_table(spark, folder, "documents")
    return repartition_if_few_files(
        docs.select("doc_id", "text", *extra_columns), "doc_id"
    )


def _byte_count() -> Column:
    return octet_length(text_bytes()).cast("bigint")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's link count and component at cosine threshold 0.98 within its label."""
    grouped = group_similar_vectors(read_corpus_table(spark, folder, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds a 1,024-token context."""
    vocab_path = resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    return count_tokens(_read_documents(spark, folder), vocab_path).select(
        "doc_id",
        _byte_count().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = _read_documents(spark, folder, "lang")
    predictions = identify_language(docs, train_profiles(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def shard_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Write 40 shuffled shards balanced by row count and report each document's shard and slot."""
    docs = read_corpus_table(spark, folder, "documents")
    return write_shards(docs, new_intermediate_folder(spark), SHARDS).select(
        "doc_id",
        (_byte_count() + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document results of removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded output."""

    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            hashlib.sha256(ids.astype("<u4")).hexdigest()
            for ids in iter_id_lists(id_lists)
        )

    bpe = ByteBpe(spark, resolve_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.decode(bpe.encode(_read_documents(spark, folder))).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        arrow_udf(hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_window_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document results of removing 13-word windows seen in earlier documents."""
    return remove_repeated_windows(_read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate class, the class size and whether it is kept."""
    return group_near_duplicates(_read_documents(spark, folder)).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum containment."""
    items = read_corpus_table(spark, folder, "benchmark")
    return find_benchmark_items(_read_documents(spark, folder), items).selectExpr(
        "doc_id",
        "size(benchmark_items) > 0 AS contaminated",
        "CAST(size(benchmark_items) AS bigint) AS n_items",
        "coalesce(array_max(benchmark_items.containment), 0D) AS containment",
        "benchmark_items.item_id AS item_ids",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split of the labels."""
    docs = _read_documents(spark, folder)
    model = train_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
