"""Tests for the corpus reports and pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stowline.llm import queries
from stowline.llm.byte_bpe import ByteBpe, read_encoding
from stowline.llm.contamination import find_benchmark_items
from stowline.llm.embedding_duplicates import group_similar_vectors
from stowline.llm.language import identify_language, train_profiles
from stowline.llm.near_duplicates import group_near_duplicates
from stowline.llm.queries import read_corpus_table, resolve_tokenizer_file
from stowline.llm.repeats import remove_repeated_bytes
from stowline.llm.sharding import shuffle_into_shards
from stowline.llm.substrings import remove_repeated_windows
from stowline.llm.token_counts import count_tokens
from stowline.llm.toxicity import score_toxicity, train_toxicity
from tests.comparison import assert_matches_specification
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_documents_df,
    prose,
)
from tests.tables import to_multiset, read_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
}
REPORTS = [
    queries.embedding_components,
    queries.token_counts,
    queries.predicted_languages,
    queries.shard_placements,
    queries.repeated_byte_removal,
    queries.token_round_trips,
    queries.repeated_window_removal,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.toxicity_scores,
]
INTERNAL_COLUMN_NAMES = [
    "row",
    "block",
    "size",
    "digest",
    "node",
    "links",
    "own",
    "record",
    "c0",
    "a.b",
]
OPERATORS = {
    "n_links component_id kept": group_similar_vectors,
    "n_tokens": lambda df: count_tokens(
        df, resolve_tokenizer_file("byte_bpe_50k.json")
    ),
    "lang_pred score": lambda df: identify_language(df, train_profiles(df)),
    "shard slot": lambda df: shuffle_into_shards(df, 3),
    "n_bytes n_removed removed_spans kept_bytes": remove_repeated_bytes,
    "token_ids": lambda df: ByteBpe(
        df.sparkSession, resolve_tokenizer_file("byte_bpe_50k.tiktoken")
    ).encode(df),
    "n_words n_removed kept_text": remove_repeated_windows,
    "class_id class_size kept": group_near_duplicates,
    "benchmark_items": lambda df: find_benchmark_items(df, df),
    "toxicity": lambda df: score_toxicity(df, train_toxicity(df, df, steps=5)),
}


def write_folder(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def sample_rows(sample_dir):
    return [row[:2] for row in read_rows(sample_dir, "documents")]


@pytest.fixture(scope="module", params=[0, 2], ids=["no rows", "only nulls"])
def blank_tables(spark, tmp_path_factory, request):
    null_tables = {
        name: [(None,) * len(schema.split(","))] * request.param
        for name, schema in SCHEMAS.items()
    }
    return (
        write_folder(spark, tmp_path_factory.mktemp("blank"), **null_tables),
        request.param,
    )


@pytest.mark.parametrize(
    "report", [*REPORTS, corpus_pipeline.run], ids=lambda report: report.__name__
)
def test_output_row_count_on_empty_and_all_null_tables(spark, blank_tables, report):
    folder, row_count = blank_tables
    assert len(report(spark, folder).collect()) == (
        row_count if report in REPORTS else 0
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_operators_preserve_input_columns_and_overwrite_output_columns(spark, added):
    input_exprs = [
        "doc_id AS vec_id",
        "doc_id AS item_id",
        "array(1F) AS embedding",
        "1 AS label",
        "1 AS toxic",
        "'en' AS lang",
        "NULL AS nothing",
        "timestamp'2024-11-03 01:30:00' AS fetched_at",
    ]
    input_df = create_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2).selectExpr(
        "*", *input_exprs
    )
    input_df = input_df.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})
    result_df = OPERATORS[added](
        input_df.withColumns({name: lit("old") for name in added.split()})
    )
    assert sorted(result_df.columns) == sorted(input_df.columns + added.split())
    result_rows = result_df.collect()
    assert to_multiset(
        [tuple(row[name] for name in input_df.columns) for row in result_rows]
    ) == to_multiset(input_df.collect())
    assert all(row[name] != "old" for row in result_rows for name in added.split())


def test_invalid_utf8_is_preserved_by_byte_dedup_and_replaced_by_tokenizer(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(x'61ff20c3' AS string) AS text")
    assert remove_repeated_bytes(docs_df).first()["kept_bytes"] == b"a\xff \xc3"
    bpe = ByteBpe(spark, resolve_tokenizer_file("byte_bpe_50k.tiktoken"))
    assert (
        bpe.decode(bpe.encode(docs_df)).first()["decoded"].decode() == "a\ufffd \ufffd"
    )


def test_embedding_components_match_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = (
        (rng.normal(size=(20, 1, 64)) + rng.normal(0, 0.14, (20, 12, 64)))
        .reshape(-1, 64)
        .tolist()
    )
    vectors += [
        None,
        [0.0] * 64,
        [0.0] * 64,
        [float("nan")] * 64,
        [None] * 64,
        vectors[0],
    ]
    rows = [
        (vec_id, vector, vec_id % 2 if vec_id % 50 else None)
        for vec_id, vector in enumerate(vectors)
    ]
    folder = write_folder(spark, tmp_path, embeddings=rows)
    assert_matches_specification(queries.embedding_components, spark, folder)


def test_window_removal_matches_reference_sql(spark, sample_dir):
    assert_matches_specification(queries.repeated_window_removal, spark, sample_dir)


def test_byte_removal_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (*row[:4], sha256(row[4]))
        for row in brute_force.without_repeated_bytes(sample_rows, 50)
    ]
    assert to_multiset(queries.repeated_byte_removal(spark, sample_dir)) == to_multiset(
        expected
    )


def test_token_reports_match_tiktoken(spark, sample_dir, sample_rows):
    encoding = read_encoding(resolve_tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded_docs = [
        (doc_id, text.encode(), np.array(encoding.encode_ordinary(text), "<u4"))
        for doc_id, text in sample_rows
    ]
    expected_round_trips = [
        (doc_id, len(ids), sha256(ids), sha256(data))
        for doc_id, data, ids in encoded_docs
    ]
    assert to_multiset(queries.token_round_trips(spark, sample_dir)) == to_multiset(
        expected_round_trips
    )
    expected_counts = [
        (doc_id, len(data), len(ids), len(ids) > 1024)
        for doc_id, data, ids in encoded_docs
    ]
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(
        expected_counts
    )


def test_shards_contain_every_document(spark, sample_dir, sample_rows):
    placements_df = queries.shard_placements(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in sample_rows
    ]
    assert to_multiset(
        placements_df.select("doc_id", "size", "text_crc32")
    ) == to_multiset(expected)
    assert to_multiset(placements_df.groupBy("shard").count()) == to_multiset(
        [(shard, len(expected) // 40) for shard in range(40)]
    )


def test_language_prediction_is_accurate_on_held_out_documents(
    spark, sample_dir, sample_rows
):
    predictions_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    eval_rows = predictions_df.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert {row.doc_id for row in eval_rows} == {
        doc_id for doc_id, _ in sample_rows if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert np.mean([row.lang_pred == row.lang for row in eval_rows]) > 0.98


def test_held_out_toxic_documents_score_higher(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    eval_rows = scores_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    non_toxic_scores, toxic_scores = (
        np.array([row.score for row in eval_rows if row.toxic == label])
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() > 0.85
    assert np.mean([row.predicted == row.toxic for row in eval_rows]) > 0.92


def test_each_pipeline_stage_produces_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_text, base_text, passage, question, unique_text = (
        prose(rng, n) for n in (90, 200, 60, 30, 80)
    )
    texts = {
        1: clean_text,
        2: f"{base_text} {passage}",
        3: f"{base_text} {passage}",
        4: f"{apply_random_edits(rng, base_text, 2)} {passage}",
        5: f"{unique_text}.{passage}",
        6: passage,
        7: f"{prose(rng, 300)} {question}",
        8: "12 345 !!!",
        9: None,
    }
    documents = [
        (doc_id, text, "xx", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    documents += [(10, "совсем другой язык", None, None, None), documents[0]]
    folder = write_folder(
        spark, tmp_path, documents=documents, benchmark=[(1, question)]
    )

    conflicting_columns = {
        name: lit("own") for name in ("score", "kept", "n_removed", "benchmark_items")
    }
    docs_df = read_corpus_table(spark, folder, "documents").withColumns(
        conflicting_columns
    )
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 5, 6, 7],
        [1, 2, 5, 6, 7],
        [1, 2, 5, 7],
        [1, 2, 5],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == expected_ids
    assert to_multiset(docs_df.select(*conflicting_columns)) == {("own",) * 4: 3}

    encode = read_encoding(
        resolve_tokenizer_file("byte_bpe_50k.tiktoken")
    ).encode_ordinary
    expected_texts = {1: clean_text, 2: texts[2], 5: f"{unique_text}."}
    tokens_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", "n_chars", "token_ids", "round_trip"
    )
    assert to_multiset(tokens_df) == to_multiset(
        [
            (doc_id, len(text), encode(text), True)
            for doc_id, text in expected_texts.items()
        ]
    )


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(dict(corpus_pipeline.STAGES), (8, 7, 15, 16, 16)))
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, sample_dir, stage, kept):
    rows = [
        (doc_id, text, "xx", None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [*rows[:6], (None, *rows[6][1:]), (99, *rows[7][1:])]
    docs_df = spark.createDataFrame(rows, SCHEMAS["documents"])
    assert (
        len(dict(corpus_pipeline.STAGES)[stage](spark, docs_df, sample_dir).collect())
        == kept
    )


def test_pipeline_retains_corpus_without_language_labels(spark, tmp_path, monkeypatch):
    documents = [(1, "some words", None, None, None), (2, "123", None, None, None)]
    folder = write_folder(spark, tmp_path, documents=documents)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", folder, f"{folder}/tokens"])
    corpus_pipeline.main()
    assert to_multiset(
        spark.read.parquet(f"{folder}/tokens").select("doc_id", "n_tokens")
    ) == {(1, 2): 1}
