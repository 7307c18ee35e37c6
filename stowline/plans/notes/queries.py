"""Entry points that run the retrieval jobs on a directory of input tables.

Each job that writes data uses a new scratch location.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from stowline.functions.vectors import divide_vector, norm
from stowline.operators import cell_index
from stowline.operators.changes import (
    split_backlog_and_latest,
    get_latest_snapshot,
    union_all,
)
from stowline.operators.joins import lookup_join
from stowline.plans.notes import corpus, fitted, prompts
from stowline.plans.notes.corpus import (
    encode_text_vectors,
    get_precomputed_vectors,
    read_notes,
    read_questions,
)
from stowline.runtime import materialize, run_concurrently, repartition_if_few_files
from stowline.sources.store import create_scratch_store
from stowline.sources.tables import read_table

_DEFAULT_SEARCHES = ()


def unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalise the corpus and question vectors, returning null where that is undefined."""
    corpus_vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "'embeddings' AS source", "vec_id AS vector_id", "embedding"
    )
    question_vectors = (
        read_table(spark, data_dir, "chat_messages")
        .filter(col("bot") == corpus.BOT)
        .dropDuplicates(["message_id"])
        .selectExpr("'chat_messages' AS source", "message_id AS vector_id", "embedding")
    )
    return (
        corpus_vectors.unionByName(question_vectors)
        .withColumn("norm", norm("embedding"))
        .withColumn("unit_vector", divide_vector("embedding", col("norm")))
        .drop("embedding")
    )


def note_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note's index cell, the cell's centroid and the note's cosine similarity to it."""
    vectors = materialize(
        get_precomputed_vectors(read_notes(spark, data_dir), "note_id")
    )
    store = create_scratch_store(spark, "cells")
    cell_index.build_cell_index(store, vectors)
    centroids = store.read(cell_index.CELLS).select("cell_id", "centre")
    assignments = lookup_join(store.read(cell_index.MEMBERS), centroids, "cell_id")
    return assignments.selectExpr("id AS note_id", "cell_id", "centre", "score")
