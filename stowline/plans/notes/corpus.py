"""Read notes and questions, and prepare their embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from stowline.functions.encoders import Encoder
from stowline.functions.vectors import is_usable
from stowline.operators.changes import get_latest_snapshot
from stowline.plans.chat import plain_texts
from stowline.runtime import materialize, repartition_if_few_files
from stowline.sources.folder_tree import read_text_tree
from stowline.sources.tables import read_table

BOT = "notes"
NOTE_SUFFIX = ".md"
EMBEDDING_DIMENSIONS = 64


def filter_note_files(files: DataFrame) -> DataFrame:
    """Keep files with a Markdown extension and non-null text."""
    return files.filter(col("file_path").endswith(NOTE_SUFFIX) & isnotnull("text"))


def read_notes(spark: SparkSession, location: str) -> DataFrame:
    """Read notes from the latest daily snapshot of the ``note_files`` table."""
    return filter_note_files(
        get_latest_snapshot(read_table(spark, location, "note_files"), "synced_on")
    )


def scan_notes(spark: SparkSession, notes_dir: str) -> DataFrame:
    """Read notes from a directory tree, hashing each path to get a deterministic note id.

    A Markdown file that isn't UTF-8 fails the job with its path, so it is never silently dropped.
    """
    return read_text_tree(spark, notes_dir, NOTE_SUFFIX).selectExpr(
        "xxhash64(file_path) AS note_id",
        "file_path",
        "coalesce(text, raise_error('This note is not UTF-8: ' || file_path)) AS text",
    )


def read_questions(spark: SparkSession, location: str) -> DataFrame:
    """Read the questions sent to the notes bot, deduplicated by ``message_id``."""
    messages = read_table(spark, location, "chat_messages")
    return plain_texts(messages, BOT).dropDuplicates(["message_id"])


def get_precomputed_vectors(df: DataFrame, key: str) -> DataFrame:
    """Return the valid vectors in the ``embedding`` column as (id, vector)."""
    valid_df = df.filter(is_usable("embedding", EMBEDDING_DIMENSIONS))
    return valid_df.selectExpr(f"{key} AS id", "embedding AS vector")


def encode_text_vectors(df: DataFrame, key: str, encoder: Encoder) -> DataFrame:
    """Encode each row's text once and return (id, vector), dropping null vectors."""
    texts = repartition_if_few_files(df.select(key, "text"), key)
    vectors = texts.select(col(key).alias("id"), encoder(col("text")).alias("vector"))
    return materialize(vectors).filter("vector IS NOT NULL")
