"""Compute embeddings for a document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowline.functions.encoders import Encoder
from stowline.operators.changes import filter_new_rows
from stowline.runtime import repartition_if_few_files
from stowline.sources.store import Store

DOCUMENT_VECTORS = "document_vectors"


def embed_documents(store: Store, documents: DataFrame, encoder: Encoder) -> None:
    """Store one unit-length ``embedding`` per whole document. Reruns encode only new documents."""
    with store.transaction():
        pending = repartition_if_few_files(
            filter_new_rows(documents, store.get(DOCUMENT_VECTORS), ["doc_id"]),
            "doc_id",
        )
        embedding = encoder(col("text")).alias("embedding")
        store.append(DOCUMENT_VECTORS, pending.select("doc_id", embedding))
