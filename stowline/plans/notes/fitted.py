"""A text encoder fitted on the note corpus, for use without a pretrained model.

Applies latent semantic analysis (Deerwester et al., 1990) to TF-IDF weights, computing the basis
with one step of randomised subspace iteration (Halko, Martinsson and Tropp, 2011). Tokens are
hashed into a fixed number of buckets, so model size is bounded regardless of corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stowline.functions.encoders import Encoder, hashed_tokens
from stowline.functions.vectors import from_matrix, to_matrix, to_unit_vector_column
from stowline.operators.vector_sums import sum_over_batches
from stowline.runtime import repartition_if_few_files
from stowline.sources.store import Store

TERM_VECTORS = "term_vectors"
NUM_BUCKETS = 1 << 16
DIMENSIONS = 64


def fit_encoder(model_store: Store, notes: DataFrame, seed: int = 0) -> None:
    """Fit the encoder in two passes over the texts, and store one vector per token bucket."""
    texts = repartition_if_few_files(notes.select("note_id", "text"), "note_id").select(
        "text"
    )
    doc_freqs = sum_over_batches(
        texts, (NUM_BUCKETS, 1), _accumulate_document_frequencies
    )[:, 0]
    active_buckets = np.flatnonzero(doc_freqs)
    idf = np.zeros(NUM_BUCKETS)
    idf[active_buckets] = np.log((1 + notes.count()) / doc_freqs[active_buckets])

    def accumulate_product(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        """Add X'XR to ``acc``, for the batch's unit-length TF-IDF rows X and fixed random signs R."""
        signs = 1 - 2 * np.random.default_rng(seed).integers(
            2, size=acc.shape, dtype=np.int8
        )
        doc_indices, buckets, weights = _term_weights(batch["text"])
        weights *= idf[buckets]
        weights /= np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices]
        projections = _sparse_product(doc_indices, buckets, weights, signs, len(batch))
        batch_buckets, rows = np.unique(buckets, return_inverse=True)
        acc[batch_buckets] += _sparse_product(
            rows, doc_indices, weights, projections, len(batch_buckets)
        )

    sketch = sum_over_batches(texts, (NUM_BUCKETS, DIMENSIONS), accumulate_product)[
        active_buckets
    ]
    basis, singular_values, _ = np.linalg.svd(sketch, full_matrices=False)
    basis = basis[:, singular_values > 1e-9 * singular_values.max(initial=0)]
    vectors = (basis * idf[active_buckets, None]).astype(np.float32)
    with model_store.transaction():
        table = pa.table({"bucket": active_buckets, "vector": from_matrix(vectors)})
        model_store.replace(TERM_VECTORS, model_store.spark.createDataFrame(table))


def load_encoder(model_store: Store) -> Encoder:
    """Load the fitted encoder, used for both notes and later questions."""
    table = model_store.read(TERM_VECTORS).toArrow()
    stored_vectors = to_matrix(table["vector"]) if len(table) else np.zeros((0, 1))
    term_vectors = np.zeros((NUM_BUCKETS, stored_vectors.shape[1]), np.float32)
    term_vectors[table["bucket"].to_numpy()] = stored_vectors
    broadcast_vectors = model_store.spark.sparkContext.broadcast(term_vectors)

    @arrow_udf("array<double>")
    def encode_fitted(texts: pa.Array) -> pa.Array:
        return to_unit_vector_column(
            _sparse_product(*_term_weights(texts), broadcast_vectors.value, len(texts))
        )

    return encode_fitted


def _term_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sublinear term frequencies in COO format: (document indices, buckets, weights)."""
    doc_indices, hashes = hashed_tokens(texts)
    flat_indices, counts = np.unique(
        doc_indices * NUM_BUCKETS + hashes, return_counts=True
    )
    return flat_indices // NUM_BUCKETS, flat_indices % NUM_BUCKETS, 1 + np.log(counts)


def _accumulate_document_frequencies(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    _, buckets, _ = _term_weights(batch["text"])
    counts[:, 0] += np.bincount(buckets, minlength=NUM_BUCKETS)


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix with ``num_rows`` rows by ``dense``."""
    sums = [
        np.bincount(rows, values * column[columns], minlength=num_rows)
        for column in dense.T
    ]
    return np.array(sums, dtype=np.float64).T
