"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a low-rank latent vector, and each pair of terms in a text contributes
the dot product of their vectors. This captures interactions that a linear model cannot: an insult
combined with the name of a group can be toxic even when each is harmless alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    xxhash64,
)

from stowline.llm.factorization import FactorizationMachine, fit_factorization_machine
from stowline.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sequence_indices,
    find_run_starts,
)
from stowline.llm.texts import apply_text_udf, split_normalized_words
from stowline.runtime import materialize, releasing_intermediates

_TERM_BITS = 30
_MAX_DISCRIMINATIVE_TERMS = 2048
_MAX_COMMON_TERMS = 256
_EXAMPLES_PER_COMMON_TERM = 8
# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8


class ToxicityModel(NamedTuple):
    """A sorted vocabulary of hashed terms and the factorization machine trained on them."""

    terms: np.ndarray
    machine: FactorizationMachine


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    rank: int = 8,
    steps: int = 1500,
    penalty: float = 0.2,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples at most ``max_examples`` documents by seeded hash. Feature selection runs in Spark and
    keeps the most discriminative terms, plus the most frequent ones, which may matter only in
    interactions. The driver collects one bit per example and selected term, under 9 MB by default.

    Null ids and labels are ignored. Ids are deduplicated and count as toxic if any of their labels
    is toxic. With no training examples, the model scores every text 0.5.
    """
    spark = docs.sparkSession
    doc_labels = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
    sampled = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled = sampled.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    with releasing_intermediates(spark):
        examples = materialize(
            docs.select("doc_id", "text")
            .join(broadcast(sampled), "doc_id")
            .select(
                "doc_id",
                "toxic",
                apply_text_udf(_distinct_terms, "array<int>").alias("terms"),
            )
            .groupBy("doc_id", "toxic")
            .agg(F.max("terms").alias("terms"))
        )
        vocab = _select_terms(examples)
        features, targets = _collect_features(examples, vocab)
    return ToxicityModel(
        vocab, fit_factorization_machine(features, targets, rank, steps, penalty, seed)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, based only on the words of each full ``text``.

    Null and empty texts score the same as a text with no in-vocabulary terms. All rows, including
    duplicates, and all other columns are preserved. An existing ``toxicity`` column is overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _build_presence_matrix(model.terms, len(texts), *_hash_terms(texts))
        return pa.array(model.machine.probabilities(features.astype(np.float64)))

    return docs.withColumn("toxicity", apply_text_udf(score_batch, "double"))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash of each word."""
    words = split_normalized_words(texts)
    return sequence_indices(np.diff(words.bounds)), (
        words.hashes() >> np.uint64(64 - _TERM_BITS)
    ).astype(int)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    rows, terms = _hash_terms(texts)
    pairs = np.sort(rows << _TERM_BITS | terms)
    rows, terms = np.divmod(pairs[find_run_starts(pairs)], 1 << _TERM_BITS)
    return to_list_array(
        terms.astype(np.int32), np.searchsorted(rows, np.arange(len(texts) + 1))
    )


def _build_presence_matrix(
    vocab: np.ndarray, row_count: int, rows: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    presence = np.zeros((row_count, len(vocab)), bool)
    columns = np.searchsorted(vocab, terms)
    in_vocab = np.append(vocab, -1)[columns] == terms
    presence[rows[in_vocab], columns[in_vocab]] = True
    return presence


def _select_terms(examples: DataFrame) -> np.ndarray:
    total, positive = examples.agg(F.count("*"), count_if("toxic")).first()
    term_counts = examples.select(explode("terms").alias("term"), "toxic").groupBy(
        "term"
    )
    term_counts = term_counts.agg(F.count("*").alias("n"), count_if("toxic").alias("k"))
    term_counts = materialize(term_counts.filter("n > 1"))
    n, k = col("n"), col("k")
    g_stat = 2 * (
        _sum_x_log_x(k, n - k, positive - k, total - positive - n + k, lit(total))
        - _sum_x_log_x(n, total - n, lit(positive), lit(total - positive))
    )
    significant = term_counts.filter(g_stat >= _SIGNIFICANCE_THRESHOLD).orderBy(
        g_stat.desc(), "term"
    )
    common = term_counts.orderBy(n.desc(), "term")
    common = common.limit(min(_MAX_COMMON_TERMS, total // _EXAMPLES_PER_COMMON_TERM))
    selected = significant.limit(_MAX_DISCRIMINATIVE_TERMS).union(common)
    return np.unique(selected.toArrow()["term"].to_numpy()).astype(np.int64)


def _sum_x_log_x(*counts: Column) -> Column:
    return sum(count * log(greatest(count, lit(1))) for count in counts)


def _collect_features(
    examples: DataFrame, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bytes_per_row = -(-len(vocab) // 8)

    def pack_features(terms: pa.Array) -> pa.Array:
        rows = sequence_indices(terms.value_lengths().to_numpy())
        bits = np.packbits(
            _build_presence_matrix(vocab, len(terms), rows, terms.flatten().to_numpy()),
            axis=1,
        )
        return to_binary_array(bits.ravel(), np.arange(len(terms) + 1) * bytes_per_row)

    packed = examples.withColumn("terms", arrow_udf(pack_features, "binary")("terms"))
    table = packed.toArrow().sort_by("doc_id")
    bits = flatten_bytes(table["terms"])[0].reshape(len(table), bytes_per_row)
    return np.unpackbits(bits, axis=1, count=len(vocab)), table["toxic"].to_numpy()
