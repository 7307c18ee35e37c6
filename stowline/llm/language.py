"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or language by descending frequency.
The n-grams are lowercase, one to three characters long, and may start or end with a word boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from stowline.llm.ragged import sequence_indices, concat_ranges, to_struct_array
from stowline.llm.texts import apply_text_udf, iter_slices, valid_text, with_fields

UNDETERMINED = "und"

# Profiles are collected to the driver and broadcast, so the language count is checked first.
MAX_LANGUAGES = 2000
_CODE_POINT_BITS = 21
_COUNT_BATCH_SIZE = 1 << 17

_NgramCounts = tuple[np.ndarray, np.ndarray]


class LanguageProfiles(NamedTuple):
    """All language profiles as one table of (n-gram, language index, rank), sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray


def train_profiles(labelled_docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams of each ``lang`` across all its ``text`` values.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram length and then by code point.
    """
    docs = labelled_docs.select(
        col("lang").cast("string").alias("lang"), valid_text().alias("text")
    )
    docs = docs.filter("lang IS NOT NULL")
    ngram_counts = (
        docs.mapInArrow(_count_by_language, "lang string, gram bigint, uses bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "gram"))
    top_ngrams = ngram_counts.withColumn("place", rank).filter(col("place") <= size)
    if (num_languages := docs.select("lang").distinct().count()) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} values; at most {MAX_LANGUAGES} profiles fit"
        )
    table = top_ngrams.toArrow().sort_by("gram")
    languages = sorted(set(table["lang"].to_pylist()))
    language_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    ngrams = table["gram"].to_numpy()
    ranks = table["place"].to_numpy()
    return LanguageProfiles(languages, size, ngrams, language_indices, ranks - 1)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, top_k: int = 300
) -> DataFrame:
    """Predict the language of each full ``text``, adding ``lang_pred`` and ``score`` columns.

    The prediction is the language with the lowest out-of-place distance, the sum of the rank
    differences of the text's ``top_k`` n-grams. An n-gram missing from a language incurs a penalty
    equal to the profile size. The score is ``1 - distance / max_distance``. Ties go to the language
    that sorts first.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the
    profiles are empty. All rows are preserved with their other columns, and existing output columns
    are overwritten.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(tuple(profiles))

    def predict_batch(texts: pa.Array) -> pa.Array:
        local_profiles = LanguageProfiles(*broadcast_profiles.value)
        languages, scores = zip(
            *(
                _find_nearest_language(local_profiles, text, top_k)
                for text in _normalize_texts(texts)
            )
        )
        return to_struct_array(lang_pred=pa.array(languages), score=pa.array(scores))

    prediction = apply_text_udf(predict_batch, "lang_pred string, score double")
    return with_fields(docs, prediction, "lang_pred", "score")


def _find_nearest_language(
    profiles: LanguageProfiles, text: str, top_k: int
) -> tuple[str, float]:
    if not text or not profiles.languages:
        return UNDETERMINED, 0.0
    ngrams, counts = _count_ngrams(text)
    top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: min(top_k, profiles.size)]]
    match_starts = np.searchsorted(profiles.grams, top_ngrams)
    match_counts = np.searchsorted(profiles.grams, top_ngrams, "right") - match_starts
    entries = concat_ranges(match_starts, match_counts)
    rank_scores = profiles.size - np.abs(
        profiles.ranks[entries] - sequence_indices(match_counts)
    )
    scores = np.bincount(
        profiles.language_numbers[entries], rank_scores, len(profiles.languages)
    )
    best = scores.argmax()
    return profiles.languages[best], float(
        scores[best] / (len(top_ngrams) * profiles.size)
    )


def _normalize_texts(texts: pa.Array) -> list[str]:
    """Lowercase each text and replace everything except letters and marks with spaces.

    Texts with no letters become empty strings.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    return pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), normalized, ""
    ).to_pylist()


def _count_ngrams(text: str) -> _NgramCounts:
    """Return the distinct n-grams, each packed into one integer, and their counts."""
    padded, counts = f" {text}  ", None
    for start in range(0, len(padded) - 2, _COUNT_BATCH_SIZE):
        chunk = padded[start : start + _COUNT_BATCH_SIZE + 2]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.int64)
        bigrams = code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
        trigrams = bigrams << _CODE_POINT_BITS | code_points[2:]
        first_is_letter = code_points[:-2] != ord(" ")
        second_is_letter = code_points[1:-1] != ord(" ")
        ngrams = np.concatenate(
            (
                code_points[:-2][first_is_letter],
                bigrams[first_is_letter | second_is_letter],
                trigrams[second_is_letter],
            )
        )
        counts = _merge_counts(counts, np.unique(ngrams, return_counts=True))
    return counts


def _merge_counts(
    totals: _NgramCounts | None, new_counts: _NgramCounts
) -> _NgramCounts:
    if totals is None:
        return new_counts
    ngrams, inverse = np.unique(
        np.concatenate((totals[0], new_counts[0])), return_inverse=True
    )
    counts = np.zeros(len(ngrams), np.int64)
    np.add.at(counts, inverse, np.concatenate((totals[1], new_counts[1])))
    return ngrams, counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, _NgramCounts] = {}
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            texts_by_lang: dict[str, list[str]] = {}
            for lang, text in zip(
                batch["lang"][row_slice].to_pylist(),
                _normalize_texts(batch["text"][row_slice]),
            ):
                texts_by_lang.setdefault(lang, []).append(text)
            for lang, texts in texts_by_lang.items():
                totals[lang] = _merge_counts(
                    totals.get(lang), _count_ngrams(" ".join(texts))
                )
    for lang, (ngrams, counts) in totals.items():
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "uses": counts}
        )
