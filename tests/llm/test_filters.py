"""Tests for language identification, toxicity scoring and benchmark contamination detection."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import regex

from stowline.llm.contamination import find_benchmark_items
from stowline.llm.language import identify_language, train_profiles
from stowline.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.brute_force import shingle_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_documents_df,
    prose,
)
from tests.tables import to_multiset

LABELLED_SCHEMA = "text string, lang string"


def top_ngrams(texts, size):
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[pos : pos + n] for n in (2, 3) for pos in range(len(padded) - n + 1)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_predicted_language_minimizes_out_of_place_distance(spark):
    rng = random.Random(0)
    alphabets = {"aa": "aaabcdeé", "bb": "abbbcdeß", "cc": "абвгд"}
    train_rows = [
        (prose(rng, 200, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for _ in "123"
    ]
    invalid_rows = [(None, "dd"), ("123", "dd"), ("unlabelled", None)]
    profiles = train_profiles(
        spark.createDataFrame(train_rows + invalid_rows, LABELLED_SCHEMA), size=120
    )
    assert profiles.languages == list(alphabets)

    expected_profiles = {
        lang: top_ngrams([t for t, label in train_rows if label == lang], 120)
        for lang in alphabets
    }
    texts = [
        prose(rng, n, alphabet)
        for alphabet in alphabets.values()
        for n in (1, 5, 80, 30_000)
    ]
    texts += ["東京", "AAB, aab; 12 aab!"]
    predictions = identify_language(
        create_documents_df(spark, list(enumerate(texts))), profiles
    )
    for _, text, lang, score in predictions.collect():
        doc_ngrams = top_ngrams([text], 120)
        distance, expected_lang = min(
            (
                sum(
                    abs(ngrams.index(g) - rank) if g in ngrams else 120
                    for rank, g in enumerate(doc_ngrams)
                ),
                name,
            )
            for name, ngrams in expected_profiles.items()
        )
        assert (lang, score) == (
            expected_lang,
            pytest.approx(1 - distance / (120 * len(doc_ngrams))),
        )


def test_predicts_und_for_text_without_letters_or_empty_model(spark):
    docs = create_documents_df(
        spark, list(enumerate([None, "", "12 + 34", "́ 🙂", "word"]))
    )
    train_docs = spark.createDataFrame([("some words", "en")], LABELLED_SCHEMA)
    predictions = identify_language(docs, train_profiles(train_docs)).selectExpr(
        "lang_pred", "score > 0"
    )
    assert to_multiset(predictions) == {("und", False): 4, ("en", True): 1}
    predictions = identify_language(docs, train_profiles(train_docs.limit(0))).select(
        "lang_pred", "score"
    )
    assert to_multiset(predictions) == {("und", 0.0): 5}


def test_factorization_machine_outperforms_linear_model_on_word_interactions(spark):
    # These insults and groups are made up. Each is equally frequent in toxic and non-toxic texts.
    pairs = [
        ("grubby", "zorbs", 1),
        ("grubby", "boots", 0),
        ("noble", "zorbs", 0),
        ("noble", "boots", 1),
    ]
    rng = random.Random(1)
    filler_words = prose(rng, 100).split()
    rows = []
    labels = []
    for doc_id in range(1600):
        insult, group, toxic = pairs[doc_id % 4]
        rows.append(
            (
                doc_id,
                " ".join(
                    [insult.upper(), *rng.choices(filler_words, k=12), f"{group}!"]
                ),
            )
        )
        labels.append((doc_id, toxic))
    docs = create_documents_df(spark, rows)
    train_labels = spark.createDataFrame(labels[:1200], "doc_id bigint, toxic int")

    def compute_accuracy(rank):
        scored = score_toxicity(
            docs.filter("doc_id >= 1200"), train_toxicity(docs, train_labels, rank=rank)
        )
        return (
            sum((score >= 0.5) == labels[n][1] for n, _, score in scored.collect())
            / 400
        )

    assert compute_accuracy(rank=8) > 0.98
    assert compute_accuracy(rank=0) < 0.8


def test_detects_toxicity_at_end_of_long_text_despite_noisy_labels(spark):
    rng = random.Random(2)
    # "snarf" is a made-up insult.
    rows = [(n, prose(rng, 20) + " snarf" * (n % 5 == 0)) for n in range(400)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    labels = spark.createDataFrame([*labels, (-1, 0)], "doc_id bigint, toxic int")
    docs = create_documents_df(spark, [*rows, *rows[:9], (-1, None), (None, "snarf")])
    model = train_toxicity(docs, labels, max_examples=300)
    retrained_model = train_toxicity(
        docs.repartition(3), labels.repartition(5), max_examples=300
    )
    assert (model.machine.weights == retrained_model.machine.weights).all()
    long_text = prose(rng, 50_000)
    scored = score_toxicity(
        create_documents_df(
            spark, list(enumerate([f"{long_text} Snarf.", long_text, *EDGE_CASE_TEXTS]))
        ),
        model,
    )
    flagged = scored.filter("NOT toxicity BETWEEN 0 AND 0.3")
    assert to_multiset(flagged.selectExpr("doc_id", "toxicity > 0.9")) == {(0, True): 1}


@pytest.mark.parametrize("index_bytes", [32 << 20, 12_000])
def test_benchmark_contamination_matches_brute_force(spark, index_bytes):
    rng = random.Random(3)
    questions = [
        prose(rng, size) for size in (5, 6, 7, 9, 14, 20, 21, 36, 37, 60, 60, 300)
    ]
    items = [
        *enumerate([*questions, questions[4], None, "", "too short"]),
        (0, questions[0]),
        (None, questions[1]),
    ]
    texts = [*EDGE_CASE_TEXTS, "too short", " ".join([prose(rng, 40_000), *questions])]
    for question in questions:
        words = question.split()
        half = len(words) // 2
        texts += [
            question,
            f"{prose(rng, 70)} «{', '.join(words).upper()}»",
            apply_random_edits(rng, question, 1),
        ]
        texts += [
            " ".join([*words[:half], prose(rng, 500), *words[half:]]),
            " ".join(words[:-2]),
        ]
    rows = [*enumerate(texts), (None, questions[2]), (None, questions[2])]

    shingled_items = [
        (item_id, set(shingle_counts(text))) for item_id, text in set(items)
    ]
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, set(shingle_counts(text))) for doc_id, text in rows
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= 0.8
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    actual = find_benchmark_items(
        create_documents_df(spark, rows), benchmark, index_bytes=index_bytes
    )
    assert to_multiset(
        actual.selectExpr("doc_id", "inline(benchmark_items)")
    ) == to_multiset(expected)
    unmatched = find_benchmark_items(
        create_documents_df(spark, rows), benchmark.limit(0)
    )
    assert to_multiset(unmatched.select("benchmark_items")) == {((),): len(rows)}
