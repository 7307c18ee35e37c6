"""Tests for the note index, fitted encoder and model calls, using synthetic notes and questions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from stowline.plans.notes import answers, fitted, prompts, queries
from stowline.plans.notes.corpus import (
    encode_text_vectors,
    get_precomputed_vectors,
    read_notes,
)
from stowline.sources.store import Store
from tests import by_hand
from tests.tables import to_multiset

NOTE_SCHEMA = "note_id bigint, file_path string, text string"


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def create_texts_df(spark, id_col: str, *texts: str | None):
    return spark.createDataFrame(
        list(enumerate(texts, 1)), f"{id_col} bigint, text string"
    )


def test_only_failed_model_calls_get_fallback_reply_and_are_retried(spark, tmp_path):
    def flaky_model(messages):
        if messages[1]["content"].endswith("hard?"):
            raise TimeoutError("too slow")
        assert [message["role"] for message in messages] == ["system", "user"]
        return messages[1]["content"]

    questions_df = create_texts_df(spark, "message_id", "easy?", "hard?", "odd?")
    hit_rows = [(1, 2, 7), (1, 1, 8), (2, 1, 7)]
    hits_df = spark.createDataFrame(
        hit_rows, "message_id bigint, rank int, note_id bigint"
    )
    notes_df = spark.createDataFrame(
        [(7, "a.md", "A %s"), (8, "b.md", "B")], NOTE_SCHEMA
    )
    prompts_df = prompts.build_prompts(questions_df, hits_df, notes_df)
    store = Store(spark, str(tmp_path))
    templates = prompts.PromptTemplates()

    answers.answer_questions(store, prompts_df, lambda: flaky_model)
    completed_rows = [
        (1, "answered", "Контекст:\nB\n\nA %s\n\nВопрос: easy?", None),
        (3, "no_notes", templates.no_notes, None),
    ]
    failed_row = (2, "failed", templates.model_failed, "TimeoutError('too slow')")
    assert to_multiset(store.read(answers.ANSWERS)) == to_multiset(
        [*completed_rows, failed_row]
    )

    answers.answer_questions(
        store, prompts_df, lambda: lambda messages: messages[0]["role"]
    )
    assert to_multiset(store.read(answers.ANSWERS)) == to_multiset(
        [*completed_rows, (2, "answered", "system", None)]
    )


def test_reloaded_encoder_gives_cooccurring_words_similar_vectors(spark, tmp_path):
    topics = ["select join index", "flour oven butter"]
    notes_df = spark.createDataFrame(
        [(n, "", topics[n % 2]) for n in range(6)] + [(6, "", "")], NOTE_SCHEMA
    )
    fitted.fit_encoder(Store(spark, str(tmp_path)), notes_df)
    encoder = fitted.load_encoder(Store(spark, str(tmp_path)))
    words_df = create_texts_df(spark, "id", "Join", "index", "oven", "unseen")
    vectors = dict(encode_text_vectors(words_df, "id", encoder).collect())
    assert sorted(vectors) == [1, 2, 3]
    assert by_hand.cosine_similarity(vectors[1], vectors[2]) == pytest.approx(
        1, abs=1e-5
    )
    assert by_hand.cosine_similarity(vectors[1], vectors[3]) == pytest.approx(
        0, abs=1e-5
    )


def test_each_note_is_assigned_to_nearest_centroid(spark, data_dir):
    vectors = dict(
        get_precomputed_vectors(read_notes(spark, data_dir), "note_id").collect()
    )
    assignments = queries.note_cells(spark, data_dir).collect()
    centroids = {row.cell_id: row.centre for row in assignments}
    assert sorted(row.note_id for row in assignments) == sorted(vectors)
    assert set(centroids) <= set(range(math.ceil(math.sqrt(len(vectors)))))
    for note_id, _, centroid, score in assignments:
        best_score = max(
            by_hand.cosine_similarity(vectors[note_id], other)
            for other in centroids.values()
        )
        np.testing.assert_allclose(
            [by_hand.cosine_similarity(vectors[note_id], centroid), best_score],
            score,
            atol=1e-8,
        )
