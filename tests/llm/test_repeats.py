"""Tests for deduplicating repeated byte strings and word windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, struct

from stowline.llm import tally
from stowline.llm.blocks import Blocks
from stowline.llm.fragments import bundle_fragments
from stowline.llm.repeats import find_repeat_occurrences, remove_repeated_bytes
from stowline.llm.substrings import remove_repeated_windows, count_shared_windows
from stowline.llm.suffix_array import find_maximal_repeats, find_longest_earlier_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df,
    prose,
    generate_repetitive_corpus,
)
from tests.plans import get_executed_plan
from tests.tables import to_multiset


def byte_report(cleaned_df):
    return to_multiset(
        cleaned_df.select(
            "doc_id", "n_bytes", "n_removed", F.size("removed_spans"), "kept_bytes"
        )
    )


def word_report(cleaned_df):
    return to_multiset(cleaned_df.select("doc_id", "n_words", "n_removed", "kept_text"))


byte_fragments = st.sampled_from(
    [b"a", b"\x00", b"\xff", b"aaaaaaaa", b"abcabcabcabcabc"]
)


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(byte_fragments, max_size=6).map(b"".join), min_size=1, max_size=6
    ),
    st.integers(1, 16),
)
def test_maximal_repeats_and_occurrences_match_brute_force(strings, min_length):
    repeats = find_maximal_repeats(pa.array(strings), min_length)
    occurrences = list(zip(repeats.strings.tolist(), repeats.offsets.tolist()))
    groups = {}
    for length, start, end in zip(repeats.lengths, repeats.firsts, repeats.ends):
        string_index, offset = occurrences[start]
        groups[strings[string_index][offset : offset + length]] = set(
            occurrences[start:end]
        )
    assert groups == brute_force.maximal_repeats(strings, min_length)

    doc_ranks = np.array([2, 0, 1, 0, 3, 2])
    expected = [
        max(
            (
                len(repeat)
                for repeat, group in groups.items()
                if occurrence in group
                and any(doc_ranks[i] < doc_ranks[occurrence[0]] for i, _ in group)
            ),
            default=0,
        )
        for occurrence in occurrences
    ]
    assert (
        find_longest_earlier_repeats(repeats, doc_ranks[repeats.strings]).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, {}),
        (50, {"block_bytes": 4096, "bundle_bytes": 2000}),
        (7, {"bundle_bytes": 5000}),
    ],
)
def test_remove_repeated_bytes_matches_brute_force(
    spark, many_partitions, length, sizes
):
    rows = generate_repetitive_corpus(seed=length + len(sizes))
    cleaned_df = remove_repeated_bytes(
        create_documents_df(spark, rows), length, **sizes
    )
    assert byte_report(cleaned_df) == to_multiset(
        brute_force.without_repeated_bytes(rows, length)
    )


@pytest.mark.parametrize(
    ("window", "first", "block"), [(13, 4, 1 << 22), (13, 1, 4096), (3, 4, 4096)]
)
def test_remove_repeated_windows_matches_brute_force(
    spark, many_partitions, window, first, block
):
    rows = generate_repetitive_corpus(seed=window + first)
    cleaned_df = remove_repeated_windows(
        create_documents_df(spark, rows), window, first, block
    )
    assert word_report(cleaned_df) == to_multiset(
        brute_force.without_repeated_windows(rows, window)
    )


def test_two_level_aggregation_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(tally, "TEAM_SIZE", 4)
    rows = generate_repetitive_corpus(seed=5)
    docs_df = create_documents_df(spark, rows)
    assert Blocks(docs_df, block_bytes=4096).count > 4 * 4
    cleaned_df = remove_repeated_bytes(docs_df, block_bytes=4096, bundle_bytes=8000)
    assert byte_report(cleaned_df) == to_multiset(
        brute_force.without_repeated_bytes(rows, 50)
    )
    cleaned_df = remove_repeated_windows(docs_df, block_bytes=4096)
    assert word_report(cleaned_df) == to_multiset(
        brute_force.without_repeated_windows(rows, 13)
    )


def test_bucketed_join_does_not_shuffle_documents(spark, many_partitions):
    docs_df = create_documents_df(spark, generate_repetitive_corpus(seed=6))
    blocks = Blocks(docs_df)
    for df in (
        remove_repeated_windows(docs_df),
        blocks.attach(spark.range(9).selectExpr("id AS row", "id")),
    ):
        plan = get_executed_plan(df)
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_handles_texts_exceeding_page_block_and_bundle_sizes(spark):
    rng = random.Random(1)
    long_text = prose(rng, 20_000)
    rows = [
        (3, long_text),
        (1, apply_random_edits(rng, long_text[777:], 30)),
        (2, "la " * 25_000),
        (4, "la " * 25_000),
    ]
    docs_df = create_documents_df(spark, rows)
    cleaned_df = remove_repeated_bytes(
        docs_df, block_bytes=1 << 16, bundle_bytes=1 << 16
    )
    assert byte_report(cleaned_df) == to_multiset(
        brute_force.without_repeated_bytes(rows, 50)
    )
    cleaned_df = remove_repeated_windows(docs_df, block_bytes=1 << 16)
    assert word_report(cleaned_df) == to_multiset(
        brute_force.without_repeated_windows(rows, 13)
    )


def test_whole_characters_option_extends_spans_to_character_boundaries(spark):
    shared = "0123456789" * 5
    docs_df = create_documents_df(spark, [(1, f"é{shared}é"), (2, f"<ĩ{shared}è>")])

    def get_kept_bytes(**options):
        return (
            remove_repeated_bytes(docs_df, **options)
            .filter("doc_id = 2")
            .first()["kept_bytes"]
        )

    assert get_kept_bytes() == b"<\xc4\xa8>"
    assert get_kept_bytes(whole_characters=True) == b"<>"


def test_repeat_groups_include_all_occurrences_and_nested_repeats(spark):
    rng = random.Random(2)
    prefix, suffix = (prose(rng, 30, "abcdefgh") for _ in range(2))
    rows = [
        (1, f"1{prefix}{suffix}1"),
        (2, f"22{prefix}{suffix}2"),
        (3, f"3{prefix}3{prefix}"),
    ]
    groups = find_repeat_occurrences(create_documents_df(spark, rows)).groupBy(
        "repeat_id", "length"
    )
    actual = groups.agg(collect_set(struct("doc_id", "offset"))).collect()
    assert sorted(
        (length, sorted(map(tuple, occurrences))) for _, length, occurrences in actual
    ) == [
        (len(prefix), [(1, 1), (2, 2), (3, 1), (3, len(prefix) + 2)]),
        (len(prefix + suffix), [(1, 1), (2, 2)]),
    ]


def test_window_length_doubles_until_no_window_is_shared(spark):
    rng = random.Random(3)
    short_text = prose(rng, 9)
    long_text = prose(rng, 33)
    rows = [
        (1, f"{short_text} | {long_text}"),
        (2, long_text),
        (3, short_text),
        (4, prose(rng, 50)),
    ]
    assert to_multiset(
        count_shared_windows(create_documents_df(spark, rows), first_length=8)
    ) == to_multiset(
        [
            (1, 8, 28),
            (2, 8, 26),
            (3, 8, 2),
            (1, 16, 18),
            (2, 16, 18),
            (1, 32, 2),
            (2, 32, 2),
        ]
    )


def test_heavily_duplicated_passages_and_rows_do_not_cause_skew(spark):
    rng = random.Random(4)
    passage = prose(rng, 40)
    rows = [
        (doc_id, f"{prose(rng, 5)} {passage} {prose(rng, 5)}") for doc_id in range(1000)
    ]
    rows += [(7, prose(rng, 50))] * 1000 + [
        (doc_id, prose(rng, 50)) for doc_id in range(1000, 2000)
    ]
    blocks = Blocks(create_documents_df(spark, rows), block_bytes=1 << 15)
    assert blocks.rows.groupBy("block").count().agg(F.max("count")).first()[0] <= 64
    bundles = bundle_fragments(blocks, 50, bundle_bytes=20_000).groupBy("bundle")
    assert (
        max(size for _, size in bundles.agg(F.sum(F.length("content"))).collect())
        < 80_000
    )
