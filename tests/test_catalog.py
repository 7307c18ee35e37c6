"""Tests comparing the catalog jobs with sequential reference implementations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stowline.plans.catalog import adaptations, books, queries
from stowline.plans.catalog.pages import FilmSite
from stowline.sources.store import Store
from stowline.sources.tables import read_table
from tests import by_hand
from tests.tables import to_multiset, read_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def expected_store_rows(data_dir: str) -> list[tuple]:
    return [
        (book, title, url, fetch_id, position)
        for book, films in by_hand.build_adaptation_store(
            read_rows(data_dir, "search_pages")
        ).items()
        for position, (title, (url, fetch_id)) in enumerate(films.items(), 1)
    ]


def test_page_results_match_reference(spark, data_dir):
    expected = [
        (fetch_id, position, title, FilmSite().base_url + href)
        for fetch_id, _, _, status, page in read_rows(data_dir, "search_pages")
        for position, (title, href) in enumerate(by_hand.extract_page_links(page), 1)
        if status == 200
    ]
    assert to_multiset(queries.page_results(spark, data_dir)) == to_multiset(expected)


def test_stores_first_seen_link_per_film(spark, data_dir):
    assert to_multiset(queries.stored_adaptations(spark, data_dir)) == to_multiset(
        expected_store_rows(data_dir)
    )


def test_lookups_and_digests_cover_exactly_the_requested_books(spark, data_dir):
    store = by_hand.build_adaptation_store(read_rows(data_dir, "search_pages"))
    requested_titles = {
        title
        for _, _, title in by_hand.title_lookups(read_rows(data_dir, "chat_messages"))
    }
    expected_digests = [
        (book, bool(store[book]), len(store[book]), by_hand.format_digest(store[book]))
        for book in requested_titles
    ]
    assert to_multiset(queries.book_digests(spark, data_dir)) == to_multiset(
        expected_digests
    )
    expected_films = [
        (*row[:3], row[4])
        for row in expected_store_rows(data_dir)
        if row[0] in requested_titles
    ]
    assert to_multiset(queries.requested_adaptations(spark, data_dir)) == to_multiset(
        expected_films
    )


def test_incremental_page_loads_are_idempotent_and_match_reference(
    spark, awkward_dir, tmp_path
):
    pages_df = read_table(spark, awkward_dir, "search_pages")
    for day in (1, 2, 3, 1):
        with Store(spark, str(tmp_path)).transaction() as catalog:
            adaptations.insert_adaptations(
                catalog, pages_df.filter(F.day("fetched_at") == day)
            )
    assert to_multiset(catalog.read(adaptations.ADAPTATIONS)) == to_multiset(
        expected_store_rows(awkward_dir)
    )


def test_book_ids_are_stable_across_loads(spark, awkward_dir, tmp_path):
    expected_lookups = by_hand.title_lookups(read_rows(awkward_dir, "chat_messages"))
    lookups_df = books.get_title_lookups(
        read_table(spark, awkward_dir, "chat_messages")
    )
    for max_message_id, _, _ in (
        expected_lookups[2],
        expected_lookups[-1],
        expected_lookups[-1],
    ):
        with Store(spark, str(tmp_path)).transaction() as catalog:
            books.register_books(
                catalog, lookups_df.filter(col("message_id") <= max_message_id)
            )
    expected = enumerate(dict.fromkeys(title for _, _, title in expected_lookups), 1)
    assert to_multiset(
        catalog.read(books.BOOKS).select("book_id", "book_title")
    ) == to_multiset(expected)
