"""Streaming job that replies to book title lookups with film adaptations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.operators.changes import least_per_key
from stowline.operators.joins import build_key_filter, lookup_join
from stowline.plans.catalog.adaptations import insert_adaptations, with_digests
from stowline.plans.catalog.books import BOOKS, register_books, get_title_lookups
from stowline.plans.catalog.pages import FilmSite
from stowline.runtime import materialize
from stowline.sources.store import Store
from stowline.sources.tables import read_stream, read_table
from stowline.streaming.runner import StreamOptions, run_stream, filter_new_messages

REPLIES = "replies"


def answer_titles(
    spark: SparkSession,
    message_source: str,
    catalog_location: str,
    pages_location: str,
    site: FilmSite = FilmSite(),
    pace: StreamOptions = StreamOptions(),
) -> Store:
    """Write one reply per title lookup, including a digest of the book's adaptations.

    The first lookup of a title creates its book record. The record is enriched only once, using
    the earliest page fetched for that title.
    """
    catalog = Store(spark, catalog_location)

    def process_batch(batch: DataFrame) -> None:
        lookups = filter_new_messages(catalog, "titles", batch)
        new_books = register_books(catalog, lookups)
        pages = read_table(spark, pages_location, "search_pages")
        insert_adaptations(catalog, _get_earliest_pages(pages, new_books), site)

        books = with_digests(catalog, catalog.matching(BOOKS, lookups, ["book_title"]))
        replies = lookup_join(lookups.distinct(), books, "book_title").selectExpr(
            "message_id",
            "chat_id",
            "book_id",
            "message_id = first_message_id AS is_new",
            "adaptation_count",
            "digest",
        )
        catalog.append(REPLIES, replies)

    messages = read_stream(spark, message_source, "chat_messages", pace.files_per_batch)
    return run_stream(
        get_title_lookups(messages), catalog, "titles", process_batch, pace
    )


def _get_earliest_pages(pages: DataFrame, books: DataFrame) -> DataFrame:
    """Return the earliest page for each book, selected before any HTML is read or shuffled."""
    if books.isEmpty():
        return pages.limit(0)
    fetch_metadata = pages.select("book_title", "fetched_at", "fetch_id")
    candidates = fetch_metadata.transform(build_key_filter(books, ["book_title"]))
    earliest_fetches = materialize(least_per_key(candidates, ["book_title"]))
    return pages.transform(build_key_filter(earliest_fetches, ["fetch_id"]))
