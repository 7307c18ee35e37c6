"""Entry points that run the catalog jobs on a directory of input tables.

Each job that writes data uses a new scratch location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from stowline.plans.catalog import adaptations, books, pages
from stowline.sources.store import Store, create_scratch_store
from stowline.sources.tables import read_table


def registered_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested title with its book id and lookup count."""
    lookups = _read_lookups(spark, data_dir)
    with create_scratch_store(spark, "catalog").transaction() as catalog:
        books.register_books(catalog, lookups)
    lookup_counts = lookups.groupBy("book_title").agg(
        count_distinct("message_id").alias("lookups")
    )
    return (
        catalog.read(books.BOOKS)
        .join(lookup_counts, "book_title")
        .selectExpr("book_id", "book_title AS title", "first_message_id", "lookups")
    )


def pending_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search URLs that still need to be fetched."""
    fetched_pages = read_table(spark, data_dir, "search_pages")
    return pages.build_search_frontier(_read_lookups(spark, data_dir), fetched_pages)


def page_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five film titles and URLs from each fetched page."""
    results = pages.extract_results(read_table(spark, data_dir, "search_pages"))
    return results.select("fetch_id", "position", "title", "url")


def stored_adaptations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adaptations table after loading all fetched pages."""
    return _build_catalog(spark, data_dir).read(adaptations.ADAPTATIONS)


def requested_adaptations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored adaptations of the requested books, one row per film."""
    catalog = _build_catalog(spark, data_dir)
    return adaptations.look_up_adaptations(
        catalog, _read_lookups(spark, data_dir)
    ).drop("fetch_id")


def book_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a digest of stored adaptations for each requested book."""
    titles = _read_lookups(spark, data_dir).select("book_title").distinct()
    return adaptations.with_digests(_build_catalog(spark, data_dir), titles).selectExpr(
        "book_title", "adaptation_count > 0 AS found", "adaptation_count", "digest"
    )


def _read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.get_title_lookups(read_table(spark, data_dir, "chat_messages"))


def _build_catalog(spark: SparkSession, data_dir: str) -> Store:
    with create_scratch_store(spark, "catalog").transaction() as catalog:
        adaptations.insert_adaptations(
            catalog, read_table(spark, data_dir, "search_pages")
        )
    return catalog
