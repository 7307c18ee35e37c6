"""Store each book's film adaptations and build digests from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr

from stowline.functions.text import concat_ordered
from stowline.operators.changes import least_per_key, filter_new_rows
from stowline.operators.joins import lookup_join
from stowline.operators.numbering import number_rows_per_key
from stowline.plans.catalog.pages import FilmSite, extract_results
from stowline.sources.store import Store

ADAPTATIONS = "adaptations"
_FILM_KEYS = ["book_title", "title"]
_RESULT_ORDER = ["fetched_at", "fetch_id", "position"]


def insert_adaptations(
    catalog: Store, pages: DataFrame, site: FilmSite = FilmSite()
) -> None:
    """Insert search results not yet stored for their book, keeping the first URL seen per film.

    ``position`` numbers each book's adaptations in insertion order.
    """
    candidates = least_per_key(extract_results(pages, site), _FILM_KEYS, _RESULT_ORDER)
    existing = catalog.matching(ADAPTATIONS, pages, ["book_title"])
    new_films = number_rows_per_key(
        filter_new_rows(candidates, existing, _FILM_KEYS),
        ["book_title"],
        _RESULT_ORDER,
        "place",
    )
    if existing is not None:
        max_positions = existing.groupBy("book_title").agg(
            F.max("position").alias("held")
        )
        new_films = lookup_join(new_films, max_positions, "book_title", "left")
        new_films = new_films.withColumn("place", expr("place + coalesce(held, 0)"))
    inserts = new_films.selectExpr(
        *_FILM_KEYS, "url", "fetch_id", "int(place) AS position"
    )
    catalog.append(ADAPTATIONS, inserts)


def look_up_adaptations(catalog: Store, books: DataFrame) -> DataFrame:
    """Return the stored adaptations for each ``book_title`` in ``books``."""
    titles = books.select("book_title").distinct()
    return lookup_join(catalog.read(ADAPTATIONS), titles, "book_title", "left_semi")


def with_digests(catalog: Store, books: DataFrame) -> DataFrame:
    """Add each book's ``adaptation_count`` and ``digest`` (one line per film, or null if none)."""
    line = concat_ws(": ", "title", "url")
    digests = (
        look_up_adaptations(catalog, books)
        .groupBy("book_title")
        .agg(
            count("*").cast("int").alias("adaptation_count"),
            concat_ordered(line, "position", "\n").alias("digest"),
        )
    )
    return books.join(digests, "book_title", "left").fillna({"adaptation_count": 0})
