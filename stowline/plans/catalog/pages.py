"""Parse the film site's search result pages and build the crawl frontier."""

from __future__ import annotations

from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, expr, lit, posexplode

from stowline.functions.html import titled_links
from stowline.functions.text import percent_encode
from stowline.runtime import repartition_if_few_files

_SUCCEEDED = f"status = {HTTPStatus.OK.value}"


@dataclass(frozen=True)
class FilmSite:
    """Search URL and result parsing settings for a film site."""

    base_url: str = "https://films.example"
    search_path: str = "/s/type/film/list/1/find/"
    result_selector: str = "div.element"
    title_selector: str = "p.name"
    results_per_page: int = 5


def extract_results(pages: DataFrame, site: FilmSite = FilmSite()) -> DataFrame:
    """Parse the top results from each successfully fetched page, dropping its ``html``.

    Each result row has a 1-based ``position``, a ``title`` and a ``url``.
    """
    fetched = repartition_if_few_files(
        pages.filter(f"{_SUCCEEDED} AND html IS NOT NULL"), "fetch_id"
    )
    links = titled_links(
        "html", site.result_selector, site.title_selector, site.results_per_page
    )
    page_columns = [name for name in pages.columns if name not in ("status", "html")]
    return fetched.select(
        *page_columns, posexplode(links).alias("index", "link")
    ).select(
        *page_columns,
        (col("index") + 1).alias("position"),
        "link.title",
        concat(lit(site.base_url), "link.href").alias("url"),
    )


def build_search_frontier(
    lookups: DataFrame, pages: DataFrame, site: FilmSite = FilmSite()
) -> DataFrame:
    """Return the search URL for each requested title that has no successful fetch yet."""
    fetch_stats = pages.groupBy("book_title").agg(
        count("*").alias("attempts"), expr(f"any({_SUCCEEDED}) AS succeeded")
    )
    url_prefix = lit(site.base_url + site.search_path)
    url = concat(url_prefix, percent_encode("book_title"), lit("/"))
    return (
        lookups.select("book_title")
        .distinct()
        .join(fetch_stats, "book_title", "left")
        .filter("succeeded IS NOT TRUE")
        .withColumn("url", url)
        .selectExpr(
            "book_title AS title", "url", "coalesce(attempts, 0) AS failed_fetches"
        )
    )
