"""Book records, keyed by the exact lookup text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.changes import filter_new_rows
from stowline.operators.numbering import number_rows
from stowline.plans.chat import plain_texts
from stowline.sources.store import Store

BOT = "books"
BOOKS = "books"


def get_title_lookups(messages: DataFrame) -> DataFrame:
    """Return book lookup messages with their text as ``book_title``, without deduplicating."""
    return plain_texts(messages, BOT).selectExpr(
        "message_id", "chat_id", "text AS book_title"
    )


def register_books(catalog: Store, lookups: DataFrame) -> DataFrame:
    """Insert and return a book for each new title, assigning ids in order of first lookup."""
    titles = lookups.groupBy("book_title").agg(
        F.min("message_id").alias("first_message_id")
    )
    new_titles = filter_new_rows(
        titles, catalog.matching(BOOKS, lookups, ["book_title"]), ["book_title"]
    )
    highest_id = catalog.progress.get("highest_book_id", 0)
    numbered = number_rows(
        new_titles, ["first_message_id"], "book_id", after=highest_id
    )
    new_books = catalog.append(BOOKS, numbered)
    catalog.progress["highest_book_id"] = highest_id + new_books.count()
    return new_books
