"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "1234 5678 !!!",
    "nul\x00 and \x1c separators stay put",
    "İstanbul Straße naïve 東京タワー 🙂🙃 é",
    "it's   they'll  \n\n we've <|endoftext|> done  <|endoftext|>",
]


def prose(
    rng: random.Random, word_count: int, alphabet: str = "aeioubdgklmnprstéü"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(word_count)
    )


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), edit_count):
        words[pos] = prose(rng, 1)
    return " ".join(words)


def generate_repetitive_corpus(seed: int) -> list[Row]:
    """Generate exact duplicates, near duplicates, shared passages and periodic texts.

    Document IDs are shuffled and include null, extreme and duplicate values.
    """
    rng = random.Random(seed)
    passages = [prose(rng, size) for size in (3, 6, 7, 8, 12, 13, 14, 30, 70)]
    base = prose(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base,
        base,
        "ab " * 300,
        "ab " * 40,
        "a" * 200,
        "a" * 51,
    ]
    texts += [apply_random_edits(rng, base, rng.randint(1, 9)) for _ in range(30)]
    for _ in range(60):
        parts = [
            rng.choice([*passages, prose(rng, rng.randint(1, 40))]) for _ in range(4)
        ]
        texts.append(rng.choice([" ", "\n", "  ", ""]).join(parts))
    ids = rng.sample(range(-50, 500), len(texts))
    rows = list(zip(ids, texts))
    unrelated_text = prose(rng, 40)
    extreme_id_rows = [(-(2**63), passages[-2]), (2**63 - 1, passages[-2])]
    return [
        *rows,
        *rows[16:24],
        *extreme_id_rows,
        (None, base),
        (None, unrelated_text),
        (700, unrelated_text),
        (700, unrelated_text),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string")
