"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations, groupby

import regex

from tests.llm.corpora import Row


def find_duplicate_positions(
    sequences: Sequence[tuple[int | None, Sequence]], window_size: int
) -> list[set[int]]:
    """For each (id, sequence), return the positions in windows that also occur under a lower ID."""

    def get_windows(sequence: Sequence) -> list[Sequence]:
        return [
            sequence[start : start + window_size]
            for start in range(len(sequence) - window_size + 1)
        ]

    min_id_by_window: dict[Sequence, int] = {}
    for doc_id, sequence in sequences:
        for window in get_windows(sequence) if doc_id is not None else ():
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    return [
        {
            start + offset
            for start, window in enumerate(get_windows(sequence))
            if doc_id is not None and min_id_by_window[window] < doc_id
            for offset in range(window_size)
        }
        for doc_id, sequence in sequences
    ]


def without_repeated_bytes(rows: Sequence[Row], window_size: int) -> list[tuple]:
    """Return rows of (doc_id, byte count, removed byte count, removed span count, remaining bytes)."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return [
        (
            doc_id,
            len(data),
            len(removed),
            sum(pos - 1 not in removed for pos in removed),
            bytes(byte for pos, byte in enumerate(data) if pos not in removed),
        )
        for (doc_id, data), removed in zip(
            encoded_docs, find_duplicate_positions(encoded_docs, window_size)
        )
    ]


def without_repeated_windows(rows: Sequence[Row], window_size: int) -> list[tuple]:
    """Return rows of (doc_id, word count, removed word count, remaining text)."""
    tokenized_docs = [
        (doc_id, tuple(regex.findall(r"[^ \t-\r]+", text or "")))
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(words),
            len(removed),
            " ".join(w for pos, w in enumerate(words) if pos not in removed),
        )
        for (doc_id, words), removed in zip(
            tokenized_docs, find_duplicate_positions(tokenized_docs, window_size)
        )
    ]


def maximal_repeats(
    strings: Sequence[bytes], min_length: int
) -> dict[bytes, set[tuple[int, int]]]:
    """Map each maximal repeat to its (string index, offset) occurrences.

    A repeat is maximal if no single byte extends all of its occurrences on either side.
    """
    substring_occurrences: dict[bytes, set[tuple[int, int]]] = {}
    for string_index, string in enumerate(strings):
        for start, end in combinations(range(len(string) + 1), 2):
            substring_occurrences.setdefault(string[start:end], set()).add(
                (string_index, start)
            )

    def cannot_extend(occurrences: set[tuple[int, int]], shift: int) -> bool:
        adjacent_bytes = {
            strings[i][max(pos + shift, 0) : pos + shift + 1] for i, pos in occurrences
        }
        return len(adjacent_bytes) > 1 or b"" in adjacent_bytes

    return {
        repeat: occurrences
        for repeat, occurrences in substring_occurrences.items()
        if len(repeat) >= min_length and len(occurrences) > 1
        if cannot_extend(occurrences, -1) and cannot_extend(occurrences, len(repeat))
    }


def shingle_counts(text: str | None) -> Counter:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return Counter(tuple(words[start : start + 5]) for start in range(len(words) - 4))


def connected_components(
    node_count: int, has_edge: Callable[[int, int], bool]
) -> list[list[int]]:
    """Return the node indices in each connected component of the graph defined by ``has_edge``."""
    labels = list(range(node_count))
    for a, b in combinations(range(node_count), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    sorted_nodes = sorted(range(node_count), key=labels.__getitem__)
    return [list(members) for _, members in groupby(sorted_nodes, labels.__getitem__)]


def near_duplicate_classes(rows: Sequence[Row]) -> list[tuple]:
    """Cluster documents by Jaccard similarity and return rows of (doc_id, class_id, class_size)."""
    doc_counts = [shingle_counts(text) or Counter([text or ""]) for _, text in rows]
    sets = [
        {(shingle, i) for shingle in counts for i in range(counts[shingle])}
        for counts in doc_counts
    ]
    classes = connected_components(
        len(rows), lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    )
    results = []
    for members in classes:
        ids = [rows[member][0] for member in members]
        class_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        results += [(doc_id, class_id, len(ids)) for doc_id in ids]
    return results
