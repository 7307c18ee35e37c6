"""Plain SQL that states what a query returns, for checking the Spark jobs with DuckDB.

A query's statement is the file of its name in the ``sql`` folder beside its module. The input
tables are views under their own names. A file may open with two kinds of comment:

    -- uses: the other statements that it selects from
    -- omits: the query's columns that have no fixed values, such as a fact's own key
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple


class Specification(NamedTuple):
    sql: str
    omits: list[str]


def get_specification(query: Callable) -> Specification | None:
    """The query's self-contained statement, or None if it has none."""
    folder = Path(inspect.getfile(query)).parent / "sql"
    own = folder / f"{query.__name__}.sql"
    if not own.exists():
        return None
    files = [*Path(__file__).parent.rglob("*.sql"), *folder.glob("*.sql")]
    texts = {file.stem: file.read_text(encoding="utf-8") for file in files}
    needed: dict[str, str] = {}

    def include(name: str) -> None:
        for used in _parse_labeled_list(texts[name], "uses"):
            include(used)
        needed.setdefault(name, f"{name} AS (\n{texts[name]})")

    include(own.stem)
    definitions = ",\n".join(needed.values())
    sql = f"WITH {definitions}\nSELECT * FROM {own.stem}"
    return Specification(sql, _parse_labeled_list(texts[own.stem], "omits"))


def _parse_labeled_list(text: str, label: str) -> list[str]:
    return re.findall(
        r"\w+", " ".join(re.findall(rf"^-- {label}:(.*)", text, re.MULTILINE))
    )
