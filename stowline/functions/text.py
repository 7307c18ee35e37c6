"""Text expressions for cases that Spark's built-in functions do not fully cover."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    lit,
    lower,
    named_struct,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    substr,
    substring,
    transform,
    upper,
    url_encode,
    when,
)

WORD_CHARACTERS = r"\p{L}\p{Nd}"

# Replacements that convert Spark's form encoding to URL path encoding.
_PATH_ESCAPES = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters and digits: "ana-lu d'vor" becomes "Ana-Lu D'Vor".

    Spark's ``initcap`` only treats spaces as word boundaries.
    """

    def capitalise(token: Column) -> Column:
        word = concat(upper(substring(token, 1, 1)), lower(substr(token, lit(2))))
        return when(token.rlike(rf"\A[{WORD_CHARACTERS}]"), word).otherwise(token)

    tokens = regexp_extract_all(
        text, lit(f"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS}]+"), 0
    )
    return array_join(transform(tokens, capitalise), "")


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def percent_encode(text: Column | str) -> Column:
    """Encode text for a URL path, keeping ASCII letters, digits and the characters ``_.-~/``."""
    encoded = url_encode(text)
    for form_encoded, path_encoded in _PATH_ESCAPES.items():
        encoded = replace(encoded, lit(form_encoded), lit(path_encoded))
    return encoded


def concat_ordered(
    text: Column | str, order_by: Column | str, separator: str
) -> Column:
    """Concatenate a group's strings with ``separator``, sorted by ``order_by`` ascending."""
    return array_join(collect_list_ordered(text, order_by), separator)


def collect_list_ordered(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate a group's values into an array, sorted by ``order_by`` ascending."""
    entry = named_struct(lit("order"), order_by, lit("value"), value)
    return sort_array(collect_list(entry))["value"]
