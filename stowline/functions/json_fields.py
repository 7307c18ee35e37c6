"""Extract JSON object fields with strict type validation.

``from_json`` cannot validate a payload: it coerces the number 17 to the string '17', rounds long
numbers through a double and ignores trailing content. Instead, a small Python UDF extracts the
raw field values, and Spark expressions apply the type rules.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, substr, when

from stowline.functions.dates import strict_date

# A raw field is one of these type tags followed by the string value or the numeric literal.
_STRING, _NUMBER = "s", "n"
_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def parse_raw_fields(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse the top-level ``field_names`` into a struct of tagged values for the ``as_*`` helpers.

    The struct is null unless ``payload`` is exactly one strict JSON object. A field is null unless
    it is a string or a number. For duplicate keys, the last value is used.
    """
    field_names = list(field_names)
    arrow_type = pa.struct([(name, pa.string()) for name in field_names])

    @arrow_udf(", ".join(f"`{name}` string" for name in field_names))
    def extract_fields(payloads: pa.Array) -> pa.Array:
        # Keep numbers as bytes to distinguish them from strings and preserve their exact digits.
        decoder = json.JSONDecoder(
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_constant,
        )
        return pa.array(
            [_fields(decoder, text, field_names) for text in payloads.to_pylist()],
            arrow_type,
        )

    return extract_fields(payload)


def as_text(field: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(field.startswith(_STRING), _strip_type_tag(field))


def as_integer(field: Column) -> Column:
    """Parse a number or string of ASCII digits, with an optional minus sign, as a bigint.

    Returns null on invalid input or overflow.
    """
    digits = _strip_type_tag(field)
    return when(digits.rlike(r"\A-?[0-9]+\z"), digits.try_cast("bigint"))


def as_date(field: Column) -> Column:
    """Parse a JSON string strictly as a yyyy-MM-dd date, returning null if invalid."""
    return strict_date(as_text(field))


def as_money(field: Column) -> Column:
    """Parse a number or numeric string as a decimal(10,2), rounded to cents.

    Returns null on invalid input or overflow.
    """
    number = _strip_type_tag(field)
    # Check the magnitude first so that extreme exponents never reach the decimal parser.
    magnitude = F.abs(when(number.rlike(_JSON_NUMBER), number.try_cast("double")))
    return (
        when(magnitude < 0.001, "0")
        .when(magnitude < 1e9, number)
        .try_cast("decimal(10,2)")
    )


def _strip_type_tag(field: Column) -> Column:
    return substr(field, lit(2))


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _fields(
    decoder: json.JSONDecoder, payload: str | None, field_names: list[str]
) -> dict | None:
    try:
        parsed = decoder.decode(payload) if payload else None
    except (ValueError, RecursionError):
        return None
    if not isinstance(parsed, dict):
        return None
    return {
        name: _encode_tagged_value(parsed[name])
        for name in field_names
        if name in parsed
    }


def _encode_tagged_value(value: object) -> bytes | None:
    if isinstance(value, str):
        return (_STRING + value).encode(errors="replace")
    return _NUMBER.encode() + value if isinstance(value, bytes) else None
