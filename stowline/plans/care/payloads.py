"""Validation of the create, update and delete calls to the home-care API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, when

from stowline.functions.json_fields import (
    as_date,
    as_integer,
    as_money,
    as_text,
    parse_raw_fields,
)
from stowline.plans.care.entities import ENTITIES
from stowline.runtime import materialize
from stowline.sources.store import Store

# Type converter for each payload field. All of an entity's fields are required.
FIELD_TYPES = {
    "name": as_text,
    "phone": as_text,
    "specialization": as_text,
    "region_id": as_integer,
    "client_id": as_integer,
    "nurse_id": as_integer,
    "service_date": as_date,
    "status": as_text,
    "service_cost": as_money,
}
_HAS_PAYLOAD = "http_method IN ('POST', 'PUT')"
_KNOWN_ENTITY = f"entity IN {tuple(entity.name for entity in ENTITIES)}"


def parse_payloads(calls: DataFrame) -> DataFrame:
    """Add ``bad_fields`` and one typed column per payload field.

    ``bad_fields`` lists the missing or wrongly typed fields, is 'body' if the body is not a JSON
    object, and is null if the payload is valid. Typed columns are populated only for valid
    payloads, and only for the fields of that entity.
    """

    def is_required(name: str) -> Column:
        return col("entity").isin(
            [entity.name for entity in ENTITIES if name in entity.fields]
        )

    typed_cols = {
        name: when(is_required(name), convert(col(f"_written.{name}")))
        for name, convert in FIELD_TYPES.items()
    }
    bad_fields = (
        when(is_required(name) & isnull(name), name) for name in sorted(FIELD_TYPES)
    )
    return (
        calls.withColumn("_written", parse_raw_fields(col("body"), list(FIELD_TYPES)))
        .withColumns(typed_cols)
        .withColumn("bad_fields", concat_ws(",", *bad_fields))
        .withColumn(
            "bad_fields", expr("if(_written IS NULL, 'body', nullif(bad_fields, ''))")
        )
        .withColumns(
            {name: expr(f"if(bad_fields IS NULL, {name}, NULL)") for name in typed_cols}
        )
        .drop("_written")
    )


def validate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate logged calls, parse their payloads and add a ``reason`` to the invalid ones."""
    reason_sql = f"""
        CASE WHEN NOT {_KNOWN_ENTITY} THEN 'unknown_entity'
             WHEN NOT {_HAS_PAYLOAD} AND http_method <> 'DELETE' THEN 'unknown_method'
             WHEN http_method <> 'POST' AND target_id IS NULL THEN 'missing_target'
             WHEN bad_fields IS NOT NULL THEN 'invalid_body'
        END
    """
    bad_fields = expr(f"if({_HAS_PAYLOAD} AND {_KNOWN_ENTITY}, bad_fields, NULL)")
    parsed = parse_payloads(calls.distinct()).withColumn("bad_fields", bad_fields)
    return parsed.withColumn("reason", expr(reason_sql))


def split_payloads(store: Store, calls: DataFrame) -> None:
    """Store the calls' payloads as typed ``accepted_payloads`` and raw ``rejected_payloads``."""
    calls_with_payload = calls.filter(f"{_HAS_PAYLOAD} AND {_KNOWN_ENTITY}")
    payloads = calls_with_payload.select("call_id", "entity", "body").distinct()
    with store.transaction():
        parsed = materialize(parse_payloads(payloads))
        accepted = parsed.filter("bad_fields IS NULL").drop("body", "bad_fields")
        rejected = parsed.filter("bad_fields IS NOT NULL").drop(*FIELD_TYPES)
        store.insert_missing("accepted_payloads", accepted, ["call_id"])
        store.insert_missing("rejected_payloads", rejected, ["call_id"])
