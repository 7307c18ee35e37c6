"""Live stage tables for clients, nurses and requests, updated from API calls."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stowline.operators.changes import (
    greatest_per_key,
    get_max_value,
    get_latest_snapshot,
    union_all,
    filter_new_rows,
)
from stowline.operators.joins import lookup_join
from stowline.operators.numbering import number_rows_per_key
from stowline.plans.care.entities import ENTITIES, PEOPLE, Entity
from stowline.plans.care.payloads import FIELD_TYPES, validate_calls
from stowline.runtime import materialize, run_concurrently
from stowline.sources.store import Store
from stowline.sources.tables import read_table

CALL_LOG = "call_log"
INVALID_CALLS = "invalid_calls"
_ROW_KEYS = ["entity", "row_id"]


def load_calls(
    spark: SparkSession,
    source_location: str,
    stage_location: str,
    entities: Sequence[Entity] = ENTITIES,
) -> Store:
    """Apply unprocessed API calls from ``source_location`` to the stage.

    A new stage is seeded from the latest extracts at that location and contains only ``entities``.
    """
    with Store(spark, stage_location).transaction() as stage:
        seed_stage(stage, source_location, entities)
        apply_calls(stage, read_table(spark, source_location, "api_calls"))
    return stage


def seed_stage(
    stage: Store, extracts_location: str, entities: Sequence[Entity]
) -> None:
    """Seed each missing table from its latest extract and record the max id across all extracts."""
    highest_ids = stage.progress.setdefault("highest_ids", {})

    def seed_table(entity: Entity) -> None:
        extracts = read_table(stage.spark, extracts_location, entity.extract_table)
        snapshot = (
            entity.own_rows(get_latest_snapshot(extracts, "extract_date"))
            .drop("extract_date")
            .distinct()
        )
        stage.replace(
            entity.name, snapshot.selectExpr("*", "bigint(NULL) AS last_call_id")
        )
        highest_ids[entity.name] = (
            get_max_value(entity.own_rows(extracts), entity.key) or 0
        )

    run_concurrently(
        stage.spark, (partial(seed_table, e) for e in entities if e.name not in stage)
    )


def apply_calls(stage: Store, calls: DataFrame) -> DataFrame:
    """Apply new calls as if sequentially in ``call_id`` order, and return their log entries.

    A call's outcome is 'created', 'updated', 'deleted', 'not_found' or 'invalid'. Ids are never
    reused, so each row exists for a single interval of call ids. Outcomes are derived from that
    interval, and a row's final state from its last successful call, so no replay is needed.

    Previously applied calls are skipped. A late-arriving call (unprocessed but older than an
    applied call) fails the load, since it would change ids and outcomes that were already issued.
    """
    entities = [entity for entity in ENTITIES if entity.name in stage]
    calls = calls.filter(
        ~col("entity").isin([e.name for e in ENTITIES if e not in entities])
    )
    if (last_call_id := stage.progress.get("last_call_id")) is not None:
        _reject_late_calls(
            stage, calls.filter(col("call_id") <= last_call_id).select("call_id")
        )
        calls = calls.filter(col("call_id") > last_call_id)

    validated = materialize(validate_calls(calls))
    log = stage.append(CALL_LOG, _resolve_outcomes(stage, entities, validated))
    invalid_calls = validated.filter("reason IS NOT NULL").drop(*FIELD_TYPES)
    tasks = [
        *(partial(_upsert_entity, stage, entity, log) for entity in entities),
        partial(stage.append, INVALID_CALLS, invalid_calls),
        partial(_record_progress, stage, entities, log),
    ]
    run_concurrently(stage.spark, tasks)
    return log


def list_people(stage: Store) -> DataFrame:
    """Return all clients and nurses in a single DataFrame."""
    clients, nurses = (
        stage.read(entity.name).selectExpr(
            f"'{entity.person_type}' AS person_type",
            f"{entity.key} AS person_id",
            *entity.fields,
        )
        for entity in PEOPLE
    )
    return clients.unionByName(nurses, allowMissingColumns=True).select(
        "person_type", "person_id", "name", "phone", "specialization", "region_id"
    )


def _reject_late_calls(stage: Store, old_calls: DataFrame) -> None:
    applied_calls = stage.matching(CALL_LOG, old_calls, ["call_id"])
    if late_call := filter_new_rows(old_calls, applied_calls, ["call_id"]).first():
        raise ValueError(
            f"Call {late_call.call_id} arrived after later calls had been applied"
        )


def _resolve_outcomes(
    stage: Store, entities: Sequence[Entity], validated: DataFrame
) -> DataFrame:
    valid_calls = validated.filter("reason IS NULL").drop("body")
    posts = number_rows_per_key(
        valid_calls.filter("http_method = 'POST'"), ["entity"], ["call_id"], "row_id"
    )
    id_offsets = ", ".join(
        f"'{name}', {id_}L" for name, id_ in stage.progress["highest_ids"].items()
    )
    inserts = posts.withColumn("row_id", expr(f"row_id + map({id_offsets})[entity]"))

    changes = valid_calls.filter("http_method <> 'POST'").withColumn(
        "row_id", col("target_id")
    )
    row_exists = expr(
        "(born IS NULL OR born < call_id) AND (died IS NULL OR call_id <= died)"
    )
    lifetimes = _compute_row_lifetimes(stage, entities, inserts, changes)
    matched = lookup_join(changes, lifetimes, _ROW_KEYS, "left", row_exists)

    def build_log_entries(
        calls: DataFrame, outcome: str, row_id: str = "row_id"
    ) -> DataFrame:
        result_exprs = (f"{outcome} AS outcome", f"{row_id} AS row_id")
        return calls.selectExpr(
            "call_id", "entity", *result_exprs, "called_at", *FIELD_TYPES
        )

    change_outcome = "if(http_method = 'PUT', 'updated', 'deleted')"
    return union_all(
        [
            build_log_entries(inserts, "'created'"),
            build_log_entries(matched, f"if(found, {change_outcome}, 'not_found')"),
            build_log_entries(
                validated.filter("reason IS NOT NULL"), "'invalid'", row_id="NULL"
            ),
        ]
    )


def _compute_row_lifetimes(
    stage: Store, entities: Sequence[Entity], inserts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the ids of the calls that create (``born``) and delete (``died``) each targeted row.

    ``born`` is null for rows already in the stage, and ``died`` is null for rows that are not
    deleted. Rows that never exist are omitted.
    """
    staged_dfs = [
        stage.read(entity.name).selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.key} AS row_id",
            "bigint(NULL) AS born",
        )
        for entity in entities
    ]
    all_rows = union_all(
        [*staged_dfs, inserts.selectExpr(*_ROW_KEYS, "call_id AS born")]
    )
    targets = materialize(
        all_rows.join(changes.select(*_ROW_KEYS).distinct(), _ROW_KEYS, "left_semi")
    )
    deletes = changes.filter("http_method = 'DELETE'")
    first_deletes = (
        lookup_join(
            deletes, targets, _ROW_KEYS, where=expr("born IS NULL OR born < call_id")
        )
        .groupBy(*_ROW_KEYS)
        .agg(F.min("call_id").alias("died"))
    )
    return targets.join(first_deletes, _ROW_KEYS, "left").withColumn("found", lit(True))


def _upsert_entity(stage: Store, entity: Entity, log: DataFrame) -> None:
    applied = log.filter(
        f"entity = '{entity.name}' AND outcome NOT IN ('invalid', 'not_found')"
    )
    changes = applied.selectExpr(
        f"row_id AS {entity.key}", *entity.fields, "call_id AS last_call_id", "outcome"
    )
    latest = greatest_per_key(changes, [entity.key], ["last_call_id"])
    upserts = latest.filter("outcome <> 'deleted'").drop("outcome")
    stage.upsert(
        entity.name, upserts, [entity.key], deleted=latest.filter("outcome = 'deleted'")
    )


def _record_progress(stage: Store, entities: Sequence[Entity], log: DataFrame) -> None:
    count_exprs = (
        f"count_if(entity = '{e.name}' AND outcome = 'created')" for e in entities
    )
    last_call_id, *created_counts = log.selectExpr("max(call_id)", *count_exprs).first()
    if last_call_id is not None:
        stage.progress["last_call_id"] = last_call_id
    for entity, count in zip(entities, created_counts):
        stage.progress["highest_ids"][entity.name] += count
