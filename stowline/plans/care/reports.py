"""Home-care reports computed directly from the extracts, without a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, percentile_approx, struct, when

from stowline.functions.dates import month_start
from stowline.operators.changes import changed_columns, get_max_value, union_all
from stowline.operators.history import find_changed_keys
from stowline.operators.joins import as_of_join
from stowline.operators.quality import find_orphan_keys
from stowline.plans.care.entities import CLIENTS, NURSES, PEOPLE, REQUESTS
from stowline.plans.care.warehouse import first_seen_requests

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def changed_people(spark: SparkSession, location: str) -> DataFrame:
    """Report, per extract, who changed since they last appeared and which columns changed."""
    change_dfs = []
    for entity in PEOPLE:
        people = entity.extracts(spark, location).withColumnRenamed(
            entity.key, "person_id"
        )
        changes = find_changed_keys(
            people.distinct(), "person_id", entity.fields, "extract_date"
        )
        change_dfs.append(
            changes.selectExpr(f"'{entity.person_type}' AS person_type", "*")
        )
    return union_all(change_dfs)


def revenue_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly revenue by client region and nurse specialization as of the service date."""
    facts = first_seen_requests(REQUESTS.extracts(spark, location))
    facts = facts.filter("service_date IS NOT NULL")
    for entity, attribute in ((CLIENTS, "region_id"), (NURSES, "specialization")):
        history = entity.extracts(spark, location).select(
            entity.key, attribute, "extract_date"
        )
        facts = as_of_join(
            facts, history.distinct(), entity.key, "service_date", "extract_date"
        )
    return facts.groupBy(
        month_start("service_date").alias("month"), "region_id", "specialization"
    ).agg(
        count("*").alias("total_requests"), F.sum("service_cost").alias("total_revenue")
    )


def fact_drift(spark: SparkSession, location: str) -> DataFrame:
    """Find updates and deletes in the latest extract that the insert-only fact table missed."""
    extracts = REQUESTS.extracts(spark, location)
    row = struct("extract_date", *REQUESTS.fields)
    is_latest = col("extract_date") == get_max_value(extracts, "extract_date")
    first_and_latest = extracts.groupBy(REQUESTS.key).agg(
        F.min(row).alias("fact"), F.max(when(is_latest, row)).alias("stage")
    )
    diff_columns = changed_columns(col("fact"), col("stage"), REQUESTS.fields)
    cost_diff = "coalesce(stage.service_cost, 0) - coalesce(fact.service_cost, 0)"
    return (
        first_and_latest.withColumn(
            "changed_columns", when(isnotnull("stage"), diff_columns)
        )
        .filter("NOT changed_columns <=> ''")
        .selectExpr(
            REQUESTS.key,
            "if(stage IS NULL, 'deleted', 'edited') AS drift",
            "changed_columns",
            "fact.service_cost AS fact_cost",
            "stage.service_cost AS stage_cost",
            f"CAST({cost_diff} AS decimal(11,2)) AS cost_gap",
        )
    )


def cost_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute each nurse's approximate median and p90 cost, which are robust to outliers."""
    facts = first_seen_requests(REQUESTS.extracts(spark, location))
    quantiles = percentile_approx("service_cost", [0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        facts.filter("nurse_id IS NOT NULL AND service_cost IS NOT NULL")
        .groupBy("nurse_id")
        .agg(count("*").alias("priced_requests"), quantiles.alias("costs"))
        .selectExpr("*", "costs[0] AS median_cost", "costs[1] AS p90_cost")
        .drop("costs")
    )


def orphan_report(spark: SparkSession, location: str) -> DataFrame:
    """Find client and nurse ids that are referenced by requests but missing from all extracts."""
    requests = REQUESTS.extracts(spark, location)
    orphan_dfs = [
        find_orphan_keys(
            requests, entity.key, entity.extracts(spark, location).select(entity.key)
        )
        for entity in PEOPLE
    ]
    return union_all(orphan_dfs).selectExpr(
        f"'{REQUESTS.extract_table}' AS table_name", "*"
    )
