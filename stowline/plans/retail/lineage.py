"""Lineage reports: trace orders from the vault to the star schema, and compare two loads."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    zeroifnull,
)

from stowline.operators.changes import union_all
from stowline.operators.joins import lookup_join
from stowline.plans.retail.cleansing import ORDERS
from stowline.plans.retail.dimensions import (
    CLIENT,
    DIMENSIONS,
    ORDER,
    PRODUCT,
    Dimension,
)
from stowline.plans.retail.facts import FACTS, Fact
from stowline.plans.retail.star import CHOSEN_LINKS
from stowline.plans.retail.vault import ORDER_LINKS
from stowline.sources.store import Store


def order_trace(vault: Store, star: Store) -> DataFrame:
    """Return one row per hub order with its version and link counts, dimension row and fact totals.

    ``clientid`` and ``productid`` come from the links selected for the order, and are null if they
    have no match in their dimensions.
    """

    def count_per_order(alias: str, *tables: str) -> DataFrame:
        order_ids_df = union_all(
            vault.read(table).selectExpr("order_id AS orderid") for table in tables
        )
        return order_ids_df.groupBy("orderid").agg(count("*").alias(alias))

    def get_matched_links(dimension: Dimension) -> DataFrame:
        members_df = star.read(dimension.name).select(dimension.natural)
        links_df = star.read(CHOSEN_LINKS).select("orderid", dimension.natural)
        return lookup_join(links_df, members_df, dimension.natural, "left_semi")

    usage_by_order = _aggregate_usage(star, ORDER).groupBy(col("key").alias(ORDER.key))
    totals_df = usage_by_order.agg(
        expr("sum(facts) FILTER (WHERE sales IS NOT NULL) AS sales_rows"),
        expr("CAST(sum(sales) AS decimal(30,2)) AS salesamount"),
        expr("sum(facts) FILTER (WHERE sales IS NULL) AS activity_rows"),
    )
    trace_df = vault.read(ORDERS.hub).selectExpr("order_id AS orderid")
    count_dfs = (
        count_per_order("versions", ORDERS.satellite),
        count_per_order("links", *ORDER_LINKS),
    )
    for detail_df in (
        *count_dfs,
        star.read(ORDER.name),
        get_matched_links(CLIENT),
        get_matched_links(PRODUCT),
    ):
        trace_df = trace_df.join(detail_df, "orderid", "left")
    return lookup_join(trace_df, totals_df, ORDER.key, "left").fillna(
        0, totals_df.columns[1:]
    )


def reload_report(star_before: Store, star_after: Store) -> DataFrame:
    """Return one row per dimension member, marked as 'added', 'updated' or 'kept', with its
    surrogate key, fact row count and sales total before and after a reload."""
    report_dfs = []
    for dimension in DIMENSIONS:
        before_df = _read_members_with_usage(star_before, dimension, "before")
        after_df = _read_members_with_usage(star_after, dimension, "after")
        action_expr = """
            CASE WHEN key_before IS NULL THEN 'added'
                 WHEN attributes_before = attributes_after THEN 'kept'
                 ELSE 'updated'
            END AS action
        """
        comparison_columns = map(
            "_".join, product(("key", "facts", "sales"), ("before", "after"))
        )
        comparison_df = after_df.join(before_df, "member", "left")
        label_expr = f"'{dimension.name}' AS dimension"
        report_dfs.append(
            comparison_df.selectExpr(
                label_expr, "string(member) AS member", action_expr, *comparison_columns
            )
        )
    return union_all(report_dfs)


def _read_members_with_usage(
    star: Store, dimension: Dimension, suffix: str
) -> DataFrame:
    """Read dimension members with their fact row counts and sales totals.

    Facts that store the natural key are joined last, since the two loads are compared on that key.
    """
    members_df = star.read(dimension.name)
    attributes_sql = ", ".join(members_df.drop(dimension.key).columns)
    members_df = members_df.withColumns({"facts": lit(0), "sales": lit(0)})
    for join_key, usage_df in _aggregate_usage_by_column(star, dimension).items():
        totals_df = (
            usage_df.groupBy("key")
            .sum("facts", "sales")
            .toDF(join_key, "more_facts", "more_sales")
        )
        running_totals = {
            name: col(name) + zeroifnull(f"more_{name}") for name in ("facts", "sales")
        }
        members_df = (
            members_df.join(totals_df, join_key, "left")
            .withColumns(running_totals)
            .select(*members_df.columns)
        )
    return members_df.selectExpr(
        f"{dimension.natural} AS member",
        f"struct({attributes_sql}) AS attributes_{suffix}",
        f"{dimension.key} AS key_{suffix}",
        f"facts AS facts_{suffix}",
        f"CAST(sales AS decimal(30,2)) AS sales_{suffix}",
    )


def _aggregate_usage(star: Store, dimension: Dimension) -> DataFrame:
    """Return the row count (``facts``) and ``sales`` total per fact table and surrogate ``key``.

    ``sales`` is null for fact tables without an amount column.
    """
    usage_by_column = _aggregate_usage_by_column(star, dimension)
    if (natural_key := dimension.natural) in usage_by_column:
        usage_df = usage_by_column[natural_key].withColumnRenamed("key", natural_key)
        usage_df = usage_df.join(star.read(dimension.name), natural_key)
        usage_by_column[natural_key] = usage_df.selectExpr(
            f"{dimension.key} AS key", "facts", "sales"
        )
    return union_all(usage_by_column.values())


def _aggregate_usage_by_column(
    star: Store, dimension: Dimension
) -> dict[str, DataFrame]:
    """Map each referenced dimension key column to the fact tables' totals per ``key`` value."""
    totals_by_column: dict[str, list[DataFrame]] = {
        dimension.key: [],
        dimension.natural: [],
    }
    for fact in FACTS:
        fact_df = star.read(fact.name)
        if foreign_keys := [
            role.key for role in fact.roles if role.dimension is dimension
        ]:
            totals_by_column[dimension.key].append(
                _aggregate_by_key(fact_df, fact, foreign_keys)
            )
        elif dimension.natural in fact_df.columns:
            totals_by_column[dimension.natural].append(
                _aggregate_by_key(fact_df, fact, [dimension.natural])
            )
    return {column: union_all(dfs) for column, dfs in totals_by_column.items() if dfs}


def _aggregate_by_key(
    fact_df: DataFrame, fact: Fact, key_columns: Sequence[str]
) -> DataFrame:
    """Aggregate fact rows by key, counting each row once per distinct value in ``key_columns``."""
    key = (
        explode(array_distinct(array(*key_columns)))
        if len(key_columns) > 1
        else col(key_columns[0])
    )
    sales_total = expr(f"sum(CAST({fact.amount or 'NULL'} AS decimal(20,2))) AS sales")
    return (
        fact_df.withColumn("key", key)
        .groupBy("key")
        .agg(count("*").alias("facts"), sales_total)
    )
