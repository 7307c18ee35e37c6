"""Load and validate the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bitmap_bucket_number, lit, posexplode

from stowline.operators.changes import union_all, filter_new_rows
from stowline.operators.joins import lookup_join
from stowline.plans.retail.cleansing import ORDERS
from stowline.plans.retail.current import CurrentState
from stowline.plans.retail.dimensions import DIMENSIONS, Dimension, load_dimension
from stowline.plans.retail.facts import ACTIVITIES, CODEC, FACTS, SALES, Fact, load_fact
from stowline.runtime import run_concurrently
from stowline.sources.store import Store

INTEGRITY = "integrity"
CHOSEN_LINKS = "chosen_links"


def load_star(
    spark: SparkSession,
    stage_location: str,
    vault_location: str,
    star_location: str,
    feeds_location: str | None = None,
) -> Store:
    """Update the dimensions from the vault, rebuild the fact tables, and validate the result.

    Facts are fully refreshed rather than appended to, because they reflect current prices and
    orders. Orders and corrections that are staged but not yet in the vault are excluded from all
    tables. ``chosen_links`` records the vault links used for each order. The new star schema is
    published only if its ``integrity`` report has no violations.
    """
    state = CurrentState(
        spark, stage_location, Store(spark, vault_location), feeds_location
    )
    with Store(spark, star_location).transaction() as star:
        load_facts(star, state, FACTS)
        chosen_links_df = state.entity(ORDERS).select(
            "order_id", "client_id", "product_id"
        )
        star.replace(
            CHOSEN_LINKS,
            chosen_links_df.toDF("orderid", "clientid", "productid"),
            CODEC,
        )
        star.replace(INTEGRITY, integrity_report(star))
        violation_condition = "distinct_keys <> row_count OR broken_references > 0"
        if violations := star.read(INTEGRITY).filter(violation_condition).collect():
            raise RuntimeError(f"The star schema failed its checks: {violations}")
    return star


def load_facts(star: Store, state: CurrentState, facts: Sequence[Fact]) -> None:
    """Load the dimensions referenced by ``facts``, then the fact tables."""
    if SALES in facts or ACTIVITIES in facts:
        state.settle_orders()
    dimensions = dict.fromkeys(role.dimension for fact in facts for role in fact.roles)
    run_concurrently(
        star.spark, (partial(load_dimension, star, state, dim) for dim in dimensions)
    )
    run_concurrently(
        star.spark, (partial(load_fact, star, state, fact) for fact in facts)
    )


def integrity_report(star: Store) -> DataFrame:
    """Report each table's row count, distinct key count, orphan row count and control totals.

    Referential integrity is checked on each fact table's distinct foreign keys. The full table is
    joined only when there are orphan rows to count.
    """
    report_dfs = [
        _compute_integrity_metrics(dimension, star.read(dimension.name))
        for dimension in DIMENSIONS
    ]
    check_results = run_concurrently(
        star.spark, (_find_orphan_keys(star, fact).isEmpty for fact in FACTS)
    )
    for fact, is_valid in zip(FACTS, check_results):
        fact_df = star.read(fact.name)
        orphan_condition = "false"
        for role in () if is_valid else fact.roles:
            fact_df = lookup_join(fact_df, role.key_map(star), role.key, "left")
            orphan_condition += f" OR {role.natural} IS NULL"
        report_dfs.append(
            _compute_integrity_metrics(
                fact, fact_df, orphan_condition, fact.quantity, fact.amount
            )
        )
    return union_all(report_dfs)


def _find_orphan_keys(star: Store, fact: Fact) -> DataFrame:
    foreign_keys_df = star.read(fact.name).select(
        posexplode(array(*(role.key for role in fact.roles)))
    )
    dimension_keys_df = union_all(
        role.key_map(star)
        .select(lit(role_index), role.key)
        .toDF(*foreign_keys_df.columns)
        for role_index, role in enumerate(fact.roles)
    )
    return filter_new_rows(
        foreign_keys_df.distinct(), dimension_keys_df, foreign_keys_df.columns
    )


def _compute_integrity_metrics(
    table: Dimension | Fact,
    df: DataFrame,
    orphan_condition: str = "false",
    quantity_col: str | None = None,
    amount_col: str | None = None,
) -> DataFrame:
    """Compute the integrity metrics for one table.

    Keys fall in dense ranges, so bitmaps give an exact distinct count with minimal shuffle.
    """
    agg_exprs = {
        "row_count": "count(*)",
        "distinct_keys": f"bitmap_count(bitmap_construct_agg(bitmap_bit_position({table.key})))",
        "broken_references": f"count_if({orphan_condition})",
        "total_quantity": f"sum(bigint({quantity_col or 'NULL'}))",
        "total_amount": f"sum(CAST({amount_col or 'NULL'} AS decimal(20,2)))",
    }
    buckets = df.groupBy(bitmap_bucket_number(table.key))
    return buckets.agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    ).selectExpr(
        f"'{table.name}' AS table_name",
        "coalesce(sum(row_count), 0) AS row_count",
        "coalesce(sum(distinct_keys), 0) AS distinct_keys",
        "coalesce(sum(broken_references), 0) AS broken_references",
        "sum(total_quantity) AS total_quantity",
        "CAST(sum(total_amount) AS decimal(30,2)) AS total_amount",
    )
