"""Compare each query that has a SQL specification against it on sample, edge-case and empty inputs.

On the sample tables, all executed plans are also checked for patterns that don't scale.
"""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from stowline.plans.care import queries as care_queries
from stowline.plans.care import reports as care_reports
from stowline.plans.catalog import queries as catalog_queries
from stowline.plans.notes import queries as notes_queries
from stowline.plans.retail import audit
from stowline.plans.retail import queries as retail_queries
from stowline.plans.retail import reports as retail_reports
from stowline.specifications import get_specification
from stowline.streaming import queries as stream_queries
from tests.comparison import assert_table_matches
from tests.plans import (
    get_executed_plan,
    recording_writes,
    find_unscalable_patterns,
    written_plans,
)

MODULES = (
    retail_queries,
    audit,
    retail_reports,
    care_queries,
    care_reports,
    catalog_queries,
    notes_queries,
    stream_queries,
)
SPECIFIED_QUERIES = [
    function
    for module in MODULES
    for _, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and get_specification(function)
]


def compare(spark, query, data_dir: str, with_plans: bool) -> None:
    written_plans.set([] if with_plans else None)
    result_df = query(spark, data_dir)
    assert_table_matches(result_df.toArrow(), get_specification(query), data_dir)
    if with_plans:
        assert not find_unscalable_patterns(
            [*written_plans.get(), get_executed_plan(result_df)]
        )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since query planning dominates runtime on small inputs."""
    pool, futures = ThreadPoolExecutor(6), {}
    with recording_writes():
        for item in request.session.items:
            if "comparisons" in item.fixturenames:
                query, folder = (
                    item.callspec.params["query"],
                    item.callspec.params["folder"],
                )
                data_dir, with_plans = (
                    request.getfixturevalue(folder),
                    folder == "sample_dir",
                )
                futures[query, folder] = pool.submit(
                    compare, spark, query, data_dir, with_plans
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SPECIFIED_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_its_specification(comparisons, query, folder):
    comparisons[query, folder].result()
