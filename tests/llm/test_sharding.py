"""Tests for shuffling rows into training shards."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from stowline.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpora import create_documents_df, generate_repetitive_corpus
from tests.plans import get_executed_plan
from tests.tables import to_multiset


@pytest.mark.parametrize("shards", [1, 7, 400])
def test_rows_get_unique_contiguous_slots_in_balanced_shards(spark, shards):
    rows = generate_repetitive_corpus(seed=0)
    sharded_rows = shuffle_into_shards(
        create_documents_df(spark, rows), shards, bucket_bytes=9000
    ).collect()
    assert to_multiset([row[:2] for row in sharded_rows]) == to_multiset(rows)
    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert np.ptp([shard_sizes[shard] for shard in range(shards)]) <= 1
    assert {row[2:] for row in sharded_rows} == {
        (s, slot) for s in range(shards) for slot in range(shard_sizes[s])
    }


def test_shuffle_order_is_random_and_depends_only_on_rows_and_seed(spark):
    df = spark.range(6000).selectExpr("id", "map('k', id) AS extra")

    def get_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, 6, seed, bucket_bytes=50_000)
        assert "Python" not in get_executed_plan(
            sharded_df
        ) and "Arrow" not in get_executed_plan(sharded_df)
        return np.array(
            [row.id for row in sorted(sharded_df.collect(), key=lambda row: row[2:])]
        )

    baseline_ids = get_shuffled_ids(df, seed=1)
    assert (
        baseline_ids == get_shuffled_ids(df.orderBy(desc("id")).repartition(3), seed=1)
    ).all()
    for other_ids in (np.arange(6000), get_shuffled_ids(df, seed=2)):
        observed_counts = np.bincount(
            np.argsort(baseline_ids) // 600 * 10 + np.argsort(other_ids) // 600
        )
        assert (np.square(observed_counts - 60) / 60).sum() < 130


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    df = spark.range(6000).selectExpr("IF(id % 3 = 0, NULL, id) AS doc_id")
    sharded_df = shuffle_into_shards(df, 4, bucket_bytes=20_000)
    partition_sizes = [
        count for _, count in sharded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1.3 * np.mean(
        partition_sizes
    )


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    written_df = write_shards(
        spark.range(900), str(tmp_path / "out"), 3, bucket_bytes=8000
    )
    assert to_multiset(written_df.select("id")) == to_multiset(spark.range(900))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(300)]
