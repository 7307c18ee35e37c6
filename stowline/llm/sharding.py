"""Uniformly shuffled training shards built with a two-pass external shuffle.

The first pass partitions rows by seeded hash into buckets that fit in memory. The second shuffles
each bucket with Spark's array ``shuffle`` function, which uses Fisher-Yates. The concatenated
buckets form one random permutation, which is split evenly into shards. Everything runs in the JVM,
and the rows cross the network once.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    shuffle,
    struct,
    when,
    xxhash64,
)

from stowline.functions.literals import bigint_array
from stowline.operators.numbering import number_rows_per_key
from stowline.runtime import materialize

_ROW_OVERHEAD = 64


def write_shards(
    df: DataFrame,
    folder: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Shuffle ``df``, write it to a new ``folder`` partitioned by shard, and read it back."""
    sharded = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(sharded.schema).parquet(folder)


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Assign each row a random ``shard`` and ``slot`` (position in the shard), both zero-based.

    Shard sizes differ by at most one row. The order is deterministic for the same rows, ``seed``
    and ``bucket_bytes``, regardless of input partitioning or task retries. Each bucket is processed
    by one task, so scale ``bucket_bytes`` with executor memory.

    Every row gets its own slot: nulls, identical texts and duplicate rows are shuffled like any
    others. Empty input produces no rows. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    df = df.drop("shard", "slot")
    records = _to_hashed_records(df, seed)
    hash_stats = records.groupBy("print", "second_print").agg(
        count("*").alias("n"), F.sum("size")
    )
    max_copies, num_rows, total_bytes = hash_stats.agg(
        F.max("n"), F.sum("n"), F.sum("sum(size)")
    ).first()
    num_buckets = math.ceil((total_bytes or 1) / bucket_bytes)

    records = (
        _number_duplicates(records)
        if num_rows and max_copies > 1
        else _mark_single_copies(records)
    )
    bucketed = records.select(
        pmod(xxhash64("print", "copy"), lit(num_buckets)).cast("int").alias("bucket"),
        struct(xxhash64("second_print", "copy").alias("draw"), "record").alias("entry"),
    )
    bucket_counts = dict(bucketed.groupBy("bucket").count().collect())
    offsets = bigint_array(
        accumulate((bucket_counts.get(n, 0) for n in range(num_buckets)), initial=0)
    )

    shuffled = _shuffle_buckets(bucketed, num_buckets, seed)
    indexed = shuffled.select(
        "record", (get(offsets, "bucket") + col("index")).alias("position")
    )
    indexed = indexed.withColumn(
        "shard", expr(f"position * {num_shards} div {num_rows or 1}")
    )
    slot = expr(
        f"position - (shard * {num_rows or 1} + {num_shards - 1}) div {num_shards}"
    )
    return indexed.select("record.*", col("shard").cast("int"), slot).toDF(
        *df.columns, "shard", "slot"
    )


def _to_hashed_records(df: DataFrame, seed: int) -> DataFrame:
    """Pack each row into a ``record`` struct, adding its ``size`` and two seeded content hashes."""
    fields = [f"c{index}" for index in range(len(df.columns))]
    values = [col(field).cast("string") for field in fields]
    lengths = [
        coalesce(octet_length(value), lit(-1)).cast("bigint") for value in values
    ]
    return df.toDF(*fields).select(
        struct(*fields).alias("record"),
        sum(lengths, lit(_ROW_OVERHEAD + len(fields))).alias("size"),
        xxhash64(lit(seed), lit(1), *values, *lengths).alias("print"),
        xxhash64(lit(seed), lit(2), *values, *lengths).alias("second_print"),
    )


def _mark_single_copies(records: DataFrame) -> DataFrame:
    return records.withColumn("copy", lit(1).cast("bigint"))


def _number_duplicates(records: DataFrame) -> DataFrame:
    """Salt duplicate rows with a copy number so they do not all hash to the same bucket."""
    records_with_ids = materialize(
        records.withColumn("arrival", monotonically_increasing_id())
    )
    return number_rows_per_key(
        records_with_ids, ["print", "second_print"], ["arrival"], "copy"
    )


def _shuffle_buckets(bucketed: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Shuffle the records within each bucket.

    Spark seeds ``shuffle`` per partition, so the bucket number is used as the partition id.
    """

    def compare_entries(left: Column, right: Column) -> Column:
        return (
            when(left.draw < right.draw, -1)
            .when(left.draw > right.draw, 1)
            .otherwise(0)
        )

    grouped = (
        bucketed.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(
            array_sort(collect_list("entry"), compare_entries)["record"].alias(
                "records"
            )
        )
    )
    shuffled = grouped.select("bucket", shuffle("records", seed).alias("records"))
    return shuffled.select(
        "bucket", posexplode_outer("records").alias("index", "record")
    )
