"""Materialize a corpus once in size-bounded blocks, so multi-pass jobs never shuffle its text."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    map_from_entries,
    octet_length,
    shiftleft,
    spark_partition_id,
    struct,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.llm.ragged import counts_to_bounds
from stowline.llm.texts import text_bytes
from stowline.runtime import new_intermediate_folder, get_parallelism

BLOCK_BYTES = 4 << 20
# Row ids are offsets measured in units of this many bytes. Each row occupies at least one unit.
UNIT_BYTES = 512
_UNIT_BITS_PER_TASK = 36


class Blocks:
    """Documents with a unique ``row`` id, stored in a scratch table bucketed by ``block``.

    A block holds consecutive input rows with about ``block_bytes`` of text, plus any overflow from
    its last document. Blocks are not keyed on column values, so a hot id, text or source cannot
    cause skew. Only data derived from the rows is shuffled to the blocks; the blocks never move.

    ``docs`` must have an integer ``doc_id`` and a ``text`` column. Other columns are stored under
    internal aliases, which ``restore`` maps back to the original names.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.spark = docs.sparkSession
        self._units = max(1, block_bytes // UNIT_BYTES)
        self._names = docs.columns
        self._fields = [
            name.lower() if name.lower() in ("doc_id", "text") else f"c{i}"
            for i, name in enumerate(self._names)
        ]
        row_offset_udf = arrow_udf(_iter_row_offsets, "bigint").asNondeterministic()
        partition_offset = shiftleft(
            spark_partition_id().cast("bigint"), _UNIT_BITS_PER_TASK
        )
        row_id = partition_offset + row_offset_udf(octet_length(text_bytes()))
        indexed_df = docs.toDF(*self._fields).withColumn("row", row_id)
        self.rows = _materialize_bucketed(
            indexed_df.withColumn("block", self.block_of("row")), "block"
        )

    def block_of(self, row_col: str) -> Column:
        return expr(f"`{row_col}` div {self._units}")

    @cached_property
    def count(self) -> int:
        return self.rows.select("block").distinct().count()

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        side_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block's (block, row, doc_id, text as bytes), sorted by ``row``.

        If ``side_df`` is given, it is cogrouped on ``block`` and passed as the second argument.
        """
        doc_id = col("doc_id").cast("bigint")
        text = text_bytes().alias("text")
        grouped = self.rows.select("block", "row", doc_id, text).groupBy("block")
        if side_df is None:
            return grouped.applyInArrow(lambda rows: func(_sort_by_row(rows)), schema)
        cogrouped = grouped.cogroup(side_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, side_rows: func(_sort_by_row(rows), side_rows), schema
        )

    def extend(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        side_df: DataFrame,
    ) -> DataFrame:
        """Add the ``schema`` columns to the documents. Like ``apply``, with one result per row."""
        fields = self._fields
        added_schema = StructType.fromDDL(schema)
        output_schema = StructType(
            self.rows.select(fields).schema.fields + added_schema.fields
        )
        # Timestamps arrive labelled with the session time zone, but must be returned as UTC.
        arrow_schema = to_arrow_schema(output_schema)

        def extend_block(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            rows = _sort_by_row(rows)
            ids = rows["doc_id"].cast(pa.int64())
            texts = rows["text"].cast(pa.binary())
            block_docs = pa.table(
                {"row": rows["row"], "doc_id": ids, "text": texts.fill_null(b"")}
            )
            results = func(block_docs, side_rows)
            return pa.table(
                rows.select(fields).columns + results.columns, schema=arrow_schema
            )

        cogrouped = self.rows.groupBy("block").cogroup(side_df.groupBy("block"))
        return self.restore(
            cogrouped.applyInArrow(extend_block, output_schema), *added_schema.names
        )

    def attach(self, values_df: DataFrame) -> DataFrame:
        """Left join the stored rows to ``values_df``, which must be unique on ``row``."""
        value_cols = [name for name in values_df.columns if name != "row"]
        entries = collect_list(struct("row", struct(*value_cols)))
        by_block = values_df.groupBy(self.block_of("row").alias("block"))
        lookup_df = by_block.agg(map_from_entries(entries).alias("own"))
        joined_df = self.rows.join(lookup_df, "block", "left")
        joined_df = joined_df.withColumn("own", try_element_at("own", "row"))
        return joined_df.select(*self.rows.columns, "own.*")

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original columns and append ``added_cols``, replacing same-named columns."""
        replaced = {name.lower() for name in added_cols}
        name_pairs = zip(self._fields, self._names)
        original_cols = [
            col(field).alias(name)
            for field, name in name_pairs
            if name.lower() not in replaced
        ]
        return df.select(*original_cols, *added_cols)


def _sort_by_row(rows: pa.Table) -> pa.Table:
    return rows.sort_by("row")


def _iter_row_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    offset = 0
    for sizes in batches:
        bounds = offset + counts_to_bounds(sizes.to_numpy() // UNIT_BYTES + 1)
        offset = bounds[-1]
        yield pa.array(bounds[:-1])


def _materialize_bucketed(df: DataFrame, bucket_col: str) -> DataFrame:
    """Write ``df`` as a bucketed table and read it back.

    Bucketing requires a catalog table. The result stays readable after its entry is dropped.
    """
    spark = df.sparkSession
    table_name = f"stowline_blocks_{uuid.uuid4().hex}"
    n_buckets = min(
        get_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = df.write.options(path=new_intermediate_folder(spark), compression="zstd")
    writer.bucketBy(n_buckets, bucket_col).saveAsTable(table_name, format="parquet")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
