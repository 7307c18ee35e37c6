"""CSV reader and writer with lossless round trips.

The dialect is RFC 4180 with the null convention of database bulk loaders: an unquoted empty field
is null and a quoted one is an empty string. Whitespace is preserved, and backslashes are literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from stowline.functions.dates import strict_date
from stowline.operators.changes import union_all

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    # Spark reads any field equal to this sentinel as null. The default would also turn "" into null.
    "nullValue": "\x00null\x00",
    # The default is the NUL character, which would be stripped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_WHOLE_FILE_BYTES = 32 << 20
# Matches up to the next unquoted line feed. An unclosed quote consumes the rest of the file,
# which then fails validation.
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?)++'
# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'


def write_csv(
    rows: DataFrame, folder: str, partition_by: str | None = None, append: bool = False
) -> None:
    """Write CSV files with headers to ``folder``, which must not exist unless ``append`` is set."""
    writer = rows.write.mode("append" if append else "error").options(
        **_DIALECT, lineSep="\n"
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(folder)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    line_breaks_in_values: bool = True,
) -> DataFrame:
    """Read CSV files by column position, ignoring header names. Large files are split.

    Records may end in LF or CRLF. A wrong field count or a type mismatch fails the job. If there
    are no multiline values, disable ``line_breaks_in_values`` to avoid a shuffle on large files.
    """
    if line_breaks_in_values:
        raw_df = _fields(_read_records(spark, paths), schema.names)
    else:
        reader = spark.read.schema(
            ", ".join(f"`{name}` string" for name in schema.names)
        )
        raw_df = reader.options(**_DIALECT, **_STRICT_READ_OPTIONS).csv(paths)
    return raw_df.select(*map(_cast_strictly, schema))


def _read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw ``record`` strings, skipping headers. Small files are parsed without a shuffle."""
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_small_file = col("_metadata.file_size") <= min(split_bytes, _WHOLE_FILE_BYTES)
    exploded_records = posexplode_outer(
        regexp_extract_all("value", lit(_RECORD_PATTERN), 0)
    )
    records_df = (
        spark.read.text(paths, wholetext=True)
        .filter(is_small_file)
        .select(exploded_records)
    )
    records_df = records_df.selectExpr("col AS value", "pos = 0 AS is_header")
    if not (
        lines_df := spark.read.text(paths, lineSep="\n").filter(~is_small_file)
    ).isEmpty():
        records_df = records_df.union(_merge_multiline_records(lines_df))
    records_df = records_df.filter(~col("is_header") & ~col("value").isin("", "\r"))
    return records_df.select(regexp_replace("value", r"\r\z", "").alias("record"))


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble lines from file splits into one (value, is_header) row per record.

    A multiline record spans from one line with an odd number of quotes to the next such line, so
    each split only needs the count of those lines in the preceding splits.
    """
    split_cols = ["file", "start", "size"]
    lines_df = lines_df.selectExpr(
        "value",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS size",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )
    file_window = Window.partitionBy("file").orderBy("start")
    splits_df = lines_df.groupBy(*split_cols).agg(F.sum("odd").alias("odd"))
    splits_df = splits_df.select(
        *split_cols, (F.sum("odd").over(file_window) - col("odd")).alias("earlier")
    )

    split_window = (
        Window.partitionBy(*split_cols)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_odd_count = coalesce(
        "earlier", raise_error("The files changed while they were being read")
    )
    indexed_df = (
        lines_df.withColumn("place", monotonically_increasing_id())
        .join(splits_df, split_cols, "left")
        .withColumn("odd_so_far", prior_odd_count + F.sum("odd").over(split_window))
        .withColumn(
            "is_header", (col("start") == 0) & (row_number().over(split_window) == 1)
        )
    )
    is_single_line = expr("odd = 0 AND odd_so_far % 2 = 0")
    sorted_lines = sort_array(collect_list(struct("start", "place", "value")))["value"]
    multiline_df = (
        indexed_df.filter(~is_single_line)
        .groupBy("file", expr("(odd_so_far + 1) DIV 2"))
        .agg(
            array_join(sorted_lines, "\n").alias("value"),
            bool_or("is_header").alias("is_header"),
        )
    )
    record_dfs = (indexed_df.filter(is_single_line), multiline_df)
    return union_all(df.select("value", "is_header") for df in record_dfs)


def _fields(records_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Parse records into string columns, failing on malformed records or a wrong field count."""
    fields = regexp_extract_all(expr("record || ','"), lit(_FIELD_PATTERN))
    valid_condition = (
        f"size(fields) = {len(column_names)} AND array_join(fields, ',') = record"
    )
    validated_df = records_df.withColumn("fields", fields).selectExpr(
        f"if({valid_condition}, fields, raise_error('This is not a record: ' || record)) AS fields"
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).when(field != "", field)

    return validated_df.select(
        *(unquote(col("fields")[i]).alias(name) for i, name in enumerate(column_names))
    )


def _cast_strictly(field: StructField) -> Column:
    """Cast a string column to the field's type, failing on invalid values.

    Spark's CSV reader is too lenient: it would parse '12,5' as the decimal 125.
    """
    raw_value = col(field.name)
    if field.dataType == StringType():
        return raw_value
    value = (
        strict_date(raw_value)
        if field.dataType == DateType()
        else raw_value.try_cast(field.dataType)
    )
    error_message = concat(
        lit(f"{field.name} is not a {field.dataType.simpleString()}: "), raw_value
    )
    return when(
        raw_value.isNotNull(), coalesce(value, raise_error(error_message))
    ).alias(field.name)
