"""Schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.filesystem import HadoopPath
from stowline.sources.store import Store

SCHEMAS = {
    "stage_clients": (
        "client_id bigint, name string, email string, phone string, region string, batch_date date"
    ),
    "stage_products": (
        "product_id bigint, name string, category string, price decimal(10,2), batch_date date"
    ),
    "stage_warehouses": "warehouse_id bigint, region string, capacity int, batch_date date",
    "stage_orders": (
        "order_id bigint, client_id bigint, product_id bigint, order_date string, quantity int, "
        "batch_date date"
    ),
    "order_corrections": (
        "order_id bigint, client_id bigint, product_id bigint, order_date string, quantity int"
    ),
    "stage_stock": (
        "product_id bigint, record_type string, warehouse_id bigint, "
        "destination_warehouse_id bigint, stock_date date, quantity_on_hand int, "
        "quantity_reserved int, quantity_moved int"
    ),
    "stage_activities": (
        "order_id bigint, activity_date date, activity_type string, activity_details string"
    ),
    "care_people": (
        "person_id bigint, person_type string, name string, phone string, specialization string, "
        "region_id bigint, extract_date date"
    ),
    "care_requests": (
        "request_id bigint, client_id bigint, nurse_id bigint, service_date date, status string, "
        "service_cost decimal(10,2), extract_date date"
    ),
    "api_calls": (
        "call_id bigint, called_at timestamp_ntz, http_method string, entity string, "
        "target_id bigint, body string"
    ),
    "chat_messages": (
        "message_id bigint, bot string, chat_id bigint, sent_at timestamp_ntz, text string, "
        "embedding array<float>"
    ),
    "search_pages": (
        "fetch_id bigint, book_title string, fetched_at timestamp_ntz, status int, html string"
    ),
    "note_files": (
        "note_id bigint, file_path string, text string, embedding array<float>, synced_on date"
    ),
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or folder for table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an input table from ``location``, either a ``Store`` or a folder of Parquet tables."""
    store = Store(spark, location)
    if name in store:
        return store.read(name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def read_stream(
    spark: SparkSession, source_path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``source_path`` using the schema of table ``name``."""
    if HadoopPath(spark, source_path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        folder, separator, file_name = source_path.rpartition("/")
        source_path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path)
