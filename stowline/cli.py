"""Run a warehouse load, streaming, note index or table maintenance job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from stowline.functions.encoders import Encoder, hashed_encoder
from stowline.functions.onnx_model import onnx_encoder
from stowline.plans.care.daily import run_day
from stowline.plans.care.marts import load_marts, publish_marts
from stowline.plans.care.stage import load_calls
from stowline.plans.care.warehouse import backfill_extract, load_warehouse
from stowline.plans.notes.index import index_folder, refresh_from_folder, search_index
from stowline.plans.notes.search import DEFAULT, SEARCH_DEPTH
from stowline.plans.retail.audit import audit_stage
from stowline.plans.retail.stage import load_stage
from stowline.plans.retail.star import load_star
from stowline.plans.retail.vault import load_vault
from stowline.plans.retail.warehouse import generate_input, run_warehouse
from stowline.session import build_session
from stowline.sources.database import Database
from stowline.sources.exports import export_csv, write_sorted
from stowline.sources.store import Store
from stowline.streaming.client_history import track_client_history
from stowline.streaming.intake import register_forms, track_attempts
from stowline.streaming.orders import track_daily_orders
from stowline.streaming.questions import prompt_questions
from stowline.streaming.runner import StreamOptions
from stowline.streaming.titles import answer_titles
from stowline.streaming.traffic import track_chat_traffic


def show_query(spark: SparkSession, location: str, query: str, rows: int = 20) -> None:
    """Run Spark SQL on the tables at a location, and print the first rows of the result."""
    Store(spark, location).create_views()
    spark.sql(query).show(rows, truncate=40)


def search_notes(
    spark: SparkSession,
    index_location: str,
    questions: Sequence[str],
    k: int = SEARCH_DEPTH,
    threshold: float = DEFAULT,
    encoder: Encoder = hashed_encoder,
) -> None:
    """Search a stored note index, and print the top-k notes for each question."""
    questions_df = spark.createDataFrame(
        list(enumerate(questions, 1)), "message_id bigint, text string"
    )
    hits = search_index(questions_df, index_location, k, threshold, encoder)
    hits.orderBy("message_id", "rank").show(k * len(questions), truncate=60)


def publish(spark: SparkSession, warehouse_location: str, jdbc_url: str) -> None:
    """Insert mart rows that are not yet in the reporting database."""
    publish_marts(spark, warehouse_location, Database(jdbc_url))


def export_tables(spark: SparkSession, location: str, export_location: str) -> None:
    """Export each table at a location as CSV, to a directory named after the table."""
    store = Store(spark, location)
    tables = {name: store.read(name) for name in store.table_names}
    if not tables:
        raise FileNotFoundError(f"There are no tables at {location}")
    export_csv(spark, tables, export_location)


def export_sorted(
    spark: SparkSession, location: str, table: str, key: str, folder: str
) -> None:
    """Export a stored table as Parquet files sorted by key."""
    write_sorted(Store(spark, location).read(table), key, folder)


def compact(spark: SparkSession, location: str) -> None:
    """Compact each table's loads into one directory, and print the directories no longer in use."""
    with Store(spark, location).transaction() as store:
        store.compact()
    print(*store.unused_folders(), sep="\n")


JOBS: dict[str, Callable[..., Store | None]] = {
    "retail-generate": generate_input,
    "retail-stage": load_stage,
    "retail-audit": audit_stage,
    "retail-vault": load_vault,
    "retail-star": load_star,
    "retail-all": run_warehouse,
    "care-calls": load_calls,
    "care-warehouse": load_warehouse,
    "care-backfill": backfill_extract,
    "care-marts": load_marts,
    "care-publish": publish,
    "care-all": run_day,
    "notes-index": index_folder,
    "notes-refresh": refresh_from_folder,
    "notes-search": search_notes,
    "stream-intake": register_forms,
    "stream-attempts": track_attempts,
    "stream-client-history": track_client_history,
    "stream-titles": answer_titles,
    "stream-questions": prompt_questions,
    "stream-orders": track_daily_orders,
    "stream-traffic": track_chat_traffic,
    "sql": show_query,
    "export-csv": export_tables,
    "export-sorted": export_sorted,
    "compact": compact,
}

# argparse options by parameter type annotation. Parameters of other types keep their defaults.
_ARGUMENT_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
    "date": {"type": date.fromisoformat},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser("stowline", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        for parameter in inspect.signature(job).parameters.values():
            arg_options = _ARGUMENT_OPTIONS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            )
            if parameter.name == "pace":
                subparser.add_argument("--files-per-batch", type=int)
                subparser.add_argument(
                    "--interval", help="keep running, such as every '1 minute'"
                )
            elif parameter.name == "encoder":
                subparser.add_argument(
                    "--model", help="a folder with model.onnx and tokenizer.json"
                )
            elif arg_options is not None and parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_options)
            elif arg_options is not None:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=parameter.default, **arg_options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if "interval" in args:
        args["pace"] = StreamOptions(args.pop("files_per_batch"), args.pop("interval"))
    spark = SparkSession.getActiveSession() or build_session(f"stowline {job_name}")
    if model_dir := args.pop("model", None):
        args["encoder"] = onnx_encoder(model_dir)
    if (store := JOBS[job_name](spark, **args)) is not None:
        print(f"{store.location}: {', '.join(store.table_names)}")
