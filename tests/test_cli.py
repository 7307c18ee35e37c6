"""Tests for the command-line interface."""

from __future__ import annotations

import inspect
from datetime import date

import pytest

from stowline.cli import JOBS, build_parser, main
from stowline.sources.csv_files import read_csv
from stowline.sources.store import Store
from stowline.sources.tables import table_path
from tests.tables import to_multiset


@pytest.mark.parametrize("name", JOBS)
def test_parser_accepts_all_required_job_parameters(name):
    _, *parameters = inspect.signature(JOBS[name]).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    parsed = vars(build_parser().parse_args([name, *["2024-01-01"] * len(required)]))
    assert set(required) <= set(parsed)


def test_dates_are_parsed():
    parsed = build_parser().parse_args(
        ["care-marts", "2024-01-01", "2024-01-02", "there"]
    )
    assert parsed.report_dates == [date(2024, 1, 1), date(2024, 1, 2)]
    assert parsed.warehouse_location == "there"


def test_job_output_can_be_queried_and_exported(spark, awkward_dir, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out.strip()

    source_path = table_path(awkward_dir, "chat_messages")
    store_path = f"{tmp_path}/traffic"
    assert "hourly_traffic" in run_cli(
        "stream-traffic", source_path, store_path, "--files-per-batch", "1"
    )
    assert run_cli("compact", store_path) == ""
    assert "|900|" in run_cli(
        "sql", store_path, "SELECT sum(messages) AS n FROM hourly_traffic"
    )

    stored_df = Store(spark, store_path).read("hourly_traffic")
    run_cli("export-csv", store_path, f"{tmp_path}/csv")
    assert to_multiset(
        read_csv(spark, f"{tmp_path}/csv/hourly_traffic", stored_df.schema)
    ) == to_multiset(stored_df)
    run_cli(
        "export-sorted",
        store_path,
        "hourly_traffic",
        "hour_start",
        f"{tmp_path}/sorted",
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/sorted")) == to_multiset(
        stored_df
    )


def test_notes_index_can_be_refreshed_and_searched(spark, tmp_path, capsys):
    for job, notes in (
        ("notes-index", {"a": "old", "b": "gone"}),
        ("notes-refresh", {"a": "new"}),
    ):
        (tmp_path / job).mkdir()
        for name, text in notes.items():
            (tmp_path / job / f"{name}.md").write_text(text)
        main([job, str(tmp_path / job), f"{tmp_path}/index"])
    indexed_df = Store(spark, f"{tmp_path}/index").read("notes")
    assert to_multiset(indexed_df.select("file_path", "text")) == to_multiset(
        [("a.md", "new")]
    )
    main(
        [
            "notes-search",
            f"{tmp_path}/index",
            "what is new?",
            "--k",
            "1",
            "--threshold",
            "0.3",
        ]
    )
    assert "a.md" in capsys.readouterr().out
