"""Tests for the table store and job scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from stowline.runtime import (
    materialize,
    releasing_intermediates,
    run_concurrently,
    new_scratch_folder,
)
from stowline.sources.store import Store
from stowline.sources.work_tables import WorkTables
from tests.tables import to_multiset


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id bigint, value string").coalesce(1)


def test_failed_transaction_rolls_back_all_tables(spark, store):
    with store.transaction():
        store.append("a", create_key_value_df(spark, (1, "kept")))
        store.progress["step"] = 1
    with pytest.raises(RuntimeError), store.transaction():
        store.append("a", create_key_value_df(spark, (2, "lost")))
        store.replace("b", create_key_value_df(spark, (3, "lost")))
        store.progress["step"] = 2
        assert store.read("a").count() == 2
        assert Store(spark, store.location).read("a").count() == 1
        raise RuntimeError

    for reader in (store, Store(spark, store.location)):
        assert (reader.table_names, reader.progress) == (["a"], {"step": 1})
        assert to_multiset(reader.read("a")) == to_multiset([(1, "kept")])
    assert len(store.unused_folders()) == 2


def test_upserts_and_deletes_are_last_write_wins_before_and_after_compaction(
    spark, store
):
    with store.transaction():
        store.upsert(
            "t", create_key_value_df(spark, (1, "a"), (2, "a"), (3, "a")), ["id"]
        )
        store.upsert(
            "t",
            create_key_value_df(spark, (1, "z"), (4, "b")),
            ["id"],
            deleted=create_key_value_df(spark, (2, "")),
        )
        store.upsert(
            "t",
            create_key_value_df(spark, (1, None), (2, "c")),
            ["id"],
            deleted=create_key_value_df(spark, (4, "")),
        )
        store.append("t", create_key_value_df(spark, (5, "d")).select("value", "id"))
    expected = to_multiset([(1, None), (2, "c"), (3, "a"), (5, "d")])
    assert to_multiset(Store(spark, store.location).read("t")) == expected
    lookup_keys_df = create_key_value_df(spark, (2, ""), (2, ""), (4, ""))
    assert to_multiset(store.matching("t", lookup_keys_df, ["id"])) == to_multiset(
        [(2, "c")]
    )
    with store.transaction():
        store.compact()
    assert to_multiset(store.read("t")) == expected
    assert len(store.unused_folders()) == 4


def test_merge_preserves_upsert_order_and_does_not_rewrite_merged_loads(spark, store):
    store.append("t", create_key_value_df(spark, (1, "first"), (2, "deleted")))
    store.upsert(
        "t",
        create_key_value_df(spark, (1, "z")),
        ["id"],
        deleted=create_key_value_df(spark, (2, "")),
    )
    for value in "yxwv":
        store.upsert("t", create_key_value_df(spark, (1, value)), ["id"])
        store.merge_recent_loads(limit=1)
        assert to_multiset(store.read("t")) == to_multiset([(1, value)])
    assert len(store.unused_folders()) == 4
    assert not any(folder.endswith("merged") for folder in store.unused_folders())


def test_append_rejects_mismatched_columns(spark, store):
    store.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        store.append("t", create_key_value_df(spark, (3, "c")))


def test_reopened_store_loads_latest_commit(spark, store):
    for step in range(10):
        with store.transaction():
            store.progress["step"] = step
        assert Store(spark, store.location).progress == {"step": step}


def test_work_table_changes_leave_no_stale_files(spark):
    work_tables = WorkTables(spark)
    for _ in range(2):
        work_tables.drop("t")
        work_tables.create("t", create_key_value_df(spark, (1, "a")))
        work_tables.truncate("t")
        assert work_tables.read("t").isEmpty() and work_tables.read("t").columns == [
            "id",
            "value",
        ]
        work_tables.append(
            "t", create_key_value_df(spark, (2, "b"), (2, "b")).select("value", "id")
        )
        work_tables.drop_column("t", "value")
    database_uri = spark.catalog.getDatabase(work_tables.database).locationUri
    on_disk_df = spark.read.parquet(
        database_uri, recursiveFileLookup=True, mergeSchema=True
    )
    assert (
        to_multiset(on_disk_df)
        == to_multiset(spark.sql(f"SELECT * FROM {work_tables.database}.t"))
        == {(2,): 2}
    )


def test_conflicting_commit_from_second_writer_is_rejected(spark, store):
    second_writer = Store(spark, store.location)
    with store.transaction():
        store.progress["by"] = "first"
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.progress["by"] = "second"
    assert second_writer.progress == {"by": "first"}


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "x")


def test_releases_only_intermediates_created_inside_context(spark):
    def create_intermediate_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    outer_file = create_intermediate_file()
    with releasing_intermediates(spark):
        inner_files = [
            create_intermediate_file(),
            *run_concurrently(spark, [create_intermediate_file]),
        ]
        assert all(file.exists() for file in inner_files)
    assert outer_file.exists() and not any(file.exists() for file in inner_files)
