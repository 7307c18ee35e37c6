"""Round-trip tests for CSV, sorted files and folder trees, plus tests for the synthetic shop data.

The malformed files in these tests are intentionally corrupt.
"""

from __future__ import annotations
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr
from pyspark.sql.types import StructType

from stowline.plans.retail.cleansing import (
    CLIENTS,
    ENTITIES,
    filter_contactable_clients,
)
from stowline.plans.retail.queries import generated_shop
from stowline.runtime import new_scratch_folder
from stowline.sources.csv_files import read_csv, write_csv
from stowline.sources.exports import export_csv, read_with_positions, write_sorted
from stowline.sources.folder_tree import read_text_tree
from stowline.sources.synthetic import CATEGORIES, REGIONS, SyntheticShop
from tests.tables import to_multiset, read_rows

TRICKY_TEXT = st.none() | st.lists(
    st.sampled_from([*'",\\\r\n \t#\x00\ufeffя🙂', "NULL", "\r\n", "a"]), max_size=5
).map("".join)


@given(st.lists(st.tuples(TRICKY_TEXT, TRICKY_TEXT), min_size=100, max_size=300))
def test_csv_round_trip_preserves_arbitrary_text(spark, rows):
    source_df = spark.createDataFrame(rows, "a string, b string")
    folder = new_scratch_folder(spark, "csv")
    write_csv(source_df, folder)
    assert to_multiset(read_csv(spark, folder, source_df.schema)) == to_multiset(rows)


def test_write_csv_uses_bulk_load_dialect(spark, tmp_path):
    row = (None, "", ' a\\"b ', "NULL", Decimal("5.00"), date(2024, 1, 2))
    schema = "a string, b string, c string, d string, e decimal(10,2), f date"
    write_csv(spark.createDataFrame([row], schema).coalesce(1), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_bytes() == b'a,b,c,d,e,f\n,""," a\\""b ",NULL,5.00,2024-01-02\n'


@pytest.mark.parametrize("split_bytes", ["128m", "20", "5"])
def test_read_csv_accepts_lf_and_crlf_line_endings(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    (tmp_path / "mixed.csv").write_bytes(
        b'any,names\r\n1,"a\r\nb"\r\n2,\r\n3,""\n4, c \r\n5,d'
    )
    (tmp_path / "crlf.csv").write_bytes(b'x,y\r\n6,"e\r"\r\n7,f\r\n')
    (tmp_path / "lf.csv").write_bytes(b'x,y\n8,"\r"\n9,\n')
    df = read_csv(spark, str(tmp_path), StructType.fromDDL("id int, text string"))
    assert to_multiset(df) == to_multiset(
        enumerate(["a\r\nb", None, "", " c ", "d", "e\r", "f", "\r", None], 1)
    )


def test_csv_without_multiline_values_is_split_across_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "large.csv").write_bytes(b"x,y\r\n" + b'1,""\r\n2,\n' * 1000)
    df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("id int, text string"), False
    )
    assert df.rdd.getNumPartitions() > 1
    assert to_multiset(df) == {(1, ""): 1000, (2, None): 1000}


@pytest.mark.parametrize(
    "record", ["1", "1,2,3", "x,2", '"",2', "1.5,2", '1,"12,5"', "1,1e12"]
)
@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_rejects_malformed_record(spark, tmp_path, record, line_breaks):
    (tmp_path / "bad.csv").write_text(f"id,price\n7,7\n{record}\n")
    schema = StructType.fromDDL("id int, price decimal(10,2)")
    with pytest.raises(Exception, match="MALFORMED|is not a"):
        read_csv(spark, str(tmp_path), schema, line_breaks).collect()


@pytest.mark.parametrize("records", ['a,"b\nc,d', 'a,b"\nc"', '"a"b,c'])
def test_read_csv_rejects_invalid_quoting_instead_of_merging_records(
    spark, tmp_path, records
):
    (tmp_path / "bad.csv").write_text(f"x,y\n{records}\n")
    with pytest.raises(Exception, match="is not a record"):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("x string, y string")
        ).collect()


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    for row_count in (5, 2):
        export_csv(spark, {"t": spark.range(row_count)}, str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        export_csv(
            spark,
            {"t": spark.sql("SELECT bigint(raise_error('broken'))")},
            str(tmp_path),
        )
    exported_df = read_csv(spark, f"{tmp_path}/t", spark.range(1).schema)
    assert to_multiset(exported_df) == to_multiset([(0,), (1,)])
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 2
    )


def test_write_sorted_rejects_file_count_above_filename_ordering_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="at most 100000 files"):
        write_sorted(spark.range(1), "id", f"{tmp_path}/sorted", files=100_001)


def test_write_sorted_orders_files_by_name_and_splits_hot_key(spark, tmp_path):
    key_expr = "CASE id % 4 WHEN 0 THEN hash(id) WHEN 1 THEN NULL ELSE 7 END AS key"
    df = spark.range(0, 8000, 1, 16).selectExpr(key_expr)
    folder = tmp_path / "sorted"
    write_sorted(df, "key", str(folder))

    keys_per_file = [
        pq.read_table(file)["key"].to_pylist()
        for file in sorted(folder.glob("*.parquet"))
    ]
    sorted_keys = sorted(
        (key for (key,) in df.collect()), key=lambda key: (key is None, key)
    )
    assert sum(keys_per_file, []) == sorted_keys and max(map(len, keys_per_file)) < 2000
    assert to_multiset(read_with_positions(spark, str(folder))) == to_multiset(
        zip(sorted_keys, range(1, 8001))
    )


@pytest.mark.parametrize("entries_per_task", [1, 1000])
def test_read_text_tree_reads_all_matching_files_recursively(
    spark, tmp_path, entries_per_task
):
    notes = {
        "empty.md": "",
        ".md": "just the ending",
        "_drafts/.hidden/a.md": "\ufeffone\r\ntwo\n",
        "folder.md/заметка [1] #2 %20 *:?.md": "same",
        "a/b/c/d/copy.md": "same",
    }
    root = tmp_path / "мои notes %41"
    for path, text in {**notes, "a/upper.MD": "x", "a/old.md.bak": "x"}.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    (root / "binary.md").write_bytes(b"\xff\xfe")
    files_df = read_text_tree(spark, str(root), ".md", entries_per_task)
    assert to_multiset(files_df) == to_multiset([*notes.items(), ("binary.md", None)])


def test_synthetic_shop_values_are_in_range_and_deterministic_per_seed(spark):
    def get_min_max(df, *columns):
        return tuple(
            df.agg(
                *(agg_fn(name) for name in columns for agg_fn in (F.min, F.max))
            ).first()
        )

    shop = SyntheticShop(client_count=60, product_count=40)
    today = date(2024, 12, 31)
    orders_df = shop.orders(spark, today)
    products_df = shop.products(spark)
    clients_df = shop.clients(spark)
    ranges = get_min_max(
        orders_df, "order_id", "client_id", "product_id", "quantity", "order_date"
    )
    assert ranges == (1, 10_000, 1, 60, 1, 40, 1, 10, "2024-01-01", "2024-12-31")
    assert products_df.filter(
        "price NOT BETWEEN 10 AND 1000 OR name <> initcap(name)"
    ).isEmpty()
    assert (
        shop.warehouses(spark).filter("capacity NOT BETWEEN 1000 AND 10000").isEmpty()
    )
    assert {row.category for row in products_df.collect()} == set(CATEGORIES)
    assert {row.region for row in clients_df.collect()} == set(REGIONS)
    assert filter_contactable_clients(CLIENTS.normalised(clients_df)).count() == 60
    assert to_multiset(products_df) == to_multiset(
        SyntheticShop(product_count=99).products(spark).limit(40)
    )
    assert to_multiset(products_df) != to_multiset(
        SyntheticShop(product_count=40, seed=1).products(spark)
    )


def test_generated_shop_matches_staging_row_counts_with_no_missing_values(
    spark, awkward_dir
):
    shop_df = generated_shop(spark, awkward_dir)
    non_null_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in shop_df.columns
    )
    stats_df = shop_df.groupBy("table_name", expr(non_null_count_expr)).agg(
        count_distinct("id"), F.max("id")
    )
    staged_rows = {
        entity.name: read_rows(awkward_dir, entity.table) for entity in ENTITIES
    }
    assert to_multiset(stats_df) == to_multiset(
        [
            (name, len(rows[0]), len(rows), len(rows))
            for name, rows in staged_rows.items()
        ]
    )
