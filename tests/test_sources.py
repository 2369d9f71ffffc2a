"""Tests for file readers, scratch storage and versioned tables, using synthetic data."""

import gzip
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from assaylake.sources import scratch
from assaylake.sources.deliveries import (
    Deliveries,
    map_headers_to_columns,
    read_csv_lines,
)
from assaylake.sources.exports import read_export
from assaylake.sources.files import MissingInputError
from assaylake.sources.tables import literal_table, read_table, write_table, store_load
from assaylake.sources.versioned import VersionedTable
from tests.support import (
    HEADER,
    csv_line,
    line_table,
    parquet_files,
    rows_of,
    write_files,
)


def create_daily_values_df(spark, *rows):
    return literal_table(spark, rows, "day date, value int")


@pytest.mark.parametrize("read", [read_csv_lines, read_export, read_table])
def test_missing_input_fails_fast(spark, tmp_path, read):
    for path in (tmp_path / "absent", tmp_path / "*.csv"):
        with pytest.raises(MissingInputError):
            read(spark, str(path))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3001)]
    input_dir = write_files(tmp_path / "in", {"big.csv": lines, "small.csv": lines[:3]})
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    actual = [
        (Path(file).name, *rest)
        for file, *rest in rows_of(read_csv_lines(session, input_dir))
    ]
    numbered = list(enumerate(lines, start=1))
    assert actual == [("big.csv", *n) for n in numbered] + [
        ("small.csv", *n) for n in numbered[:3]
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"plain.csv": [HEADER, csv_line(1, ip_prefix="10.10")]}
    )
    Path(input_dir, "windows.csv").write_bytes(
        b'\xef\xbb\xbfamount,txn_id\r\n"1,5",2\r\n'
    )
    Path(input_dir, "packed.csv.gz").write_bytes(
        gzip.compress(b"\nip_prefix,txn_id,amount\n1.0,3")
    )
    Path(input_dir, "nothing.csv").touch()
    raw_df = Deliveries.of(read_csv_lines(spark, input_dir)).table()
    expected = [(1, "10", "10.10"), (2, "1,5", None), (3, None, "1.0")]
    assert rows_of(raw_df, "txn_id", "amount", "ip_prefix") == expected


def test_colliding_column_names_get_suffix(spark):
    files = {1: ["fee,Amount,line_no,amount", "1,2,3,4"], 2: ["fee,FEE", "5,6"]}
    raw_df = Deliveries.of(line_table(spark, files)).text_table()
    column_mapping = map_headers_to_columns(raw_df)
    renamed = {"Amount": "Amount_2", "FEE": "FEE_2", "line_no": "line_no_2"}
    assert column_mapping == {"amount": "amount", "fee": "fee", **renamed}
    assert rows_of(raw_df) == [
        (1, 2, "4", "1", "2", None, "3"),
        (2, 2, None, "5", None, "6", None),
    ]


def test_export_infers_schema_but_preserves_raw_strings_for_cleaning(spark, tmp_path):
    lines = ["logins,ip_prefix,risk_score", "3,172.10,0.00001", "4,10.0,"]
    export = read_export(spark, write_files(tmp_path / "in", {"export.csv": lines}))
    assert (
        export.schema.simpleString()
        == "struct<logins:int,ip_prefix:double,risk_score:double>"
    )
    assert rows_of(export.rows) == [(3, "172.10", "0.00001"), (4, "10.0", None)]


def test_export_rejects_header_that_does_not_match_schema(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"export.csv": ["b,a", "1,2"]})
    with pytest.raises(Py4JJavaError, match="header"):
        read_export(spark, input_dir, "a int, b int").rows.collect()


def test_store_load_overwrites_existing_load_id(spark, lake):
    for load_id, value in [("a", 1), ("b", 2), ("b", 3)]:
        store_load(create_daily_values_df(spark, (None, value)), lake.silver, load_id)
    assert rows_of(read_table(spark, lake.silver), "load_id", "value") == [
        ("a", 1),
        ("b", 3),
    ]


def test_dates_of_any_year_can_be_stored(spark, lake):
    rows = [
        (date.min, 1),
        (date(1500, 3, 1), 2),
        (date(1582, 10, 10), 3),
        (date.max, 4),
    ]
    assert (
        rows_of(write_table(create_daily_values_df(spark, *rows), lake.silver)) == rows
    )
    assert (
        rows_of(
            write_table(create_daily_values_df(spark, *rows), lake.silver, "day"),
            "day",
            "value",
        )
        == rows
    )
    assert rows_of(scratch.materialize(create_daily_values_df(spark, *rows))) == rows


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "not-ours").mkdir()
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch.scratch_scope(session):
        scratch.materialize(session.range(3))
        assert parquet_files(tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["not-ours"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_staged_table_size_is_uncompressed_and_tracked_per_column(spark):
    table = scratch.stage(
        spark.range(100).withColumn("text", F.repeat(F.lit("x"), 10_000))
    )
    assert table.rows == 100
    assert (
        1_000_000
        < table.size_bytes
        == table.renamed(text="other").size_bytes
        < 1_010_000
    )
    assert table.select("id", length=F.length("text")).size_bytes < 10_000


def test_prepared_version_is_invisible_and_cannot_overwrite_concurrent_commit(
    spark, lake
):
    table = VersionedTable(spark, lake.silver)
    table.overwrite(create_daily_values_df(spark, (None, 1)), "first")
    prepared = table.prepare(
        create_daily_values_df(spark, (None, 2)), "slow", replacing=None
    )
    assert rows_of(table.read(), "value") == [(1,)]
    table.overwrite(create_daily_values_df(spark, (None, 3)), "rival")
    with pytest.raises(FileExistsError):
        table.publish(prepared)
    assert rows_of(table.read(), "value") == [(3,)]
    assert len(table.unused_folders()) == 2


def test_partition_overwrite_reuses_unchanged_partitions(spark, lake):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    table = VersionedTable(spark, lake.silver, partition_by="day")
    table.overwrite(
        create_daily_values_df(spark, (monday, 1), (tuesday, 2), (None, 3)), "first"
    )
    first_version = table.current()
    table.replace(
        create_daily_values_df(spark, (tuesday, 4)), {str(tuesday), None}, "second"
    )
    assert rows_of(table.read()) == [(monday, 1), (tuesday, 4)]
    assert rows_of(table.read(version=first_version)) == [
        (monday, 1),
        (tuesday, 2),
        (None, 3),
    ]
    unused = table.unused_folders()
    assert len(unused) == 2 and not any(str(monday) in folder for folder in unused)


def test_current_returns_latest_version_for_any_log_length(spark, lake):
    table = VersionedTable(spark, lake.silver)
    assert table.current() is None
    version = table.prepare(create_daily_values_df(spark), "only", replacing=None)
    for version_no in range(1, 20):
        table.publish(replace(version, number=version_no))
        assert table.current().number == version_no
