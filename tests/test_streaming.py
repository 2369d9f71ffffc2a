"""Tests for streaming jobs and their recovery from failures, using synthetic data."""

import os
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from assaylake.plans.gold import read_gold
from assaylake.plans.upsert import KeyedSilver
from assaylake.quality.suites import load_suite
from assaylake.sources.tables import read_table, write_table
from assaylake.streaming import feeds, gold, silver, windows
from assaylake.streaming.replay import replay
from tests.support import (
    HEADER,
    NOON,
    make_change,
    change_table,
    csv_line,
    parquet_files,
    raw_table,
    rows_of,
    txn,
    write_files,
)

LATE_EVENT_TIME = datetime(2023, 12, 24)


def land_and_run(job, lake, df):
    df.coalesce(1).write.mode("append").parquet(lake.table("landing"))
    run_streaming_job(job, lake, df)


def run_streaming_job(job, lake, template_df):
    stream_df = feeds.read_feed(
        template_df.sparkSession, lake.table("landing"), template_df.schema
    )
    job(stream_df, lake).awaitTermination()


def delete_last_checkpoint_commit(lake):
    """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
    last_commit = max(Path(lake.root).glob("checkpoints/*/commits/[0-9]"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_failure_between_sinks_does_not_lose_or_duplicate_rows(
    spark, lake, monkeypatch
):
    original_store_load = silver.store_load

    def fail_on_quarantine_write(df, path, load_id):
        if path == lake.quarantine:
            raise InterruptedError
        original_store_load(df, path, load_id)

    raw_df = raw_table(spark, txn(1), txn(1), txn(2, risk_score="none"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(silver, "store_load", fail_on_quarantine_write)
        land_and_run(silver.route, lake, raw_df)
    run_streaming_job(silver.route, lake, raw_df)
    assert rows_of(read_table(spark, lake.silver), "txn_id") == [(1,), (1,)]
    quarantined = rows_of(
        read_table(spark, lake.quarantine), "txn_id", "risk_score", "reasons"
    )
    assert quarantined == [(2, "none", "risk_format")]


def test_file_with_old_modification_time_is_not_skipped(spark, lake, tmp_path):
    land_and_run(silver.ingest, lake, raw_table(spark, txn(1)))
    delayed_df = write_table(raw_table(spark, txn(2)), str(tmp_path / "delayed"))
    (file,) = parquet_files(tmp_path / "delayed")
    os.utime(file, (NOON, NOON))
    file.rename(Path(lake.table("landing"), file.name))
    run_streaming_job(silver.ingest, lake, delayed_df)
    assert rows_of(read_table(spark, lake.silver), "txn_id") == [(1,), (2,)]


def test_multi_file_table_is_replayed_without_copying(spark, lake, tmp_path):
    path = str(tmp_path / "raw")
    source_df = write_table(
        raw_table(spark, *map(txn, range(40))).repartition(4, "txn_id"), path
    )
    replay(spark, path, source_df.schema, silver.ingest, lake)
    assert rows_of(read_table(spark, lake.silver), "txn_id") == rows_of(
        source_df, "txn_id"
    )
    assert len(list(Path(lake.root).glob("checkpoints/ingest/commits/[0-9]"))) == 3
    assert not Path(lake.table("landing")).exists()


def test_deduplicates_across_restarts_and_replayed_batches(spark, lake):
    land_and_run(silver.deduplicate, lake, raw_table(spark, txn(1), txn(1), txn(9)))
    second_batch_df = raw_table(
        spark, *(txn(1, arrived_at=LATE_EVENT_TIME, memo=memo) for memo in (None, ""))
    )
    land_and_run(silver.deduplicate, lake, second_batch_df)
    delete_last_checkpoint_commit(lake)
    run_streaming_job(silver.deduplicate, lake, second_batch_df)
    deduplicated_df = read_table(spark, lake.table(silver.DISTINCT_RECORDS))
    assert rows_of(deduplicated_df, "txn_id", "memo") == [(1, ""), (1, None), (9, None)]


def test_replayed_upsert_batch_creates_no_new_version(spark, lake):
    keyed_silver = KeyedSilver(spark, lake.silver)
    keyed_silver.load(raw_table(spark, txn(1)))
    changes_df = change_table(spark, make_change(5, LATE_EVENT_TIME, 1))
    land_and_run(silver.upsert, lake, changes_df)
    version = keyed_silver.table.current()
    delete_last_checkpoint_commit(lake)
    run_streaming_job(silver.upsert, lake, changes_df)
    assert keyed_silver.table.current() == version
    assert rows_of(keyed_silver.read(), "txn_id", "change_id") == [(1, 5)]


def test_hourly_sales_are_idempotent_and_store_late_rows_separately(spark, lake):
    land_and_run(windows.total_hourly_sales, lake, raw_table(spark, txn(1)))
    second_batch_df = raw_table(spark, txn(2), txn(3, arrived_at=LATE_EVENT_TIME))
    land_and_run(windows.total_hourly_sales, lake, second_batch_df)
    delete_last_checkpoint_commit(lake)
    run_streaming_job(windows.total_hourly_sales, lake, second_batch_df)
    totals_df = windows.hourly_sales_table(spark, lake).read().drop("month")
    assert rows_of(totals_df) == [("Europe", NOON, 2, Decimal(20), 1)]
    assert rows_of(read_table(spark, lake.table(windows.LATE_SALES)), "txn_id") == [
        (3,)
    ]


def test_top_sales_use_latest_sale_per_address_by_event_time(spark, lake):
    initial_sales = txn(1, receiving_address="a", amount="90"), txn(
        2, receiving_address="b"
    )
    land_and_run(gold.track_top_sales, lake, raw_table(spark, *initial_sales))
    newer_sale = txn(3, receiving_address="a", amount="1", timestamp=NOON + 1)
    older_sale = txn(4, receiving_address="b", amount="500", timestamp=NOON - 1)
    land_and_run(gold.track_top_sales, lake, raw_table(spark, newer_sale, older_sale))
    ranking = rows_of(
        read_table(spark, lake.top_sales), "rank_no", "receiving_address", "amount"
    )
    assert ranking == [(1, "b", "10,0000"), (2, "a", "1,0000")]


def test_closed_windows_retain_metrics_and_drop_late_rows(spark, lake):
    job = partial(windows.monitor_quality, close_after="2 days")
    for row in (txn(1), txn(2, arrived_at=LATE_EVENT_TIME), txn(3)):
        land_and_run(job, lake, raw_table(spark, row))
    assert (
        rows_of(windows.quality_windows_table(spark, lake).read(), "row_count")
        == [(1,)] * 12
    )


def test_landing_csv_files_are_loaded_exactly_once(spark, tmp_path, lake, suite_path):
    def ingest_files(files):
        stream_df = feeds.read_csv_feed(spark, write_files(tmp_path / "landing", files))
        gold.run_medallion(
            stream_df, lake, load_suite(spark, suite_path)
        ).awaitTermination()

    ingest_files({"1.csv": [HEADER, csv_line(1, risk_score="10", amount="99")]})
    ingest_files({"2.csv": [f"fee,{HEADER}", f"3,{csv_line(2)}"]})
    delete_last_checkpoint_commit(lake)
    ingest_files({})
    silver_rows = sorted(
        read_table(spark, lake.silver).select("txn_id", "other_fields").collect()
    )
    assert silver_rows == [(1, {}), (2, {"fee": "3"})]
    gold_values = [row[2:4] for row in rows_of(read_gold(spark, lake))]
    assert gold_values == [("Europe", "15,0000"), ("shop", "10,0000")]
    assert len(list(Path(lake.quality, "rules").iterdir())) == 2
