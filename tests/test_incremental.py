"""Test loads, merges, backfills and compaction under retries, reordering and interruptions."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assaylake.operators.cleaning import clean
from assaylake.plans import compaction, dashboard
from assaylake.plans.gold import read_gold
from assaylake.plans.loads import IncrementalSilver
from assaylake.plans.quarantine import SilverWithQuarantine
from assaylake.plans.queries import silver_compaction
from assaylake.plans.reconciliation import ReconciliationError, reconcile
from assaylake.plans.running_gold import (
    IncrementalLake,
    IncrementalRisk,
    IncrementalTopSales,
    apply_changes,
)
from assaylake.plans.upsert import KeyedSilver, DatePartitionedSilver
from assaylake.quality.rules import standard_checks
from assaylake.sources.tables import DELETE_SCHEMA, literal_table
from assaylake.sources.versioned import VersionedTable
from assaylake.statements import load_statement
from tests.support import (
    DAY,
    NOON,
    make_change,
    change_table,
    sort_rows,
    parquet_files,
    raw_table,
    rows_of,
    run_sql,
    stop,
    txn,
)

EARLY = datetime(2023, 12, 1)
LATE = datetime(2023, 12, 2)


def test_incremental_load_is_exactly_once_after_interruption(spark, lake):
    initial_rows = [txn(1), txn(1), txn(2, arrived_at=EARLY)]
    raw_df = raw_table(spark, *initial_rows)
    silver = IncrementalSilver(spark, lake.silver)
    silver.write(raw_df, silver.pending(raw_df)[0])
    assert [period.month for period in silver.catch_up(raw_df)] == [
        "2023-11",
        "2023-12",
    ]

    files_before = parquet_files(lake.silver)
    assert silver.catch_up(raw_df) == [] and parquet_files(lake.silver) == files_before

    new_row = txn(3, arrived_at=EARLY + timedelta(microseconds=1), timestamp=None)
    IncrementalSilver(spark, lake.silver).catch_up(
        raw_table(spark, *initial_rows, new_row)
    )
    txn_date = date(2023, 11, 21)
    actual = rows_of(silver.table.read(), "txn_id", "data_transacao")
    assert actual == [(1, txn_date), (1, txn_date), (2, txn_date), (3, None)]


@pytest.mark.parametrize("is_cumulative", [True, False])
def test_rows_with_equal_or_earlier_arrival_times_are_loaded_once(
    spark, lake, is_cumulative
):
    silver = IncrementalSilver(spark, lake.silver)
    initial_rows = [txn(1, arrived_at=EARLY)]
    silver.catch_up(raw_table(spark, *initial_rows))
    next_batch_df = raw_table(
        spark, *initial_rows * is_cumulative, txn(2, arrived_at=EARLY), txn(3), txn(3)
    )
    for _ in range(2):
        silver.catch_up(next_batch_df)
    actual = rows_of(silver.table.read(), "txn_id", "load_month")
    assert actual == [(1, "2023-12"), (2, "2023-12"), (3, "2023-11"), (3, "2023-11")]


@pytest.mark.parametrize("source", ["files", "union", "without copies"])
def test_incremental_load_handles_unordered_source_files(spark, lake, tmp_path, source):
    null_row = txn(None, timestamp=None, amount=None, arrived_at=EARLY)
    files = [
        [null_row],
        [txn(1), txn(2, arrived_at=None)],
        [],
        [txn(3, arrived_at=LATE)],
        [txn(1)],
    ]
    for file_index, rows in enumerate(files):
        raw_table(spark, *rows).write.parquet(f"{tmp_path}/raw/{file_index}")
    raw_df = spark.read.parquet(f"{tmp_path}/raw/*")
    raw_df = {
        "files": raw_df,
        "union": raw_df.union(raw_df),
        "without copies": raw_df.dropDuplicates(),
    }[source]
    silver = IncrementalSilver(spark, lake.silver)
    pending_periods = silver.pending(raw_df)
    silver.table.publish(silver.write(raw_df, pending_periods[0]))
    assert [period.month for period in silver.catch_up(raw_df, pending_periods)] == [
        "2023-12"
    ]
    expected_df = clean(raw_df).where(F.col("arrived_at").isNotNull())
    assert rows_of(silver.table.read().drop("load_month")) == rows_of(expected_df)


def test_deletes_win_ties_and_newer_changes_override_them_in_any_order(spark, lake):
    def make_sale(n: int) -> dict:
        return {
            "receiving_address": "abbcd"[n - 1],
            "amount": str(n),
            "location_region": f"r{n}",
        }

    incremental_lake = IncrementalLake(spark, lake)
    incremental_lake.load(
        raw_table(spark, *(txn(n, **make_sale(n)) for n in range(1, 6)))
    )
    delete_rows = [(n, EARLY, n, LATE) for n in (1, 3, 3, 4, 5, 99)]
    deletes_df = literal_table(spark, delete_rows, DELETE_SCHEMA)
    incremental_lake.withdraw(deletes_df, "deletes")
    tied = make_change(1, EARLY, 4, **make_sale(4))
    newer = make_change(2, LATE, 5, **make_sale(5))
    incremental_lake.correct(change_table(spark, tied, newer), "changes")
    incremental_lake.withdraw(deletes_df, "the same deletes again")
    assert rows_of(dashboard.read_if_exists(spark, lake.silver), "txn_id") == [
        (2,),
        (5,),
    ]
    gold_values = [row[2:4] for row in rows_of(read_gold(spark, lake))]
    assert gold_values == [
        ("r2", "20,0000"),
        ("r5", "20,0000"),
        ("d", "5,0000"),
        ("b", "2,0000"),
    ]


def test_transaction_count_matches_silver_row_count(spark, lake):
    invalid_row = txn(2, location_region=None, risk_score="n/a", transaction_type=None)
    changes_df = change_table(
        spark, make_change(1, EARLY, 1, location_region=""), make_change(2, EARLY, 3)
    )
    incremental_lake = IncrementalLake(spark, lake)
    incremental_lake.load(
        raw_table(spark, txn(1), txn(1), invalid_row), changes_df.union(changes_df)
    )
    assert (
        incremental_lake.transaction_count()
        == incremental_lake.silver.read().count()
        == 3
    )
    delete_rows = [(n, LATE, n, LATE) for n in (1, 2, 2, 3, 99, None)]
    incremental_lake.withdraw(
        literal_table(spark, delete_rows, DELETE_SCHEMA), "deletes"
    )
    assert (
        incremental_lake.transaction_count()
        == incremental_lake.silver.read().count()
        == 0
    )


def test_out_of_order_merges_keep_latest_versions(spark_as_if_huge, lake):
    spark, rng = spark_as_if_huge, random.Random(1)
    changes = [
        make_change(n, rng.choice([EARLY, LATE]), rng.randrange(9), memo=str(n))
        for n in range(30)
    ]
    silver = KeyedSilver(spark, lake.silver)
    silver.load(raw_table(spark, *(txn(n) for n in range(5, 5000))))
    initial_version = silver.table.current()
    for batch_index, batch in enumerate([changes[20:], changes[:10], changes[5:25]]):
        silver.merge(change_table(spark, *batch), str(batch_index))
        if batch_index == 1:
            silver.table.consolidate()

    expected = {n: (None, "kept") for n in range(5, 5000)}
    for row in sorted(changes, key=lambda row: (row["changed_at"], row["change_id"])):
        expected[row["txn_id"]] = row["memo"], (
            "inserted" if row["txn_id"] < 5 else "updated"
        )
    actual = rows_of(
        silver.with_actions(initial_version), "txn_id", "memo", "merge_action"
    )
    assert actual == sorted((n, *state) for n, state in expected.items())
    dashboard_df = dashboard.read_if_exists(spark, lake.silver)
    assert rows_of(dashboard_df, "txn_id", "memo") == [row[:2] for row in actual]
    assert not spark.catalog.listTables(pattern="assaylake*")


def test_only_large_merges_rewrite_base_files(spark, lake):
    silver = KeyedSilver(spark, lake.silver)
    silver.load(raw_table(spark, *(txn(n) for n in range(5000))))
    initial_version = silver.table.current()
    (base_dir,) = initial_version.folders
    silver.merge(
        change_table(spark, make_change(1, EARLY, 1)).withColumn("fee", F.lit("2")),
        "small",
    )
    assert silver.table.current().folders[0] == base_dir
    silver.merge(
        change_table(spark, *(make_change(n, LATE, n) for n in range(2, 4000))), "large"
    )
    assert base_dir not in silver.table.current().folders
    counts = rows_of(
        silver.with_actions(initial_version).groupBy("merge_action", "fee").count()
    )
    assert counts == [
        ("kept", None, 1001),
        ("updated", "2", 1),
        ("updated", None, 3998),
    ]


def test_failed_merge_leaves_table_unchanged(spark, lake):
    silver = KeyedSilver(spark, lake.silver)
    silver.load(raw_table(spark, txn(1)))
    failing_df = change_table(spark, make_change(1, EARLY, 1)).withColumn(
        "memo", F.raise_error("lost")
    )
    with pytest.raises(PySparkException):
        silver.merge(failing_df, "failed")
    assert rows_of(silver.read(), "txn_id", "change_id") == [(1, None)]


def test_backfill_rewrites_only_affected_partitions_and_clears_empty_ones(
    either_spark, lake
):
    spark = either_spark
    silver = DatePartitionedSilver(either_spark, lake.silver)
    silver.load(
        raw_table(spark, txn(1), txn(2, timestamp=NOON + DAY), txn(3, timestamp=None))
    )
    unaffected_files = silver.table.read(["2023-11-21"]).inputFiles()
    date_change_df = change_table(spark, make_change(2, LATE, 2, timestamp=None))
    assert silver.backfill(date_change_df, "moved") == {"2023-11-22", None}
    assert (
        silver.backfill(
            date_change_df.union(change_table(spark, make_change(1, EARLY, 2))), "stale"
        )
        == set()
    )
    actual = rows_of(silver.table.read(), "txn_id", "data_transacao")
    assert actual == [(1, date(2023, 11, 21)), (2, None), (3, None)]
    assert silver.table.read(["2023-11-21"]).inputFiles() == unaffected_files


def test_compaction_reaches_target_file_size_after_interruption(
    spark, lake, monkeypatch
):
    table = VersionedTable(spark, lake.silver, partition_by="part")
    df = spark.range(0, 40_000, 1, 8).withColumn(
        "part", F.when(F.col("id") % 100 > 0, "big")
    )
    table.publish(table.prepare(df, "loads", replacing=None))

    def get_file_counts():
        return dict(
            compaction.get_partition_sizes(table)
            .select("partition", "file_count")
            .collect()
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "publish", stop)
        compaction.compact(table)
    assert get_file_counts() == {"big": 8, None: 8}

    max_partition_bytes = (
        compaction.get_partition_sizes(table).agg(F.max("size_bytes")).first()[0]
    )
    compaction.compact(table, target_bytes=max_partition_bytes // 3 + 1)
    assert get_file_counts() == {"big": 3, None: 1}
    assert rows_of(table.read()) == rows_of(df) and table.is_at("loads")


def test_compaction_preserves_rows_and_writes_one_file_per_month(spark, any_dir):
    expected_sql = f"""
        SELECT
            strftime(data_transacao, '%Y-%m'), count(*), coalesce(sum(amount), 0),
            count(DISTINCT date_trunc('week', arrived_at)) AS files_before, 1 AS files_after
        FROM ({load_statement("silver_transactions")})
        GROUP BY 1
    """
    assert (
        rows_of(silver_compaction(spark, any_dir))
        == run_sql(any_dir, expected_sql).rows
    )


def test_small_partitions_are_compacted_by_separate_tasks(spark, lake):
    table = VersionedTable(spark, lake.silver, partition_by="part")
    df = spark.range(0, 100, 1, 4).withColumn("part", F.col("id") % 3)
    table.publish(table.prepare(df, "loads", replacing=None))
    assert compaction.compact(table) == {"0", "1", "2"}
    writer_task_ids = {
        file.rpartition("/part-")[2][:5] for file in table.read().inputFiles()
    }
    assert len(writer_task_ids) == 3


def test_gold_stays_consistent_after_repeated_or_interrupted_corrections(spark, lake):
    def read_gold_values():
        return [row[2:4] for row in rows_of(read_gold(spark, lake))]

    older = txn(1, amount="5", timestamp=NOON - 1)
    newer = txn(2, location_region="Asia")
    incremental_lake = IncrementalLake(spark, lake)
    incremental_lake.load(raw_table(spark, older, newer))
    sale_to_transfer = make_change(
        1, EARLY, 2, transaction_type="transfer", risk_score="30"
    )
    incremental_lake.silver.merge(
        change_table(spark, sale_to_transfer), "stopped before Gold"
    )

    insert_df = change_table(
        spark, make_change(2, LATE, 3, receiving_address=None, risk_score="none")
    )
    incremental_lake.correct(insert_df, "next")
    expected = [("Europe", "16,6667"), (None, "10,0000"), ("shop", "5,0000")]
    assert read_gold_values() == expected

    version = incremental_lake.silver.table.current()
    incremental_lake.correct(
        change_table(spark, sale_to_transfer), "stopped before Gold"
    )
    assert (
        read_gold_values() == expected
        and incremental_lake.silver.table.current() == version
    )


@pytest.mark.parametrize("other_changes", [0, 150])
def test_latest_sales_reflect_edge_case_corrections(either_spark, lake, other_changes):
    spark = either_spark
    addresses = [None, "", "moved", "backdated", "resent", "older", "timeless"]
    # Each address has two sales with the same timestamp; the higher (odd) txn_id wins the tie.
    sales = [txn(n, receiving_address=addresses[n // 2]) for n in range(14)]
    silver = KeyedSilver(spark, lake.silver)
    top_sales = IncrementalTopSales(spark, lake)
    silver.load(raw_table(spark, *sales, txn(14, receiving_address="emptied")))
    top_sales.add(silver.read(), "base")
    changes = [
        make_change(1, EARLY, 1, transaction_type=None),
        make_change(2, EARLY, 3, receiving_address="", amount="n/a"),
        make_change(3, EARLY, 5, receiving_address="new"),
        make_change(4, EARLY, 7, receiving_address="backdated", timestamp=NOON - 1),
        make_change(5, datetime(2020, 1, 1), 9, receiving_address="resent", amount="3"),
        make_change(6, EARLY, 10, receiving_address="older", amount="99"),
        make_change(
            7, EARLY, 12, receiving_address="timeless", timestamp=None, amount=None
        ),
        make_change(8, EARLY, 13, transaction_type="Sale"),
        make_change(9, EARLY, 14, transaction_type="scam"),
        make_change(10, EARLY, None, receiving_address="no id"),
        *(
            make_change(n, EARLY, n, transaction_type="scam")
            for n in range(100, 100 + other_changes)
        ),
    ]
    expected = {
        None: (0, 10),
        "": (3, None),
        "moved": (4, 10),
        "new": (5, 10),
        "backdated": (6, 10),
        "resent": (9, 3),
        "older": (11, 10),
        "timeless": (12, 0),
        "no id": (None, 10),
    }
    for label, batch in {"with copies": changes * 2, "empty": []}.items():
        apply_changes(change_table(spark, *batch), label, silver, top_sales)
        actual = rows_of(
            top_sales.latest.read(), "receiving_address", "txn_id", "amount"
        )
        assert actual == sort_rows(
            (address, *sale) for address, sale in expected.items()
        )


def test_mean_risk_recovers_from_overflow_after_correction(spark, lake):
    silver = KeyedSilver(spark, lake.silver)
    risk = IncrementalRisk(spark, lake)
    silver.load(raw_table(spark, *(txn(n, risk_score="9" * 34) for n in (1, 2))))
    risk.add(silver.read(), "base")
    assert rows_of(risk.table.read(), "mean_risk") == [(None,)]
    apply_changes(
        change_table(spark, *(make_change(n, EARLY, n) for n in (1, 2))),
        "fix",
        silver,
        risk,
    )
    assert rows_of(risk.table.read(), "txn_count", "mean_risk") == [(2, Decimal(20))]


def test_quarantine_replay_releases_rows_once_after_interruption(
    spark, lake, monkeypatch
):
    tables = SilverWithQuarantine(spark, lake, standard_checks())
    tables.load(
        raw_table(spark, txn(1), *(txn(n, location_region="0") for n in (2, 3, 4)))
    )
    valid_change = make_change(1, EARLY, 2, amount="7")
    invalid_change = make_change(2, EARLY, 3, risk_score="?")
    changes_df = change_table(spark, valid_change, invalid_change)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables.quarantine, "overwrite", stop)
        tables.replay(changes_df, "stopped")
    quarantined = [(3, "still_invalid"), (4, "waiting")]
    assert rows_of(tables.replay(changes_df, "first"), "txn_id", "status") == [
        (2, "released"),
        *quarantined,
    ]
    assert (
        rows_of(tables.replay(changes_df, "second"), "txn_id", "status") == quarantined
    )
    assert rows_of(tables.silver.read(), "txn_id", "amount") == [
        (1, Decimal(10)),
        (2, Decimal(7)),
    ]
    assert rows_of(tables.quarantine.read(), "txn_id") == [(3,), (4,)]


@pytest.mark.parametrize(
    "stored", [[txn(1)], [txn(1), txn(2, amount="11")]], ids=["row", "amount"]
)
def test_reconciliation_fails_on_row_count_or_amount_mismatch(spark, lake, stored):
    raw_df = raw_table(spark, txn(1), txn(2))
    silver_df = clean(raw_table(spark, *stored))
    with pytest.raises(ReconciliationError, match="2023-11-21"):
        reconcile(raw_df, raw_table(spark), silver_df, lake.table("balance"))
