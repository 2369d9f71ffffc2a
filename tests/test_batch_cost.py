"""Check that rows written and shuffled scale with batch size rather than lake size."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.operators.cleaning import clean
from assaylake.plans import gold
from assaylake.plans.queries import silver_deletes, silver_incremental_load
from assaylake.plans.running_gold import (
    IncrementalLake,
    IncrementalTopSales,
    apply_changes,
)
from assaylake.plans.upsert import KeyedSilver, DatePartitionedSilver
from assaylake.sources.tables import (
    DELETE_SCHEMA,
    literal_table,
    write_table,
    table_path,
)
from assaylake.streaming import silver
from tests.support import DAY, NOON, make_change, change_table, raw_table, rows_of, txn
from tests.test_streaming import land_and_run

NUM_ADDRESSES = 100_000
CHANGED_AT = datetime(2023, 12, 1)


def generate_sales(spark: SparkSession) -> DataFrame:
    """Generate synthetic sales whose amount and receiving address both equal ``txn_id``."""
    txn_id_str = F.col("txn_id").cast("string")
    sales = raw_table(spark, txn(0)).withColumn(
        "txn_id", F.explode(F.sequence(F.col("txn_id"), F.lit(NUM_ADDRESSES - 1)))
    )
    return sales.withColumns({"receiving_address": txn_id_str, "amount": txn_id_str})


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Count the rows read, shuffled and written by stages that run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = {"read": 0, "shuffled": 0, "written": 0}

    def run_marker_stage() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics["read"] += stage.inputRecords()
            metrics["shuffled"] += stage.shuffleWriteRecords()
            metrics["written"] += stage.outputRecords()


def test_new_sales_are_ranked_without_full_recompute(spark, lake, monkeypatch):
    top_sales = IncrementalTopSales(spark, lake)
    top_sales.add(clean(generate_sales(spark)), "base")
    batch = (
        txn(NUM_ADDRESSES + n, receiving_address=str(n), amount=f"{n}0000")
        for n in range(1, 11)
    )
    monkeypatch.delattr(gold, "top_sales")
    with counting_rows(spark) as metrics:
        top_sales.add(clean(raw_table(spark, *batch)), "small")
    assert 10 <= metrics["written"] < 50 and metrics["shuffled"] < 100
    ranking = rows_of(top_sales.table.read(), "rank_no", "receiving_address")
    assert ranking == [(1, "10"), (2, "99999"), (3, "99998")]


def test_corrections_to_top_sales_write_and_shuffle_few_rows(spark, lake):
    incremental_lake = IncrementalLake(spark, lake)
    incremental_lake.load(generate_sales(spark))
    batch = (
        make_change(n, CHANGED_AT, NUM_ADDRESSES - n, transaction_type="scam")
        for n in range(1, 11)
    )
    with counting_rows(spark) as metrics:
        incremental_lake.correct(change_table(spark, *batch), "small")
    assert 10 <= metrics["written"] < 100 and metrics["shuffled"] < 200
    ranking = rows_of(
        spark.read.parquet(lake.top_sales), "rank_no", "receiving_address"
    )
    assert ranking == [(1, "99989"), (2, "99988"), (3, "99987")]


@pytest.mark.parametrize(
    ("new_type", "scans", "leader"),
    [("sale", 0, NUM_ADDRESSES - 1), ("scam", 1, NUM_ADDRESSES - 201)],
)
def test_bulk_corrections_scan_silver_only_for_retracted_sales(
    spark, lake, new_type, scans, leader
):
    address = (F.col("txn_id") % 500).cast("string")
    sales = generate_sales(spark).withColumn("receiving_address", address)
    silver_table = KeyedSilver(spark, lake.silver)
    top_sales = IncrementalTopSales(spark, lake)
    silver_table.load(sales)
    top_sales.add(silver_table.read(), "base")
    version_columns = {"change_id": F.col("txn_id"), "changed_at": F.col("arrived_at")}
    batch = sales.where(F.col("txn_id") >= NUM_ADDRESSES - 200).withColumns(
        version_columns
    )
    with counting_rows(spark) as metrics:
        batch = batch.withColumn("transaction_type", F.lit(new_type))
        apply_changes(batch, "many", silver_table, top_sales)
    assert metrics["read"] < (scans + 0.1) * NUM_ADDRESSES
    assert rows_of(top_sales.table.read(), "rank_no", "txn_id")[0] == (1, leader)


def test_deleted_rows_are_counted_without_extra_scan(spark, tmp_path):
    address = (F.col("txn_id") % 500).cast("string")
    delete_rows = [(n, CHANGED_AT, n, CHANGED_AT) for n in range(200)]
    inputs = {
        "raw_transactions": generate_sales(spark).withColumn(
            "receiving_address", address
        ),
        "transaction_changes": change_table(spark),
        "transaction_deletes": literal_table(spark, delete_rows, DELETE_SCHEMA),
    }
    for name, df in inputs.items():
        write_table(df, table_path(str(tmp_path), name))
    with counting_rows(spark) as metrics:
        result = silver_deletes(spark, str(tmp_path))
    # Expected scans: the load, one per Gold table, the deleted scores and the remaining amounts.
    assert metrics["read"] < 5.5 * NUM_ADDRESSES
    assert set(rows_of(result, "withdrawn_rows", "silver_rows")) == {
        (200, NUM_ADDRESSES - 200)
    }


def test_monthly_loads_are_planned_once_and_read_only_their_files(spark, tmp_path):
    landing_dir = str(tmp_path / "landing 100%")
    for month in (1, 2, 3):
        # Every month has the same IDs, so files cannot be pruned by ID range.
        batch = (txn(n, arrived_at=datetime(2024, month, 1)) for n in range(10))
        write_table(
            raw_table(spark, *batch),
            f"{table_path(landing_dir, 'raw_transactions')}/delivery={month}",
        )
    with counting_rows(spark) as metrics:
        result = silver_incremental_load(spark, landing_dir)
    # Expected reads: month discovery, one interrupted load and three completed loads.
    assert metrics["read"] == 30 + 10 + 3 * 10
    assert rows_of(result, "load_month", "row_count") == [
        (f"2024-0{n}", 10) for n in (1, 2, 3)
    ]


def test_merge_does_not_rewrite_earlier_changes(spark, lake):
    silver_table = KeyedSilver(spark, lake.silver)
    silver_table.load(generate_sales(spark))
    version_columns = {"change_id": F.col("txn_id"), "changed_at": F.col("arrived_at")}
    silver_table.merge(
        generate_sales(spark).where("txn_id % 8 = 0").withColumns(version_columns),
        "large",
    )
    with counting_rows(spark) as metrics:
        silver_table.merge(
            change_table(spark, make_change(1, CHANGED_AT, 8, memo="new")), "small"
        )
    assert metrics["written"] == 1 and metrics["shuffled"] < 10
    assert len(silver_table.table.current().folders) == 3
    assert rows_of(silver_table.read().groupBy("memo").count()) == [
        ("new", 1),
        (None, NUM_ADDRESSES - 1),
    ]


def test_backfill_does_not_shuffle_existing_keys(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    silver_table = DatePartitionedSilver(session, lake.silver)
    silver_table.load(
        generate_sales(session).withColumn(
            "timestamp", NOON + F.col("txn_id") % 10 * DAY
        )
    )
    with counting_rows(session) as metrics:
        silver_table.backfill(
            change_table(session, make_change(1, CHANGED_AT, 0)), "small"
        )
    assert metrics["shuffled"] < 20 and metrics["written"] < NUM_ADDRESSES / 9


def test_deduplication_does_not_read_its_own_output(spark, lake):
    land_and_run(silver.deduplicate, lake, generate_sales(spark))
    with counting_rows(spark) as metrics:
        land_and_run(
            silver.deduplicate, lake, raw_table(spark, txn(0), txn(NUM_ADDRESSES))
        )
    assert metrics["read"] < 10
