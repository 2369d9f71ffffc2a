"""End-to-end batch jobs that read a data directory and each write to a fresh lake.

Every function returns the stored output of its job.
"""

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import NUMBER_TYPE, total
from assaylake.functions.times import (
    timestamp_ntz_literal,
    format_year_month,
    truncate_to_week,
)
from assaylake.operators.cleaning import CLEANED_COLUMNS, clean, with_local_time
from assaylake.operators.joins import join_null_safe
from assaylake.plans import compaction, dashboard, gold, quarantine, screening
from assaylake.plans.history import build_version_history
from assaylake.plans.loads import IncrementalSilver, write_files_per_load
from assaylake.plans.medallion import InputFormat, Run, RunResult, Severity, run_batch
from assaylake.plans.reconciliation import reconcile
from assaylake.plans.running_gold import (
    IncrementalLake,
    IncrementalGold,
    IncrementalRisk,
    IncrementalTopSales,
    read_all_versions,
    apply_by_month,
)
from assaylake.plans.silver import (
    summarize_passthrough_columns,
    sales_between,
    store_with_metrics,
)
from assaylake.plans.upsert import (
    VERSION_ORDER,
    KeyedSilver,
    DatePartitionedSilver,
    get_latest_deliveries,
)
from assaylake.quality.reports import new_run_name
from assaylake.quality.rules import standard_checks
from assaylake.sources.deliveries import (
    EXPECTED_COLUMNS,
    Deliveries,
    with_inferred_types,
    cast_integer_columns,
)
from assaylake.sources.lake import Lake
from assaylake.sources.tables import (
    literal_table,
    read_changes,
    read_deletes,
    read_lines,
    read_raw,
    read_table,
    row_count,
    write_table,
    table_path,
)
from assaylake.sources.versioned import VersionedTable

# Silver columns included in reports.
BUSINESS_COLUMNS = (
    "receiving_address",
    "amount",
    "transaction_type",
    "location_region",
    "ip_prefix",
    "risk_score",
    "data_transacao",
    "hora_transacao",
)


def medallion_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered CSV files, build Silver and Gold, and return both Gold tables."""
    lake = Lake.fresh(spark)
    _run_on_deliveries(spark, data_dir, lake, Severity.WARN)
    return gold.read_gold(spark, lake)


def medallion_gated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the files that pass every rule; return each file's result and Silver totals."""
    result = _run_on_deliveries(spark, data_dir, Lake.fresh(spark), Severity.FAIL)
    empty_df = literal_table(spark, [], f"file_id bigint, amount {NUMBER_TYPE}")
    totals_df = (
        (empty_df if result.silver is None else result.silver)
        .groupBy("file_id")
        .agg(*_volume_aggregates())
    )
    is_unmatched = F.col("row_count").isNull()
    return result.file_verdicts.join(totals_df, "file_id", "left").select(
        *result.file_verdicts.columns,
        F.when(is_unmatched, 0).otherwise(F.col("row_count")).alias("silver_rows"),
        F.when(is_unmatched, 0).otherwise(F.col("amount_sum")).alias("silver_amount"),
    )


def medallion_screened_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job without duplicate files and malformed lines; return Gold and exclusion counts."""
    lake = Lake.fresh(spark)
    result = _run_on_deliveries(spark, data_dir, lake, Severity.WARN, screened=True)
    counts = {
        "silver_rows": row_count(result.silver),
        "resent_files": row_count(
            read_table(spark, lake.table(screening.RESENT_FILES))
        ),
        "malformed_lines": row_count(
            read_table(spark, lake.table(screening.MALFORMED_LINES))
        ),
    }
    return gold.read_gold(spark, lake).withColumns(counts)


def medallion_quarantine_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows, build Silver and Gold from the valid ones, and return Gold."""
    lake = Lake.fresh(spark)
    silver_df = Run(lake).build_layers(read_raw(spark, data_dir), standard_checks())
    rejected_df = read_table(spark, lake.quarantine, "reasons string")
    counts = {
        "silver_rows": row_count(silver_df),
        "quarantined_rows": row_count(rejected_df),
    }
    return gold.read_gold(spark, lake).withColumns(counts)


def medallion_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    earlier_run_until: datetime = datetime(2023, 12, 1),
) -> DataFrame:
    """Simulate recovery from an interrupted run and return the resulting Gold tables.

    After an earlier run populates the lake, a full run is interrupted between its two Gold
    writes, leaving the layers inconsistent. Rerunning it must be enough to recover.
    """
    lake = Lake.fresh(spark)
    raw_df = read_raw(spark, data_dir)
    earlier_df = raw_df.where(
        F.col("arrived_at") < timestamp_ntz_literal(earlier_run_until)
    )
    Run(lake, "earlier").build_layers(earlier_df)

    def interrupt_after_risk_write(path: str) -> None:
        if path == lake.risk_by_region:
            raise InterruptedError(f"Stopped after {path}")

    with suppress(InterruptedError):
        Run(lake, "full", on_stored=interrupt_after_risk_write).build_layers(raw_df)

    silver_df = Run(lake, "full").build_layers(raw_df)
    return gold.read_gold(spark, lake).withColumn("silver_rows", row_count(silver_df))


def csv_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files into one raw table, parsing each with its own header."""
    raw_df = write_table(
        Deliveries.of(read_lines(spark, data_dir)).table(),
        Lake.fresh(spark).table("raw"),
    )
    return raw_df.drop("channel", "session_seconds")


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the raw data and write the result to Silver."""
    return _store_silver(spark, data_dir, Lake.fresh(spark))


def gold_risk_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranking of regions by mean risk from the stored Silver."""
    lake = Lake.fresh(spark)
    return gold.publish_risk(
        gold.mean_risk_by_region(_store_silver(spark, data_dir, lake)), lake
    )


def gold_top_three_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each address's latest sale in the stored Silver by amount and publish the top three."""
    lake = Lake.fresh(spark)
    latest_df = gold.latest_sales(_store_silver(spark, data_dir, lake))
    return gold.publish_top_sales(gold.top_sales(latest_df), lake)


def stored_layer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and Gold, then report each layer's status and row count."""
    lake = Lake.fresh(spark)
    Run(lake).build_layers(read_raw(spark, data_dir))
    return dashboard.layer_status(spark, lake)


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 rows of the stored Silver along with its total row count."""
    silver_df = _store_silver(spark, data_dir, Lake.fresh(spark))
    return dashboard.preview(silver_df.select("txn_id", *BUSINESS_COLUMNS))


def silver_write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and return the quality metrics collected during the write, as one row."""
    raw_df = read_raw(spark, data_dir)
    path = Lake.fresh(spark).silver
    metrics = store_with_metrics(raw_df, path, standard_checks())
    schema_fields = (
        f"{name} {NUMBER_TYPE if name == 'amount_sum' else 'bigint'}"
        for name in metrics
    )
    return literal_table(spark, [tuple(metrics.values())], ", ".join(schema_fields))


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files of differing schemas into one Silver table and profile its passthrough columns."""
    deliveries = Deliveries.of(read_lines(spark, data_dir))
    silver_df = write_table(
        clean(cast_integer_columns(deliveries.text_table())), Lake.fresh(spark).silver
    )
    profile_df = summarize_passthrough_columns(silver_df).join(
        deliveries.header_names(), "column_name"
    )
    return profile_df.select(
        "column_name",
        "file_count",
        "non_null_rows",
        (row_count(silver_df) - F.col("non_null_rows")).alias("null_rows"),
        "distinct_values",
    )


def silver_typed_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write well-formed lines to Silver with inferred types and profile the passthrough columns."""
    lake = Lake.fresh(spark)
    deliveries = screening.quarantine_malformed_lines(
        Deliveries.of(read_lines(spark, data_dir)), lake
    )
    write_table(
        clean(with_inferred_types(deliveries.text_table(), keep=CLEANED_COLUMNS)),
        lake.silver,
    )
    return summarize_passthrough_columns(read_table(spark, lake.silver))


def silver_local_time(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Return each transaction's date, time and UTC offset in a business time zone."""
    return with_local_time(read_raw(spark, data_dir), zone).select(
        "txn_id", "timestamp", "data_transacao", "hora_transacao", "utc_offset_seconds"
    )


def silver_partitioned_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver partitioned by transaction date and summarize each partition."""
    silver_df = _store_silver(
        spark, data_dir, Lake.fresh(spark), partition_by="data_transacao"
    )
    return silver_df.groupBy("data_transacao").agg(
        *_volume_aggregates(),
        F.min("hora_transacao").alias("first_time"),
        F.max("hora_transacao").alias("last_time"),
    )


def silver_date_range_read(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 11, 20),
    last: date = date(2023, 11, 26),
) -> DataFrame:
    """Write Silver partitioned by date and read a date range of sales using partition pruning."""
    silver_df = _store_silver(
        spark, data_dir, Lake.fresh(spark), partition_by="data_transacao"
    )
    return sales_between(silver_df, first, last).select(
        "txn_id",
        "receiving_address",
        "location_region",
        "amount",
        "data_transacao",
        "hora_transacao",
    )


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver in monthly increments and summarize it by load month and transaction date.

    The first load is initially written without being committed, to exercise failure recovery.
    """
    raw_df = read_raw(spark, data_dir)
    silver = IncrementalSilver(spark, Lake.fresh(spark).silver)
    silver.create(raw_df)
    if pending_periods := silver.pending(raw_df):
        silver.write(raw_df, pending_periods[0])
    silver.catch_up(raw_df, pending_periods)
    return (
        silver.table.read()
        .groupBy("load_month", "data_transacao")
        .agg(*_volume_aggregates())
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated transactions, upsert all changes, and return the merged table."""
    silver = KeyedSilver(spark, Lake.fresh(spark).silver)
    silver.load(get_latest_deliveries(read_raw(spark, data_dir)))
    base_version = silver.table.require_current()
    silver.merge(read_changes(spark, data_dir), new_run_name())
    merged_df = silver.with_actions(base_version)
    return merged_df.select("txn_id", "change_id", *BUSINESS_COLUMNS, "merge_action")


def silver_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply changes and then deletes to the lake; return Gold with the resulting Silver totals."""
    lake = Lake.fresh(spark)
    incremental_lake = IncrementalLake(spark, lake)
    incremental_lake.load(read_raw(spark, data_dir), read_changes(spark, data_dir))
    count_before = incremental_lake.transaction_count()
    incremental_lake.withdraw(read_deletes(spark, data_dir), "deletes")
    count_after, amount_sum = (
        incremental_lake.silver.read().agg(*_volume_aggregates()).first()
    )
    metrics = {
        "withdrawn_rows": F.lit(count_before - count_after).cast("bigint"),
        "silver_rows": F.lit(count_after).cast("bigint"),
        "silver_amount": F.lit(amount_sum).cast(NUMBER_TYPE),
    }
    return gold.read_gold(spark, lake).withColumns(metrics)


def silver_partition_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill date-partitioned Silver with all changes; compare each partition before and after."""
    silver = DatePartitionedSilver(spark, Lake.fresh(spark).silver)
    silver.load(get_latest_deliveries(read_raw(spark, data_dir)))
    before_df = silver.table.read().withColumn("is_after", F.lit(False))
    affected_dates = silver.backfill(read_changes(spark, data_dir), new_run_name())
    after_df = silver.table.read().withColumn("is_after", F.lit(True))

    is_after = F.col("is_after")
    txn_date = F.col("data_transacao").cast("string")
    is_rewritten = F.when(txn_date.isNull(), None in affected_dates).otherwise(
        txn_date.isin(*affected_dates - {None})
    )
    return (
        before_df.unionByName(after_df)
        .groupBy("data_transacao")
        .agg(
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            total(F.when(is_after, F.col("amount"))).alias("amount_after"),
        )
        .withColumn("rewritten", is_rewritten)
    )


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each transaction with its validity interval (SCD Type 2)."""
    history_df = build_version_history(
        read_raw(spark, data_dir), read_changes(spark, data_dir)
    )
    return write_table(history_df, Lake.fresh(spark).table("silver_history"))


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate weekly loads into month-partitioned Silver, compact it, and summarize each month."""
    cleaned_df = clean(read_raw(spark, data_dir))
    cleaned_df = cleaned_df.withColumn(
        "txn_month", format_year_month(F.col("data_transacao"))
    )
    table = VersionedTable(spark, Lake.fresh(spark).silver, partition_by="txn_month")
    write_files_per_load(
        table, cleaned_df, truncate_to_week(F.col("arrived_at")), "weekly-loads"
    )

    def get_file_counts(alias: str) -> DataFrame:
        sizes_df = compaction.get_partition_sizes(table)
        return sizes_df.select(
            F.col("partition").alias("txn_month"), F.col("file_count").alias(alias)
        )

    before_df = get_file_counts("files_before")
    compaction.compact(table)
    file_counts_df = join_null_safe(
        before_df, get_file_counts("files_after"), ["txn_month"]
    )
    return join_null_safe(
        table.read().groupBy("txn_month").agg(*_volume_aggregates()),
        file_counts_df,
        ["txn_month"],
    )


def gold_risk_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the mean risk per region from monthly changes; return all versions."""
    return _run_incremental_gold(spark, data_dir, IncrementalRisk).drop("score_total")


def gold_top_three_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top three latest sales from monthly changes; return all versions."""
    return _run_incremental_gold(spark, data_dir, IncrementalTopSales)


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected raw rows to separate tables and return the rejected rows."""
    lake = Lake.fresh(spark)
    split_result = quarantine.quarantine_invalid_rows(
        read_raw(spark, data_dir), standard_checks(), lake.quarantine
    )
    write_table(split_result.accepted, lake.table("accepted"))
    return split_result.rejected.select(
        "txn_id",
        "arrived_at",
        "receiving_address",
        "amount",
        "location_region",
        "risk_score",
        "reasons",
    )


def quarantine_reason_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules fail together and the total amount for each combination."""
    return quarantine.summarize_reason_overlap(
        read_raw(spark, data_dir), standard_checks()
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay source corrections against the quarantine and release the rows that become valid."""
    tables = quarantine.SilverWithQuarantine(
        spark, Lake.fresh(spark), standard_checks()
    )
    tables.load(read_raw(spark, data_dir))
    return tables.replay(read_changes(spark, data_dir), new_run_name())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver and quarantine, then reconcile daily row counts and amounts with the raw data."""
    lake = Lake.fresh(spark)
    raw_df = read_raw(spark, data_dir)
    checks = standard_checks()
    silver_df = write_table(
        clean(quarantine.split(get_latest_deliveries(raw_df), checks).accepted),
        lake.silver,
    )
    rejected_df = write_table(
        quarantine.get_latest_rejected_rows(raw_df, checks, silver_df), lake.quarantine
    )
    return reconcile(raw_df, rejected_df, silver_df, lake.table("reconciliation"))


def _volume_aggregates() -> list[Column]:
    return [F.count("*").alias("row_count"), total("amount").alias("amount_sum")]


def _store_silver(
    spark: SparkSession, data_dir: str, lake: Lake, partition_by: str | None = None
) -> DataFrame:
    return write_table(clean(read_raw(spark, data_dir)), lake.silver, partition_by)


def _run_on_deliveries(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    severity: Severity,
    screened: bool = False,
) -> RunResult:
    lines_path = table_path(data_dir, "csv_lines")
    suite_path = table_path(data_dir, "quality_suites")
    options = {"input_format": InputFormat.LINES, "declared": EXPECTED_COLUMNS}
    return run_batch(
        spark, lines_path, suite_path, lake.root, severity, screened=screened, **options
    )


def _run_incremental_gold(
    spark: SparkSession, data_dir: str, kind: type[IncrementalGold]
) -> DataFrame:
    """Apply all changes to one Gold table, using a keyed Silver with only the required columns."""
    lake = Lake.fresh(spark)
    columns = ["txn_id", "arrived_at", *kind.COLUMNS]
    silver = KeyedSilver(spark, lake.silver)
    gold_table = kind(spark, lake)
    silver.load(get_latest_deliveries(read_raw(spark, data_dir).select(columns)))
    gold_table.add(silver.read(), "base")
    apply_by_month(
        read_changes(spark, data_dir).select(*columns, *VERSION_ORDER),
        silver,
        gold_table,
    )
    return read_all_versions(gold_table)
