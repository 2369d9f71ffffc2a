"""Data quality queries over a data directory. Queries that write tables use a fresh lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import percent
from assaylake.operators.arrivals import list_arrival_periods
from assaylake.operators.cleaning import NUMBER_COLUMNS, clean
from assaylake.quality import file_checks, monitoring, profiles, validation
from assaylake.quality.reports import (
    new_run_name,
    publish_report,
    compute_report_trend,
    run_path,
    validate,
)
from assaylake.quality.rules import Suite, standard_checks
from assaylake.quality.suites import (
    find_suite,
    load_packaged_suite,
    parse_suites,
    build_rule_catalog,
)
from assaylake.sources.deliveries import Deliveries
from assaylake.sources.lake import Lake
from assaylake.sources.tables import (
    read_lines,
    read_raw,
    read_suites,
    write_table,
    write_single_file,
)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw table against the default suite and write the report and its HTML page."""
    suite = find_suite(read_suites(spark, data_dir))
    return _validate_and_store_report(read_raw(spark, data_dir), suite).select(
        "rule_no",
        "expectation_type",
        "column_name",
        "element_count",
        "missing_count",
        "unexpected_count",
        "unexpected_percent_total",
        "unexpected_percent_nonmissing",
        "observed_type",
        "success",
    )


def suite_tolerant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw table's ranges, lengths and uniqueness with ``mostly`` thresholds."""
    report_df = _validate_and_store_report(
        read_raw(spark, data_dir), load_packaged_suite(spark, "raw_tolerances")
    )
    return report_df.select(
        "rule_no",
        "mostly",
        "checked_count",
        "unexpected_count",
        percent(F.col("unexpected_count"), F.col("checked_count")).alias(
            "unexpected_percent"
        ),
        "success",
        "ignored_arguments",
    )


def suite_statistic_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned table's row count, means, median and distinct counts against bounds."""
    suite = load_packaged_suite(spark, "silver_statistics")
    report_df = _validate_and_store_report(clean(read_raw(spark, data_dir)), suite)
    return report_df.select("rule_no", "column_name", "observed_value", "success")


def quality_run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each arrival month as a separate run and compare it with the previous run."""
    raw_df = read_raw(spark, data_dir)
    report_dir = Lake.fresh(spark).quality
    suite = find_suite(read_suites(spark, data_dir))
    for period in list_arrival_periods(raw_df):
        report_df = validation.build_table_report(period.rows_of(raw_df), suite.rules)
        publish_report(report_df, suite, report_dir, period.month)
    return compute_report_trend(spark, report_dir)


def suite_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules of all suites, flagging those that cannot be run."""
    return build_rule_catalog(read_suites(spark, data_dir))


def suite_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all suites on the raw table and write one overall result per suite."""
    suites = parse_suites(read_suites(spark, data_dir))
    results_df = validation.evaluate_suites(read_raw(spark, data_dir), suites)
    path = run_path(Lake.fresh(spark).quality, "verdicts", new_run_name())
    return write_single_file(results_df, path, "suite_name")


def suite_change_impact(
    spark: SparkSession, data_dir: str, successor: str = "proposed"
) -> DataFrame:
    """Count the rows per region whose validation result would change under the successor suite."""
    suites_df = read_suites(spark, data_dir)
    current = find_suite(suites_df)
    proposed = find_suite(suites_df, successor)
    return validation.compute_suite_change_impact(
        read_raw(spark, data_dir), current, proposed, "location_region"
    )


def quality_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent unexpected values for each set and regex rule in all suites."""
    suites = parse_suites(read_suites(spark, data_dir))
    return validation.count_unexpected_values(read_raw(spark, data_dir), suites)


def quality_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily violation counts by date and flag days on which a violation rate spikes."""
    counts_df = monitoring.count_daily_violations(
        read_raw(spark, data_dir), standard_checks()
    )
    return monitoring.record_history(counts_df, f"{Lake.fresh(spark).quality}/daily")


def sampled_quality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate violation rates from a deterministic 10% sample."""
    return monitoring.estimate_violation_rates(
        read_raw(spark, data_dir), standard_checks()
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile record arrival delays per day to help size loads."""
    return monitoring.profile_arrival_delays(read_raw(spark, data_dir))


def risk_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each region's weekly risk score drift relative to its earlier weeks."""
    return monitoring.compute_score_drift(read_raw(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts within each transaction type."""
    return monitoring.find_amount_outliers(clean(read_raw(spark, data_dir)))


def quality_before_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null and invalid value counts for four columns before and after cleaning."""
    return profiles.compare_raw_and_silver(read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the raw table."""
    return profiles.profile_columns(read_raw(spark, data_dir))


def raw_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the format masks of amounts, scores and IP prefixes to inform regex rules."""
    return profiles.profile_value_patterns(
        read_raw(spark, data_dir), [*NUMBER_COLUMNS, "ip_prefix"]
    )


def numeric_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amounts and scores by cleaning outcome."""
    return profiles.audit_numeric_cleaning(read_raw(spark, data_dir))


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and flag those with conflicting versions."""
    return profiles.find_duplicate_transactions(read_raw(spark, data_dir))


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema to show where dirty data turns numeric columns into strings."""
    return file_checks.infer_column_types(Deliveries.of(read_lines(spark, data_dir)))


def csv_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each file's header with the standard export header."""
    return file_checks.detect_schema_drift(read_lines(spark, data_dir))


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write well-formed lines, then quarantine and return those with the wrong field count."""
    lake = Lake.fresh(spark)
    lines = file_checks.split_by_field_count(Deliveries.of(read_lines(spark, data_dir)))
    write_table(lines.well_formed, lake.table("lines"))
    return write_table(lines.malformed, lake.quarantine)


def csv_file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default suite on each file, using that file's own schema, and write the report."""
    rules = find_suite(read_suites(spark, data_dir)).rules
    deliveries = Deliveries.of(read_lines(spark, data_dir))
    report_df = validation.build_delivery_report(deliveries, rules, per_file=True)
    return write_table(
        report_df, run_path(Lake.fresh(spark).quality, "files", new_run_name())
    ).select(
        "file_id",
        "rule_no",
        "expectation_type",
        "column_name",
        "unexpected_count",
        "observed_type",
        "success",
    )


def csv_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery."""
    return file_checks.resent_files(read_lines(spark, data_dir))


def csv_overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each file's overlap with earlier deliveries to detect partial resends."""
    return file_checks.find_overlapping_files(
        Deliveries.of(read_lines(spark, data_dir))
    )


def _validate_and_store_report(rows: DataFrame, suite: Suite) -> DataFrame:
    subject = validation.Subject.of_table(rows, suite.rules)
    return validate(
        subject, suite, Lake.fresh(rows.sparkSession).quality, new_run_name()
    ).report
