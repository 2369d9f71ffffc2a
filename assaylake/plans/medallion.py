"""The end-to-end batch job: raw input to a quality report, Silver and both Gold tables.

Every table is overwritten from the input alone, so an interrupted run can safely be rerun.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.text import named
from assaylake.operators.cleaning import CLEANED_COLUMNS, clean
from assaylake.plans import gold
from assaylake.plans.quarantine import quarantine_invalid_rows
from assaylake.plans.screening import screen_deliveries
from assaylake.quality.reports import (
    QualityOutcome,
    new_run_name,
    publish_report,
    run_path,
    validate,
)
from assaylake.quality.rules import RowChecks, Suite
from assaylake.quality.suites import DEFAULT_SUITE, load_suite
from assaylake.quality.validation import (
    Subject,
    combine_file_reports,
    build_delivery_report,
)
from assaylake.sources import files
from assaylake.sources.deliveries import (
    INTEGER_COLUMNS,
    Deliveries,
    map_headers_to_columns,
    read_csv_lines,
    with_inferred_types,
    cast_integer_columns,
)
from assaylake.sources.exports import Export, read_export
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import scratch_scope
from assaylake.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

RawInput = Deliveries | Export


class Severity(StrEnum):
    """How a run handles rule failures, in addition to reporting them."""

    WARN = "warn"  # publish everything
    FAIL = "fail"  # reject each file that fails a rule; an export or table is rejected entirely
    QUARANTINE = "quarantine"  # quarantine each row that fails a rule


class InputFormat(StrEnum):
    """The format of the data at a run's input path."""

    CSV = "csv"  # CSV files, each parsed with its own header
    EXPORT = "export"  # CSV files that share one header, with inferred column types
    LINES = "lines"  # raw CSV text, as a Parquet table of numbered lines
    TABLE = "table"  # a Parquet table of raw transactions

    @property
    def has_lines(self) -> bool:
        """Whether the format is read line by line, so rows have a source file and line number."""
        return self in (InputFormat.CSV, InputFormat.LINES)


@dataclass(frozen=True)
class RunResult:
    """The result of a batch run.

    ``failed`` means the caller must act: input was rejected, or the severity requires a usable
    suite and none was available. ``silver`` is None if nothing could be published, in which case
    the stored tables are unchanged. ``file_verdicts`` is set for deliveries under ``Severity.FAIL``.
    """

    quality: QualityOutcome
    silver: DataFrame | None
    failed: bool = False
    file_verdicts: DataFrame | None = None


def _log_stored(path: str) -> None:
    log.info("Stored %s", path)


@dataclass(frozen=True)
class Run:
    """A single batch run. ``on_stored`` is called with each layer's path once it is written.

    Extra columns in delivered files are stored with inferred types. Setting ``declared`` skips
    inference: Silver has the declared columns even if no file does, and extra ones stay strings.
    """

    lake: Lake
    name: str = field(default_factory=new_run_name)
    on_stored: Callable[[str], None] = _log_stored
    declared: Sequence[str] = ()

    def validate(self, source: RawInput, suite: Suite) -> QualityOutcome:
        """Validate the full input against the suite and write the report under the run's name."""
        if isinstance(source, Deliveries):
            subject = Subject.of_deliveries(source, suite.rules)
        else:
            subject = Subject.of_table(source.rows, suite.rules, source.schema)
        return validate(subject, suite, self.lake.quality, self.name)

    def publish(self, source: RawInput, suite: Suite, severity: Severity) -> RunResult:
        """Validate the input and build the layers from the data that the severity allows."""
        if severity is Severity.FAIL and isinstance(source, Deliveries):
            return self._publish_passing_files(source, suite)
        quality = self.validate(source, suite)
        is_rejected = severity is Severity.FAIL and not quality.success
        if is_rejected or (severity is Severity.QUARANTINE and not suite.usable):
            return RunResult(quality, None, failed=True)
        quarantine_suite = suite if severity is Severity.QUARANTINE else None
        if isinstance(source, Deliveries):
            return RunResult(quality, self._build_from_files(source, quarantine_suite))
        checks = quarantine_suite and quarantine_suite.row_checks(source.rows.columns)
        return RunResult(quality, self.build_layers(source.rows, checks))

    def build_layers(
        self,
        raw_df: DataFrame,
        checks: RowChecks | None = None,
        cast_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Overwrite Silver with the cleaned rows, then Gold from the stored Silver; return Silver.

        Rows that fail any of the ``checks`` overwrite the quarantine unmodified; ``cast_columns``
        applies only to the valid rows. Without checks, an existing quarantine is truncated. If
        ``raw_df`` lacks a column that Gold needs, ``MissingInputError`` is raised before any write.
        """
        input_columns = {name.casefold() for name in raw_df.columns}
        if missing_columns := [
            name for name in gold.REQUIRED_SILVER_COLUMNS if name not in input_columns
        ]:
            raise files.MissingInputError(
                f"The input lacks the columns {', '.join(missing_columns)}."
            )
        if checks is not None or files.exists(
            raw_df.sparkSession, self.lake.quarantine
        ):
            raw_df = quarantine_invalid_rows(
                raw_df, checks or {}, self.lake.quarantine
            ).accepted
        silver_df = write_table(clean(cast_columns(raw_df)), self.lake.silver)
        self.on_stored(self.lake.silver)
        gold.publish_risk(gold.mean_risk_by_region(silver_df), self.lake)
        self.on_stored(self.lake.risk_by_region)
        gold.publish_top_sales(gold.top_sales(gold.latest_sales(silver_df)), self.lake)
        self.on_stored(self.lake.top_sales)
        return silver_df

    def _build_from_files(
        self, deliveries: Deliveries, quarantine_suite: Suite | None
    ) -> DataFrame:
        def cast_columns(df: DataFrame) -> DataFrame:
            if not self.declared:
                df = with_inferred_types(df, keep=(*CLEANED_COLUMNS, *INTEGER_COLUMNS))
            return cast_integer_columns(df)

        raw_df = deliveries.text_table(self.declared)
        columns_by_header = {
            header: named(column)
            for header, column in map_headers_to_columns(raw_df).items()
        }
        return self.build_layers(
            raw_df,
            quarantine_suite and quarantine_suite.row_checks(columns_by_header),
            cast_columns,
        )

    def _publish_passing_files(self, deliveries: Deliveries, suite: Suite) -> RunResult:
        report_df = build_delivery_report(deliveries, suite.rules, per_file=True)
        report_df = write_table(
            report_df, run_path(self.lake.quality, "files", self.name)
        )
        quality = publish_report(
            combine_file_reports(report_df), suite, self.lake.quality, self.name
        )
        file_results_df = _summarize_file_results(deliveries, report_df, suite)
        file_results_df = write_table(
            file_results_df, run_path(self.lake.quality, "file_verdicts", self.name)
        )

        valid_deliveries = deliveries.without(
            file_results_df.where(~F.col("published"))
        )
        rejected_count = deliveries.headers.rows - valid_deliveries.headers.rows
        if rejected_count:
            log.critical("Run %s: %d files were refused", self.name, rejected_count)
        silver_df = (
            self._build_from_files(valid_deliveries, None)
            if valid_deliveries.headers.rows
            else None
        )
        return RunResult(
            quality, silver_df, rejected_count > 0 or not suite.usable, file_results_df
        )


def run_batch(
    spark: SparkSession,
    input_path: str,
    suite_path: str,
    output_path: str,
    severity: Severity | str = Severity.WARN,
    *,
    input_format: InputFormat | str = InputFormat.CSV,
    csv_options: Mapping[str, str] | None = None,
    screened: bool = False,
    suite_name: str = DEFAULT_SUITE,
    extended_rules: bool = False,
    declared: Sequence[str] = (),
    run_name: str | None = None,
) -> RunResult:
    """Validate the raw input, then overwrite Silver and build Gold from the stored Silver.

    ``input_path`` is a file, directory or glob. If it is missing, ``MissingInputError`` is raised
    before anything is written. A ``screened`` run excludes duplicate files and malformed lines.
    """
    severity = Severity(severity)
    run = Run(Lake(output_path), run_name or new_run_name(), declared=declared)
    if screened and not InputFormat(input_format).has_lines:
        raise ValueError("Only input that is read line by line can be screened.")
    with scratch_scope(spark):
        source = read_input(spark, input_path, input_format, csv_options)
        suite = load_suite(spark, suite_path, suite_name, extended_rules)
        return run.publish(
            screen_deliveries(source, run.lake) if screened else source, suite, severity
        )


def read_input(
    spark: SparkSession,
    path: str,
    input_format: InputFormat | str,
    csv_options: Mapping[str, str] | None = None,
) -> RawInput:
    """Read a run's input. ``csv_options`` are Spark CSV reader options, valid only for exports."""
    input_format = InputFormat(input_format)
    if csv_options and input_format is not InputFormat.EXPORT:
        raise ValueError("CSV options apply only to the format 'export'.")
    match input_format:
        case InputFormat.CSV:
            return Deliveries.of(read_csv_lines(spark, path))
        case InputFormat.LINES:
            return Deliveries.of(read_table(spark, path))
        case InputFormat.EXPORT:
            return read_export(spark, path, **(csv_options or {}))
        case InputFormat.TABLE:
            df = read_table(spark, path)
            return Export(df, df.schema)


def _summarize_file_results(
    deliveries: Deliveries, report_df: DataFrame, suite: Suite
) -> DataFrame:
    failure_counts_df = report_df.where(~F.col("success")).groupBy("file_id").count()
    failed_rules = F.when(F.lit(suite.usable), F.coalesce("count", F.lit(0))).cast(
        "int"
    )
    return deliveries.headers.frame.join(failure_counts_df, "file_id", "left").select(
        "file_id",
        "data_lines",
        failed_rules.alias("failed_rules"),
        failed_rules.eqNullSafe(0).alias("published"),
    )
