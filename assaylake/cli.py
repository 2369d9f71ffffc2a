"""The command line: one subcommand per job, for people and for schedulers."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from enum import IntEnum
from functools import partial

from pyspark.sql import SparkSession

from assaylake import catalog
from assaylake.plans import compaction, dashboard
from assaylake.plans.loads import IncrementalSilver
from assaylake.plans.medallion import InputFormat, Run, Severity, read_input, run_batch
from assaylake.plans.running_gold import IncrementalLake
from assaylake.quality.reports import LATEST_PAGE, new_run_name
from assaylake.quality.rules import Suite
from assaylake.quality.suites import DEFAULT_SUITE, load_suite
from assaylake.session import build_session
from assaylake.sources import files, tables
from assaylake.sources.deliveries import EXPECTED_COLUMNS
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import scratch_scope
from assaylake.sources.versioned import find_version_logs
from assaylake.streaming import feeds, gold, silver, windows

log = logging.getLogger(__name__)

# The streams over Parquet files, with the schema of their feed. The stream 'medallion' reads CSV.
_PARQUET_STREAMS = {
    "ingest": (silver.ingest, tables.RAW_SCHEMA),
    "route": (silver.route, tables.RAW_SCHEMA),
    "deduplicate": (silver.deduplicate, tables.RAW_SCHEMA),
    "corrections": (gold.follow_corrections, tables.CHANGE_SCHEMA),
    "risk": (gold.track_risk, tables.RAW_SCHEMA),
    "top-sales": (gold.track_top_sales, tables.RAW_SCHEMA),
    "quality": (windows.monitor_quality, tables.RAW_SCHEMA),
    "hourly-sales": (windows.total_hourly_sales, tables.RAW_SCHEMA),
}
# These check rows, by the standard rules unless they are given a suite.
_VALIDATING_STREAMS = ("route", "quality")


class ExitCode(IntEnum):
    """How a command ended. A wrong command line ends with 2."""

    OK = 0
    MISSING_INPUT = 1
    RULES_FAILED = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if problem := _get_usage_error(options):
        parser.error(problem)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("assaylake").setLevel(logging.INFO)
    if options.command is _list:
        return _list()
    try:
        return options.command(build_session("assaylake", dict(options.conf)), options)
    except files.MissingInputError as error:
        log.critical("%s", error)
        return ExitCode.MISSING_INPUT


def _run(spark: SparkSession, options: Namespace) -> ExitCode:
    """Validate raw input, then build Silver and both Gold tables."""
    result = run_batch(
        spark,
        options.input,
        options.suite,
        options.lake,
        options.severity,
        input_format=options.format,
        csv_options=dict(options.csv_option),
        screened=options.screened,
        suite_name=options.suite_name,
        extended_rules=options.extended_rules,
        declared=EXPECTED_COLUMNS if options.fixed_schema else (),
        run_name=options.run_name,
    )
    return ExitCode.RULES_FAILED if result.failed else ExitCode.OK


def _check(spark: SparkSession, options: Namespace) -> ExitCode:
    """Validate raw input and store the report, without touching any other table."""
    with scratch_scope(spark):
        source = read_input(
            spark, options.input, options.format, dict(options.csv_option)
        )
        suite = _load_suite_from_options(spark, options)
        outcome = Run(Lake(options.lake), options.run_name).validate(source, suite)
    return ExitCode.OK if outcome.success else ExitCode.RULES_FAILED


def _show(spark: SparkSession, options: Namespace) -> ExitCode:
    """Print the state of each layer, both Gold tables and some rows of Silver."""
    lake = Lake(files.require_input(spark, options.lake))
    status = dashboard.layer_status(spark, lake)
    status.show(truncate=False)
    ready = {row.layer for row in status.collect() if row.status == "ready"}
    for layer, path in dashboard.layer_paths(lake).items():
        if layer in ready:
            print(layer)
            dashboard.read_if_exists(spark, path).show(options.rows, truncate=40)
    if files.exists(spark, page := f"{lake.quality}/{LATEST_PAGE}"):
        print(f"Quality report: {page}")
    return ExitCode.OK


def _append(spark: SparkSession, options: Namespace) -> ExitCode:
    """Append the rows that arrived in a raw table since the last time to Silver, by date."""
    raw = tables.read_table(spark, options.input)
    loaded = IncrementalSilver(spark, Lake(options.lake).silver).catch_up(raw)
    log.info(
        "Loaded arrivals of: %s",
        ", ".join(period.month for period in loaded) or "no month",
    )
    return ExitCode.OK


def _compact(spark: SparkSession, options: Namespace) -> ExitCode:
    """Merge the small files that 'append' leaves."""
    table = IncrementalSilver(spark, Lake(options.lake).silver).table
    log.info(
        "Rewrote %d dates", len(compaction.compact(table, options.target_mb << 20))
    )
    return ExitCode.OK


def _unused(spark: SparkSession, options: Namespace) -> ExitCode:
    """Print the folders that only old table versions read. Run it while no job is writing."""
    for table in find_version_logs(spark, files.require_input(spark, options.lake)):
        for folder in table.unused_folders(options.keep):
            print(folder)
    return ExitCode.OK


def _merge(spark: SparkSession, options: Namespace) -> ExitCode:
    """Merge a table of changes into Silver by transaction id, and update both Gold tables."""
    changes = tables.read_table(spark, options.input)
    lake = IncrementalLake(spark, Lake(options.lake))
    if options.base:
        lake.load(tables.read_table(spark, options.base))
    lake.correct(changes, options.run_name)
    return ExitCode.OK


def _withdraw(spark: SparkSession, options: Namespace) -> ExitCode:
    """Apply a table of delete notices to the lake of 'merge', and update both Gold tables."""
    deletes = tables.read_table(spark, options.input)
    IncrementalLake(spark, Lake(options.lake)).withdraw(deletes, options.run_name)
    return ExitCode.OK


def _stream(spark: SparkSession, options: Namespace) -> ExitCode:
    """Run a streaming job on the files that land in the input folder."""
    lake = Lake(options.lake)
    landing = files.require_input(spark, options.input)
    suite = _load_suite_from_options(spark, options) if options.suite else None
    if options.job == "medallion":
        feed = feeds.read_csv_feed(spark, landing, options.files_per_batch)
        job = partial(gold.run_medallion, suite=suite)
    elif suite and not suite.usable:
        log.critical(
            "Suite %s cannot be used: %s", suite.name, "; ".join(suite.problems)
        )
        return ExitCode.RULES_FAILED
    else:
        job, schema = _PARQUET_STREAMS[options.job]
        feed = feeds.read_feed(spark, landing, schema, options.files_per_batch)
        job = partial(job, checks=suite.row_checks(feed.columns)) if suite else job
    job(feed, lake, every=options.every).awaitTermination()
    return ExitCode.OK


def _query(spark: SparkSession, options: Namespace) -> ExitCode:
    """Run a ready-made query on a folder of input tables."""
    with scratch_scope(spark):
        result = catalog.QUERIES[options.name](spark, options.data_dir)
        if options.save_as:
            result.write.parquet(options.save_as)
        else:
            result.show(options.rows, truncate=40)
    return ExitCode.OK


def _list() -> ExitCode:
    """List the ready-made queries."""
    for name in catalog.QUERIES:
        print(f"{name:<35}{catalog.get_query_summary(name)}")
    return ExitCode.OK


def _load_suite_from_options(spark: SparkSession, options: Namespace) -> Suite:
    return load_suite(spark, options.suite, options.suite_name, options.extended_rules)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="assaylake", description="Check, clean and report on payments."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    pairs = {
        "type": _key_and_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    arguments = {
        "input": {"help": "file, folder or glob"},
        "job": {"choices": ["medallion", *_PARQUET_STREAMS]},
        "name": {
            "choices": catalog.QUERIES,
            "metavar": "name",
            "help": "see 'assaylake list'",
        },
        "data_dir": {"help": "folder that holds the input tables as <table>.parquet"},
        "--lake": {"required": True, "help": "folder of the output tables"},
        "--suite": {"help": "JSON file, or Parquet table of suites"},
        "--suite-name": {
            "default": DEFAULT_SUITE,
            "help": "the suite to take from a table",
        },
        "--extended-rules": {
            "action": "store_true",
            "help": "allow all rule types and 'mostly'",
        },
        "--fixed-schema": {
            "action": "store_true",
            "help": "the usual columns; infer no types",
        },
        "--format": {"choices": [*map(str, InputFormat)], "default": InputFormat.CSV},
        "--csv-option": {
            **pairs,
            "help": "option of Spark's CSV reader, for an export",
        },
        "--severity": {"choices": [*map(str, Severity)], "default": Severity.WARN},
        "--screened": {
            "action": "store_true",
            "help": "skip resent files and malformed lines",
        },
        "--run-name": {
            "default": new_run_name(),
            "help": "names the report, or the batch",
        },
        "--base": {"help": "raw table to start from, if the lake is still empty"},
        "--target-mb": {"type": int, "default": compaction.TARGET_FILE_BYTES >> 20},
        "--keep": {
            "type": int,
            "default": 3,
            "help": "versions to keep; a stopped merge needs 3",
        },
        "--every": {
            "help": "such as '1 minute'; without it the job stops once it has caught up"
        },
        "--files-per-batch": {"type": int},
        "--rows": {
            "type": int,
            "default": 100,
            "help": "most rows to print of a table",
        },
        "--save-as": {
            "help": "new folder to store the result in, instead of printing it"
        },
        "--conf": {**pairs, "help": "Spark setting"},
    }

    def add(command: Callable[..., ExitCode], *names: str) -> None:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(command=command)
        for argument in (*names, "--conf"):
            subparser.add_argument(argument, **arguments[argument])

    suite = "--suite", "--suite-name", "--extended-rules"
    validation = "input", "--lake", *suite, "--format", "--csv-option", "--run-name"
    add(_run, *validation, "--severity", "--screened", "--fixed-schema")
    add(_check, *validation)
    add(_show, "--lake", "--rows")
    add(_append, "input", "--lake")
    add(_compact, "--lake", "--target-mb")
    add(_unused, "--lake", "--keep")
    add(_merge, "input", "--lake", "--base", "--run-name")
    add(_withdraw, "input", "--lake", "--run-name")
    add(_stream, "job", "input", "--lake", *suite, "--every", "--files-per-batch")
    add(_query, "name", "data_dir", "--rows", "--save-as")
    add(_list)
    return parser


def _get_usage_error(options: Namespace) -> str | None:
    """What is wrong with a combination of options that are each valid alone."""
    job = options.job if options.command is _stream else None
    validates_input = options.command in (_run, _check)
    if (validates_input or job == "medallion") and not options.suite:
        return "--suite is required"
    if job in _PARQUET_STREAMS and job not in _VALIDATING_STREAMS and options.suite:
        return f"the stream '{job}' takes no --suite"
    if validates_input and options.csv_option and options.format != InputFormat.EXPORT:
        return "--csv-option needs --format export"
    if options.command is _run and not InputFormat(options.format).has_lines:
        for option in ("screened", "fixed_schema"):
            if getattr(options, option):
                return f"--{option.replace('_', '-')} needs --format csv or lines"
    return None


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
