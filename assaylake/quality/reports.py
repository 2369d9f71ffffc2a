"""Persist validation results as a queryable Parquet history and an HTML report."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from html import escape
from string import Template

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.quality.rules import Rule, Suite
from assaylake.quality.validation import (
    Subject,
    collect_top_unexpected_values,
    build_report,
)
from assaylake.sources import files
from assaylake.sources.tables import literal_table, read_table, write_table

LATEST_PAGE = "latest.html"

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = (
    "rule_no int, expectation_type string, column_name string, unexpected_count bigint, "
    "unexpected_percent_total double, success boolean, run_name string"
)
_HEADINGS = {
    "rule_no": "No.",
    "success": "Verdict",
    "column_name": "Column",
    "expectation_type": "Rule",
    "arguments": "Expected",
    "element_count": "Rows",
    "missing_count": "Nulls",
    "unexpected_count": "Unexpected",
    "unexpected_percent_total": "% of rows",
    "unexpected_percent_nonmissing": "% of non-null",
    "observed_type": "Type",
    "observed_value": "Value",
    "ignored_arguments": "Ignored arguments",
    "examples": "Frequent offending values",
}
_PAGE_TEMPLATE = Template("""\
<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>Data quality: $run_name</title>
<style>
body { font-family: system-ui, sans-serif; margin: 2rem; }
table { border-collapse: collapse; }
th, td { border-bottom: 1px solid #ddd; padding: 0.4rem 0.8rem; text-align: left; }
tr.failed { background: #fdecea; }
code { background: #eee; white-space: pre-wrap; overflow-wrap: anywhere; }
</style>
</head>
<body>
<h1>Suite $suite_name $verdict</h1>
<p>Run $run_name: $passed of $rule_count rules passed.</p>
<ul>$problems</ul>
<table>
<tr>$headings</tr>
$rows
</table>
</body>
</html>
""")


@dataclass(frozen=True)
class QualityOutcome:
    """The overall result of a validation run, with its stored report and HTML page path."""

    run_name: str
    success: bool
    report: DataFrame
    page: str


def new_run_name() -> str:
    """Generate a run name from the current UTC timestamp. Names sort chronologically."""
    return f"run_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"


def run_path(report_dir: str, table: str, run_name: str) -> str:
    """Return the path of one run's partition in a report table partitioned by ``run_name``."""
    return f"{report_dir}/{table}/run_name={run_name}"


def validate(
    subject: Subject, suite: Suite, report_dir: str, run_name: str
) -> QualityOutcome:
    """Validate the entire subject against the suite and publish the report under ``run_name``."""
    return publish_report(
        build_report(subject, suite.rules), suite, report_dir, run_name, subject
    )


def publish_report(
    report_df: DataFrame,
    suite: Suite,
    report_dir: str,
    run_name: str,
    subject: Subject | None = None,
) -> QualityOutcome:
    """Write a report with one row per rule and its HTML page, logging a failure as critical.

    A missing or invalid suite counts as a failure. If the validated ``subject`` is provided, the
    columns of failed rules are rescanned to fill ``examples`` with their top unexpected values.
    """
    results = sorted(
        (row.asDict() for row in report_df.collect()), key=lambda row: row["rule_no"]
    )
    rules = [suite.rules[result["rule_no"] - 1] for result in results]
    failed_rules = [
        rule for rule, result in zip(rules, results) if not result["success"]
    ]
    examples = collect_top_unexpected_values(subject, failed_rules) if subject else {}
    for rule, result in zip(rules, results):
        result["examples"] = examples.get(rule)
        if rule.ignored:
            log.warning(
                "Rule %d ignores: %s", result["rule_no"], ", ".join(rule.ignored)
            )
    rows = [tuple(result.values()) for result in results]
    schema = f"{report_df.schema.toNullable().toDDL()}, examples array<string>"
    results_df = literal_table(report_df.sparkSession, rows, schema)
    stored_df = write_table(
        results_df.coalesce(1), run_path(report_dir, "rules", run_name)
    )
    errors = [
        *suite.problems,
        *(
            f"rule {row['rule_no']} ({row['expectation_type']}) failed on {row['column_name']}"
            for row in results
            if not row["success"]
        ),
    ]
    page_path = f"{report_dir}/pages/{run_name}.html"
    page_html = _render_html_report(results, suite, run_name, success=not errors)
    for path in (page_path, f"{report_dir}/{LATEST_PAGE}"):
        files.write_text(report_df.sparkSession, path, page_html)
    if errors:
        log.critical(
            "Suite %s failed: %s. See %s", suite.name, "; ".join(errors), page_path
        )
    else:
        log.info("Suite %s passed. See %s", suite.name, page_path)
    return QualityOutcome(run_name, not errors, stored_df, page_path)


def compute_report_trend(spark: SparkSession, report_dir: str) -> DataFrame:
    """Compare each stored rule result with the previous run, ordering runs by name.

    ``percent_change`` is in percentage points. A rule whose position in the suite, type or column
    has changed starts a new history.
    """
    path = f"{report_dir}/rules"
    if files.exists(spark, path):
        history_df = read_table(spark, path, _HISTORY_SCHEMA)
    else:
        history_df = literal_table(spark, [], _HISTORY_SCHEMA)
    window = Window.partitionBy("rule_no", "expectation_type", "column_name").orderBy(
        "run_name"
    )
    unexpected_percent = F.col("unexpected_percent_total")
    success = F.col("success")
    return history_df.select(
        "run_name",
        *history_df.drop("run_name").columns,
        (unexpected_percent - F.lag(unexpected_percent).over(window)).alias(
            "percent_change"
        ),
        (~success & F.lag(success, default=False).over(window)).alias("newly_failed"),
    )


def _render_html_report(
    results: list[dict], suite: Suite, run_name: str, success: bool
) -> str:
    def render_row(result: dict) -> str:
        values = result | {
            "arguments": _describe_expectations(suite.rules[result["rule_no"] - 1])
        }
        cells = "".join(
            f"<td>{_format_cell(values.get(column))}</td>" for column in _HEADINGS
        )
        return f'<tr class="{_format_cell(result["success"])}">{cells}</tr>'

    return _PAGE_TEMPLATE.substitute(
        run_name=escape(run_name),
        suite_name=escape(suite.name),
        verdict=_format_cell(success),
        passed=sum(result["success"] for result in results),
        rule_count=len(results),
        problems="".join(f"<li>{escape(problem)}</li>" for problem in suite.problems),
        headings="".join(f"<th>{heading}</th>" for heading in _HEADINGS.values()),
        rows="\n".join(map(render_row, results)),
    )


def _describe_expectations(rule: Rule) -> list[str]:
    labeled_bounds = zip(["at least", "at most"], rule.bounds)
    bounds = [
        f"{label} {bound:.15g}" for label, bound in labeled_bounds if bound is not None
    ]
    tolerance = [f"mostly {float(rule.mostly)}"] if rule.mostly < 1 else []
    return [*rule.arguments, *bounds, *tolerance]


def _format_cell(value: object) -> str:
    match value:
        case None:
            return ""
        case bool():
            return "passed" if value else "failed"
        case int():
            return f"{value:,}"
        case float():
            return f"{value:.3f}"
        case list():
            return " ".join(
                f"<code>&quot;{escape(item)}&quot;</code>" for item in value
            )
        case _:
            return escape(str(value))
