"""Rule suite evaluation. Hundreds of rules are evaluated in a single scan of the data."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from assaylake.functions.numbers import percent
from assaylake.functions.text import TYPE_NAMES, named, type_name, type_width
from assaylake.operators.ranking import descending_order, top_per_key
from assaylake.quality import statistics
from assaylake.quality.rules import (
    STATISTIC_TYPES,
    Rule,
    RuleType,
    Suite,
    fails_any_check,
)
from assaylake.sources.deliveries import Deliveries
from assaylake.sources.tables import literal_table

# Limits the size of the query plan; additional rules are evaluated in additional scans.
_RULES_PER_SCAN = 500
_MAX_EXAMPLES = 5
# Schema of the per-rule result struct. Metrics that do not apply to a rule are null.
_RESULT_FIELD_TYPES = {
    "expectation_type": "string",
    "column_name": "string",
    "mostly": "decimal(16,15)",
    "ignored_arguments": "string",
    "present": "boolean",
    "non_null": "bigint",
    "checked": "bigint",
    "unexpected": "bigint",
    "type_name": "string",
    "type_list": "array<string>",
    "observed": "double",
    "bounds": "array<double>",
}


class Subject(NamedTuple):
    """The dataset under validation. Create one with ``of_table`` or ``of_deliveries``.

    For files parsed with per-file headers, ``is_data`` is false on header lines, ``in_header``
    varies by file, and ``types`` is None because there is no declared schema.
    """

    rows: DataFrame
    is_data: Column
    value: Mapping[str, Column]
    in_header: Mapping[str, Column]
    types: StructType | None

    @classmethod
    def of_table(
        cls, rows: DataFrame, rules: Sequence[Rule], schema: StructType | None = None
    ) -> "Subject":
        """Create a subject from a table. Type rules check ``schema`` (default: ``rows.schema``)."""
        existing_columns = set(rows.columns)
        names = _referenced_columns(rules)
        values = {
            name: named(name) if name in existing_columns else F.lit(None)
            for name in names
        }
        in_header = {name: F.lit(name in existing_columns) for name in names}
        return cls(rows, F.lit(True), values, in_header, schema or rows.schema)

    @classmethod
    def of_deliveries(cls, deliveries: Deliveries, rules: Sequence[Rule]) -> "Subject":
        """Create a subject from raw CSV text. Type rules check types inferred from all values."""
        parsed = deliveries.parse(_referenced_columns(rules))
        return cls(parsed.rows, F.col("is_data"), parsed.value, parsed.in_header, None)

    def number(self, column: str | None) -> Column:
        """Return the column for use in statistics, parsing it as a double if it is not numeric."""
        if self.types is not None and column in self.rows.columns:
            if isinstance(self.rows.schema[column].dataType, NumericType):
                return self.value[column]
        return statistics.to_finite_double(self.value.get(column, F.lit(None)))


def build_table_report(
    rows: DataFrame, rules: Sequence[Rule], schema: StructType | None = None
) -> DataFrame:
    """Return one row per rule with its metrics and pass/fail result.

    Type rules check ``schema`` (default: ``rows.schema``). Any rule on a missing column fails.
    """
    return build_report(Subject.of_table(rows, rules, schema), rules)


def build_delivery_report(
    deliveries: Deliveries, rules: Sequence[Rule], per_file: bool = False
) -> DataFrame:
    """Build a validation report on raw CSV text, either across all files or per file.

    Across all files, a column existence rule passes only if every file has the column, or enough
    files to satisfy ``mostly``; other rules see nulls where a file lacks the column. A type rule
    with ``mostly`` below 1 counts the values that do not fit its widest allowed type.
    """
    return build_report(
        Subject.of_deliveries(deliveries, rules), rules, ["file_id"] * per_file
    )


def build_report(
    subject: Subject, rules: Sequence[Rule], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``keys`` group and rule, with its metrics and a ``success`` flag."""
    metrics_df = _scan_in_batches(partial(_measure, subject, keys), rules)
    separate_pass_dfs = [
        _run_separate_pass(subject, keys, rule).withColumn("rule_no", F.lit(rule_no))
        for rule_no, rule in enumerate(rules, start=1)
        if rule.type in statistics.SEPARATE_PASS_TYPES
    ]
    if separate_pass_dfs:
        overrides = {
            "unexpected": F.coalesce("repeated", "unexpected"),
            "observed": F.coalesce("statistic", "observed"),
        }
        stats_df = reduce(DataFrame.unionByName, separate_pass_dfs)
        metrics_df = metrics_df.join(stats_df, [*keys, "rule_no"], "left").withColumns(
            overrides
        )
    return _evaluate_metrics(metrics_df, keys)


def collect_top_unexpected_values(
    subject: Subject, rules: Sequence[Rule]
) -> dict[Rule, list[str]]:
    """Collect the most frequent unexpected values of each value rule, using exact counts."""
    examples: dict[Rule, list[str]] = {rule: [] for rule in rules if rule.judges_values}
    if checks := list(examples):
        for row in sorted(
            _rank_unexpected_values(subject, checks, _MAX_EXAMPLES).collect()
        ):
            examples[checks[row.check_no]].append(row.value_text)
    return examples


def combine_file_reports(report: DataFrame) -> DataFrame:
    """Aggregate a per-file report to one row per rule. A rule must pass in every file to pass."""
    width = F.array_position(F.lit(list(TYPE_NAMES)), F.col("observed_type"))
    count_columns = ("element_count", "missing_count", "unexpected_count")
    group_keys = (
        "rule_no",
        "expectation_type",
        "column_name",
        "mostly",
        "ignored_arguments",
    )
    combined_df = report.groupBy(*group_keys).agg(
        *(F.sum(column).alias(column) for column in count_columns),
        F.max_by("observed_type", width).alias("observed_type"),
        F.bool_and("success").alias("success"),
    )
    return combined_df.withColumns(_percentages())


def evaluate_rules(rows: DataFrame, rules: Sequence[Rule]) -> dict[Rule, bool]:
    """Return pass/fail per basic rule, like ``build_table_report`` but skipping full metrics."""
    column_types = _type_names(rows.schema)
    results = {
        rule: rule.column in column_types
        and (
            rule.type is not RuleType.HAS_TYPE
            or column_types[rule.column] in rule.arguments
        )
        for rule in rules
    }
    pending_rules = [
        rule for rule, passed in results.items() if passed and rule.judges_rows
    ]
    for offset in range(0, len(pending_rules), _RULES_PER_SCAN):
        batch = pending_rules[offset : offset + _RULES_PER_SCAN]
        violation_counts = rows.agg(
            *(F.count_if(rule.broken_by()) for rule in batch)
        ).first()
        results |= {
            rule: count == 0
            for rule, count in zip(batch, violation_counts, strict=True)
        }
    return results


def evaluate_suites(rows: DataFrame, suites: Sequence[Suite]) -> DataFrame:
    """Return one summary row per suite. Rules shared between suites are evaluated once."""
    results = evaluate_rules(rows, [rule for suite in suites for rule in suite.rules])

    def summarize_suite(suite: Suite) -> tuple:
        if not suite.usable:
            return suite.name, False, None, None, None, None, False
        total = len(suite.rules)
        passed = sum(results[rule] for rule in suite.rules)
        success_percent = 100 * passed / total if total else None
        return (
            suite.name,
            True,
            total,
            passed,
            total - passed,
            success_percent,
            passed == total,
        )

    return literal_table(
        rows.sparkSession,
        [summarize_suite(suite) for suite in suites],
        "suite_name string, usable boolean, rule_count int, passed_rules int, failed_rules int, "
        "success_percent double, success boolean",
    )


def count_unexpected_values(
    rows: DataFrame, suites: Sequence[Suite], n: int = 20
) -> DataFrame:
    """Return the top ``n`` unexpected values of every set and pattern rule, with exact counts."""
    check_numbers: dict[Rule, int] = {}
    usages = [
        (
            check_numbers.setdefault(rule, len(check_numbers)),
            suite.name,
            rule_no,
            rule.column,
        )
        for suite in suites
        for rule_no, rule in enumerate(suite.rules, start=1)
        if rule.judges_values and rule.column in rows.columns
    ]
    top_df = _rank_unexpected_values(
        Subject.of_table(rows, list(check_numbers)), list(check_numbers), n
    )
    usages_df = literal_table(
        rows.sparkSession,
        usages,
        "check_no int, suite_name string, rule_no int, column_name string",
    )
    return top_df.join(usages_df, "check_no").select(
        "suite_name", "rule_no", "rank_no", "column_name", "value_text", "row_count"
    )


def compute_suite_change_impact(
    rows: DataFrame, current: Suite, proposed: Suite, by: str
) -> DataFrame:
    """Count the rows that the proposed suite would newly reject or accept, grouped by ``by``.

    The result is empty unless both suites are usable.
    """
    flagged_df = rows.where(F.lit(current.usable and proposed.usable)).select(
        by,
        fails_any_check(current.row_checks(rows.columns)).alias("rejected_now"),
        fails_any_check(proposed.row_checks(rows.columns)).alias("rejected_then"),
    )
    fails_current = F.col("rejected_now")
    fails_proposed = F.col("rejected_then")
    return flagged_df.groupBy(by).agg(
        F.count_if(~fails_current & ~fails_proposed).alias("still_accepted"),
        F.count_if(~fails_current & fails_proposed).alias("newly_rejected"),
        F.count_if(fails_current & ~fails_proposed).alias("newly_accepted"),
        F.count_if(fails_current & fails_proposed).alias("still_rejected"),
    )


def _type_names(schema: StructType) -> dict[str, str]:
    return {field.name: type(field.dataType).__name__ for field in schema}


def _referenced_columns(rules: Sequence[Rule]) -> list[str]:
    return list(dict.fromkeys(name for rule in rules for name in rule.columns))


def _scan_in_batches(
    scan: Callable[[Sequence[Rule], int], DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Call ``scan`` with each batch of rules and its start offset, and union the results."""
    offsets = range(0, max(len(rules), 1), _RULES_PER_SCAN)
    return reduce(
        DataFrame.union, (scan(rules[i : i + _RULES_PER_SCAN], i) for i in offsets)
    )


def _rank_unexpected_values(
    subject: Subject, rules: Sequence[Rule], n: int
) -> DataFrame:
    """Return each rule's top ``n`` unexpected values; ``check_no`` is the 0-based rule index."""

    def scan_batch(batch: Sequence[Rule], first: int) -> DataFrame:
        values = [subject.value[rule.column] for rule in batch]
        unexpected = (
            F.when(rule.broken_by(v), v.cast("string"))
            for rule, v in zip(batch, values)
        )
        values_df = subject.rows.select(
            F.posexplode(F.array(*unexpected).cast("array<string>"))
        )
        return (
            values_df.select(F.col("pos") + first, "col")
            .toDF("check_no", "value_text")
            .dropna()
        )

    counts_df = (
        _scan_in_batches(scan_batch, rules).groupBy("check_no", "value_text").count()
    )
    top_df = top_per_key(
        counts_df, ["check_no"], descending_order("count", "value_text"), n
    )
    return top_df.select(
        "check_no", "rank_no", "value_text", F.col("count").alias("row_count")
    )


def _measure(
    subject: Subject, keys: Sequence[str], rules: Sequence[Rule], first: int
) -> DataFrame:
    def to_struct(result_columns: dict[str, Column]) -> Column:
        return F.struct(
            *(result_columns.get(name, null_value) for name in _RESULT_FIELD_TYPES)
        )

    null_value = F.lit(None)
    fields_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in _RESULT_FIELD_TYPES.items()
    )
    results = F.array(
        *(to_struct(_rule_result_columns(subject, rule)) for rule in rules)
    )
    return (
        subject.rows.groupBy(*keys)
        .agg(F.count_if(subject.is_data), results.cast(f"array<struct<{fields_ddl}>>"))
        .toDF(*keys, "rows", "findings")
        .select(*keys, "rows", F.posexplode("findings").alias("place", "finding"))
        .select(
            *keys, "rows", (F.col("place") + first + 1).alias("rule_no"), "finding.*"
        )
    )


def _rule_result_columns(subject: Subject, rule: Rule) -> dict[str, Column]:
    """Build a rule's literal and aggregate expressions, keyed as in ``_RESULT_FIELD_TYPES``."""
    present = reduce(
        and_, (subject.in_header[name] for name in rule.columns), F.lit(True)
    )
    if subject.types is None and rule.columns:
        required_in_all_files = rule.type is RuleType.EXISTS and rule.mostly == 1
        present = (F.bool_and if required_in_all_files else F.bool_or)(
            present
        ).eqNullSafe(True)
    return {
        "expectation_type": F.lit(rule.type),
        "column_name": F.lit(rule.column),
        "mostly": F.lit(float(rule.mostly)),
        "ignored_arguments": F.lit(",".join(rule.ignored)),
        "present": present,
        **_rule_metrics(subject, rule),
    }


def _rule_metrics(subject: Subject, rule: Rule) -> dict[str, Column]:
    if rule.type in STATISTIC_TYPES:
        number = subject.number(rule.column)
        row_count = F.count_if(subject.is_data)
        bounds = F.array(*(F.lit(bound).cast("double") for bound in rule.bounds))
        return {
            "observed": statistics.statistic_aggregate(rule.type, number, row_count),
            "bounds": bounds,
        }

    value = subject.value[rule.column]
    uses_tolerance = subject.types is None and rule.mostly < 1
    if rule.type is RuleType.EXISTS:
        is_header = ~subject.is_data
        missing = ~subject.in_header[rule.column]
        counts = {
            "checked": F.count_if(is_header),
            "unexpected": F.count_if(is_header & missing),
        }
        return counts if uses_tolerance else {}
    if rule.type is RuleType.HAS_TYPE and not uses_tolerance:
        if subject.types is None:
            observed = type_name(F.max(type_width(value)))
        else:
            observed = F.lit(_type_names(subject.types).get(rule.column))
        return {"type_name": observed, "type_list": F.lit(list(rule.arguments))}

    non_null = F.count_if(
        reduce(and_, (subject.value[name].isNotNull() for name in rule.columns))
    )
    checked = (
        F.count_if(subject.is_data) if rule.type is RuleType.NOT_NULL else non_null
    )
    if rule.type is RuleType.HAS_TYPE:
        widths = [
            width for width, name in enumerate(TYPE_NAMES, 1) if name in rule.arguments
        ]
        unexpected = F.count_if(type_width(value) > max(widths, default=0))
    elif rule.judges_values:
        unexpected = F.count_if(rule.broken_by(value))
    else:
        # This is 0 for uniqueness rules, whose duplicates are counted in a separate pass.
        unexpected = checked - non_null
    return {"non_null": non_null, "checked": checked, "unexpected": unexpected}


def _run_separate_pass(subject: Subject, keys: Sequence[str], rule: Rule) -> DataFrame:
    if rule.type is RuleType.MEDIAN:
        stats = statistics.compute_median(
            subject.rows, keys, subject.number(rule.column)
        )
    else:
        values = [subject.value[name] for name in rule.columns]
        stats = statistics.compute_uniqueness_stats(
            subject.rows, keys, values, rule.type
        )
    return stats.withColumn(
        "statistic" if "repeated" in stats.columns else "repeated", F.lit(None)
    )


def _evaluate_metrics(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    present, checked, unexpected = map(F.col, ["present", "checked", "unexpected"])
    observed = F.col("observed")
    bounds = F.col("bounds")
    in_bounds = observed.between(*(F.coalesce(bounds[i], observed) for i in (0, 1)))
    passed = F.coalesce(
        checked - unexpected >= checked * F.col("mostly"),
        F.array_contains("type_list", F.col("type_name")),
        bounds.isNull() | (in_bounds & ~F.isnan(observed)).eqNullSafe(True),
    )
    has_row_counts = present & F.col("non_null").isNotNull()
    counts = {
        "element_count": F.when(has_row_counts, F.col("rows")),
        "missing_count": F.when(has_row_counts, F.col("rows") - F.col("non_null")),
        "unexpected_count": F.when(present, unexpected),
    }
    return metrics_df.withColumns(counts).select(
        *keys,
        "rule_no",
        "expectation_type",
        "column_name",
        *counts,
        *(percentage.alias(name) for name, percentage in _percentages().items()),
        F.when(present, F.col("type_name")).alias("observed_type"),
        (present & passed).alias("success"),
        F.when(present, checked).alias("checked_count"),
        F.when(present, observed).alias("observed_value"),
        F.col("mostly").cast("double"),
        "ignored_arguments",
    )


def _percentages() -> dict[str, Column]:
    unexpected = F.col("unexpected_count")
    row_count = F.col("element_count")
    skips_nulls = F.col("expectation_type") != RuleType.NOT_NULL
    return {
        "unexpected_percent_total": percent(unexpected, row_count),
        "unexpected_percent_nonmissing": F.when(
            skips_nulls, percent(unexpected, row_count - F.col("missing_count"))
        ),
    }
