"""Suggest a rule suite by profiling historical deliveries.

Historical data is dirty, so a rule only has to hold for nearly all of it to be suggested.
Outliers are then counted as violations rather than accepted as valid, and each rule tolerates a
slightly higher failure rate than was observed. The result is therefore an extended suite.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import is_none_placeholder
from assaylake.functions.text import TYPE_NAMES, to_format_mask, type_width
from assaylake.operators.joins import lookup_join
from assaylake.quality.rules import Rule, RuleType
from assaylake.sources.deliveries import Deliveries
from assaylake.sources.scratch import Staged, materialize, scratch_scope, stage
from assaylake.sources.tables import literal_table

# A column is categorical if it is covered by values with at least this relative frequency.
_MIN_VALUE_FREQUENCY = 0.005
_MIN_ROWS_PER_VALUE = 5
# A suggested regex combines the patterns with at least this relative frequency.
_MIN_PATTERN_FREQUENCY = 0.02
# A rule tolerates its observed failure rate plus this many standard errors and a fixed margin.
_STANDARD_ERRORS = 3
_MIN_TOLERANCE = 0.005
_LONG_WIDTH = TYPE_NAMES.index("LongType") + 1


class Suggestion(NamedTuple):
    """A suggested rule with its pass rate (``support``) over ``evidence`` past files or values."""

    rule: Rule
    support: float
    evidence: int


def suggest_rules(deliveries: Deliveries, min_support: float = 0.9) -> list[Suggestion]:
    """Suggest existence, not-null, type, value set and regex rules for columns in most files."""
    spark = deliveries.lines.sparkSession
    total_files = deliveries.headers.rows
    common_columns_df = deliveries.header_names().where(
        F.col("file_count") >= min_support * total_files
    )
    columns = sorted(common_columns_df.collect())
    if not columns:
        return []
    with scratch_scope(spark):
        values_df = materialize(
            _value_counts(deliveries, [column.column_name for column in columns])
        )
        totals = stage(_count_type_matches(values_df))
        type_counts = dict(totals.frame.collect())
        # Exclude the source's null placeholder so that no rule allows it, however frequent it is.
        non_placeholder_df = values_df.where(~is_none_placeholder(F.col("value")))
        frequent_values = _collect_frequent_values(
            non_placeholder_df, ["value", "shape"], totals, _MIN_VALUE_FREQUENCY
        )
        frequent_patterns = _collect_frequent_values(
            non_placeholder_df, ["shape"], totals, _MIN_PATTERN_FREQUENCY
        )

    suggestions = []
    for name, file_count, line_count in columns:
        suggestions.append(
            _build_suggestion(RuleType.EXISTS, name, (), file_count, total_files)
        )
        if name not in type_counts:
            continue
        if type_counts[name][-1] >= min_support * line_count:
            suggestions.append(
                _build_suggestion(
                    RuleType.NOT_NULL, name, (), type_counts[name][-1], line_count
                )
            )
        profile = (
            type_counts[name],
            frequent_values.get(name, []),
            frequent_patterns.get(name, []),
        )
        suggestions.extend(_suggest_value_rules(name, *profile, min_support))
    return [_with_tolerance(suggestion, total_files) for suggestion in suggestions]


def suite_to_json(name: str, rules: Sequence[Rule]) -> str:
    """Serialize the rules as a JSON expectation suite."""

    def to_expectation(rule: Rule) -> dict:
        arguments = {
            RuleType.IN_SET: {"value_set": rule.arguments},
            RuleType.HAS_TYPE: {"type_list": rule.arguments},
            RuleType.MATCHES: {"regex": "".join(rule.arguments)},
        }.get(rule.type, {})
        if rule.mostly < 1:
            arguments["mostly"] = float(rule.mostly)
        return {
            "expectation_type": rule.type,
            "kwargs": {"column": rule.column, **arguments},
        }

    suite = {
        "expectation_suite_name": name,
        "expectations": [to_expectation(rule) for rule in rules],
    }
    return json.dumps(suite, indent=2, ensure_ascii=False)


def suggestions_to_df(
    spark: SparkSession, suggestions: Sequence[Suggestion]
) -> DataFrame:
    """Return the suggestions in the rule catalog schema, with their tolerance and support."""
    rows = [
        (rule_no, rule.type.value, rule.column, "|".join(rule.arguments) or None)
        + (float(rule.mostly), support, sample_size)
        for rule_no, (rule, support, sample_size) in enumerate(suggestions, start=1)
    ]
    return literal_table(
        spark,
        rows,
        "rule_no int, expectation_type string, column_name string, argument string, "
        "mostly double, support double, evidence bigint",
    )


def _build_suggestion(
    rule_type: RuleType,
    column: str,
    arguments: Sequence[str],
    pass_count: int,
    sample_size: int,
) -> Suggestion:
    return Suggestion(
        Rule(rule_type, column, tuple(arguments)), pass_count / sample_size, sample_size
    )


def _with_tolerance(suggestion: Suggestion, file_count: int) -> Suggestion:
    """Set ``mostly`` using a margin based on the file count, since failures cluster by file."""
    _, support, sample_size = suggestion
    # Agresti-Coull adjustment: a small sample without failures does not imply a zero failure rate.
    pass_rate = (support * sample_size + _STANDARD_ERRORS**2 / 2) / (
        sample_size + _STANDARD_ERRORS**2
    )
    margin = (
        _STANDARD_ERRORS * math.sqrt(pass_rate * (1 - pass_rate) / file_count)
        + _MIN_TOLERANCE
    )
    mostly = Fraction(max(math.floor(1000 * (support - margin)), 0), 1000)
    return suggestion._replace(rule=replace(suggestion.rule, mostly=mostly))


def _suggest_value_rules(
    column: str,
    type_counts: list[int],
    values: list[Row],
    patterns: list[Row],
    min_support: float,
) -> Iterator[Suggestion]:
    non_null_count = type_counts[-1]
    min_matches = min_support * non_null_count
    # The type must fit every frequent pattern. Integers use at least LongType to allow for growth.
    width = max(
        (max(row.width, _LONG_WIDTH) for row in patterns), default=len(TYPE_NAMES)
    )
    if type_counts[width - 1] >= min_matches:
        types = TYPE_NAMES[:width] if width < len(TYPE_NAMES) else TYPE_NAMES[-1:]
        yield _build_suggestion(
            RuleType.HAS_TYPE, column, types, type_counts[width - 1], non_null_count
        )

    pattern_counts = {row.shape: row.rows for row in patterns}
    # Matching on pattern also excludes frequent placeholders, such as '0' in a column of names.
    min_rows = max(_MIN_ROWS_PER_VALUE, _MIN_VALUE_FREQUENCY * non_null_count)
    allowed = {
        v.value: v.rows
        for v in values
        if v.rows >= min_rows and v.shape in pattern_counts
    }
    if sum(allowed.values()) >= min_matches:
        yield _build_suggestion(
            RuleType.IN_SET,
            column,
            sorted(allowed),
            sum(allowed.values()),
            non_null_count,
        )
    elif sum(pattern_counts.values()) >= min_matches:
        regex = f"^({'|'.join(pattern_counts)})$"
        yield _build_suggestion(
            RuleType.MATCHES,
            column,
            [regex],
            sum(pattern_counts.values()),
            non_null_count,
        )


def _value_counts(deliveries: Deliveries, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values, adding their regex (``shape``) and type ``width``."""
    parsed = deliveries.parse(columns)
    cells = F.posexplode(F.array(*parsed.value.values())).alias("place", "value")
    counts_df = parsed.rows.select(cells).dropna().groupBy("place", "value").count()
    return counts_df.select(
        F.get(F.lit(list(columns)), "place").alias("column_name"),
        "value",
        _infer_regex(F.col("value")).alias("shape"),
        type_width(F.col("value")).alias("width"),
        F.col("count").alias("rows"),
    )


def _count_type_matches(values_df: DataFrame) -> DataFrame:
    """Count the values that fit each type, per column. The last type accepts all values."""
    type_counts = (
        F.sum(F.when(F.col("width") <= width, F.col("rows")).otherwise(0))
        for width in range(1, len(TYPE_NAMES) + 1)
    )
    return values_df.groupBy("column_name").agg(F.array(*type_counts).alias("fitting"))


def _collect_frequent_values(
    values_df: DataFrame, keys: list[str], totals: Staged, min_frequency: float
) -> dict[str, list[Row]]:
    """Collect the frequent combinations of ``keys``, at most ``1 / min_frequency`` per column."""
    aggregates = F.sum("rows").alias("rows"), F.max("width").alias("width")
    counts_df = lookup_join(
        values_df.groupBy("column_name", *keys).agg(*aggregates),
        totals,
        ["column_name"],
    )
    frequent_df = counts_df.where(
        F.col("rows") >= F.element_at("fitting", -1) * min_frequency
    )
    rows_by_column: dict[str, list[Row]] = {}
    for row in sorted(frequent_df.collect(), key=lambda row: (-row.rows, row[keys[0]])):
        rows_by_column.setdefault(row.column_name, []).append(row)
    return rows_by_column


def _infer_regex(text: Column) -> Column:
    """Infer a regex that matches strings with the same format as ``text``.

    An identifier keeps its letter prefix and its number of hex digits. In other strings, runs of
    digits and letters become character classes and everything else is matched literally.
    """
    id_pattern = r"\A([g-z]+)([0-9a-f]{8,})\z"
    prefix, digits = (F.regexp_extract(text, id_pattern, group) for group in (1, 2))
    id_regex = F.concat(prefix, F.lit("[0-9a-f]{"), F.length(digits), F.lit("}"))
    escaped = F.regexp_replace(to_format_mask(text), r"[\\.^$|?*+()\[\]{}]", r"\\$0")
    with_letters = F.replace(escaped, F.lit("a"), F.lit("[A-Za-z]+"))
    generic_regex = F.replace(with_letters, F.lit("9"), F.lit("[0-9]+"))
    return F.when(text.rlike(id_pattern), id_regex).otherwise(generic_regex)
