"""Data quality rules and the row-level checks that determine which rows are quarantined."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from fractions import Fraction
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylake.functions.text import named

# Allowed regions in the source data, and the required risk score format.
VALID_REGIONS = ("Europe", "South America", "Asia", "Africa", "North America")
PLAIN_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

# Failure reason -> predicate that is true for a failing row and never null.
RowChecks = Mapping[str, Column]


class RuleType(StrEnum):
    """Supported rule types. Each value is the ``expectation_type`` used in suite files."""

    EXISTS = "expect_column_to_exist"
    NOT_NULL = "expect_column_values_to_not_be_null"
    IN_SET = "expect_column_values_to_be_in_set"
    MATCHES = "expect_column_values_to_match_regex"
    HAS_TYPE = "expect_column_values_to_be_in_type_list"
    NOT_IN_SET = "expect_column_values_to_not_be_in_set"
    NOT_MATCHES = "expect_column_values_to_not_match_regex"
    BETWEEN = "expect_column_values_to_be_between"
    LENGTH_BETWEEN = "expect_column_value_lengths_to_be_between"
    UNIQUE = "expect_column_values_to_be_unique"
    UNIQUE_TOGETHER = "expect_compound_columns_to_be_unique"
    ROW_COUNT = "expect_table_row_count_to_be_between"
    MEAN = "expect_column_mean_to_be_between"
    DEVIATION = "expect_column_stdev_to_be_between"
    MAXIMUM = "expect_column_max_to_be_between"
    MINIMUM = "expect_column_min_to_be_between"
    MEDIAN = "expect_column_median_to_be_between"
    SUM = "expect_column_sum_to_be_between"
    DISTINCT_COUNT = "expect_column_unique_value_count_to_be_between"
    DISTINCT_SHARE = "expect_column_proportion_of_unique_values_to_be_between"


# Rule types supported in basic suites. All others require an extended suite.
BASIC_TYPES = (
    RuleType.EXISTS,
    RuleType.NOT_NULL,
    RuleType.IN_SET,
    RuleType.MATCHES,
    RuleType.HAS_TYPE,
)
UNIQUENESS_TYPES = (RuleType.UNIQUE, RuleType.UNIQUE_TOGETHER)
# Rule types that check a column-level or table-level aggregate against bounds.
STATISTIC_TYPES = (
    RuleType.ROW_COUNT,
    RuleType.MEAN,
    RuleType.DEVIATION,
    RuleType.MAXIMUM,
    RuleType.MINIMUM,
    RuleType.MEDIAN,
    RuleType.SUM,
    RuleType.DISTINCT_COUNT,
    RuleType.DISTINCT_SHARE,
)

_REASON_SUFFIX = {
    RuleType.NOT_NULL: "null",
    RuleType.IN_SET: "invalid",
    RuleType.NOT_IN_SET: "invalid",
    RuleType.MATCHES: "format",
    RuleType.NOT_MATCHES: "format",
    RuleType.BETWEEN: "range",
    RuleType.LENGTH_BETWEEN: "length",
}


@dataclass(frozen=True)
class Rule:
    """A validation rule for a column, or for the whole table if ``column`` is None.

    ``arguments`` holds the value set, types, regex or additional columns. ``bounds`` are inclusive,
    with None meaning unbounded. ``mostly`` is the minimum fraction of checked values that must
    pass. ``ignored`` lists the arguments in the suite file that have no effect.
    """

    type: RuleType
    column: str | None
    arguments: tuple[str, ...] = ()
    bounds: tuple[float | None, float | None] = (None, None)
    mostly: Fraction = Fraction(1)
    ignored: tuple[str, ...] = field(default=(), compare=False)

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns referenced by the rule."""
        if self.type is RuleType.UNIQUE_TOGETHER:
            return self.column, *self.arguments
        return () if self.column is None else (self.column,)

    @property
    def judges_rows(self) -> bool:
        """Whether this is a row-level rule, as opposed to a schema or aggregate rule."""
        return self.type in _REASON_SUFFIX

    @property
    def judges_values(self) -> bool:
        """Whether this rule validates individual non-null values."""
        return self.judges_rows and self.type is not RuleType.NOT_NULL

    def in_bounds(self, value: Column) -> Column:
        """Return a predicate that is true for numbers in bounds, else false (including null)."""
        number, (lower, upper) = value.try_cast("double"), self.bounds
        conditions = [
            lower is None or number >= lower,
            upper is None or number <= upper,
        ]
        return reduce(and_, conditions, number.isNotNull() & ~F.isnan(number))

    def broken_by(self, value: Column | None = None) -> Column:
        """Return a predicate that is true where ``value`` violates the rule.

        ``value`` defaults to the rule's column. String comparisons are exact.
        """
        value = named(self.column) if value is None else value
        text = value.cast("string")
        match self.type:
            case RuleType.NOT_NULL:
                return value.isNull()
            case RuleType.IN_SET:
                is_valid = text.isin(*self.arguments)
            case RuleType.NOT_IN_SET:
                is_valid = ~text.isin(*self.arguments)
            case RuleType.MATCHES:
                is_valid = text.rlike(*self.arguments)
            case RuleType.NOT_MATCHES:
                is_valid = ~text.rlike(*self.arguments)
            case RuleType.BETWEEN:
                is_valid = self.in_bounds(text)
            case RuleType.LENGTH_BETWEEN:
                is_valid = self.in_bounds(F.length(text))
            case _:
                return F.lit(False)
        return value.isNotNull() & ~is_valid


@dataclass(frozen=True)
class Suite:
    """A named list of rules. A missing or invalid suite has ``problems`` instead of rules."""

    name: str
    rules: tuple[Rule, ...] = ()
    problems: tuple[str, ...] = ()

    @property
    def usable(self) -> bool:
        """Whether the suite was found and all its rules can be run."""
        return not self.problems

    def row_checks(self, columns: Collection[str] | Mapping[str, Column]) -> RowChecks:
        """Return row-level checks for ``columns``, keyed by reason, such as ``risk_score_format``.

        If ``columns`` is a mapping, each mapped expression is checked instead of the named column.
        """
        checks: dict[str, Column] = {}
        for rule in self.rules:
            if rule.judges_rows and rule.column in columns:
                reason = f"{rule.column}_{_REASON_SUFFIX[rule.type]}"
                value = columns[rule.column] if isinstance(columns, Mapping) else None
                checks[reason] = checks.get(reason, F.lit(False)) | rule.broken_by(
                    value
                )
        return checks


REGION_RULE = Rule(RuleType.IN_SET, "location_region", VALID_REGIONS)
RISK_FORMAT_RULE = Rule(RuleType.MATCHES, "risk_score", (PLAIN_NUMBER_PATTERN,))
STANDARD_RULES = {
    "address_null": Rule(RuleType.NOT_NULL, "receiving_address"),
    "region_invalid": REGION_RULE,
    "region_null": Rule(RuleType.NOT_NULL, "location_region"),
    "risk_format": RISK_FORMAT_RULE,
}


def standard_checks() -> RowChecks:
    """Return the four standard row-level checks for the raw string columns."""
    return {reason: rule.broken_by() for reason, rule in STANDARD_RULES.items()}


def fails_any_check(checks: RowChecks) -> Column:
    """Return a predicate that is true for rows that fail at least one check."""
    return reduce(or_, checks.values(), F.lit(False))


def failure_reasons(checks: RowChecks) -> Column:
    """Return the sorted, comma-separated names of failed checks; empty for a valid row."""
    return F.concat_ws(
        ",", *(F.when(checks[reason], reason) for reason in sorted(checks))
    )


def violation_counts(checks: RowChecks) -> list[Column]:
    """Return one aggregate per check that counts failing rows, aliased to the check's name."""
    return [
        F.count_if(is_violation).alias(reason)
        for reason, is_violation in checks.items()
    ]
