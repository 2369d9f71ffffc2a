"""Column expressions for parsing, aggregating and formatting exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPE = "decimal(38,4)"
MEAN_TYPE = "decimal(38,8)"
DECIMAL_PLACES = 4

MANTISSA = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
EXPONENT = r"[eE][+-]?+[0-9]++"
INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"

_UNSIGNED_DECIMAL_PATTERN = r"\A[0-9]++\.?+[0-9]*+\z"
_NUMBER_PATTERN = rf"\A\s*+{MANTISSA}(?:{EXPONENT})?+\s*+\z"
# Matches zero with any exponent, and exponents so negative that a cast would take minutes.
_UNDERFLOW_PATTERN = rf"\A\s*+[+-]?+(?:[0.]++{EXPONENT}|[0-9]{{0,990}}+(?:\.[0-9]*+)?+[eE]-0*+[0-9]{{4,}}+)\s*+\z"


def is_none_placeholder(text: Column) -> Column:
    """Check for the source's ``none`` placeholder, case-insensitively and without trimming."""
    return text.rlike(r"(?i)\Anone\z")


def is_missing(text: Column) -> Column:
    """Check for null or the ``none`` placeholder, both of which cleaning imputes with zero."""
    return text.isNull() | is_none_placeholder(text)


def is_number(text: Column) -> Column:
    """Check for an ASCII decimal string with optional sign, exponent and surrounding whitespace."""
    return text.rlike(_NUMBER_PATTERN)


def clean_number(value: Column) -> Column:
    """The value as decimal(38,4), rounded half-up; zero if missing, null if unreadable or too big.

    The patterns keep out what a bare cast would let in, such as digits of other scripts. Plain
    digits come first, so that nearly every row is settled by one match.
    """
    text = value.cast("string")
    number = text.try_cast(NUMBER_TYPE)
    zero = F.lit(0).cast(NUMBER_TYPE)
    return (
        F.when(text.rlike(_UNSIGNED_DECIMAL_PATTERN), number)
        .when(is_missing(text), zero)
        .when(
            is_number(text),
            F.when(text.rlike(_UNDERFLOW_PATTERN), zero).otherwise(number),
        )
    )


def parse_long(text: Column) -> Column:
    """Parse an optionally signed ASCII integer as bigint; null if invalid or on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def loses_digits(text: Column) -> Column:
    """Check whether a numeric string has a non-zero digit beyond the fourth decimal place.

    The check runs on the string because no numeric type has enough precision for every input.
    """
    digits = F.translate(F.regexp_extract(text, r"[0-9.]+", 0), ".", "")
    trimmed_length = F.length(F.rtrim(digits, F.lit("0")))
    scale = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.nullif(
        F.regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1), F.lit("")
    ).cast("double")
    required_scale = (
        scale - (F.length(digits) - trimmed_length) - F.coalesce(exponent, F.lit(0.0))
    )
    return (trimmed_length > 0) & (required_scale > DECIMAL_PLACES)


def signed_log_bucket(value: Column, buckets_per_doubling: int = 1) -> Column:
    """Map a value to a signed log2 bucket. The mapping is monotonically non-decreasing."""
    number = value.cast("double")
    return (
        F.signum(number) * F.ceil(F.log2(F.abs(number) + 1) * buckets_per_doubling)
    ).cast("int")


def decimal_comma(number: Column) -> Column:
    """Format a number with exactly four decimal places and a decimal comma, e.g. ``46,6813``."""
    return F.replace(number.cast(NUMBER_TYPE).cast("string"), F.lit("."), F.lit(","))


def total(number: Column | str) -> Column:
    """Return the exact sum of a group; zero if it has no values, null only on overflow."""
    return F.when(F.count(number) == 0, F.lit(0).cast(NUMBER_TYPE)).otherwise(
        F.try_sum(number)
    )


def sum_subtotals(subtotal: Column | str) -> Column:
    """Sum partial aggregates produced by ``total``; null if any of them overflowed."""
    return F.when(F.count(subtotal) == F.count("*"), F.try_sum(subtotal))


def mean_from_total(value_total: Column, value_count: Column) -> Column:
    """Compute ``value_total / value_count`` as decimal(38,8), matching ``try_avg``.

    Dividing a decimal(38,4) keeps only six decimal places, so the quotient is computed as an
    integer scaled by 10**8. Returns null if there are no values or on overflow.
    """
    count = F.nullif(value_count, F.lit(0)).cast("decimal(19,0)")
    scale_factor = F.lit(10**8).cast("decimal(9,0)")
    remainder = value_total % count
    integer_part = F.try_divide(value_total - remainder, count).try_cast(
        "decimal(30,0)"
    )
    rounding_offset = F.when(remainder < 0, -count).otherwise(count)
    fraction = F.call_function(
        "div", remainder * scale_factor * 2 + rounding_offset, count * 2
    )
    scaled_mean = F.try_add(F.try_multiply(integer_part, scale_factor), fraction)
    return F.concat(scaled_mean.cast("string"), F.lit("e-8")).try_cast(MEAN_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute ``100 * numerator / denominator`` as a double; null if ``denominator`` is zero."""
    return F.try_divide(numerator * 100.0, denominator)
