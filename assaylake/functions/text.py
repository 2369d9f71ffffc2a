"""String expressions for CSV parsing, type inference and format masks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylake.functions.numbers import EXPONENT, MANTISSA

# Inferable types, narrowest first. A type's width is its 1-based index in this tuple.
TYPE_NAMES = ("IntegerType", "LongType", "DoubleType", "StringType")

# A comma and the following field. Possessive quantifiers keep matching linear on malformed input.
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?+)*+)'
_DOUBLE_PATTERN = rf"\A{MANTISSA}(?:{EXPONENT})?+\z"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields, preserving commas inside quotes.

    Only the few lines that contain a quote incur the cost of quote-aware parsing.
    """
    quote_aware = F.transform(_split_quoted_fields(line), _unquote)
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def field_count(line: Column) -> Column:
    """Count the fields ``split_fields`` would return, without splitting unquoted lines."""
    commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), F.size(_split_quoted_fields(line))).otherwise(
        commas + 1
    )


def null_if_empty(field: Column) -> Column:
    """Convert an empty CSV field to null."""
    return F.when(field != "", field)


def type_width(text: Column) -> Column:
    """Return the width of the narrowest type that fits the value; a column's width is the max."""
    fits_32_bits = F.shiftright(text.try_cast("bigint"), 31).isin(0, -1)
    return (
        F.when(~text.rlike(_DOUBLE_PATTERN), 4)
        .when(text.contains("."), 3)
        .when(text.isNotNull(), F.coalesce(2 - fits_32_bits.cast("int"), F.lit(3)))
    )


def type_name(width: Column) -> Column:
    """Return the type name for a width. A column with no values defaults to ``StringType``."""
    return F.element_at(
        F.lit(list(TYPE_NAMES)), F.coalesce(width, F.lit(len(TYPE_NAMES)))
    )


def to_format_mask(text: Column) -> Column:
    """Replace each run of ASCII digits with ``9`` and each run of ASCII letters with ``a``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "a")


def _split_quoted_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(field)
