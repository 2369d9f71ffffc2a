"""Shared text sanitization and tokenization expressions, using built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def extract_words(text: Column | str = "text") -> Column:
    """Tokenize text into lowercase runs of letters and digits."""
    return F.regexp_extract_all(
        F.lower(sanitize_text(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
