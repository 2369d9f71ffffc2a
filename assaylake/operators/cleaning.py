"""Row-level cleaning from Raw to Silver. Keeps all rows and passes unknown columns through."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import clean_number
from assaylake.functions.times import (
    epoch_to_date,
    epoch_to_time,
    utc_offset,
    valid_epoch,
)

NUMBER_COLUMNS = ("amount", "risk_score")
# Cleaning needs the raw strings: as a double, the prefix 172.10 would become 172.1.
CLEANED_COLUMNS = (*NUMBER_COLUMNS, "ip_prefix")


def repaired_prefix(prefix: Column) -> Column:
    """Return the network prefix as a string, with commas replaced by dots."""
    return F.replace(prefix.cast("string"), F.lit(","), F.lit("."))


def event_time() -> Column:
    """Return the transaction time in epoch seconds, or null if the timestamp is invalid."""
    return valid_epoch(F.col("timestamp"))


def clean(df: DataFrame, numbers: Sequence[str] = NUMBER_COLUMNS) -> DataFrame:
    """Parse the ``numbers`` columns, repair the prefix and add the transaction's UTC date and time.

    The new columns are ``data_transacao`` (date) and ``hora_transacao`` (``HH:mm:ss``). Steps
    whose input column is missing from ``df`` are skipped, so a job can clean only what it needs.
    """
    cleaners = dict.fromkeys(numbers, clean_number) | {"ip_prefix": repaired_prefix}
    cleaned = {
        name: func(F.col(name)) for name, func in cleaners.items() if name in df.columns
    }
    if "timestamp" in df.columns:
        epoch = event_time()
        cleaned |= {
            "data_transacao": epoch_to_date(epoch),
            "hora_transacao": epoch_to_time(epoch),
        }
    return df.withColumns(cleaned)


def with_local_time(df: DataFrame, timezone: str) -> DataFrame:
    """Set the date and time columns to local time in ``timezone``, such as ``America/Sao_Paulo``.

    Adds ``utc_offset_seconds`` to disambiguate the repeated hour when daylight saving time ends.
    """
    epoch = event_time()
    local_epoch = epoch + F.col("utc_offset_seconds")
    return df.withColumn("utc_offset_seconds", utc_offset(epoch, timezone)).withColumns(
        {
            "data_transacao": epoch_to_date(local_epoch),
            "hora_transacao": epoch_to_time(local_epoch),
        }
    )
