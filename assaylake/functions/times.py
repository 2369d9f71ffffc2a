"""Date and time conversions for epoch seconds, independent of the session time zone.

Spark's formatting functions use the session time zone, even for ``timestamp_ntz``, and shift
times that fall in a daylight-saving gap. Integer arithmetic avoids this.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def valid_epoch(epoch: Column) -> Column:
    """Return epoch seconds, or null outside the years 1 to 9999 (e.g. millisecond values)."""
    seconds = epoch.try_cast("bigint")
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def epoch_to_date(epoch: Column) -> Column:
    """Convert valid epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch / DAY_SECONDS).cast("int"))


def epoch_to_hour(epoch: Column) -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch seconds."""
    return (F.pmod(epoch, DAY_SECONDS) / HOUR_SECONDS).cast("int")


def epoch_to_time(epoch: Column) -> Column:
    """Format the UTC time of day as ``HH:mm:ss``."""
    parts = (
        epoch_to_hour(epoch),
        (F.pmod(epoch, HOUR_SECONDS) / 60).cast("int"),
        F.pmod(epoch, 60),
    )
    hours, minutes, seconds = (F.lpad(part.cast("string"), 2, "0") for part in parts)
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def format_year_month(ts: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return F.substring(ts.cast("date").cast("string"), 1, 7)


def truncate_to_week(ts: Column) -> Column:
    """Return the Monday on or before a date or ``timestamp_ntz``."""
    day = ts.cast("date")
    return F.date_sub(day, F.weekday(day))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, independent of the system and session time zones."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def timestamp_to_epoch(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch seconds, rounding down."""
    midnight = F.unix_date(ts.cast("date")).cast("bigint") * DAY_SECONDS
    return midnight + F.hour(ts) * HOUR_SECONDS + F.minute(ts) * 60 + F.second(ts)


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert valid epoch seconds to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", epoch, F.lit("1970-01-01").cast("timestamp_ntz"))


def utc_offset(epoch: Column, time_zone: str) -> Column:
    """Return the UTC offset of ``time_zone`` at ``epoch``, in seconds ahead of UTC."""
    local_ts = F.convert_timezone(
        F.lit("UTC"), F.lit(time_zone), epoch_to_timestamp(epoch)
    )
    return (timestamp_to_epoch(local_ts) - epoch).cast("int")
