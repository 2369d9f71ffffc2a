"""Feature expressions for Silver rows.

Features are never null, and categories are hashed rather than indexed: unseen values need no
special handling, and no vocabulary has to be collected. Numeric features are discretized into a few
dozen bins, so that many rows share the same features and collapse into one training example.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylake.functions.numbers import signed_log_bucket
from assaylake.functions.times import epoch_to_hour
from assaylake.operators.cleaning import event_time

_HOURS_PER_DAY_PART = 3
_SCORE_BINS = 50
# The magnitude of a typical amount. Centering on it makes zero neutral for unknown amounts.
_AMOUNT_MAGNITUDE_CENTER = 8
_AMOUNT_MAGNITUDE_RADIUS = 6


def category(value: Column | str) -> Column:
    """Cast a column to string, treating null as a separate category."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.cast("string"), F.lit("(null)"))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def day_part() -> Column:
    """Return the three-hour bucket of the UTC day that contains the event time."""
    return F.floor(epoch_to_hour(event_time()) / _HOURS_PER_DAY_PART)


def payment_features() -> dict[str, Column]:
    """Return the features that describe a payment, excluding its risk score."""
    magnitude = signed_log_bucket(F.col("amount"))
    centered_magnitude = F.when(
        magnitude > 0, magnitude - _AMOUNT_MAGNITUDE_CENTER
    ).otherwise(0)
    return {
        "type": category("transaction_type"),
        "region": category("location_region"),
        "channel": category("channel"),
        "day_part": category(day_part()),
        "session_size": category(signed_log_bucket(F.col("session_seconds"))),
        "amount_size": category(magnitude),
        "amount_trend": F.least(centered_magnitude, F.lit(_AMOUNT_MAGNITUDE_RADIUS)),
    }


def score_features() -> dict[str, Column]:
    """Return the source risk score and a presence flag, as zero-filled scores carry no signal."""
    score = F.col("risk_score").cast("double")
    binned_score = F.round(clip(score / 100, 0.0, 1.0) * _SCORE_BINS) / _SCORE_BINS
    return {
        "score": F.coalesce(binned_score, F.lit(0.0)),
        "scored": category(score > 0),
    }


def location_features() -> dict[str, Column]:
    """Return the features that predict a payment's location, excluding its region."""
    return {
        "prefix": category("ip_prefix"),
        "hour": category(epoch_to_hour(event_time())),
    }
