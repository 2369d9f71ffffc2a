"""Many-to-one joins with size-aware broadcasting and hot key salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.operators.skew import HotKeyDetector, row_salt
from assaylake.sources.scratch import Staged


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(table: Staged) -> bool:
    """Return whether the table's measured size is within the session's broadcast threshold."""
    return table.size_bytes <= settings.get_broadcast_threshold(
        table.frame.sparkSession
    )


def broadcast_if_small(table: Staged) -> DataFrame:
    """Return the table with a broadcast hint if it fits. Intended for joins on unique keys."""
    return F.broadcast(table.frame) if fits_broadcast(table) else table.frame


def lookup_join(
    df: DataFrame,
    lookup: Staged,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    hot: HotKeyDetector | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key (inner, left, left_semi or left_anti).

    A small lookup table is broadcast to avoid shuffling ``df``. Otherwise, rows with hot keys are
    salted and the matching lookup row is replicated for every salt. With ``null_safe``, null keys
    match each other. Pass ``hot`` if the hot keys are already known, or can be detected more
    cheaply than by evaluating ``df``.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            join_null_safe(left, right, on, how)
            if null_safe
            else left.join(right, on, how)
        )

    if fits_broadcast(lookup):
        return join(df, F.broadcast(lookup.frame), [*keys])
    hot = HotKeyDetector(df, keys) if hot is None else hot
    if not hot:
        return join(df, lookup.frame, [*keys])
    salted = df.withColumn("_salt", hot.salt(row_salt(df)))
    replicated = lookup.frame.withColumn("_salt", hot.every_salt())
    return join(salted, replicated, [*keys, "_salt"]).drop("_salt")
