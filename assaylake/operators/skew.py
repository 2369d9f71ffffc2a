"""Hot key detection and salting for skewed data."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.functions.text import named

_SAMPLED_ROWS_PER_HOT_KEY = 30
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4


def row_salt(df: DataFrame) -> Column:
    """Return a per-row hash for salting that, unlike a random value, is stable across retries.

    Hashes the int, bigint and string columns, plus the partition id to spread exact duplicates.
    """
    hash_cols = [
        named(name) for name, dtype in df.dtypes if dtype in ("int", "bigint", "string")
    ]
    return F.xxhash64(F.spark_partition_id(), *hash_cols)


class HotKeyDetector:
    """Lazily samples a DataFrame to detect keys frequent enough to overload a task.

    Detection only selects between two exact strategies for processing a key, so sampling errors
    and hash collisions affect performance but never correctness.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        # Cast the keys because equal numbers of different types hash differently.
        typed_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
        self._hash = F.xxhash64(F.lit(0), *typed_keys)
        self._salt_count = _SALTS_PER_TASK * settings.get_shuffle_partitions(
            rows.sparkSession
        )

    @cached_property
    def _hashes(self) -> list[int]:
        threshold = settings.get_hot_key_threshold(self._rows.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample = self._rows.select(self._hash.alias("hash")).sample(fraction, seed=0)
        frequent = (
            sample.rollup("hash").count().where(F.col("count") >= fraction * threshold)
        )
        # At most _salt_count keys can reach rows_per_salt. The null-hash row is the rollup total.
        counts = dict(frequent.orderBy(F.desc("count")).take(self._salt_count + 1))
        rows_per_salt = counts.pop(None, 0) / self._salt_count
        return [
            key_hash for key_hash, count in counts.items() if count >= rows_per_salt
        ]

    def __bool__(self) -> bool:
        return bool(self._hashes)

    @cached_property
    def matches(self) -> Column:
        """Predicate matching rows with a hot key, in any DataFrame with the same key columns."""
        return self._hash.isin(self._hashes)

    def salt(self, row_hash: Column) -> Column:
        """Return a salt derived from ``row_hash`` for hot keys, and 0 for all other keys."""
        return F.when(
            self.matches, F.pmod(row_hash, self._salt_count).cast("int")
        ).otherwise(0)

    def every_salt(self) -> Column:
        """Explode each row on the other side of a salted join into one row per salt of its key."""
        max_salt = F.when(self.matches, self._salt_count - 1).otherwise(0)
        return F.explode(F.sequence(F.lit(0), max_salt))
