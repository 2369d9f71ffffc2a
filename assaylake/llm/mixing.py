"""Sample sources to target mixture weights, using hash thresholds to avoid a sort.

Each source's target consists of a number of full passes plus a remainder, which is filled by the
documents whose id hashes below a threshold. The threshold is found with successive histograms of
word counts by hash bucket, each refining only the bucket where the previous one exhausted the
budget. All budgets use the same hashes, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.joins import join_null_safe, lookup_join
from assaylake.operators.ordered import rank_all
from assaylake.operators.skew import HotKeyDetector
from assaylake.sources.scratch import Staged, materialize, stage

_HASH_BITS = 60
_BITS_PER_LEVEL = 12
_PLAN_COLUMNS = ["source", "budget", "source_size", "target", "passes"]


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, in code point order with nulls last."""
    sources = rank_all(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", weights[(F.col("place") - 1) % len(cycle)].alias("weight")
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan giving the number of copies of each document under one or more budgets.

    A null source is treated as a regular source. Sources without a positive weight are not sampled.
    Null or empty text has size 0. Duplicate rows are counted separately, and rows of one source
    with equal or null ids are included or excluded together. An empty corpus yields an empty mix.
    """

    sizes: DataFrame
    thresholds: Staged
    budgets: Sequence[float]
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_passes: int = 3,
        seed: int = 0,
    ) -> "Mix":
        """Allocate each budget, a multiple of the corpus word count, to sources by ``weights``.

        Targets are capped at ``max_passes`` times the source size, and the excess is redistributed
        to the other sources. A source's sampled word count differs from its target by at most half
        a document plus half a word.
        """
        sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
        totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        source_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
        weighted = join_null_safe(totals, source_weights, ["source"], "left")
        sources = materialize(
            weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        targets = (
            _allocate_budget(sources, budget, max_passes) for budget in set(budgets)
        )
        return cls(
            sizes,
            _find_sampling_thresholds(sizes, reduce(DataFrame.union, targets), seed),
            budgets,
            seed,
        )

    def decisions(self) -> DataFrame:
        """Return ``copies``, words ``taken`` and the source ``target`` per document and budget."""
        return self._decide(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "source",
            "budget",
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Sample ``docs`` for ``budget``, emitting one row per copy and preserving all columns."""
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {list(self.budgets)} only."
            )
        decisions = self._decide(
            docs.select("doc_id", "source", F.struct("*").alias("row"))
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return (
            decisions.where(F.col("budget") == budget)
            .select("row", repeats)
            .select("row.*")
        )

    def _decide(self, df: DataFrame) -> DataFrame:
        extra_copy = (_hash(self.seed) < F.col("threshold")).cast("bigint")
        joined = lookup_join(df, self.thresholds, ["source"], null_safe=True)
        return joined.withColumn("copies", F.col("passes") + extra_copy)


def _hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return F.shiftrightunsigned(hashed, 64 - _HASH_BITS)


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until uncapped sources absorb the rest."""
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = size * max_passes
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * level > capacity
        remaining_budget = F.sum(size) * budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        words_per_weight = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        capped_count, next_level = sources.agg(
            F.count_if(is_capped), words_per_weight
        ).first()
        if capped_count == prev_capped_count or next_level is None:
            break
        level = max(level, next_level)
        prev_capped_count = capped_count
    target = F.least(weight * level, capacity.cast("double")).alias("target")
    return sources.select("source", F.lit(float(budget)).alias("budget"), size, target)


def _find_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, seed: int
) -> Staged:
    """Compute the full ``passes`` and the partial pass's hash ``threshold`` per source and budget.

    Until a search converges, ``threshold`` is the start of its boundary bucket and ``wanted`` is
    the number of words still to be sampled from that bucket.
    """
    target_words = F.round("target").cast("bigint")
    source_size = F.greatest("source_size", F.lit(1))
    initial_state = {
        "passes": F.call_function("div", target_words, source_size),
        "threshold": F.lit(0).cast("bigint"),
        "wanted": target_words % source_size,
    }
    levels = [stage(targets.withColumns(initial_state))]
    hashed = sizes.where("size > 0").select("source", "size", _hash(seed).alias("hash"))
    hot_keys = HotKeyDetector(hashed, ["source"])
    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        active_searches = stage(levels[-1].frame.where("wanted > 0"))
        if not active_searches.rows:
            break
        candidates = lookup_join(
            hashed, active_searches, ["source"], null_safe=True, hot=hot_keys
        )
        levels.append(stage(_refine_boundary_buckets(candidates, shift)))
    return stage(Staged.union(*levels).frame.where("wanted = 0").drop("wanted"))


def _refine_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Split each boundary bucket and keep the sub-bucket where the running total exceeds ``wanted``."""
    offset = F.col("hash") - F.col("threshold")
    histogram = (
        candidates.where(F.shiftright(offset, shift + _BITS_PER_LEVEL) == 0)
        .groupBy(*_PLAN_COLUMNS, "wanted", F.shiftright("hash", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
    )
    words, remaining = F.col("words"), F.col("left")
    preceding_words = (
        F.sum(words).over(Window.partitionBy("source", "budget").orderBy("bucket"))
        - words
    )
    boundary = histogram.withColumn("left", F.col("wanted") - preceding_words).where(
        (remaining >= 0) & (remaining < words)
    )
    # A bucket with a single hash cannot be split, so include it if that is closer to the target.
    is_single_hash = F.col("low") == F.col("high")
    nearest_threshold = F.col("low") + (2 * remaining > words).cast("bigint")
    return boundary.select(
        *_PLAN_COLUMNS,
        F.when(is_single_hash, nearest_threshold)
        .otherwise(F.shiftleft("bucket", shift))
        .alias("threshold"),
        F.when(is_single_hash, 0).otherwise(remaining).alias("wanted"),
    )
