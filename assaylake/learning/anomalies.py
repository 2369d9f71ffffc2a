"""Unsupervised anomaly detection for transactions, including those that pass every rule.

The model is a table of conditional frequencies: how often each feature value occurs in its context,
such as an amount bucket given the transaction type. A value's surprisal is its negative log
frequency, from which the context's entropy is subtracted; sparse contexts are smoothed toward the
feature's marginal distribution. A rare context adds its own surprisal, and a row's score is the sum
over its features. A row can score high on a rare combination of individually valid values.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import signed_log_bucket
from assaylake.learning.features import category, clip, day_part
from assaylake.operators.arrivals import arrival_delay
from assaylake.operators.joins import lookup_join
from assaylake.operators.skew import HotKeyDetector
from assaylake.sources.scratch import materialize, stage

_SCORE_BIN_WIDTH = 10
# Pseudo-observations added to each context, following the feature's marginal distribution.
_SMOOTHING_PSEUDOCOUNT = 20.0


def _contextual_features() -> dict[str, tuple[Column, Column]]:
    """Map each feature name, of the form value_for_context, to (context, value) string columns."""
    score_bin = F.floor(
        clip(F.col("risk_score").cast("double"), -1, 101) / _SCORE_BIN_WIDTH
    )
    pairs = {
        "amount_for_type": ("transaction_type", signed_log_bucket(F.col("amount"))),
        "score_for_type": ("transaction_type", score_bin),
        "type_for_channel": ("channel", "transaction_type"),
        "session_for_channel": ("channel", signed_log_bucket(F.col("session_seconds"))),
        "delay_for_channel": ("channel", signed_log_bucket(arrival_delay())),
        "region_for_prefix": ("ip_prefix", "location_region"),
        "hour_for_region": ("location_region", day_part()),
    }
    return {feature: tuple(map(category, pair)) for feature, pair in pairs.items()}


def fit_anomaly_model(silver_df: DataFrame) -> DataFrame:
    """Compute the row count and ``surprise`` in bits per ``trait``, ``context`` and ``value``."""
    feature_structs = [
        F.struct(
            F.lit(feature).alias("trait"),
            context.alias("context"),
            value.alias("value"),
        )
        for feature, (context, value) in _contextual_features().items()
    ]
    features_df = silver_df.select(F.inline(F.array(*feature_structs)))
    counts_df = materialize(
        features_df.groupBy(*features_df.columns).agg(F.count("*").alias("rows"))
    )

    context_stats = stage(
        counts_df.groupBy("trait", "context").agg(
            *_entropy_aggregates("rows", "in_context")
        )
    )
    feature_stats = stage(
        context_stats.frame.groupBy("trait").agg(
            *_entropy_aggregates("in_context", "in_all")
        )
    )
    value_counts = stage(
        counts_df.groupBy("trait", "value").agg(F.sum("rows").alias("with_value"))
    )
    joined_df = lookup_join(
        lookup_join(counts_df, context_stats, ["trait", "context"]),
        value_counts,
        ["trait", "value"],
    )

    def leave_one_out(count_col: str) -> Column:
        # Exclude the row itself so that it does not inflate its own frequency.
        return F.col(count_col) - 1

    def marginal_frequency(count_col: str) -> Column:
        return (leave_one_out(count_col) + 1 / F.col("in_all")) / F.col("in_all")

    prior_count = _SMOOTHING_PSEUDOCOUNT * marginal_frequency("with_value")
    probability = (leave_one_out("rows") + prior_count) / (
        leave_one_out("in_context") + _SMOOTHING_PSEUDOCOUNT
    )
    value_surprisal = -F.log2(probability) - F.col("bits_in_context")
    context_surprisal = (
        -F.log2(marginal_frequency("in_context")) - F.col("bits_in_all")
    ) / _count_features_sharing_context()
    surprisal = sum(
        F.greatest(term, F.lit(0.0)) for term in (value_surprisal, context_surprisal)
    )
    return lookup_join(joined_df, feature_stats, ["trait"]).select(
        *counts_df.columns, surprisal.alias("surprise")
    )


def _count_features_sharing_context() -> Column:
    """Count the features that share this row's context, so its surprisal is added only once."""
    contexts = {
        feature: feature.partition("_for_")[2] for feature in _contextual_features()
    }
    feature_counts = Counter(contexts.values())
    return F.coalesce(
        *(F.when(F.col("trait") == f, feature_counts[c]) for f, c in contexts.items())
    )


def _entropy_aggregates(count_col: str, name: str) -> list[Column]:
    """Return aggregates for the sum of ``count_col`` and its entropy (expected surprisal)."""
    entropy = F.log2(F.sum(count_col)) - F.sum(
        F.col(count_col) * F.log2(count_col)
    ) / F.sum(count_col)
    return [F.sum(count_col).alias(name), entropy.alias(f"bits_{name}")]


def score_anomalies(silver_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add each row's ``anomaly_score`` and its highest-scoring feature as ``main_reason``."""
    # A single hashed join key keeps the chained lookups small enough for the JVM to compile.
    model_key = F.xxhash64("trait", "context", "value").alias("_cell")
    surprisals = stage(model_df.select(model_key, F.col("surprise").alias("_found")))
    # Unseen combinations score higher than any combination in the model.
    unseen_score = (surprisals.frame.agg(F.max("_found")).first()[0] or 0.0) + 1
    # If the lookups shuffle, the source partition ID keeps exact duplicates spread out in each one.
    scored_df = silver_df.withColumn("_first_task", F.spark_partition_id())
    feature_scores = {}
    for feature, (context, value) in _contextual_features().items():
        join_key = F.xxhash64(F.lit(feature), context, value).alias("_cell")
        hot_keys = HotKeyDetector(silver_df.select(join_key), ["_cell"])
        joined_df = lookup_join(
            scored_df.select("*", join_key), surprisals, ["_cell"], "left", hot=hot_keys
        )
        scored_df = joined_df.drop("_cell").withColumnRenamed("_found", f"_{feature}")
        feature_scores[feature] = F.coalesce(f"_{feature}", F.lit(unseen_score))
    max_score = F.col("_worst")
    reason = F.coalesce(
        *(
            F.when(score == max_score, feature)
            for feature, score in feature_scores.items()
        )
    )
    return scored_df.withColumn("_worst", F.greatest(*feature_scores.values())).select(
        *silver_df.columns,
        sum(feature_scores.values(), F.lit(0.0)).alias("anomaly_score"),
        F.when(max_score > 0, reason).alias("main_reason"),
    )
