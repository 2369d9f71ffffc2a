"""Fraud and risk analysis on the graph of payments between addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators import graphs
from assaylake.operators.joins import lookup_join
from assaylake.sources.scratch import materialize, stage

FRAUD_TYPES = ("scam", "phishing")


def find_fraud_rings(df: DataFrame) -> DataFrame:
    """Find connected components of fraud payments, each identified by its minimum address."""
    components = graphs.connected_components(
        _build_payment_edges(df.where(_is_fraud()))
    )
    rings = components.groupBy("component").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    members = lookup_join(components, stage(rings), ["component"])
    return members.select(F.col("node").alias("address"), "ring_id", "ring_size")


def compute_fraud_exposure(df: DataFrame) -> DataFrame:
    """Compute the minimum transfer hops from any fraud recipient to each reachable address."""
    origins = (
        df.where(_is_fraud()).select(F.col("receiving_address").alias("node")).dropna()
    )
    transfers = _build_payment_edges(df.where(F.col("transaction_type") == "transfer"))
    reachable = graphs.find_nearest_origins(transfers, origins)
    return reachable.withColumnsRenamed({"node": "address", "origin": "nearest_origin"})


def compute_network_risk(
    silver: DataFrame, base_weight: float = 0.5, steps: int = 10
) -> DataFrame:
    """Compute each address's mean risk and blend in its payers' risk for ``steps`` iterations.

    An address with no scored incoming payments is initialized with the global mean.
    """
    received = F.struct(F.col("receiving_address").alias("node"), F.col("risk_score"))
    sent = F.struct(
        F.col("sending_address").alias("node"), F.lit(None).alias("risk_score")
    )
    endpoints = silver.select(F.inline(F.array(received, sent)))
    score = F.col("risk_score").cast("double")
    aggs = F.sum(score).alias("score_total"), F.count(score).alias("score_count")
    nodes = materialize(endpoints.groupBy("node").agg(*aggs))
    global_mean = nodes.agg(
        F.try_divide(F.sum("score_total"), F.sum("score_count"))
    ).first()[0]
    base_risk = F.coalesce(
        F.try_divide("score_total", "score_count"), F.lit(global_mean or 0.0)
    )
    node_risks = nodes.where(F.col("node").isNotNull()).select(
        "node", base_risk.alias("own")
    )
    edges = (
        _build_payment_edges(silver)
        .where(F.col("source") != F.col("target"))
        .distinct()
    )
    return graphs.propagate(edges, node_risks, base_weight, steps).select(
        F.col("node").alias("address"),
        F.col("sources").alias("payer_count"),
        F.col("own").alias("own_risk"),
        F.col("value").alias("network_risk"),
    )


def _is_fraud() -> Column:
    return F.col("transaction_type").isin(*FRAUD_TYPES)


def _build_payment_edges(df: DataFrame) -> DataFrame:
    columns = F.col("sending_address").alias("source"), F.col(
        "receiving_address"
    ).alias("target")
    return df.select(*columns).where(
        F.col("source").isNotNull() & F.col("target").isNotNull()
    )
