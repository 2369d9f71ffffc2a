"""Fraud scoring for new transactions, trained on manual review verdicts."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.learning.features import clip, payment_features, score_features
from assaylake.learning.models import StoredModel, arrived_before
from assaylake.operators.cleaning import clean
from assaylake.operators.ranking import latest_per_key
from assaylake.plans.upsert import get_latest_deliveries
from assaylake.sources.scratch import materialize, scratch_scope
from assaylake.sources.tables import write_table

_AUC_BINS = 10_000


def get_latest_verdicts(reviews_df: DataFrame) -> DataFrame:
    """Return the latest non-null verdict per transaction, breaking ties in favor of fraud."""
    decided_df = reviews_df.where(F.col("is_fraud").isNotNull())
    latest_df = latest_per_key(decided_df, ["txn_id"], ["reviewed_at", "is_fraud"])
    return latest_df.select("txn_id", "is_fraud")


def score_fraud(
    raw_df: DataFrame, reviews_df: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Fit a logistic regression on reviewed arrivals before ``cutoff`` and score all later ones.

    Writes the model, predictions and metrics to the new directory ``model_dir``. The metrics are
    the ROC AUC on the later verdicts, for both the model and the source risk score.
    """
    model = StoredModel(
        model_dir, payment_features() | score_features(), hash_slots=2**12
    )
    transactions_df = clean(get_latest_deliveries(raw_df)).join(
        get_latest_verdicts(reviews_df), "txn_id", "left"
    )
    is_new = (~arrived_before(cutoff)).alias("is_new")
    eligible_df = transactions_df.where(is_new | F.col("is_fraud").isNotNull())
    output_cols = ["txn_id", "is_fraud", "risk_score"]
    with scratch_scope(raw_df.sparkSession):
        features_df = materialize(
            eligible_df.select(*output_cols, is_new, *model.inputs())
        )
        regression = LogisticRegression(
            family="binomial", regParam=0.02, maxIter=30, tol=1e-4
        )
        train_df = features_df.where(~F.col("is_new"))
        model.train(
            train_df, F.col("is_fraud"), regression, default="0.5D AS prediction"
        )
        scored_df = model.apply(features_df.where("is_new"))
        has_probability = "probability" in scored_df.columns
        probability = (
            vector_to_array("probability")[1]
            if has_probability
            else F.col("prediction")
        )
        scored_df = scored_df.select(
            *output_cols, probability.alias("fraud_probability")
        )
        predictions_df = write_table(scored_df, f"{model_dir}/predictions")
    source_score = clip(
        F.coalesce(F.col("risk_score").cast("double"), F.lit(0.0)) / 100, 0, 1
    )
    metrics = {
        "model_auc": area_under_roc(predictions_df, F.col("fraud_probability")),
        "risk_score_auc": area_under_roc(predictions_df, source_score),
    }
    model.report(raw_df.sparkSession, metrics)
    return predictions_df.drop("risk_score")


def area_under_roc(df: DataFrame, score: Column) -> float | None:
    """Return the ROC AUC of ``score`` against ``is_fraud``, or None if either class is missing.

    Scores in [0, 1] are aggregated into 10,000 bins, so the window only has to sort the bins.
    """
    is_fraud = F.col("is_fraud")
    bins_df = df.groupBy(F.floor(score * _AUC_BINS).alias("step")).agg(
        F.count_if(is_fraud).cast("double").alias("frauds"),
        F.count_if(~is_fraud).alias("good"),
    )
    negatives_below = F.sum("good").over(Window.orderBy("step")) - F.col("good") / 2
    pairs_df = bins_df.withColumn("won", F.col("frauds") * negatives_below)
    return pairs_df.agg(
        F.try_divide(F.sum("won"), F.sum("frauds") * F.sum("good"))
    ).first()[0]
