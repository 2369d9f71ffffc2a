"""Entry points for the ML jobs. Each reads a data directory and saves artifacts to a new lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assaylake.learning import anomalies, fraud, imputation, suggestion
from assaylake.operators.cleaning import clean
from assaylake.quality.rules import fails_any_check, standard_checks
from assaylake.sources import files
from assaylake.sources.deliveries import Deliveries
from assaylake.sources.lake import Lake
from assaylake.sources.tables import read_lines, read_raw, read_reviews, write_table

TRAINING_CUTOFF = datetime(2024, 1, 1)


def risk_score_imputation(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing risk scores, and predict known ones after the cutoff for evaluation."""
    model_dir = Lake.fresh(spark).table("models/risk_score")
    return imputation.impute_risk_scores(read_raw(spark, data_dir), cutoff, model_dir)


def region_imputation(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing or invalid regions, and predict known ones after the cutoff for evaluation."""
    model_dir = Lake.fresh(spark).table("models/region")
    return imputation.impute_regions(read_raw(spark, data_dir), cutoff, model_dir)


def fraud_review_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on past verdicts and predict fraud probability for transactions from the cutoff on."""
    raw_df = read_raw(spark, data_dir)
    reviews_df = read_reviews(spark, data_dir)
    return fraud.score_fraud(
        raw_df, reviews_df, cutoff, Lake.fresh(spark).table("models/fraud")
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's anomaly score, main reason and whether it passes the row checks."""
    raw_df = read_raw(spark, data_dir)
    silver_df = clean(
        raw_df.withColumn("passes_rules", ~fails_any_check(standard_checks()))
    )
    model_df = write_table(
        anomalies.fit_anomaly_model(silver_df),
        Lake.fresh(spark).table("models/usual_traits"),
    )
    return anomalies.score_anomalies(silver_df, model_df).select(
        "txn_id",
        "arrived_at",
        "transaction_type",
        "amount",
        "passes_rules",
        "anomaly_score",
        "main_reason",
    )


def suite_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a rule suite from the delivered files, save it as JSON and return its rules."""
    suggestions = suggestion.suggest_rules(Deliveries.of(read_lines(spark, data_dir)))
    suite_json = suggestion.suite_to_json(
        "suggested", [proposal.rule for proposal in suggestions]
    )
    files.write_text(
        spark, Lake.fresh(spark).table("suites/suggested.json"), suite_json
    )
    return suggestion.suggestions_to_df(spark, suggestions)
