"""Model-based imputation of risk scores and regions, as an alternative to zeros and region '0'.

Both jobs train on the known values that arrived before a cutoff. They return all other
transactions, with ``row_role`` 'test' if the true value is known and 'imputed' otherwise.
"""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import clean_number
from assaylake.learning.features import clip, location_features, payment_features
from assaylake.learning.models import StoredModel, arrived_before
from assaylake.operators.cleaning import clean
from assaylake.plans.upsert import get_latest_deliveries
from assaylake.quality.rules import PLAIN_NUMBER_PATTERN, VALID_REGIONS
from assaylake.sources.scratch import materialize, scratch_scope
from assaylake.sources.tables import write_table


def impute_risk_scores(
    raw_df: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Predict risk scores from payment features using ridge regression fitted in one pass.

    Writes the model, its test RMSE and the predictions to the new directory ``model_dir``.
    """
    raw_score = F.col("risk_score")
    known_score = F.when(raw_score.rlike(PLAIN_NUMBER_PATTERN), clean_number(raw_score))
    model = StoredModel(model_dir, payment_features(), hash_slots=512)
    with scratch_scope(raw_df.sparkSession):
        train_df, inference_df = _train_test_split(raw_df, model, known_score, cutoff)
        label = clip(F.col("known").cast("double"), 0.0, 100.0)
        regression = LinearRegression(solver="normal", regParam=0.01)
        model.train(train_df, label, regression, default="50D AS prediction")
        predictions_df = model.apply(inference_df).select(
            "txn_id",
            "row_role",
            F.col("known").alias("known_score"),
            clip(F.col("prediction"), 0.0, 100.0).alias("predicted_score"),
        )
        predictions_df = write_table(predictions_df, f"{model_dir}/predictions")
    error = F.col("predicted_score") - F.col("known_score")
    _report_metrics(
        model,
        predictions_df,
        test_rows=F.count(error),
        test_rmse=F.sqrt(F.avg(error * error)),
    )
    return predictions_df


def impute_regions(raw_df: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Predict regions from IP prefix and hour using naive Bayes fitted in one pass.

    Writes the model, its test accuracy and the predictions to the new directory ``model_dir``.
    """
    region = F.col("location_region")
    model = StoredModel(model_dir, location_features(), hash_slots=2**15)
    with scratch_scope(raw_df.sparkSession):
        train_df, inference_df = _train_test_split(
            raw_df, model, F.when(region.isin(*VALID_REGIONS), region), cutoff
        )
        # The model only indexes classes seen in training, so regions without rows get no label.
        seen_regions = sorted(
            row.known for row in train_df.select("known").distinct().collect()
        )
        classes = F.lit(seen_regions or list(VALID_REGIONS))
        label = F.array_position(classes, F.col("known")) - 1
        model.train(
            train_df, label, NaiveBayes(smoothing=0.01), default="0D AS prediction"
        )
        predictions_df = model.apply(inference_df).select(
            "txn_id",
            "row_role",
            F.col("known").alias("known_region"),
            F.get(classes, F.col("prediction").cast("int")).alias("predicted_region"),
        )
        predictions_df = write_table(predictions_df, f"{model_dir}/predictions")
    is_correct = (F.col("predicted_region") == F.col("known_region")).cast("int")
    _report_metrics(
        model,
        predictions_df,
        classes=classes,
        test_rows=F.count(is_correct),
        test_accuracy=F.avg(is_correct),
    )
    return predictions_df


def _train_test_split(
    raw_df: DataFrame, model: StoredModel, target: Column, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split transactions into training and remaining rows, with features and a ``known`` target."""
    silver_df = clean(get_latest_deliveries(raw_df).withColumn("known", target))
    role = F.when(F.col("known").isNull(), "imputed").when(
        arrived_before(cutoff), "train"
    )
    role = role.otherwise("test").alias("row_role")
    features_df = materialize(
        silver_df.select("txn_id", role, "known", *model.inputs())
    )
    is_train = F.col("row_role") == "train"
    return features_df.where(is_train), features_df.where(~is_train)


def _report_metrics(
    model: StoredModel, predictions_df: DataFrame, **metrics: Column
) -> None:
    metrics_df = predictions_df.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    model.report(predictions_df.sparkSession, metrics_df.first().asDict())
