"""Shared helpers for training, saving and applying MLlib models."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import Regressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.times import timestamp_ntz_literal
from assaylake.sources import files
from assaylake.sources.scratch import stage

log = logging.getLogger(__name__)


def arrived_before(cutoff: datetime) -> Column:
    """Return true for rows eligible for training. Later rows serve as an out-of-time test set."""
    return F.col("arrived_at") < timestamp_ntz_literal(cutoff)


@dataclass(frozen=True)
class StoredModel:
    """A model saved in a directory, with the expressions that derive its features from Silver."""

    folder: str
    features: Mapping[str, Column]
    hash_slots: int

    def inputs(self) -> list[Column]:
        """Return the feature columns to select from Silver rows for ``train`` and ``apply``."""
        return [
            feature.alias(f"input_{name}") for name, feature in self.features.items()
        ]

    def train(
        self, df: DataFrame, label: Column, estimator: Estimator, default: str
    ) -> None:
        """Fit and save the model, falling back to the SQL ``default`` if ``df`` is empty.

        Rows with identical features are first aggregated into weighted examples. The loss is
        equivalent, and the cost of each estimator pass no longer grows with the table.
        """
        input_cols = [f"input_{name}" for name in self.features]
        labelled_df = df.withColumn("label", label.cast("double"))
        weight = F.count("*").alias("weight")
        if isinstance(estimator, Regressor):
            examples = stage(
                labelled_df.groupBy(input_cols).agg(
                    F.avg("label").alias("label"), weight
                )
            )
        else:
            examples = stage(labelled_df.groupBy(*input_cols, "label").agg(weight))
        if examples.rows:
            hasher = FeatureHasher(inputCols=input_cols, numFeatures=self.hash_slots)
            stages = [hasher.setOutputCol("features"), estimator.setWeightCol("weight")]
        else:
            log.warning(
                "No rows to train %s on; it will predict a constant", self.folder
            )
            stages = [SQLTransformer(statement=f"SELECT *, {default} FROM __THIS__")]
        Pipeline(stages=stages).fit(examples.frame).save(f"{self.folder}/model")

    def apply(self, df: DataFrame) -> DataFrame:
        """Load the saved model and add its output columns to ``df``."""
        return PipelineModel.load(f"{self.folder}/model").transform(df)

    def report(self, spark: SparkSession, metrics: Mapping[str, float | None]) -> None:
        """Log the test metrics and save them alongside the model."""
        log.info("Model %s: %s", self.folder, metrics)
        files.write_text(
            spark, f"{self.folder}/metrics.json", json.dumps(metrics, indent=2)
        )
