"""Predict a rate between 0 and 1 from categorical features."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.models.additive import (
    EFFECTS_SCHEMA,
    AdditiveModel,
    fit_additive,
    hash_features,
    add_regularization_examples,
)
from skytally.session import truncate_lineage
from skytally.sources.files import Folder, new_staging_name


@dataclass(frozen=True)
class RateModel:
    """Logistic regression on ``features``.

    If the training set is empty or its labels are all 0 or all 1, ``log_odds`` is ``None`` and
    the model predicts ``mean``.
    """

    features: Sequence[str]
    mean: float
    log_odds: AdditiveModel | None = None

    def with_rate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's predicted rate as ``output_col``. Accepts any feature values."""
        if self.log_odds is None:
            return df.withColumn(output_col, F.lit(self.mean))
        scored = self.log_odds.with_score(df, self.features, output_col)
        return scored.withColumn(output_col, 1 / (1 + F.exp(-F.col(output_col))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``. Raise ``FileExistsError`` if it already contains one."""
        folder = Folder(spark, path)
        staging_name = new_staging_name()
        summary = {"features": self.features, "mean": self.mean}
        if self.log_odds is not None:
            self.log_odds.effects.write.parquet(folder / f"{staging_name}/effects")
            summary |= {
                "intercept": self.log_odds.intercept,
                "size": self.log_odds.size,
            }
        folder.write_text(f"{staging_name}/summary.json", json.dumps(summary))
        if not folder.publish(staging_name, "model"):
            raise FileExistsError(f"there is a model at {path} already")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        folder, log_odds = Folder(spark, path), None
        summary = json.loads(folder.read_text("model/summary.json"))
        if "intercept" in summary:
            effects = spark.read.schema(EFFECTS_SCHEMA).parquet(
                folder / "model/effects"
            )
            log_odds = AdditiveModel(summary["intercept"], effects, summary["size"])
        return cls(tuple(summary["features"]), summary["mean"], log_odds)


def fit_rate(
    df: DataFrame, features: Sequence[str], label: Column, shrinkage: float
) -> RateModel:
    """Fit a model that predicts the mean of ``label``, which may be any fraction from 0 to 1.

    Rows with identical features are aggregated into one weighted example per class, so the cost
    of an optimizer iteration does not grow with the row count. ``shrinkage`` acts like an L2
    penalty of that weight, pulling each feature value's estimate towards the overall rate. It
    regularizes rare values strongly and has little effect on common ones.
    """
    aggregated = truncate_lineage(
        df.groupBy(*features)
        .agg(F.avg(label).alias("label"), F.count("*").alias("weight"))
        .select(hash_features(features), "label", "weight")
    )
    rate, weight = F.col("label"), F.col("weight")
    mean = (
        aggregated.agg(F.try_divide(F.sum(rate * weight), F.sum(weight))).first()[0]
        or 0.0
    )
    if not 0 < mean < 1:
        return RateModel(features, mean)
    examples = add_regularization_examples(
        aggregated, label=mean, weight=shrinkage / (mean * (1 - mean))
    )
    class_weights = F.posexplode(F.array((1 - rate) * weight, rate * weight)).alias(
        "label", "weight"
    )
    binary_examples = examples.select("terms", class_weights).filter(weight > 0)
    regression = LogisticRegression(weightCol="weight")
    return RateModel(features, mean, fit_additive(binary_examples, regression))
