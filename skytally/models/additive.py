"""Additive models: an intercept plus one effect for each value of each feature.

Models are fitted with MLlib on all feature values, with no minimum frequency. Effects are stored as
a DataFrame, so scoring is a join that also works on streams and serializes no model to executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.session import truncate_lineage

EFFECTS_SCHEMA = "term bigint, effect double"

_TERM_HASH_BUCKETS = 2**31 - 1
_MAX_BROADCAST_TERMS = 1_000_000


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with ``effects`` for ``size`` terms. Unseen terms contribute zero."""

    intercept: float
    effects: DataFrame
    size: int

    def with_score(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the intercept plus the effects of each row's ``features``."""
        scored = df.withColumn(output_col, F.lit(self.intercept))
        for feature in features:
            effects = self.effects.toDF("_term", "_effect")
            effects = (
                F.broadcast(effects) if self.size <= _MAX_BROADCAST_TERMS else effects
            )
            joined = scored.withColumn("_term", _hash_feature(feature)).join(
                effects, "_term", "left"
            )
            score = F.col(output_col) + F.zeroifnull("_effect")
            scored = joined.withColumn(output_col, score).drop("_term", "_effect")
        return scored


def hash_features(features: Sequence[str]) -> Column:
    """Return a ``terms`` array column with the hashed values of ``features``."""
    return F.array(*map(_hash_feature, features)).cast("array<string>").alias("terms")


def add_regularization_examples(
    examples: DataFrame, label: float, weight: float
) -> DataFrame:
    """Append a single-term pseudo-observation with ``label`` and ``weight`` for each distinct term.

    This shrinks the effects like an L2 penalty. Unlike ``regParam``, it does not depend on how the
    solver scales features and labels, and the solver converges in far fewer iterations.
    """
    distinct_terms = examples.select(F.explode("terms").alias("term")).distinct()
    pseudo_examples = distinct_terms.select(
        F.array("term"), F.lit(label), F.lit(weight)
    )
    return truncate_lineage(
        examples.select("terms", "label", "weight").union(pseudo_examples)
    )


def fit_additive(
    examples: DataFrame, estimator: LinearRegression | LogisticRegression
) -> AdditiveModel:
    """Fit an additive model to all ``terms`` in ``examples`` using ``estimator``."""
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_TERM_HASH_BUCKETS
    )
    vectorizer_model = vectorizer.fit(examples)
    model = estimator.fit(vectorizer_model.transform(examples))
    terms = pa.array(vectorizer_model.vocabulary, pa.string()).cast(pa.int64())
    effects = pa.table({"term": terms, "effect": model.coefficients.toArray()})
    effects_df = truncate_lineage(
        examples.sparkSession.createDataFrame(effects, EFFECTS_SCHEMA)
    )
    return AdditiveModel(model.intercept, effects_df, len(terms))


def _hash_feature(feature: str) -> Column:
    """Hash a feature's name and value to a 64-bit integer. Null values are hashed too."""
    return F.xxhash64(F.lit(feature), feature)
