"""Estimate airline delays while controlling for departure airport effects."""

from dataclasses import replace

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.delays import is_operated
from skytally.models.additive import (
    fit_additive,
    hash_features,
    add_regularization_examples,
)
from skytally.session import truncate_lineage


def adjusted_airline_delay(flights: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return each airline's mean delay, both raw and adjusted to an average airport.

    Fits delay = overall mean + airline effect + airport effect by ridge regression, with L2
    strength ``penalty``. Training uses one weighted row per airline and airport, which gives the
    same solution as one row per flight.
    """
    agg_exprs = (F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes"))
    mean_delay = F.col("minutes") / F.col("flights")
    group_totals = truncate_lineage(
        flights.filter(is_operated())
        .groupBy("airline", "airport")
        .agg(F.count("*").alias("flights"), F.sum("delay_minutes").alias("minutes"))
    )
    airlines = group_totals.groupBy("airline").agg(*agg_exprs)
    airlines = airlines.select("airline", "flights", mean_delay.alias("avg_delay"))
    overall_mean = group_totals.agg(*agg_exprs).select(mean_delay).first()[0]
    if overall_mean is None:
        return airlines.withColumn("adjusted_delay", F.col("avg_delay"))

    examples = group_totals.select(
        hash_features(["airline", "airport"]),
        (mean_delay - overall_mean).alias("label"),
        F.col("flights").alias("weight"),
    )
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, maxIter=10_000, tol=1e-15
    )
    model = fit_additive(
        add_regularization_examples(examples, label=0.0, weight=penalty), estimator
    )
    return replace(model, intercept=overall_mean).with_score(
        airlines, ["airline"], "adjusted_delay"
    )
