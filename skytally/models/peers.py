"""Cluster airports into peer groups by their distribution of delay categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.delays import (
    CANCELLED,
    MAJOR_DELAY,
    MINOR_DELAY,
    MODERATE_DELAY,
    ON_TIME,
)
from skytally.models.kmeans import fit_centroids, nearest_centroid
from skytally.session import truncate_lineage

SHARE_COLUMNS = {
    "on_time_share": ON_TIME,
    "minor_share": MINOR_DELAY,
    "moderate_share": MODERATE_DELAY,
    "major_share": MAJOR_DELAY,
    "cancelled_share": CANCELLED,
}


def airport_peer_groups(flights: DataFrame, num_groups: int = 4) -> DataFrame:
    """Return each airport's share of flights per delay category and its ``peer_group``.

    Airports are weighted by flight count so that a small, noisy one does not form its own cluster.
    """
    category = F.col("delay_category")
    shares = (
        (F.count_if(category == label) / F.count("*")).alias(name)
        for name, label in SHARE_COLUMNS.items()
    )
    profiles = truncate_lineage(
        flights.filter(category.isin(*SHARE_COLUMNS.values()))
        .groupBy("airport")
        .agg(F.count("*").alias("flights"), *shares)
    )
    features = F.array(*SHARE_COLUMNS)
    centroids = fit_centroids(
        profiles.select(features, "flights").toDF("point", "weight"), num_groups
    )
    return profiles.withColumn("peer_group", nearest_centroid(features, centroids))
