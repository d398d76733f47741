"""Tests that splitting hot keys reduces partition skew without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skytally.operators import skew
from skytally.session import session_settings
from tests.support import assert_same_rows, to_records

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: about half the rows share one key, and positions are very unevenly spaced."""
    rng = random.Random(3)
    data = [
        (
            rng.choice(["busy", f"k{rng.randrange(300)}"]),
            n**5,
            rng.choice([None, n % 97]),
        )
        for n in range(-1000, 3000)
    ]
    return spark.createDataFrame(data, "key string, position long, value long").cache()


def largest_task_share(df):
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count(df.columns[-1])
    )
    row_counts = [row[1] for row in partition_sizes_df.collect()]
    return max(row_counts) / sum(row_counts)


def test_small_or_uniform_tables_have_no_hot_keys(spark, rows):
    assert skew.detect_hot_keys(rows, ["key"]) is None
    assert skew.detect_hot_keys(spark.range(100_000), ["id"]) is None


def test_skew_aware_window_matches_standard_window(rows, split_busy_keys):
    value = F.col("value")
    actual_df = skew.SkewAwareWindow(rows, ["key"], ["position"]).scan(
        rows,
        before=skew.lag_row("value"),
        after=skew.lead_row("value"),
        high=skew.max_before(value),
        low=skew.min_before(value),
        total=skew.sum_before(value),
    )
    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.withColumns(
        {
            "before": F.lag(F.struct(value)).over(window),
            "after": F.lead(F.struct(value)).over(window),
            "high": F.max(value).over(preceding_window),
            "low": F.min(value).over(preceding_window),
            "total": F.zeroifnull(F.sum(value).over(preceding_window)),
        }
    )
    assert_same_rows(to_records(actual_df), to_records(expected_df))


def test_skew_aware_window_distributes_hot_key(spark, rows, split_busy_keys):
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        window = skew.SkewAwareWindow(rows, ["key"], ["position"])
        assert (
            largest_task_share(window.scan(rows, before=skew.lag_row("value"))) < 0.12
        )


def test_salted_join_matches_left_join_and_distributes_hot_key(
    spark, rows, split_busy_keys
):
    lookup_df = spark.createDataFrame(
        [("busy", 1), ("k7", 2), ("absent", 3)], "key string, found int"
    )
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = skew.salted_join(rows, lookup_df, ["key"], by="position")
        assert largest_task_share(joined_df) < 0.12
        assert_same_rows(
            to_records(joined_df), to_records(rows.join(lookup_df, "key", "left"))
        )
