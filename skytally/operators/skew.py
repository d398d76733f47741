"""Windows and joins for skewed data, where a hot key holds a large share of the rows.

A window sends all rows of a key to one task. ``SkewAwareWindow`` range-partitions the rows of hot
keys into slices, evaluates the window within each slice, and merges in summaries of the key's other
slices. The statistics collected here only affect partitioning, never results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.functions.times import timestamp_lit, seconds_between
from skytally.schema import TIME

# A key with fewer rows than this setting is never worth splitting.
HOT_KEY_ROWS_SETTING = "spark.skytally.busyKeyRows"
_HOT_KEY_ROWS_DEFAULT = "10000"

_PARALLELISM_RANGE = (64, 16_384)
_COUNTERS_PER_TASK = 16


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, clamped to ``_PARALLELISM_RANGE``."""
    lower, upper = _PARALLELISM_RANGE
    return min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), lower), upper)


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition an input with few partitions across all cores, ahead of expensive per-row work.

    An input that already uses most cores is returned unchanged, so large inputs are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys with more than one task's share of ``rows``, or ``None`` if none do.

    Keys are hashed into a fixed number of buckets, so the result collected to the driver is bounded.
    A cold key that collides with a hot key is split too, which is harmless.
    """
    spark = rows.sparkSession
    parallelism = get_parallelism(spark)
    hash_bucket = F.pmod(F.xxhash64(*keys), F.lit(parallelism * _COUNTERS_PER_TASK))
    counts = dict(rows.groupBy(hash_bucket).count().collect())
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, _HOT_KEY_ROWS_DEFAULT))
    threshold = max(sum(counts.values()) / parallelism, min_rows)
    hot_buckets = [bucket for bucket, count in counts.items() if count > threshold]
    return hash_bucket.isin(hot_buckets) if hot_buckets else None


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` that has at most one row per key.

    Rows with a hot key are salted with the hash of their unique column ``by`` to spread them
    across tasks. Only the lookup rows of hot keys are replicated.
    """
    is_hot_key = detect_hot_keys(rows, keys)
    if is_hot_key is None:
        return rows.join(lookup, list(keys), "left")
    num_salts = (
        F.when(is_hot_key, get_parallelism(rows.sparkSession)).otherwise(1).cast("long")
    )
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``over`` is applied to ``value`` within a slice and to the slice summaries within a key;
    ``merge`` combines the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Get a struct of ``columns`` from the key's previous row, or null on its first row."""
    return SlicedWindowFunction(
        F.struct(*columns), lambda c, w: F.lag(c).over(w), F.max_by, F.coalesce
    )


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Get a struct of ``columns`` from the key's next row, or null on its last row."""
    return SlicedWindowFunction(
        F.struct(*columns), lambda c, w: F.lead(c).over(w), F.min_by, F.coalesce
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Compute the maximum ``value`` over the key's preceding rows, or null if there is none."""
    return _cumulative(value, F.max, F.greatest)


def min_before(value: Column) -> SlicedWindowFunction:
    """Compute the minimum ``value`` over the key's preceding rows, or null if there is none."""
    return _cumulative(value, F.min, F.least)


def sum_before(value: Column) -> SlicedWindowFunction:
    """Compute the sum of ``value`` over the key's preceding rows, or 0 if there are no values."""
    return _cumulative(value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b))


def _cumulative(
    value: Column,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    def aggregate_preceding(column: Column, window: WindowSpec) -> Column:
        return aggregate(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return SlicedWindowFunction(
        value, aggregate_preceding, lambda column, _: aggregate(column), merge
    )


class SkewAwareWindow:
    """An ordered window per key that splits hot keys into slices.

    The constructor eagerly reads the key columns of ``rows`` and the first ``order`` column, which
    must be a non-null number or timestamp. The instance can then scan any similarly distributed data.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        self._position = F.col(order[0])
        if rows.schema[order[0]].dataType == TIME:
            self._position = seconds_between(
                timestamp_lit(datetime(2000, 1, 1)), self._position
            )
        self._is_busy = detect_hot_keys(rows, keys)
        self._cuts = (
            [] if self._is_busy is None else self._even_cuts(rows.filter(self._is_busy))
        )

    def scan(self, rows: DataFrame, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column to ``rows`` for each named window function."""
        if self._cuts:
            partition_keys = [*self._keys, "_slice"]
            sliced = self._sliced(rows)
            window_input = sliced.join(
                self._carried(sliced, window_funcs), partition_keys, "left"
            )
            carry_over = {name: F.col(f"_carried_{name}") for name in window_funcs}
        else:
            partition_keys, window_input = self._keys, rows
            carry_over = dict.fromkeys(window_funcs, F.lit(None))
        window = Window.partitionBy(*partition_keys).orderBy(*self._order)
        return window_input.select(
            *rows.columns,
            *(
                func.merge(func.over(func.value, window), carry_over[name]).alias(name)
                for name, func in window_funcs.items()
            ),
        )

    def _even_cuts(self, rows: DataFrame) -> list[float]:
        num_slices = get_parallelism(rows.sparkSession)
        probabilities = [i / num_slices for i in range(1, num_slices)]
        positions = rows.select(self._position.alias("position"))
        return sorted(
            set(positions.approxQuantile("position", probabilities, 0.25 / num_slices))
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        bucketizer = Bucketizer(
            splits=[-math.inf, *self._cuts, math.inf],
            inputCol="_position",
            outputCol="_slice",
        )
        sliced = bucketizer.transform(rows.withColumn("_position", self._position))
        return sliced.withColumn(
            "_slice", F.when(self._is_busy, F.col("_slice").cast("int")).otherwise(0)
        )

    def _carried(
        self, sliced: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Compute the carry-over values for each slice of a hot key from the key's other slices."""
        order = F.struct(*self._order)
        summaries = (
            sliced.filter(self._is_busy)
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    func.summarise(func.value, order).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        return summaries.select(
            *self._keys,
            "_slice",
            *(
                func.over(F.col(name), window).alias(f"_carried_{name}")
                for name, func in window_funcs.items()
            ),
        )
