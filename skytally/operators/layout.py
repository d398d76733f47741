"""Cluster rows so that Parquet min/max statistics enable data skipping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_BITS_PER_COLUMN = 5
_SAMPLE_ROWS = 20_000


def sort_by_z_order(
    df: DataFrame,
    columns: Sequence[str],
    bucket_col: str,
    num_buckets: int,
    num_partitions: int,
) -> DataFrame:
    """Sort flights by ``bucket_col``, then Z-order each bucket by ``columns``.

    A plain sort only helps filters on its leading column. Z-ordering splits each column into
    quantile ranges and interleaves the bits of the range indexes, so every column contributes to
    the order. If ``num_partitions`` exceeds ``num_buckets``, buckets are split across partitions.
    """
    if not 0 < len(columns) * _BITS_PER_COLUMN < 64:
        raise ValueError(f"cannot arrange rows by {len(columns)} columns")
    with_z_values = _with_z_value(df, _sample_range_boundaries(df, columns, df.count()))
    if num_partitions > num_buckets:
        partitioned = with_z_values.repartitionByRange(
            num_partitions, bucket_col, "_curve", "flight_id"
        )
    else:
        partitioned = with_z_values.repartition(num_partitions, bucket_col)
    return partitioned.sortWithinPartitions(bucket_col, "_curve").drop("_curve")


def _sample_range_boundaries(
    df: DataFrame, columns: Sequence[str], row_count: int
) -> dict[str, Column]:
    """Return an array of quantile boundaries for each column, estimated from a bounded sample."""
    num_ranges = 2**_BITS_PER_COLUMN

    def encode_boundaries(name: str) -> Column:
        indexes = F.sequence(F.lit(1), F.lit(num_ranges - 1))
        boundaries = F.transform(
            indexes, lambda n: F.get(name, (n * F.size(name) / num_ranges).cast("int"))
        )
        return F.to_json(boundaries.cast("array<string>")).alias(name)

    def decode_boundaries(name: str) -> Column:
        boundaries = F.from_json(F.lit(boundaries_json[name]), "array<string>")
        return boundaries.cast(ArrayType(df.schema[name].dataType))

    sample = df.sample(min(1.0, _SAMPLE_ROWS / max(row_count, 1)), seed=0)
    sorted_values = sample.agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in columns)
    )
    boundaries_json = sorted_values.select(*map(encode_boundaries, columns)).first()
    return {name: decode_boundaries(name) for name in columns}


def _with_z_value(df: DataFrame, boundaries: Mapping[str, Column]) -> DataFrame:
    """Add the Z-value as ``_curve`` by binary search of each column's boundaries, one bit per step."""
    initial_columns = {f"_range_{name}": F.lit(0) for name in boundaries} | {
        "_curve": F.lit(0).cast("long")
    }
    result = df.withColumns(initial_columns)
    for step in (2**bit for bit in reversed(range(_BITS_PER_COLUMN))):
        z_value, range_indexes = F.col("_curve"), {}
        for name, bounds in boundaries.items():
            low = F.col(f"_range_{name}")
            in_upper_half = F.when(
                F.col(name) >= F.element_at(bounds, low + step), 1
            ).otherwise(0)
            range_indexes[f"_range_{name}"] = low + in_upper_half * step
            z_value = z_value * 2 + in_upper_half
        result = result.withColumns(range_indexes | {"_curve": z_value})
    return result.select(*df.columns, "_curve")
