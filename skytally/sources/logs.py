"""Append-only logs stored as plain Parquet directories, readable by any tool."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import utc_now
from skytally.sources.datasets import read_parquet
from skytally.sources.files import Folder


def append_run(entries: DataFrame, log_path: str) -> DataFrame:
    """Append one run's entries to a log as a new ``run`` partition and return them."""
    path = (
        f"{log_path.rstrip('/')}/run={utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    entries.write.parquet(path)
    return read_parquet(entries.sparkSession, path, entries.schema)


def append_missing(
    df: DataFrame, location: str, key_cols: Sequence[str], date_col: str
) -> None:
    """Append rows whose key does not yet exist at ``location``, partitioned by ``date_col``.

    The append is idempotent, and rerunning after an interruption writes only the missing rows. It
    scans only the date partitions present in ``df``, and within them only the files that overlap
    its range on the first key column, so the cost does not grow with the retained history.
    """
    folder = Folder(df.sparkSession, location)
    new_df = (
        _exclude_existing_rows(folder, df, key_cols, date_col)
        if folder.exists()
        else df
    )
    # Unlike a repartition, a rebalance can split a skewed date partition across several tasks.
    new_df.hint("rebalance", date_col).write.partitionBy(date_col).parquet(
        location, "append"
    )


def _exclude_existing_rows(
    folder: Folder, df: DataFrame, key_cols: Sequence[str], date_col: str
) -> DataFrame:
    partition_dir = F.concat(F.lit(f"{date_col}="), F.col(date_col).cast("string"))
    min_key, max_key, names = df.agg(
        F.min(key_cols[0]), F.max(key_cols[0]), F.collect_set(partition_dir)
    ).first()
    paths = [folder / name for name in names if folder.exists(name)]
    if not paths:
        return df
    existing_df = df.sparkSession.read.schema(df.select(*key_cols).schema).parquet(
        *paths
    )
    return df.join(
        existing_df.filter(F.col(key_cols[0]).between(min_key, max_key)),
        list(key_cols),
        "left_anti",
    )
