"""Batch and streaming file readers for the input tables, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally import schema
from skytally.sources.files import Folder

SCHEMAS = {
    "flight_messages": schema.MESSAGE_SCHEMA,
    "flight_events": schema.EVENT_LOG_SCHEMA,
    "flights": schema.FLIGHT_SCHEMA,
    "flight_entries": schema.ENTRY_SCHEMA,
    "flight_lookups": schema.REQUEST_SCHEMA,
    "flight_removals": schema.REQUEST_SCHEMA,
    "carriers": schema.CARRIER_SCHEMA,
    "airports": schema.AIRPORT_SCHEMA,
}

# By default, a file stream ignores files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "365000d"}

_BATCH_BYTES_PER_CORE = 512 * 1024**2


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read Parquet files as a batch DataFrame with the given schema."""
    return spark.read.schema(columns).parquet(path)


def read_manual_input(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read manual input from a ``.csv`` file with a header, a ``.jsonl`` file, or Parquet files.

    Columns are matched by name, and missing columns are null. A type mismatch fails the read, so
    that a typo is never silently replaced with a default.
    """
    reader = spark.read.option("mode", "FAILFAST")
    if path.endswith(".jsonl"):
        return reader.json(path, columns)
    if not path.endswith(".csv"):
        return read_parquet(spark, path, columns)
    reader = reader.options(header=True, escape='"')
    header = reader.csv(path).columns
    if unknown_columns := set(header) - set(columns.names):
        raise ValueError(f"unknown columns in {path}: {sorted(unknown_columns)}")
    return reader.csv(path, StructType([columns[name] for name in header])).to(columns)


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: StructType,
    files_per_batch: int | None = None,
    skip_lost: bool = False,
) -> DataFrame:
    """Stream Parquet files, oldest first, with no limit on file age.

    Without ``files_per_batch``, the micro-batch size scales with the cluster, so a failure
    reprocesses one batch rather than the whole backlog. A file deleted before it is read fails
    the stream unless ``skip_lost`` is set.
    """
    if not Folder(spark, path).names(""):
        raise FileNotFoundError(f"nothing to stream at {path}")
    reader = spark.readStream.schema(columns).options(
        ignoreMissingFiles=skip_lost, **NO_FILE_AGE_LIMIT
    )
    if files_per_batch is None:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS`` as a batch DataFrame."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table listed in ``SCHEMAS`` as a streaming DataFrame."""
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )
