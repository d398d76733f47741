"""Direct file I/O from Spark tasks, on any filesystem that Arrow supports.

Each task attempt writes to unique file names and reports them. Only files from successful attempts
are listed in the directory's manifest, which Spark commits last and readers rely on. A failed or
retried task can therefore leave orphaned files, but never missing or duplicate data.
"""

import os
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from skytally.llm.frames import get_shuffle_partitions


def make_unique_filename(suffix: str) -> str:
    """Return a file name that is unique across tasks and attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(location: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(os.path.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading. Local files are memory-mapped for zero-copy reads."""
    filesystem, path = _resolve_filesystem(location)
    return (
        pa.memory_map(path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(path)
    )


def write_manifest(files: DataFrame, directory: str) -> DataFrame:
    """Commit and return the directory's manifest. Fails if a manifest already exists."""
    files.write.mode("errorifexists").parquet(f"{directory}/manifest")
    return read_manifest(files.sparkSession, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the directory's manifest: one row per file, with its name in ``file``."""
    return spark.read.parquet(f"{directory}/manifest")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file list by file count, since its byte size does not reflect the workload."""
    return files.repartition(
        max(1, min(files.count(), get_shuffle_partitions(files.sparkSession)))
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
