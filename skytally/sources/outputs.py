"""Parquet outputs that commit whole directories atomically, so readers never see partial writes."""

import json
import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.sources.catalog import register_parquet_view
from skytally.sources.files import Folder, new_staging_name

_METADATA_FILE = "_notes.json"


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. This write was not applied and can be retried."""


@dataclass(frozen=True)
class Batch:
    """Micro-batch identifier that is stable when the batch is replayed after a restart."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number:012d}"


class Output:
    """Base class for a dataset stored at ``location``. Subclasses declare its ``schema``."""

    schema: StructType | str

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns, filling any that are missing from ``df`` with nulls."""
        input_columns = set(df.columns)
        return df.select(
            *(
                (
                    c.name
                    if c.name in input_columns
                    else F.lit(None).cast(c.dataType).alias(c.name)
                )
                for c in self.schema.fields
            )
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if paths := [self.folder / name for name in folders]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return self._conform(self.spark.range(0).select()).limit(0)

    def _missing(self) -> FileNotFoundError:
        return FileNotFoundError(f"no table at {self.folder.location}")


class BatchLog(Output):
    """An append-only output with one ``part=...`` directory per micro-batch."""

    def ensure(self) -> None:
        """Create the log if it does not exist."""
        self.folder.create()

    def holds(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self.folder.exists(f"part={batch}/{_METADATA_FILE}")

    def add(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch's rows, unless the batch has already been committed."""
        if not self.holds(batch):
            staging_dir = new_staging_name()
            self._conform(df).write.parquet(self.folder / staging_dir)
            self.folder.write_text(f"{staging_dir}/{_METADATA_FILE}", "{}")
            if not self.folder.publish(staging_dir, f"part={batch}"):
                raise ConcurrentWriteError(
                    f"{self.folder / f'part={batch}'} is in the way"
                )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        if not self.folder.exists():
            raise self._missing()
        return self._scan(["part=*"] if self.folder.last_name("part=*") else [])


class VersionedOutput(Output):
    """An output whose current state is its latest ``version=...`` directory and its metadata.

    Writes never delete files, so readers keep a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        # Maps each directory this instance wrote to the time it was first seen superseded.
        self._own: dict[str, float | None] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest_number() > 0

    def unused_folders(self) -> list[str]:
        """List the directories the latest version does not reference, for retention cleanup."""
        in_use = self._in_use()
        return [self.folder / name for name in self._present() if name not in in_use]

    def reclaim(self, retention: timedelta) -> None:
        """Delete directories this instance wrote, ``retention`` after it finds them superseded."""
        owned_dirs = dict(self._own)
        now = time.monotonic()
        for name in owned_dirs.keys() - self._in_use():
            superseded_at = self._own[name] = owned_dirs[name] or now
            if now - superseded_at >= retention.total_seconds():
                self.folder.remove(name)
                del self._own[name]

    def _present(self) -> list[str]:
        return self.folder.names("version=*")

    def _in_use(self) -> set[str]:
        return {_version_name(self._newest_number())}

    def _newest_number(self) -> int:
        name = self.folder.last_name("version=*")
        return int(name.removeprefix("version=")) if name else 0

    def _notes_of(self, version_number: int) -> dict:
        metadata_path = f"{_version_name(version_number)}/{_METADATA_FILE}"
        return (
            json.loads(self.folder.read_text(metadata_path)) if version_number else {}
        )

    def _switch(self, staging_dir: str, version_number: int, notes: Mapping) -> None:
        """Commit ``staging_dir`` as ``version_number``, which must follow the latest version."""
        self.folder.write_text(f"{staging_dir}/{_METADATA_FILE}", json.dumps(notes))
        latest_number = self._newest_number()
        if not self.folder.publish(
            staging_dir, _version_name(max(version_number, latest_number))
        ):
            raise ConcurrentWriteError(
                f"{self.folder.location} changed during the write"
            )
        self._own[_version_name(version_number)] = None


class SnapshotOutput(VersionedOutput):
    """A small output that is overwritten in full. Any Parquet tool can read its latest version."""

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Atomically replace the snapshot with ``df``, storing ``notes`` as its metadata."""
        staging_dir = new_staging_name()
        version_number = self._newest_number() + 1
        self._conform(df).write.parquet(self.folder / staging_dir)
        self._switch(staging_dir, version_number, notes or {})

    def notes(self) -> dict:
        """Return the current snapshot's metadata, or an empty dict if there is none."""
        return self._notes_of(self._newest_number())

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        if not self.exists():
            raise self._missing()
        return self._scan(self._in_use())

    def offer(self, view_name: str) -> None:
        """Register the current snapshot as ``view_name`` in the Spark catalog."""
        register_parquet_view(
            self.spark, view_name, self.folder, self._in_use(), self.schema
        )

    def ensure(self) -> None:
        """Write an empty snapshot if no version exists."""
        if not self.exists():
            self.replace(self._scan([]))


def _version_name(version_number: int) -> str:
    return f"version={version_number:012d}"
