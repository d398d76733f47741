"""The Parquet-backed flights table, with one current row per flight."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from skytally.operators.edits import INSERTED, UNCHANGED, UPDATED, with_new_ids
from skytally.operators.layout import sort_by_z_order
from skytally.operators.state import apply_changes
from skytally.retry import RetryPolicy
from skytally.schema import FILTER_COLUMNS, FLIGHT_COLUMNS, FLIGHT_SCHEMA, TEXT
from skytally.sources.catalog import register_parquet_view
from skytally.sources.outputs import Batch, ConcurrentWriteError
from skytally.sources.stored import KeyedTable, Version

TARGET_FILE_BYTES = 256 * 1024**2

_ARRIVAL_SCHEMA = StructType().add("offset", "long").add("partition", "integer")


class FlightTable(KeyedTable):
    """Current flight state, upserted by ``flight_id``.

    In addition to its 17 data columns, each row tracks the last applied offset per stream. Messages
    can therefore arrive in any batching or order, and be replayed after another job's write.
    """

    schema = (
        StructType(list(FLIGHT_SCHEMA.fields))
        .add("first_feed", TEXT)
        .add("first_arrival", _ARRIVAL_SCHEMA)
        .add("last_arrivals", MapType(TEXT, _ARRIVAL_SCHEMA))
        .add("inserted_in", "long")
        .add("changed_in", "long")
    )
    key = ("flight_id",)

    def read(self) -> DataFrame:
        return super().read().select(*FLIGHT_COLUMNS)

    def read_with_actions(self, since: Version) -> DataFrame:
        """Read the table, adding each row's change type since the given version as ``action``."""
        action = (
            F.when(F.col("inserted_in") > since.number, INSERTED)
            .when(F.col("changed_in") > since.number, UPDATED)
            .otherwise(UNCHANGED)
        )
        return super().read().select(*FLIGHT_COLUMNS, action.alias("action"))

    def load(self, flights: DataFrame) -> None:
        """Create the table from complete rows, including ``id`` and ``created_at``."""
        self.replace(flights, base=self._unwritten)

    def upsert(self, changes: DataFrame, batch: Batch | None = None) -> int:
        """Atomically apply ``reduce_changes`` output and return the number of flights written."""
        stream = batch and batch.stream
        return RetryPolicy(wait_seconds=0).run(
            lambda: self.update(
                changes,
                lambda target, source: apply_changes(target, source, stream),
                batch,
            ),
            is_passing=lambda error: isinstance(error, ConcurrentWriteError),
        )

    def share(self, name: str | None = None) -> None:
        """Register the table as the Spark catalog view ``name``, for SQL use without this library.

        The name is stored in the table metadata, and every commit then updates the view atomically.
        Without a name, this refreshes a view left stale by a job that failed between those steps.
        """
        version = self.ensure()
        if name not in (None, version.notes.get("view")):
            self._offer(name, version)
            self._commit(_with_metadata(version, view=name))
        else:
            self._move_view()

    def compact(
        self,
        columns: Sequence[str] = FILTER_COLUMNS,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Compact the buckets modified since the last compaction, Z-ordering them by ``columns``.

        Ingestion can run concurrently. Any bucket it modifies is deferred to the next compaction.
        """
        base = self.existing_version()
        clean_buckets = (
            base.notes.get("tidy", {})
            if base.notes.get("order") == list(columns)
            else {}
        )
        dirty_buckets = {
            b: name for b, name in base.folders.items() if clean_buckets.get(b) != name
        }
        if not dirty_buckets:
            return
        df = self._placed(self.rows(base, dirty_buckets), base)
        num_tasks = sum(
            math.ceil(self.folder.size(name) / file_bytes)
            for name in dirty_buckets.values()
        )
        written = self._write(
            sort_by_z_order(df, columns, "bucket", len(dirty_buckets), num_tasks)
        )
        latest = self.version()
        written = {
            b: name
            for b, name in written.items()
            if latest.folders.get(b) == dirty_buckets[b]
        }
        compacted = replace(latest, folders=latest.folders | written)
        self._commit(
            _with_metadata(compacted, tidy=clean_buckets | written, order=list(columns))
        )

    def _completed(self, merged: DataFrame, base: Version) -> DataFrame:
        commit_version = F.lit(base.number + 1).cast("long")
        inserted_in = F.when(F.col("id").isNull(), commit_version).otherwise(
            F.col("inserted_in")
        )
        versioned = merged.withColumns(
            {"inserted_in": inserted_in, "changed_in": commit_version}
        )
        return with_new_ids(
            versioned, base.notes.get("last_id", 0), "bucket", base.buckets
        )

    def _after_replace(self, version: Version) -> Version:
        max_id = self.rows(version).agg(F.max("id")).first()[0]
        return _with_metadata(version, last_id=max(max_id or 0, 0))

    def _after_update(self, version: Version, max_rows_per_bucket: int) -> Version:
        num_reserved_ids = max_rows_per_bucket * version.buckets
        return _with_metadata(
            version, last_id=version.notes.get("last_id", 0) + num_reserved_ids
        )

    def _commit(self, version: Version) -> None:
        super()._commit(version)
        if "view" in version.notes:
            self._move_view()

    def _move_view(self) -> None:
        """Refresh the view, retrying on concurrent commits so a slower job cannot leave it stale."""
        published = None
        while (version := self.version()) != published and "view" in version.notes:
            self._offer(version.notes["view"], published := version)

    def _offer(self, name: str, version: Version) -> None:
        register_parquet_view(
            self.spark, name, self.folder, version.folders.values(), FLIGHT_SCHEMA
        )


def _with_metadata(version: Version, **metadata: object) -> Version:
    return replace(version, notes=version.notes | metadata)
