"""A keyed, bucketed Parquet table with copy-on-write updates and atomic commits.

Each bucket is stored in one directory. An update writes new directories for the affected buckets,
then commits a version whose metadata maps each bucket to its directory. Reads simply scan those
directories.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.session import cached
from skytally.sources.files import new_staging_name
from skytally.sources.outputs import Batch, VersionedOutput

# Maximum number of keys to broadcast at once.
BROADCAST_KEYS = 1_000_000

# Takes the existing rows and the changes for a set of keys, and returns the replacement rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. Version 0 represents a table with no commits yet."""

    number: int
    buckets: int
    folders: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been applied."""
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number


class KeyedTable(VersionedOutput):
    """A table at ``location``, initialized from ``initial`` if given and empty otherwise.

    Subclasses declare ``schema`` and a non-null ``key``. A new table gets ``buckets`` hash
    buckets, by default one per core.
    """

    key: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        initial: DataFrame | None = None,
        buckets: int | None = None,
    ):
        super().__init__(spark, location)
        self._initial = initial
        self._unwritten = Version(0, buckets or spark.sparkContext.defaultParallelism)

    def bucket(self, version: Version) -> Column:
        """Hash the key to a bucket ID. Override to bucket by day if changes cluster in time."""
        return F.pmod(F.xxhash64(*self.key), F.lit(version.buckets))

    def combine(self, rows: DataFrame) -> DataFrame:
        """Merge rows that share a key into a single row. Used by ``add``."""
        raise NotImplementedError

    def version(self) -> Version:
        """Return the latest version."""
        metadata = self._notes_of(self._newest_number())
        return Version(**metadata) if metadata else self._unwritten

    def ensure(self) -> Version:
        """Create the table if it does not exist, and return its latest version."""
        if not self.exists():
            if self._initial is None:
                self._commit(self._unwritten)
            else:
                self.replace(self._initial, self._unwritten)
        return self.version()

    def existing_version(self) -> Version:
        """Return the latest version, raising if the table is missing and has no initial data."""
        if self._initial is None and not self.exists():
            raise self._missing()
        return self.ensure()

    def holds(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been applied."""
        return self.version().holds(batch)

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        if (version := self.version()).number:
            return self.rows(version)
        if self._initial is None:
            raise self._missing()
        return self._conform(self._initial)

    def rows(
        self, version: Version, buckets: Iterable[int | str] | None = None
    ) -> DataFrame:
        """Read all columns of ``version``, optionally restricted to ``buckets``."""
        bucket_ids = version.folders if buckets is None else map(str, buckets)
        return self._scan(
            version.folders[b] for b in bucket_ids if b in version.folders
        )

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Look up the rows matching ``keys``, scanning only the relevant buckets."""
        version = self.version()
        keys = keys.select(*self.key)
        bucket_counts = dict(keys.groupBy(self.bucket(version)).count().collect())
        keys = _broadcast_if_small(keys, sum(bucket_counts.values()))
        return self.rows(version, bucket_counts).join(keys, list(self.key), "left_semi")

    def replace(self, rows: DataFrame, base: Version | None = None) -> None:
        """Overwrite the table. Readers see the previous version until the new one is committed."""
        base = base or self.version()
        folders = self._write(self._placed(rows, base).hint("rebalance", "bucket"))
        self._commit(self._after_replace(replace(base, folders=folders)))

    def add(self, rows: DataFrame, batch: Batch | None = None) -> int:
        """Upsert ``rows``, using ``combine`` to merge them with existing rows of the same key."""
        changes = self._conform(rows)
        return self.update(
            changes, lambda old, new: self.combine(old.unionByName(new)), batch
        )

    def update(
        self,
        changes: DataFrame,
        merge: MergeFunction,
        batch: Batch | None = None,
        base: Version | None = None,
    ) -> int:
        """Apply ``merge`` to the keys in ``changes``, and return the number of changes.

        Unaffected buckets are not read. Affected buckets are rewritten in groups with their
        changed keys broadcast, so unchanged rows are copied without a shuffle.

        An empty or replayed batch is a no-op. If the changes were derived from the table, pass
        that version as ``base`` so the commit fails if another job has committed since.
        """
        base, key_cols, new_folders = base or self.ensure(), list(self.key), {}
        if base.holds(batch):
            return 0
        with cached(changes):
            counts = dict(changes.groupBy(self.bucket(base)).count().collect())
            for group in _group_buckets_for_broadcast(counts):
                updates = (
                    changes
                    if group == counts
                    else changes.filter(self.bucket(base).isin(*group))
                )
                keys = _broadcast_if_small(
                    updates.select(key_cols), sum(group.values())
                )
                existing = self.rows(base, group)
                merged = self._placed(
                    merge(existing.join(keys, key_cols, "left_semi"), updates), base
                )
                merged = self._completed(merged.repartition("bucket"), base)
                unchanged = self._placed(
                    existing.join(keys, key_cols, "left_anti"), base
                )
                new_folders |= self._write(unchanged.unionByName(merged))
        if counts:
            folders = {
                b: path for b, path in base.folders.items() if int(b) not in counts
            }
            batches = base.batches | ({batch.stream: batch.number} if batch else {})
            new_version = replace(base, folders=folders | new_folders, batches=batches)
            self._commit(self._after_update(new_version, max(counts.values())))
        return sum(counts.values())

    def _completed(self, merged: DataFrame, base: Version) -> DataFrame:
        """Subclass hook to post-process merged rows, which are partitioned by ``bucket``."""
        return merged

    def _after_replace(self, version: Version) -> Version:
        """Subclass hook to set version metadata after a full overwrite."""
        return version

    def _after_update(self, version: Version, max_changes_per_bucket: int) -> Version:
        """Subclass hook to set version metadata after an incremental update."""
        return version

    def _placed(self, rows: DataFrame, version: Version) -> DataFrame:
        return self._conform(rows).withColumn("bucket", self.bucket(version))

    def _write(self, bucketed_df: DataFrame) -> dict[str, str]:
        """Write a new directory for each non-empty bucket, and return the paths by bucket ID."""
        parent = f"data/{uuid.uuid4().hex}"
        bucketed_df.write.partitionBy("bucket").parquet(self.folder / parent)
        names = self.folder.names(f"{parent}/bucket=*")
        return {name.removeprefix("bucket="): f"{parent}/{name}" for name in names}

    def _commit(self, pending: Version) -> None:
        """Commit ``pending`` as the next version. It must still have its base version's number."""
        base_metadata = (
            self._notes_of(pending.number)
            if self._newest_number() == pending.number
            else {}
        )
        next_number = pending.number + 1
        self._switch(
            new_staging_name(),
            next_number,
            asdict(replace(pending, number=next_number)),
        )
        added = _with_parents(pending.folders) - _with_parents(
            base_metadata.get("folders", {})
        )
        self._own |= dict.fromkeys(added)

    def _present(self) -> list[str]:
        parents = [f"data/{name}" for name in self.folder.names("data/*")]
        buckets = [
            f"{p}/{name}"
            for p in parents
            for name in self.folder.names(f"{p}/bucket=*")
        ]
        return [*super()._present(), *buckets, *parents]

    def _in_use(self) -> set[str]:
        return super()._in_use() | _with_parents(self.version().folders)


def epoch_day(time_col: str) -> Column:
    """Return days since the Unix epoch, for bucketing tables keyed by a date or timestamp."""
    return F.unix_date(F.col(time_col).cast("date"))


def _with_parents(folders: Mapping[str, str]) -> set[str]:
    return {
        path for name in folders.values() for path in (name, name.rpartition("/")[0])
    }


def _broadcast_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    return F.broadcast(keys) if key_count <= BROADCAST_KEYS else keys.distinct()


def _group_buckets_for_broadcast(
    bucket_counts: Mapping[int, int],
) -> Iterator[dict[int, int]]:
    """Yield bucket groups within the broadcast limit. An oversized bucket gets its own group."""
    group, total = {}, 0
    for bucket, count in bucket_counts.items():
        if group and total + count > BROADCAST_KEYS:
            yield group
            group, total = {}, 0
        group[bucket], total = count, total + count
    if group:
        yield group
