"""Tests that stored tables commit atomically, apply batches idempotently and delete only their own files."""

from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skytally.sources import stored
from skytally.sources.files import Folder, new_staging_name
from skytally.sources.outputs import (
    Batch,
    BatchLog,
    ConcurrentWriteError,
    SnapshotOutput,
)
from skytally.sources.stored import KeyedTable


class Counts(KeyedTable):
    schema = "id bigint, total bigint"
    key = ("id",)

    def combine(self, df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))


class Added(BatchLog):
    schema = Counts.schema


class Latest(SnapshotOutput):
    schema = Counts.schema


def make_unit_counts_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).withColumn(
        "total", F.lit(1).cast("long")
    )


def read_totals_by_id(table):
    return dict(table.read().collect())


@pytest.fixture
def table(spark, tmp_path):
    counts = Counts(
        spark, str(tmp_path / "counts"), initial=make_unit_counts_df(spark, 3)
    )
    counts.ensure()
    return counts


def test_read_fails_until_table_is_created(spark, tmp_path):
    counts = Counts(spark, str(tmp_path / "counts"))
    with pytest.raises(FileNotFoundError):
        counts.read()
    counts.ensure()
    assert counts.read().dtypes == [("id", "bigint"), ("total", "bigint")]
    assert read_totals_by_id(counts) == {}


def test_ensure_preserves_existing_table(spark, table):
    reopened_table = Counts(
        spark, table.folder.location, initial=make_unit_counts_df(spark, 50)
    )
    reopened_table.ensure()
    assert read_totals_by_id(reopened_table) == {0: 1, 1: 1, 2: 1}


def test_first_add_merges_with_initial_rows(spark, tmp_path):
    counts = Counts(spark, str(tmp_path), initial=make_unit_counts_df(spark, 2))
    counts.add(make_unit_counts_df(spark, 1))
    assert read_totals_by_id(counts) == {0: 2, 1: 1}


def test_batch_replay_is_idempotent_per_stream(spark, table):
    for batch in (Batch("a", 0), Batch("b", 0), Batch("a", 0)):
        table.add(make_unit_counts_df(spark, 1), batch)
    assert read_totals_by_id(table)[0] == 3


def test_empty_batch_is_noop(spark, table):
    version_before = table.version()
    table.add(make_unit_counts_df(spark, 0))
    assert table.version() == version_before and not table.unused_folders()


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100, numPartitions=4).withColumn(
        "total",
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("disk on fire")),
    )
    for write in (table.add, table.replace):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df)
    assert read_totals_by_id(table) == {0: 1, 1: 1, 2: 1}


def test_reader_snapshot_is_isolated_from_replace(spark, table):
    snapshot_df = table.read()
    table.replace(make_unit_counts_df(spark, 1))
    assert snapshot_df.count() == 3 and read_totals_by_id(table) == {0: 1}


def test_concurrent_write_from_stale_version_is_rejected(spark, table):
    base_version = table.version()
    table.add(make_unit_counts_df(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        table.replace(make_unit_counts_df(spark, 9), base=base_version)
    assert read_totals_by_id(table) == {0: 2, 1: 1, 2: 1}


def test_writes_and_lookups_touch_only_matching_buckets(spark, tmp_path):
    counts = Counts(
        spark, str(tmp_path), initial=make_unit_counts_df(spark, 10_000), buckets=16
    )
    folders_before = counts.ensure().folders
    for _ in range(3):
        counts.add(make_unit_counts_df(spark, 1))
    assert (
        len(counts.version().folders.items() - folders_before.items()) == 1
        and len(folders_before) == 16
    )
    assert counts.read().agg(F.count("*"), F.max("total")).first()[:] == (10_000, 4)
    matched_df = counts.rows_for(spark.range(2))
    assert sorted(matched_df.collect()) == [(0, 4), (1, 1)]
    assert len({Path(file).parent for file in matched_df.inputFiles()}) <= 2


def test_changes_exceeding_broadcast_limit_are_applied_in_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "BROADCAST_KEYS", 9)
    counts = Counts(
        spark, str(tmp_path), initial=make_unit_counts_df(spark, 20), buckets=4
    )
    assert (
        counts.add(make_unit_counts_df(spark, 30)) == 30
        and counts.version().number == 2
    )
    assert read_totals_by_id(counts) == {n: 2 if n < 20 else 1 for n in range(30)}


def test_writes_retain_old_files_and_reclaim_deletes_only_own_files(spark, table):
    preexisting_df = table.read()
    reopened_table = Counts(spark, table.folder.location)
    reopened_table.add(make_unit_counts_df(spark, 1))
    updated_df = reopened_table.read()
    reopened_table.replace(make_unit_counts_df(spark, 2))
    reopened_table.reclaim(timedelta(hours=1))
    assert updated_df.count() == 3
    reopened_table.reclaim(timedelta(0))
    remaining_files = {
        file
        for file in updated_df.inputFiles()
        if Path(file.removeprefix("file:")).exists()
    }
    assert remaining_files == set(updated_df.inputFiles()) & set(
        preexisting_df.inputFiles()
    )
    assert preexisting_df.count() == 3 and read_totals_by_id(reopened_table) == {
        0: 1,
        1: 1,
    }
    unused_folders = set(map(Path, reopened_table.unused_folders()))
    assert {
        Path(file.removeprefix("file:")).parent for file in preexisting_df.inputFiles()
    } <= unused_folders


def test_only_one_concurrent_publish_to_same_name_succeeds(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path))
    staging_names = [new_staging_name(), new_staging_name()]
    for staging_name in staging_names:
        folder.write_text(f"{staging_name}/owner", staging_name)
    # Simulate a race: both writers pass the existence check before either publishes.
    monkeypatch.setattr(
        folder, "exists", lambda name: name != "won" and (tmp_path / name).exists()
    )
    assert [folder.publish(staging_name, "won") for staging_name in staging_names] == [
        True,
        False,
    ]
    assert folder.read_text("won/owner") == staging_names[0] and folder.names(
        "won/*"
    ) == ["owner"]


def test_batch_log_is_plain_parquet_and_idempotent(spark, tmp_path):
    log = Added(spark, str(tmp_path))
    assert read_totals_by_id(log) == {}
    for batch_id in (0, 1, 0):
        log.add(make_unit_counts_df(spark, 2), Batch("a", batch_id))
    make_unit_counts_df(spark, 9).write.parquet(log.folder / new_staging_name())
    assert log.read().count() == spark.read.parquet(str(tmp_path)).count() == 4


def test_snapshots_are_plain_parquet_with_version_column(spark, tmp_path):
    snapshot_output = Latest(spark, str(tmp_path))
    for num_rows in (3, 1):
        snapshot_output.replace(make_unit_counts_df(spark, num_rows))
    table_ref = f"parquet.`{tmp_path}`"
    latest_version_sql = f"SELECT id, total FROM {table_ref} WHERE version = (SELECT max(version) FROM {table_ref})"
    assert (
        dict(spark.sql(latest_version_sql).collect())
        == read_totals_by_id(snapshot_output)
        == {0: 1}
    )
