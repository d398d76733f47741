"""Tests for batch job outputs and rerun behavior."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from skytally.jobs import maintenance
from skytally.jobs.dashboard import Dashboard
from skytally.plans.inputs import copy_flights_table
from skytally.plans.period import WEEK_START
from skytally.plans.upkeep import hourly_health_report
from skytally.schema import FILTER_COLUMNS
from skytally.session import session_settings
from skytally.sources.datasets import read_table
from skytally.sources.flights import FlightTable
from skytally.sources.outputs import Batch
from tests.support import (
    assert_same_rows,
    index_by_key,
    to_records,
)


@pytest.fixture
def table(spark, odd_dir):
    return copy_flights_table(spark, odd_dir)


def read_flights_by_id(table):
    return index_by_key(table.read(), "flight_id")


def test_compaction_reduces_file_count_and_preserves_rows(
    spark, odd_dir, odd, tmp_path
):
    fragmented_table = FlightTable(spark, str(tmp_path), buckets=2)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        fragmented_table.load(read_table(spark, odd_dir, "flights"))
    before_df = fragmented_table.read()
    fragmented_table.compact()
    assert (
        len(before_df.inputFiles()) >= 20
        and len(fragmented_table.read().inputFiles()) == 2
    )
    assert_same_rows(to_records(fragmented_table.read()), odd["flights"])
    assert_same_rows(to_records(before_df), odd["flights"])


def test_compaction_enables_data_skipping_on_each_filter_column(
    spark, large_dir, tmp_path
):
    large_table = FlightTable(
        spark, str(tmp_path), read_table(spark, large_dir, "flights"), buckets=1
    )
    large_table.compact(file_bytes=8_000)
    footers = [
        pq.read_metadata(uri.removeprefix("file:"))
        for uri in large_table.read().inputFiles()
    ]
    sample_rows = to_records(large_table.read().sample(0.01, seed=1))
    for column in FILTER_COLUMNS:
        column_stats = [
            f.row_group(0).column(f.schema.names.index(column)).statistics
            for f in footers
        ]
        files_scanned = sum(
            stats.min <= row[column] <= stats.max
            for row in sample_rows
            for stats in column_stats
        )
        assert files_scanned < 0.6 * len(sample_rows) * len(footers), column


def test_daily_maintenance_appends_to_log_and_overwrites_statistics(
    spark, table, tmp_path
):
    flights_before = read_flights_by_id(table)
    log_path = str(tmp_path / "log")
    run_times = [WEEK_START, WEEK_START + timedelta(days=1)]
    run_dfs = [
        maintenance.run_daily_maintenance(table, log_path, t, "daily_flights")
        for t in run_times
    ]
    assert_same_rows(
        to_records(spark.read.parquet(log_path).drop("run")),
        to_records(run_dfs[0].union(run_dfs[1])),
    )
    assert (
        read_flights_by_id(table)
        == flights_before
        == index_by_key(spark.table("daily_flights"), "flight_id")
    )
    assert set(spark.table("daily_flights").inputFiles()) == set(
        table.read().inputFiles()
    )
    assert maintenance.ColumnStatistics(table).read().count() == 17
    stats_by_column = index_by_key(
        spark.table("daily_flights_statistics"), "column_name"
    )
    assert stats_by_column["delay_minutes"]["min_number"] == -5


def test_failed_maintenance_writes_no_log(spark, tmp_path):
    missing_table = FlightTable(spark, str(tmp_path / "missing"))
    with pytest.raises(FileNotFoundError):
        maintenance.run_daily_maintenance(missing_table, str(tmp_path / "log"))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("folder", "row_count"), [("sample_dir", 3000), ("empty_dir", 0)]
)
def test_health_report_includes_timestamp_row_count_and_status(
    spark, request, folder, row_count
):
    [row] = to_records(hourly_health_report(spark, request.getfixturevalue(folder)))
    assert (row["as_of"], row["row_count"]) == (WEEK_START, row_count)
    assert row["line"].startswith("[2025-03-03T00:00:00] Health check OK")


def test_dashboard_refresh_updates_catalog_views(spark, odd_dir, tmp_path):
    flights_df = read_table(spark, odd_dir, "flights")
    dashboard = Dashboard(spark, str(tmp_path), catalog_name="board")
    dashboard.refresh(flights_df.limit(5), WEEK_START)
    assert spark.table("board_total_flights").first().total_flights == 5
    dashboard.refresh(flights_df, WEEK_START)
    for name, panel_df in dashboard.panels().items():
        assert to_records(spark.table(f"board_{name}")) == to_records(panel_df)
