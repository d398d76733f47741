"""Test reading manual input files and splitting a file backlog into micro-batches."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from skytally.schema import EVENT_LOG_SCHEMA, REQUEST_SCHEMA
from skytally.sources import datasets
from skytally.streaming.running import run_stream
from tests.support import NOON, add_file, make_event


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read_requests(filename, text):
        (tmp_path / filename).write_text(text)
        return datasets.read_manual_input(
            spark, str(tmp_path / filename), REQUEST_SCHEMA
        ).collect()

    return write_and_read_requests


def test_resolves_columns_by_name_and_preserves_strings(read):
    text = 'requested_at,flight_id\n2025-03-03T12:00:00,QA1 \n,"Q""A,2"\n'
    assert read("list.csv", text) == [("QA1 ", NOON), ('Q"A,2', None)]


def test_missing_columns_default_to_null(read):
    assert read("list.csv", "flight_id\nQA1\n") == [("QA1", None)]
    assert read("list.jsonl", '{"flight_id": "QA1"}\n') == [("QA1", None)]


def test_unknown_column_or_malformed_value_raises(read):
    with pytest.raises(ValueError, match="flihgt_id"):
        read("name.csv", "flihgt_id\nQA1\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read("value.csv", "flight_id,requested_at\nQA1,teatime\n")


@pytest.mark.parametrize(
    ("files_per_batch", "sizes"), [(None, [200, 200, 200]), (2, [400, 200])]
)
def test_large_backlog_is_batched_by_size_or_file_count(
    spark, odd_dir, tmp_path, monkeypatch, files_per_batch, sizes
):
    monkeypatch.setattr(datasets, "_BATCH_BYTES_PER_CORE", 1)
    events_df = datasets.stream_table(spark, odd_dir, "flight_events", files_per_batch)
    batch_sizes = []
    run_stream(
        events_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path),
    )
    assert batch_sizes == sizes


def test_reads_new_file_with_old_mtime(spark, tmp_path):
    events_dir, seen_seqs = tmp_path / "events", []
    for seq, days_old in enumerate((0, 0, 31, 4000)):
        add_file(events_dir, "flight_events", [make_event(seq)])
        latest_file = max(events_dir.iterdir())
        os.utime(latest_file, (latest_file.stat().st_mtime - days_old * 86_400,) * 2)
        events_df = datasets.stream_parquet(spark, str(events_dir), EVENT_LOG_SCHEMA)
        run_stream(
            events_df,
            lambda batch_df, _: seen_seqs.append(batch_df.first().event_seq),
            f"{tmp_path}/p",
        )
    assert seen_seqs == [0, 1, 2, 3]


def test_stream_fails_on_missing_path_or_deleted_file(spark, tmp_path):
    events_dir = tmp_path / "events"
    with pytest.raises(FileNotFoundError):
        datasets.stream_parquet(spark, str(events_dir), EVENT_LOG_SCHEMA)
    for seq in range(2):
        add_file(events_dir, "flight_events", [make_event(seq)])
    events_df = datasets.stream_parquet(spark, str(events_dir), EVENT_LOG_SCHEMA)

    def delete_file_then_collect(batch_df, _):
        max(events_dir.iterdir()).unlink()
        batch_df.collect()

    with pytest.raises(StreamingQueryException):
        run_stream(events_df, delete_file_then_collect, f"{tmp_path}/p")
