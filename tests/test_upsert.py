"""Tests for the upsert semantics shared by the Parquet and database tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from skytally.operators.edits import with_new_ids
from skytally.operators.state import event_changes, reduce_changes
from skytally.schema import VALUE_COLUMNS
from skytally.sources.flights import FlightTable
from skytally.sources.outputs import Batch
from tests.support import (
    NOON,
    assert_same_rows,
    make_event,
    make_df,
    minutes,
    to_records,
    reference_upsert,
)

CANCELLATION = {
    "status": "CANCELLED",
    "delay_minutes": None,
    "actual_departure": None,
    "actual_arrival": None,
    "weather_condition": None,
    "event_timestamp": NOON - minutes(600),
}


def test_new_ids_do_not_depend_on_partitioning(spark):
    flights_df = spark.range(5000).selectExpr(
        "string(id) flight_id", "bigint(NULL) id", "id % 7 lane"
    )
    ids = dict(with_new_ids(flights_df, 2**40, "lane", 7).drop("lane").collect())
    assert ids == dict(
        with_new_ids(flights_df.repartition(3), 2**40, "lane", 7).drop("lane").collect()
    )
    assert len(set(ids.values())) == 5000 and min(ids.values()) > 2**40


reports = st.fixed_dictionaries(
    {
        "flight_id": st.sampled_from(["QA1", "QA2"]),
        "origin": st.sampled_from(["AAA", "BBB", "CCC"]),
        "delay_minutes": st.none() | st.integers(-5, 60),
        "weather_condition": st.sampled_from([None, "Mist"]),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(reports, st.booleans()), min_size=3, max_size=12))
def test_reducing_any_split_matches_sequential_upserts(
    spark, tmp_path_factory, event_log
):
    def make_changes_df(*splits):
        events = [
            make_event(n, **fields)
            for n, (fields, split) in enumerate(event_log)
            if split in splits
        ]
        return event_changes(make_df(spark, "flight_events", events))

    columns = ("flight_id", *VALUE_COLUMNS, "created_at")
    ordered_changes = to_records(
        make_changes_df(True, False).orderBy("last_arrival").select(*columns)
    )
    first_df = reduce_changes(make_changes_df(True))
    second_df = reduce_changes(make_changes_df(False))
    expected = list(reference_upsert([], ordered_changes).values())
    assert_same_rows(
        to_records(reduce_changes(first_df.union(second_df)).select(*columns)), expected
    )
    table = FlightTable(spark, str(tmp_path_factory.mktemp("flights")))
    for batch_id, batch_df in enumerate((first_df, second_df)):
        table.upsert(batch_df, Batch("stream", batch_id))
    assert_same_rows(to_records(table.read().select(*columns)), expected)
