"""Tests that streaming jobs produce consistent results across micro-batches and after crash recovery."""

from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from skytally.plans import live
from skytally.plans import shared_sql as sql
from skytally.session import session_settings
from skytally.sources.datasets import SCHEMAS, read_table, stream_parquet, table_path
from skytally.sources.files import Folder
from skytally.streaming import (
    activity,
    resends,
    running,
    status,
    trends,
    trips,
    watched,
)
from tests.support import (
    NOON,
    add_file,
    assert_matches_sql,
    make_event,
    make_df,
    minutes,
    to_records,
)


def stream_one_file_per_batch(spark, path, table_name="flight_events"):
    return stream_parquet(spark, str(path), SCHEMAS[table_name], files_per_batch=1)


@pytest.fixture
def events(spark, odd_dir):
    """Return a stream of three micro-batches, each with events spanning the whole week."""
    return stream_one_file_per_batch(spark, table_path(odd_dir, "flight_events"))


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def survive_crashes(monkeypatch):
    """Return a job runner that crashes and restarts after the second batch's first write to each folder."""
    original_publish = Folder.publish
    batch_cls = running.Batch
    batch_ids = []
    crashed_locations = set()

    def record_batch(stream, number):
        batch_ids.append(number)
        return batch_cls(stream, number)

    def publish_then_crash(folder, staging_name, name):
        published = original_publish(folder, staging_name, name)
        if batch_ids[-1:] == [1] and folder.location not in crashed_locations:
            crashed_locations.add(folder.location)
            raise RuntimeError("power cut")
        return published

    def run_with_restarts(job):
        for crash_count in count():
            try:
                job()
            except StreamingQueryException as error:
                assert "power cut" in str(error) and crash_count < 5
            else:
                assert crash_count > 0
                return

    monkeypatch.setattr(running, "Batch", record_batch)
    monkeypatch.setattr(Folder, "publish", publish_then_crash)
    return run_with_restarts


def test_minute_trend(spark, odd_dir, events, output, progress, survive_crashes):
    trend = trends.MinuteTrend(spark, output)
    survive_crashes(lambda: trends.run_minute_trend(events, trend, progress))
    assert_matches_sql(trend.read(), odd_dir, live.STREAM_DELAY_BY_MINUTE_SQL)


def test_sliding_delay(spark, odd_dir, events, output, progress, survive_crashes):
    windows = trends.AirportWindows(spark, output)
    late_events = trends.LateEvents(spark, f"{output}-late")
    survive_crashes(
        lambda: trends.run_sliding_delay(events, windows, late_events, progress)
    )
    assert_matches_sql(windows.read(), odd_dir, live.STREAM_AIRPORT_SLIDING_DELAY_SQL)
    late_predicate = f"{sql.VALID} AND received_at > event_timestamp + INTERVAL 6 HOUR"
    late_events_sql = f"SELECT event_seq FROM flight_events WHERE {late_predicate}"
    assert_matches_sql(late_events.read().select("event_seq"), odd_dir, late_events_sql)


def test_sliding_aggregates_resume_from_state_store(spark, tmp_path, output, progress):
    windows = trends.AirportWindows(spark, output)
    late_events = trends.LateEvents(spark, f"{output}-late")
    for batch_events in (
        [make_event(1, delay_minutes=10)],
        [make_event(2, delay_minutes=30)],
    ):
        events_dir = add_file(tmp_path / "events", "flight_events", batch_events)
        trends.run_sliding_delay(
            stream_one_file_per_batch(spark, events_dir), windows, late_events, progress
        )
    assert windows.read().select("events", "avg_delay").collect() == [(2, 20.0)] * 4
    with session_settings(spark, running.ROCKSDB_STATE_SETTINGS):
        state_df = spark.read.format("statestore").load(progress)
        assert state_df.select("value.*").collect() == [(2, 40)] * 4


def test_deduplication(spark, odd_dir, events, output, progress, survive_crashes):
    distinct_events = resends.DistinctEvents(spark, output)
    survive_crashes(
        lambda: resends.run_deduplication(events, distinct_events, progress)
    )
    assert_matches_sql(distinct_events.read(), odd_dir, live.STREAM_DROP_RESENDS_SQL)


def test_trips(spark, odd_dir, events, output, progress, survive_crashes):
    trip_state = trips.Trips(spark, output)
    survive_crashes(lambda: trips.run_trips(events, trip_state, progress))
    assert_matches_sql(trip_state.read(), odd_dir, live.STREAM_FLIGHT_DAY_STATE_SQL)


def test_update_sessions(spark, odd_dir, events, output, progress, survive_crashes):
    sessions = activity.UpdateSessions(spark, output)
    survive_crashes(lambda: activity.run_update_sessions(events, sessions, progress))
    assert_matches_sql(sessions.read(), odd_dir, live.STREAM_UPDATE_SESSIONS_SQL)


def test_airport_inactivity_gaps(
    spark, odd_dir, events, output, progress, survive_crashes
):
    inactivity_gaps = activity.AirportSilences(spark, output)
    survive_crashes(
        lambda: activity.run_silence_watch(events, inactivity_gaps, progress)
    )
    assert_matches_sql(inactivity_gaps.read(), odd_dir, live.STREAM_SILENT_AIRPORTS_SQL)


def test_airline_ranking(spark, odd_dir, events, output, progress, survive_crashes):
    flights_df = read_table(spark, odd_dir, "flights")
    ranking = status.AirlineRanking(spark, output)
    survive_crashes(
        lambda: status.run_airline_ranking(events, flights_df, ranking, progress)
    )
    assert_matches_sql(
        ranking.read().drop("delay_sum"), odd_dir, live.STREAM_AIRLINE_RANKING_SQL
    )


def test_disruption_alerts_from_unsorted_files(
    spark, odd_dir, output, progress, survive_crashes
):
    events_dir = table_path(odd_dir, "flight_events")
    flights_df = read_table(spark, odd_dir, "flights")
    alerts = status.Alerts(spark, output)
    job = partial(
        status.run_disruption_alerts, events_dir, flights_df, alerts, progress
    )
    survive_crashes(lambda: job(events_per_batch=200))
    assert_matches_sql(alerts.read(), odd_dir, live.STREAM_DISRUPTION_ALERTS_SQL)
    assert spark.read.parquet(output).select("part").distinct().count() == 3
    assert status.OutOfOrderEvents(spark, output).read().isEmpty()


def test_out_of_order_event_is_quarantined(spark, tmp_path, output, progress):
    alerts = status.Alerts(spark, output)
    flights_df = make_df(spark, "flights", [])
    late_events = [
        make_event(1, delay_minutes=45),
        make_event(2, flight_id="QA2", delay_minutes=45),
    ]
    for batch_events in (
        [make_event(3, status="CANCELLED")],
        [*late_events, make_event(4, delay_minutes=50)],
    ):
        events_dir = add_file(tmp_path / "some events", "flight_events", batch_events)
        status.run_disruption_alerts(events_dir, flights_df, alerts, progress)
    previous_category_by_seq = dict(
        alerts.read().select("event_seq", "previous_category").collect()
    )
    assert previous_category_by_seq == {3: None, 2: None, 4: "CANCELLED"}
    assert [
        row.event_seq for row in status.OutOfOrderEvents(spark, output).read().collect()
    ] == [1]


def test_alerts_track_source_files_in_checkpoint(spark, tmp_path, output, progress):
    alerts = status.Alerts(spark, output)
    flights_df = make_df(spark, "flights", [])
    for event_seqs in ([4, 3, 2, 1], [7, 6, 5]):
        for seq in event_seqs:
            event = make_event(seq, delay_minutes=45 * (seq % 2))
            events_dir = add_file(tmp_path / "events", "flight_events", [event])
        status.run_disruption_alerts(
            events_dir, flights_df, alerts, progress, events_per_batch=2
        )
    assert sorted(row.event_seq for row in alerts.read().collect()) == [1, 3, 5, 7]
    source_log = "".join(
        log_file.read_text() for log_file in tmp_path.glob("progress/sources/0/[0-9]*")
    )
    assert [source_log.count(file.name) for file in tmp_path.glob("events/*")] == [
        1
    ] * 7


def test_watched_flights(spark, odd_dir, events, output, progress, survive_crashes):
    lookups_df = stream_one_file_per_batch(
        spark, table_path(odd_dir, "flight_lookups"), "flight_lookups"
    )
    watched_events = watched.WatchedEvents(spark, output)
    survive_crashes(
        lambda: watched.run_watched_flights(
            events, lookups_df, watched_events, progress
        )
    )
    assert_matches_sql(watched_events.read(), odd_dir, live.STREAM_WATCHED_FLIGHTS_SQL)


def test_inactivity_gap_is_reported_while_open_and_closed_by_next_event(
    spark, tmp_path, output, progress
):
    inactivity_gaps = activity.AirportSilences(spark, output)

    def process_batch(*arrivals):
        batch_events = [
            make_event(airport=code, received_at=NOON + minutes(n))
            for code, n in arrivals
        ]
        events_dir = add_file(tmp_path / "events", "flight_events", batch_events)
        activity.run_silence_watch(
            stream_one_file_per_batch(spark, events_dir), inactivity_gaps, progress
        )
        return [tuple(row.values()) for row in to_records(inactivity_gaps.read())]

    assert process_batch(("AAA", -60), ("AAA", 0), (None, 60)) == []
    assert process_batch((None, 61)) == [("AAA", NOON, None)]
    assert process_batch(("AAA", 90)) == [("AAA", NOON, NOON + minutes(90))]
