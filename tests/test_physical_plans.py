"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from skytally.plans import dashboard, history, punctuality, state
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    return lambda query: get_physical_plan(query(spark, sample_dir), capsys)


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_delay_trend_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(dashboard.delay_trend)
    assert re.search(r"PushedFilters.*GreaterThanOrEqual\(event_timestamp", plan)
    assert (
        "struct<status:string,delay_minutes:int,event_timestamp:timestamp_ntz>" in plan
    )


@pytest.mark.parametrize("query", [dashboard.recent_flights, dashboard.newest_flights])
def test_latest_flights_avoid_global_sort(plan_of, query):
    operators = extract_operators(plan_of(query))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators


def test_most_delayed_flights_apply_group_limit_before_shuffle(plan_of):
    operators = extract_operators(plan_of(punctuality.worst_flights_per_airport))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "query", [state.collapse_batches, state.state_by_event_time, dashboard.kpi_summary]
)
def test_aggregations_shuffle_once_after_partial_aggregate(plan_of, query):
    operators = extract_operators(plan_of(query))
    assert operators.count("Exchange") == operators.count("Scan") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(("query", "scans"), [(history.flight_status_history, 0)])
def test_hot_key_splitting_does_not_rescan_event_log(
    plan_of, split_busy_keys, query, scans
):
    # Building the history query has already scanned the event log once and checkpointed the result.
    assert len(re.findall(r"Location: .*flight_events", plan_of(query))) == scans
