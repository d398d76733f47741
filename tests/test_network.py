"""Tests for graph queries against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from skytally.analytics import knock_on, network
from skytally.operators.graph import page_rank
from skytally.plans import network as plans
from tests.support import (
    NOON,
    assert_matches_sql,
    index_by_key,
    make_event,
    make_flight,
    make_df,
    minutes,
    to_records,
    run_sql,
    write_tables,
)

START = datetime(2025, 3, 2)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("split_busy_keys")
    return request.getfixturevalue(request.param)


def read_operated_flights(data_dir):
    return to_records(run_sql(data_dir, "FROM flights WHERE status <> 'CANCELLED'"))


def values(df, column):
    return {
        pair: row[column]
        for pair, row in index_by_key(df, "origin", "destination").items()
    }


def make_flight_chain(spark, num_legs, layover=30):
    """Build a chain of delayed one-hour flights: A0 to A1, A1 to A2, and so on."""
    departures = [NOON + n * minutes(60 + layover) for n in range(num_legs)]
    legs = [
        make_flight(
            n,
            origin=f"A{n}",
            destination=f"A{n + 1}",
            actual_departure=departure,
            actual_arrival=departure + minutes(60),
        )
        for n, departure in enumerate(departures)
    ]
    return make_df(spark, "flights", legs)


def test_hub_ranks_match_exact_page_rank_solution(spark, data_dir):
    edges = [(f["origin"], f["destination"]) for f in read_operated_flights(data_dir)]
    edges = [edge for edge in edges if edge[0] != edge[1]]
    airport_index = {
        code: n
        for n, code in enumerate(sorted({code for edge in edges for code in edge}))
    }
    edge_counts = np.zeros((len(airport_index), len(airport_index)))
    for origin, destination in edges:
        edge_counts[airport_index[origin], airport_index[destination]] += 1
    weights = np.where(edge_counts.any(axis=1, keepdims=True), edge_counts, 1)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(airport_index)) - 0.85 * transition_matrix.T,
        np.ones(len(airport_index)),
    )

    ranks = index_by_key(plans.airport_hub_rank(spark, data_dir), "airport")
    airports = index_by_key(run_sql(data_dir, "FROM airports"), "airport")
    assert ranks.keys() == airport_index.keys()
    for code, n in airport_index.items():
        assert ranks[code]["hub_rank"] == pytest.approx(
            scores[n] / scores.sum(), rel=1e-8
        )
        assert ranks[code]["departures"] == edge_counts[n].sum()
        assert ranks[code]["airport_name"] == airports.get(code, {}).get("airport_name")


def test_page_rank_converges_on_cyclic_graph(spark):
    routes = [(*route, 1) for route in ("AB", "BC", "CD", "DA", "EA")]
    edges_df = spark.createDataFrame(
        routes, "origin string, destination string, weight long"
    )
    ranks_df = page_rank(edges_df, 0.5, 1e-7)
    expected = {"A": 19 / 75, "B": 17 / 75, "C": 16 / 75, "D": 31 / 150, "E": 1 / 10}
    assert dict(ranks_df.collect()) == pytest.approx(expected)


def test_broken_connections_at_skewed_hub_match_all_pairs_join(
    spark, tmp_path, split_busy_keys
):
    rng = random.Random(3)

    def random_time(step_minutes):
        return rng.choice(
            [
                None,
                *[NOON + minutes(step_minutes * rng.randrange(240 // step_minutes))]
                * 9,
            ]
        )

    events = [
        make_event(
            n, flight_id=f"QA{n}", status=rng.choice(["CANCELLED", *["DELAYED"] * 9])
        )
        | {
            name: rng.choice(["HUB", "HUB", "AAA"])
            for name in ("origin", "destination")
        }
        | {f"scheduled_{phase}": random_time(2) for phase in ("departure", "arrival")}
        | {f"actual_{phase}": random_time(10) for phase in ("departure", "arrival")}
        for n in range(600)
    ]
    input_dir = write_tables(tmp_path, flight_events=events)
    result_df = plans.broken_connections(spark, input_dir)
    assert_matches_sql(result_df, input_dir, plans.BROKEN_CONNECTIONS_SQL)


def test_min_legs_match_breadth_first_search(spark, data_dir):
    adjacency = defaultdict(set)
    for leg in read_operated_flights(data_dir):
        adjacency[leg["origin"]].add(leg["destination"])
    expected = {}
    for origin in list(adjacency):
        visited, frontier, num_legs = {origin}, {origin}, 0
        while frontier:
            frontier, num_legs = {
                dst for src in frontier for dst in adjacency[src]
            } - visited, num_legs + 1
            visited |= frontier
            expected |= {(origin, dst): num_legs for dst in frontier}
    assert values(plans.fewest_legs(spark, data_dir), "legs") == expected


def test_earliest_arrivals_match_connection_scan(spark, data_dir):
    valid_legs = sorted(
        (f["actual_departure"], f["actual_arrival"], f["origin"], f["destination"])
        for f in read_operated_flights(data_dir)
        if f["actual_departure"] and f["actual_arrival"]
        if f["actual_departure"] < f["actual_arrival"]
    )
    expected = {}
    for origin in {leg[2] for leg in valid_legs}:
        earliest_arrivals = {origin: START - minutes(30)}
        for departure, arrival, src, dst in valid_legs:
            if (
                src in earliest_arrivals
                and earliest_arrivals[src] + minutes(30) <= departure
            ):
                earliest_arrivals[dst] = min(
                    arrival, earliest_arrivals.get(dst, arrival)
                )
        expected |= {
            (origin, dst): time
            for dst, time in earliest_arrivals.items()
            if dst != origin
        }
    assert (
        values(plans.earliest_arrivals(spark, data_dir), "earliest_arrival") == expected
    )


def test_min_legs_handles_long_paths(spark):
    stops = range(13)
    expected = {(f"A{a}", f"A{b}"): b - a for a, b in product(stops, stops) if a < b}
    assert (
        values(network.compute_min_legs(make_flight_chain(spark, 12)), "legs")
        == expected
    )


@pytest.mark.parametrize(("layover", "pairs"), [(30, 6), (29, 3)])
def test_connection_requires_thirty_minute_layover(spark, layover, pairs):
    assert (
        network.compute_earliest_arrivals(
            make_flight_chain(spark, 3, layover), NOON
        ).count()
        == pairs
    )


def test_traces_long_delay_chain_to_root(spark):
    chains = index_by_key(
        knock_on.trace_delay_chains(make_flight_chain(spark, 150, layover=120)),
        "flight_id",
    )
    assert [chains[f"QA{n}"]["depth"] for n in range(150)] == list(range(150))
    assert {row["root_id"] for row in chains.values()} == {"QA0"}
