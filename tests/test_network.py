"""Tests comparing the graph jobs with single-machine reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime, time
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import functions as F

from straphanger.network import components, importance, journeys, places, reach
from straphanger.plans import network
from straphanger.sources.tables import Tables
from tests.awkward import HUB_STATION
from tests.builders import at, collect_column, table, trip
from tests.compare import assert_same_rows, read_table_rows


def brute_force_components(network_name, trips):
    groups_by_day = defaultdict(list)
    for row in trips:
        stops = {entry["stop"] for entry in row["stops"]} - {None}
        groups = groups_by_day[row["service_date"]]
        connected = [group for group in groups if group & stops]
        groups[:] = [group for group in groups if group not in connected] + [
            stops.union(*connected)
        ]
    return [
        (network_name, day, stop, min(group), len(group))
        for day, groups in groups_by_day.items()
        for group in groups
        for stop in group
    ]


def test_components_match_brute_force(spark, any_dir):
    expected = brute_force_components(
        "rail_family", read_table_rows(any_dir, "stored_trips")
    )
    expected += brute_force_components(
        "bus", read_table_rows(any_dir, "stored_bus_trips")
    )
    assert_same_rows(network.network_components(spark, any_dir), expected)


def test_long_chain_forms_single_component(spark):
    neighbours = F.array("id", F.col("id") + 1).alias("members")
    edges = spark.range(300).filter("id != 200").select(neighbours)
    sizes = components.connected_components(edges).groupBy("root").count()
    assert collect_column(sizes, "count") == [100, 201]


def brute_force_shortest_paths(trips, initial_cost_fn, ride_cost_fn):
    """Return the minimum cost from the hub per day and station, relaxing edges to convergence."""
    costs = {
        (row["service_date"], HUB_STATION): initial_cost_fn(row["service_date"])
        for row in trips
    }
    rides = [
        (
            (row["service_date"], board["stop"]),
            (row["service_date"], alight["stop"]),
            board,
            alight,
        )
        for row in trips
        for board, alight in combinations(
            [entry for entry in row["stops"] if entry["stop"] is not None], 2
        )
    ]
    previous_costs = None
    while costs != previous_costs:
        previous_costs = dict(costs)
        for src, dst, board, alight in rides:
            cost = ride_cost_fn(costs[src], board, alight) if src in costs else None
            if cost is not None:
                costs[dst] = min(cost, costs.get(dst, cost))
    return costs


def test_fewest_rides_match_brute_force(spark, any_dir):
    trips = read_table_rows(any_dir, "stored_trips")
    costs = brute_force_shortest_paths(
        trips, lambda day: 0, lambda rides, board, alight: rides + 1
    )
    assert_same_rows(
        network.fewest_rides(spark, any_dir),
        [(*key, cost) for key, cost in costs.items()],
    )


def test_fewest_rides_is_directed_and_has_no_hop_limit(spark):
    rows = [trip(pair) for pair in pairwise("ABCDEFGHIJKL")]
    rides = reach.fewest_rides(table(spark, "stored_trips", rows), hub="B")
    assert collect_column(rides, "rides", "station") == list(range(11))


def test_earliest_arrivals_match_brute_force(spark, any_dir):
    def get_start_time(day):
        return datetime.combine(day, time(7))

    def get_arrival_time(reached_at, board, alight):
        times = (board["call_time"], alight["call_time"])
        return times[1] if all(times) and reached_at <= times[0] <= times[1] else None

    arrivals = brute_force_shortest_paths(
        read_table_rows(any_dir, "stored_trips"), get_start_time, get_arrival_time
    )
    expected = [
        (*key, ts, int((ts - get_start_time(key[0])).total_seconds()))
        for key, ts in arrivals.items()
    ]
    assert_same_rows(network.earliest_arrival(spark, any_dir), expected)


def solve_exact_pagerank(trips, damping=0.85):
    stations = sorted(
        {entry["stop"] for row in trips for entry in row["stops"]} - {None}
    )
    index = {name: i for i, name in enumerate(stations)}
    size = len(stations)
    weights = np.zeros((size, size))
    for row in trips:
        for src, dst in pairwise(row["stops"]):
            if None not in (src["stop"], dst["stop"]) and src["stop"] != dst["stop"]:
                weights[index[src["stop"]], index[dst["stop"]]] += dst["load"] or 0
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(size, (1 - damping) / size)
    return zip(
        stations,
        np.linalg.solve(np.eye(size) - damping * transitions.T, teleport).tolist(),
    )


def test_importance_matches_exact_pagerank(spark, any_dir):
    expected = solve_exact_pagerank(read_table_rows(any_dir, "stored_trips"))
    assert_same_rows(network.station_importance(spark, any_dir), expected)


def test_importance_handles_cycles_dangling_nodes_and_isolated_nodes(spark):
    rows = [
        trip("ABCA", [0, 20, 60, 20]),
        trip("CDEF", line="T2"),
        trip("EGB"),
        trip("Z"),
    ]
    trips = table(spark, "stored_trips", rows)
    scores = importance.compute_station_importance(trips, damping=0.3)
    assert_same_rows(scores, solve_exact_pagerank(rows, damping=0.3))


def test_graph_jobs_accept_empty_tables(spark):
    trips = table(spark, "stored_trips", [])
    buses = table(spark, "stored_bus_trips", [])
    assert importance.compute_station_importance(trips).isEmpty()
    assert components.find_network_components(trips, buses).isEmpty()
    assert reach.earliest_arrival(trips, HUB_STATION).isEmpty()
    assert journeys.compute_journey_flows(journeys.build_journey_legs(trips)).isEmpty()


def test_journeys_reconcile_with_loads_and_have_valid_transfers(spark, any_dir):
    legs = (
        journeys.build_journey_legs(Tables(spark, any_dir).trips)
        .orderBy("leg_no")
        .collect()
    )
    segment_loads = Counter()
    legs_by_journey = defaultdict(list)
    for leg in legs:
        legs_by_journey[leg.journey].append(leg)
        for position in range(leg.from_position + 1, leg.to_position + 1):
            segment_loads[leg.ride.trip_no, position] += leg.passengers

    for row in read_table_rows(any_dir, "stored_trips"):
        entries = enumerate(row["stops"], 1)
        valid_loads = [
            (i, entry["load"])
            for i, entry in entries
            if None not in (entry["stop"], entry["load"])
        ]
        assert all(
            segment_loads[row["trip_no"], position] == load
            for position, load in valid_loads[1:]
        )

    transfers = [
        pair for journey in legs_by_journey.values() for pair in pairwise(journey)
    ]
    assert any(prev_leg.mode != next_leg.mode for prev_leg, next_leg in transfers)
    for prev_leg, next_leg in transfers:
        assert (next_leg.leg_no, next_leg.from_stop) == (
            prev_leg.leg_no + 1,
            prev_leg.to_stop,
        )
        assert (prev_leg.mode, prev_leg.line) != (next_leg.mode, next_leg.line)
        assert (
            120
            <= (next_leg.from_call_time - prev_leg.to_call_time).total_seconds()
            <= 1800
        )


def test_journey_is_tracked_across_three_modes(spark):
    rows = [
        trip("AB", [0, 40], [at("07:50"), at("08:00")]),
        trip("BC", [0, 40], [at("08:16"), at("08:30")], mode="ferry", line="F1"),
        trip("CD", [0, 20], [at("08:46"), at("08:50")], mode="light_rail", line="L1"),
    ]
    legs = journeys.build_journey_legs(
        table(spark, "stored_trips", rows), changing_share=1
    )
    assert_same_rows(
        journeys.compute_journey_flows(legs).drop("modes"),
        [
            ("A", "C", "T1 > F1", 1, 20, 2400.0),
            ("A", "D", "T1 > F1 > L1", 2, 20, 3600.0),
        ],
    )


def test_spellings_match_by_name_or_context_but_not_by_similarity(spark):
    # The misspelt and renamed stops are synthetic.
    calls = [(1, "Ébre Quay")] * 3 + [
        (1, "Ebre Qauy"),
        (2, "EBRE QUAY (use the ramp) "),
    ]
    calls += [(3, "Selunvale"), (4, "Selonvale"), (5, "Wharf Road")] * 2 + [
        (3, "Wharf Road")
    ]
    rail_rows = [{"node_seq_order": seq, "act_stop_stn": name} for seq, name in calls]
    stops = [("1", "1 - Ébre Quay - Stand A, City"), ("2", "A St opp B Rd")]
    stops += [("2", "2 - A St at B Rd, X")] * 2
    bus_rows = [
        {"transit_stop": stop, "transit_stop_description": text} for stop, text in stops
    ]
    extracts = {
        "rail": table(spark, "rail_calls", [*rail_rows, {}], trip_name="1A"),
        "light_rail": table(
            spark, "light_rail_calls", [{"orig_stn": "Ebre-Quay Light Rail"}]
        ),
        "ferry": table(
            spark, "ferry_calls", [{"location": "Ébre Quay Wharf 4, Side B"}]
        ),
        "bus": table(spark, "bus_calls", bus_rows),
    }
    matches = places.match_stop_names(extracts)
    assert dict(matches.select("place", "place_spellings").distinct().collect()) == {
        "Ébre Quay": 6,
        "A St at B Rd": 2,
        "Selunvale": 1,
        "Selonvale": 1,
        "Wharf Road": 1,
    }
    context_matches = matches.filter(F.col("matched_by") == "context")
    assert collect_column(context_matches, "spelling") == ["A St opp B Rd", "Ebre Qauy"]


def test_hub_matches_all_its_spellings_without_false_positives(spark, data_dir):
    matches = network.match_stop_names(spark, data_dir).collect()
    assert all(
        (HUB_STATION.lower() in row.spelling.lower()) == (row.place == HUB_STATION)
        for row in matches
    )
    assert {row.place_modes for row in matches if row.place == HUB_STATION} == {
        "bus, light_rail, rail"
    }
