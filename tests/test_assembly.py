from datetime import timedelta

import pytest

from straphanger.operators import assembly, cleaning, dimensions
from straphanger.settings import CleaningRules
from straphanger.sources.tables import Tables
from tests.builders import DAY, at, collect_column, table
from tests.compare import assert_same_rows


@pytest.fixture
def line_codes(spark):
    return table(spark, "line_codes", [{"line_name": "Metro Line", "line_code": "M1"}])


@pytest.fixture
def routes(spark):
    route_types = [("B1", 700), ("007", 700), ("SW1", 700), ("S9", 712)]
    rows = [
        {"route_short_name": name, "route_type": route_type}
        for name, route_type in route_types
    ]
    return table(spark, "gtfs_routes", rows)


def rail_trips(spark, line_codes, rows, rules=CleaningRules(), **defaults):
    defaults = {"trip_name": "1A", "card_type": "All card types"} | defaults
    calls = cleaning.clean_rail_family_calls(
        "rail", table(spark, "rail_calls", rows, **defaults), rules
    )
    return assembly.build_rail_family_trips("rail", calls, line_codes).collect()


def bus_trips(spark, routes, rows):
    raw_calls = table(
        spark, "bus_calls", rows, route="B1", trip_id="01", transit_stop_sequence=1
    )
    return assembly.bus_trips(cleaning.bus_calls(raw_calls, routes))


def test_metro_trip_stops_are_nested_in_sequence_order(spark, line_codes):
    rows = [
        {
            "node_seq_order": 3,
            "act_stn_arrv_time": f"{DAY} 04:20:00",
            "occupancy_range": "21-40",
        },
        {
            "node_seq_order": None,
            "act_stn_dprt_time": "not recorded",
            "occupancy_range": "100+",
        },
        {
            "node_seq_order": 1,
            "act_stn_dprt_time": f"{DAY} 04:08:02",
            "occupancy_range": "0-20",
        },
        {
            "node_seq_order": 2,
            "pln_stn_dprt_time": f"{DAY} 04:07:00",
            "occupancy_range": "61-80",
        },
    ]
    metro_fields = {"trip_name": "7000-001-204-003:1000", "trip_zone": "Metro Line"}
    (trip,) = rail_trips(spark, line_codes, rows, **metro_fields)
    assert (trip.line, trip.trip_name, trip.peak_load) == ("M1", "204-003", 60)
    assert trip.start_time == at("04:07")
    assert [(stop.seq, stop.call_time, stop.load) for stop in trip.stops] == [
        (1, at("04:08:02"), 0),
        (2, at("04:07"), 60),
        (3, at("04:20"), 20),
        (None, None, None),
    ]


def test_rail_trip_attributes_come_from_first_source_row_even_if_null(
    spark, line_codes
):
    rows = [
        {"node_seq_order": 2, "trip_zone": "Unlisted Line"},
        {"node_seq_order": 1, "segment_direction": "Up", "seat_capacity": 800},
    ]
    (trip,) = rail_trips(spark, line_codes, rows)
    assert (trip.line, trip.direction, trip.capacity) == ("Unlisted Line", None, 0)


def test_regional_rows_and_single_card_types_are_dropped(spark, line_codes):
    rows = [
        {"trip_name": "no line"},
        {"trip_name": "regional", "reporting_line": "Western NSW"},
        {"trip_name": "one card", "card_type": "Child"},
        {"trip_name": None},
    ]
    assert {trip.trip_key for trip in rail_trips(spark, line_codes, rows)} == {
        "no line"
    }
    lenient_rules = CleaningRules(card_total=None, regional_lines=())
    assert len(rail_trips(spark, line_codes, rows, lenient_rules)) == 3


def test_ferry_origin_and_destination_are_first_and_last_named_stops_of_day(
    spark, line_codes
):
    rows = [
        {"stop_seq": 3, "location": "Bay Wharf 2"},
        {"stop_seq": 1, "direction": "Inbound"},
        {"stop_seq": 2, "location": "Quay Wharf"},
        {"stop_seq": 4, "location": "Yesterday", "run_date": str(DAY - timedelta(1))},
    ]
    raw_calls = table(spark, "ferry_calls", rows, run_number="R1", run_date=str(DAY))
    calls = cleaning.clean_rail_family_calls("ferry", raw_calls)
    (trip,) = assembly.build_rail_family_trips("ferry", calls, line_codes).collect()
    assert (trip.origin, trip.destination, trip.direction) == ("Quay", "Bay", "Inbound")


def test_bus_deduplication_keeps_earliest_scheduled_row_per_sequence_number(
    spark, routes
):
    rows = [
        {"transit_stop": "unscheduled", "depot": "Dropped"},
        {"transit_stop": "later", "schd_arrive_time": "08:05:00"},
        {"transit_stop": "first", "schd_arrive_time": "08:00:00"},
        {"transit_stop": "repeat", "schd_arrive_time": "08:00:00"},
        {"transit_stop": "next", "transit_stop_sequence": 2, "depot": "North"},
    ]
    (trip,) = bus_trips(spark, routes, rows).collect()
    assert [stop.stop for stop in trip.stops] == ["first", "next"]
    assert (trip.depot, trip.bus_type, trip.capacity) == ("North", "Unknown", None)


def test_bus_trips_exclude_uninformative_rows_and_non_public_routes(spark, routes):
    rows = [
        {"trip_id": "variant", "route": None, "route_variant": "007-2"},
        {"trip_id": "no depot", "occupancy_range": "0-20"},
        {"trip_id": "busy", "depot": "UNKNOWN", "occupancy_range": "21-40"},
        {"trip_id": "idle", "depot": "UNKNOWN", "occupancy_range": "0-20"},
        *[
            {"trip_id": "not public", "route": route}
            for route in ("SW1", "S9", "b1", "7", None)
        ],
    ]
    assert collect_column(bus_trips(spark, routes, rows), "trip_id") == [
        "busy",
        "no depot",
        "variant",
    ]


def test_reverted_stop_name_creates_new_version(spark):
    rows = [
        {"file_date": DAY + timedelta(offset), "transit_stop_description": name}
        for offset, name in ((0, None), (1, None), (2, "New"), (5, "New"), (6, None))
    ]
    history = dimensions.stop_history(
        table(spark, "bus_calls", rows, transit_stop="01")
    )
    end_dates = collect_column(history, "valid_to", "version_no")
    assert end_dates == [DAY + timedelta(2), DAY + timedelta(6), None]


def test_trips_are_independent_of_input_partitioning(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)

    def build_trips(raw_calls):
        calls = cleaning.clean_rail_family_calls("rail", raw_calls)
        return assembly.build_rail_family_trips("rail", calls, tables.line_codes)

    assert_same_rows(
        build_trips(tables.calls("rail").repartition(13)),
        build_trips(tables.calls("rail")),
    )
