import pytest
from pyspark.sql import functions as F

from straphanger.operators import boards, dimensions, indexes, ordering, profiles
from straphanger.operators.entries import union_all_modes
from straphanger.plans import indexes as index_plans
from tests.builders import DAY, at, bus_trip, collect_column, table, trip
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def stops(spark):
    rows = [
        {
            "transit_stop": "01",
            "transit_stop_description": "01 - A St, X",
            "suburb": "O'DALE",
        }
    ]
    return dimensions.build_stop_directory(table(spark, "bus_calls", rows))


def test_loop_service_is_listed_twice_with_first_call_time(spark):
    trips = table(
        spark, "stored_trips", [trip("ABA"), trip("A", times=[None]), trip("BC")]
    )
    board = boards.station_board(trips, "A").orderBy("board_rank").collect()
    assert [(row.trip_no, row.position, row.at_label) for row in board] == [
        (1, 1, "08:00"),
        (1, 3, "08:00"),
        (2, 1, None),
    ]


def test_metro_load_bands_use_double_capacity(spark):
    rows = [trip("A", [80], line="M1"), trip("A", [80], line="T1")]
    board = boards.station_board(table(spark, "stored_trips", rows))
    assert collect_column(board, "band", "trip_no") == ["darkorange", "maroon"]


def test_route_lookup_is_case_insensitive(spark, stops):
    rows = [
        bus_trip([0, 120], route="b1"),
        bus_trip([0], route="B1"),
        bus_trip([0], route="B10"),
    ]
    board = boards.build_route_board(
        table(spark, "stored_bus_trips", rows), stops, "b1"
    )
    assert_same_rows(
        board.select("route", "origin", "destination", "peak_percent", "band"),
        [("B1", "O'Dale", None, 120, "maroon"), ("B1", "O'Dale", "O'Dale", 0, "grey")],
    )


def test_trips_are_looked_up_by_name_across_modes(spark, stops):
    trips = table(
        spark, "stored_trips", [trip("A", line="M1"), trip("A", trip_name="other")]
    )
    bus_trips = table(spark, "stored_bus_trips", [bus_trip([0], start_time="25:10:00")])
    summaries = boards.build_trip_summary(trips, bus_trips, stops, ["1A", "1"])
    expected = [("rail", 80, None), ("bus", 100, "25:10")]
    assert_same_rows(summaries.select("mode", "capacity", "departed"), expected)


@pytest.mark.parametrize(
    ("search", "found"),
    [("", [1, 2]), ("  UP t1 ", [1]), ("1at1", []), (".*", []), ("hub", [])],
)
def test_search_terms_match_literally_within_a_column(spark, search, found):
    trips = table(spark, "stored_trips", [trip(["Hub"], direction="Up"), trip(["Hub"])])
    assert (
        collect_column(
            boards.search_board(boards.get_station_visits(trips), search), "trip_no"
        )
        == found
    )


def test_empty_facet_selection_keeps_nulls(spark):
    visits = boards.get_station_visits(
        table(spark, "stored_trips", [trip("A"), trip("A", line="T2")])
    )
    assert collect_column(
        boards.filter_facets(visits, {"origin": [], "line": ["T1"]}), "trip_no"
    ) == [1]


@pytest.mark.parametrize(("page", "size"), [(100, 10), (101, 10), (1, 1200)])
@pytest.mark.parametrize(
    ("sort_by", "ascending"), [("label", True), ("label", False), ("n", False)]
)
def test_pagination_matches_full_sort_in_both_directions(
    spark, monkeypatch, page, size, sort_by, ascending
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 200)
    labels = F.lit(["", "08", "08:00", "08:01", "É", "z", None])
    board = spark.range(1200).withColumns(
        {
            "station": F.lit("Hub"),
            "label": labels[F.col("id") % 7],
            "n": F.hash("id") % 50,
        }
    )
    page_df = boards.paginate_board(
        board, sort_by, ascending, page, size, ["station"], ["id"]
    )
    sort_order = F.asc_nulls_last if ascending else F.desc_nulls_last
    expected = collect_column(board, "id", sort_order(sort_by), "id")[
        (page - 1) * size : page * size
    ]
    assert collect_column(page_df, "id", "row_no") == expected


def test_long_loop_trip_is_not_rescanned_per_call(spark):
    times = [at("08:00")] * 100_000 + [at("09:00")] * 100_000
    trips = table(
        spark, "stored_trips", [trip([*map(str, range(100_000))] * 2, times=times)]
    )
    assert_same_rows(
        boards.get_station_visits(trips).groupBy("at_label").count(),
        [("08:00", 200_000)],
    )


def test_profiles_identify_assembled_trips_by_service_date_and_name(spark):
    assembled_trips = table(spark, "stored_trips", [trip("AB")]).withColumnRenamed(
        "trip_no", "trip_key"
    )
    for build_profile in (profiles.rail_trip_profile, profiles.rail_load_chart):
        assert_same_rows(
            build_profile(assembled_trips).select("service_date", "trip_name"),
            [(DAY, "1A")] * 2,
        )


@pytest.mark.parametrize(
    ("next_by", "deltas"), [("sequence", [20, -40, -60]), ("position", [20, 20, -60])]
)
def test_load_delta_at_sequence_gap_depends_on_next_by(spark, next_by, deltas):
    trips = table(spark, "stored_trips", [trip("ABC", [20, 40, 60], seqs=[1, 3, 4])])
    assert (
        collect_column(profiles.rail_trip_profile(trips, next_by), "delta", "position")
        == deltas
    )


def test_overloaded_bus_empties_at_last_stop(spark, stops):
    bus_trips = table(
        spark, "stored_bus_trips", [bus_trip([0, 0, 20, 40, 60, 100, 100, 120])]
    )
    profile = profiles.build_bus_trip_profile(bus_trips, stops)
    assert collect_column(profile, "delta", "position") == [
        0,
        20,
        20,
        20,
        40,
        0,
        20,
        -120,
    ]
    chart = profiles.build_bus_load_chart(bus_trips, stops)
    assert collect_column(chart, "mean_load", "point_no") == [
        0,
        0,
        20,
        40,
        60,
        100,
        100,
        120,
        120,
    ]
    assert collect_column(chart, "label", "point_no")[:2] == ["A St - 08:00", "08:01"]


def test_downsampling_returns_at_most_thirteen_points(spark):
    points_by_length = {1: 2, 10: 11, 12: 13, 13: 7, 14: 8, 24: 13, 25: 9, 26: 10}
    rows = [
        bus_trip([20] * length, trip_no=length) for length in [0, *points_by_length]
    ]
    series = profiles.downsample_loads(table(spark, "stored_bus_trips", rows))
    assert dict(series.groupBy("trip_no").count().collect()) == points_by_length


def test_low_patronage_check_includes_first_load_for_bus_but_not_rail(spark):
    trips = table(spark, "stored_trips", [trip("ABC", [20, 0, None])])
    bus_trips = table(spark, "stored_bus_trips", [bus_trip([20, 0, None])])
    flags = profiles.flag_low_patronage(union_all_modes(trips, bus_trips))
    assert_same_rows(
        flags.select("mode", "low_patronage"), [("rail", True), ("bus", False)]
    )
    assert profiles.rail_load_chart(trips).isEmpty()


def test_chart_labels_omit_null_fields(spark):
    rows = [trip(["A", None, None], times=[None, at("00:05"), None])]
    chart = profiles.rail_load_chart(table(spark, "stored_trips", rows))
    assert collect_column(chart, "label", "position") == ["A", "00:05", ""]


def test_stations_are_listed_in_code_point_order(spark):
    trips = table(spark, "stored_trips", [trip(["É", "a", "Z", "a", None])])
    assert collect_column(indexes.list_stations(trips), "station", "station_rank") == [
        "Z",
        "a",
        "É",
    ]


def test_stop_trip_pages_are_filled_in_order_and_match_full_index(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 16)
    trips_by_stop = {}
    for page in (
        index_plans.stop_trip_pages(spark, awkward_dir, 7).orderBy("page_no").collect()
    ):
        stop_trips = trips_by_stop.setdefault(
            (page.mode, page.service_date, page.stop), []
        )
        assert len(stop_trips) == 7 * (page.page_no - 1) and len(page.trips) <= 7
        stop_trips += page.trips
    _, expected = run_sql(index_plans.STOP_TRIP_INDEX_SQL, awkward_dir)
    assert_same_rows(
        [(*key, len(trips), trips) for key, trips in trips_by_stop.items()], expected
    )
