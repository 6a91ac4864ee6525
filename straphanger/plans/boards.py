"""Queries that build, search, filter and paginate the station and route boards.

``choice`` restricts a query to a mode, day or trip before any data is read.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.days import ALL_TRIPS, TripChoice
from straphanger.operators import boards, dimensions
from straphanger.operators.boards import FACETS, ROUTE_BOARD_KEYS, STATION_BOARD_KEYS
from straphanger.plans import sql_terms as sql
from straphanger.plans.publishing import ROUTE_DIMENSION_SQL
from straphanger.sources.lookups import bus_stops
from straphanger.sources.tables import Tables

Selection = Mapping[str, Collection[str]]

MAIN_HUB = "Velmora Central"
CITY_BOUND_TRUNK_LINES = {
    "line": ("M1", "T2", "L2", "F1"),
    "direction": ("Up", "Inbound"),
    "destination": (MAIN_HUB, "Tessary Quay"),
}
BUSY_CITY_BOUND_BUSES = {
    "direction_label": ("Towards City",),
    "band": ("red", "maroon"),
}

_VISIT_COLUMNS = (
    "trip_no",
    "position",
    *STATION_BOARD_KEYS,
    "trip_name",
    *FACETS,
    "at_label",
    "peak_load",
)

_VISITS_SUBQUERY = f"""(
    SELECT *, strftime(at_time, '%H:%M') AS at_label FROM (
        SELECT *, stop AS station,
            first_value(call_time) OVER (PARTITION BY trip_no, stop ORDER BY position) AS at_time
        FROM {sql.ENTRIES} WHERE stop IS NOT NULL))"""
_SELECT_VISITS = f"SELECT {', '.join(_VISIT_COLUMNS)} FROM {_VISITS_SUBQUERY}"

_BUS_TRIPS_WITH_SUBURBS = f"""(
    SELECT trip.*, head.suburb_title AS origin, tail.suburb_title AS destination
    FROM {sql.BUS_TRIPS} AS trip
    LEFT JOIN {sql.BUS_STOPS} AS head ON head.stop_id = trip.stops[1].stop
    LEFT JOIN {sql.BUS_STOPS} AS tail ON tail.stop_id = trip.stops[-1].stop)"""


def _load_visits(
    spark: SparkSession, data_dir: str, choice: TripChoice, station: str | None = None
) -> DataFrame:
    return boards.get_station_visits(
        Tables(spark, data_dir, choice).trips, station
    ).select(*_VISIT_COLUMNS)


def station_board(
    spark: SparkSession,
    data_dir: str,
    station: str | None = None,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """List trips by station and day, with call time, peak load and crowding band."""
    return boards.station_board(Tables(spark, data_dir, choice).trips, station).drop(
        "direction"
    )


STATION_BOARD_SQL = f"""
SELECT trip_no, position, mode, service_date, station, trip_name, line,
    {sql.DIRECTION_LABEL} AS direction_label, origin, destination, at_time, at_label, peak_load,
    {sql.band_of("peak_load", "graded")} AS band,
    row_number() OVER (PARTITION BY mode, service_date, station
        ORDER BY at_time NULLS LAST, trip_no, position)::INT AS board_rank
FROM {_VISITS_SUBQUERY}
"""


def trips_at_station(
    spark: SparkSession,
    data_dir: str,
    station: str | None = None,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """List the trips that call at one or all stations, with one row per call."""
    return _load_visits(spark, data_dir, choice, station)


TRIPS_AT_STATION_SQL = _SELECT_VISITS


def first_visit_times(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Return each call time with the trip's first call time at that station, as shown on boards."""
    visits = boards.get_station_visits(Tables(spark, data_dir, choice).trips)
    return visits.select("trip_no", "position", "station", "call_time", "at_time")


FIRST_VISIT_TIMES_SQL = (
    f"SELECT trip_no, position, station, call_time, at_time FROM {_VISITS_SUBQUERY}"
)


def route_board(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """List bus trips by route and day, with terminal suburbs, peak percentage and crowding band."""
    tables = Tables(spark, data_dir, choice)
    return boards.build_route_board(tables.bus_trips, bus_stops(tables), route)


ROUTE_BOARD_SQL = f"""
SELECT trip_no, service_date, upper(route) AS route, trip_id,
    {sql.DIRECTION_LABEL} AS direction_label, origin, destination, start_time,
    {sql.PEAK_PERCENT} AS peak_percent, {sql.band_of("peak_load", "capacity")} AS band
FROM {_BUS_TRIPS_WITH_SUBURBS}
"""


def trips_on_route(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """List the trips on one or all bus routes, matching the route case-insensitively."""
    return boards.get_route_trips(
        Tables(spark, data_dir, choice).bus_trips, route
    ).drop("stops")


TRIPS_ON_ROUTE_SQL = """
SELECT * EXCLUDE (stops) REPLACE (upper(route) AS route) FROM stored_bus_trips
"""


def terminal_suburbs(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Return the origin and destination suburbs of each bus trip."""
    tables = Tables(spark, data_dir, choice)
    stops = bus_stops(tables)
    trips_with_suburbs = boards.with_terminal_suburbs(tables.bus_trips, stops)
    return trips_with_suburbs.select("trip_no", "origin", "destination")


TERMINAL_SUBURBS_SQL = (
    f"SELECT trip_no, origin, destination FROM {_BUS_TRIPS_WITH_SUBURBS}"
)


def route_peak_series(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Return the inbound and outbound peak load time series for each bus route and day."""
    return boards.build_route_peak_series(
        Tables(spark, data_dir, choice).bus_trips, route
    )


ROUTE_PEAK_SERIES_SQL = f"""
SELECT trip_no, service_date, route, direction, row_number() OVER (
        PARTITION BY service_date, route, direction
        ORDER BY start_at NULLS LAST, trip_no)::INT AS point_no,
    trip_id, start_at, peak_load
FROM (SELECT * REPLACE (upper(route) AS route), {sql.timestamp_of("start_time")} AS start_at
    FROM {sql.BUS_TRIPS} WHERE direction IN ('Inbound', 'Outbound'))
"""


def peak_load_chart(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Return each route's peak load chart data on a shared time axis, one column per direction."""
    return boards.build_peak_load_chart(
        Tables(spark, data_dir, choice).bus_trips, route
    )


PEAK_LOAD_CHART_SQL = f"""
SELECT service_date, route, row_number() OVER (
        PARTITION BY service_date, route ORDER BY start_at NULLS LAST, trip_no)::INT AS point_no,
    start_at, if(direction = 'Inbound', peak_load, NULL) AS inbound,
    if(direction = 'Outbound', peak_load, NULL) AS outbound
FROM ({ROUTE_PEAK_SERIES_SQL})
"""


def trip_summary(
    spark: SparkSession,
    data_dir: str,
    trip_names: Collection[str] | None = None,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Return the header fields for trips of all modes, optionally filtered by trip name."""
    tables = Tables(spark, data_dir, choice)
    stops = bus_stops(tables)
    return boards.build_trip_summary(tables.trips, tables.bus_trips, stops, trip_names)


TRIP_SUMMARY_SQL = f"""
SELECT mode, trip_no, service_date, trip_name, line, origin, destination,
    strftime(start_time, '%Y-%m-%d %H:%M:%S') AS departed, capacity, NULL AS bus_type, NULL AS depot
FROM stored_trips
UNION ALL
SELECT 'bus', trip_no, service_date, trip_id, route, origin, destination, start_time[1:5],
    capacity, bus_type, depot
FROM {_BUS_TRIPS_WITH_SUBURBS}
"""


def label_routes(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """List the bus routes that ran each day, labelled with their long names."""
    tables = Tables(spark, data_dir, choice)
    return boards.label_routes(
        tables.bus_trips, dimensions.build_route_dimension(tables.gtfs_routes)
    )


LABEL_ROUTES_SQL = f"""
SELECT DISTINCT service_date, route, coalesce(route || ' - ' || long_name, route) AS label
FROM stored_bus_trips LEFT JOIN ({ROUTE_DIMENSION_SQL}) USING (route)
"""


def search_routes(
    spark: SparkSession,
    data_dir: str,
    search_terms: Collection[str] = ("", "CITY", "42x", "(express)"),
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """For each search term and day, return the routes whose label contains the term."""
    return boards.search_routes(label_routes(spark, data_dir, choice), search_terms)


SEARCH_ROUTES_SQL = f"""
SELECT * FROM (SELECT unnest(['', 'CITY', '42x', '(express)']) AS search_text, *
    FROM ({LABEL_ROUTES_SQL}))
WHERE contains(lower(label), lower(search_text))
"""


def filter_board_facets(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = CITY_BOUND_TRUNK_LINES,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Filter all station boards by the selected lines, directions, origins and destinations."""
    return boards.filter_facets(_load_visits(spark, data_dir, choice), selection)


FILTER_BOARD_FACETS_SQL = f"""
{_SELECT_VISITS}
WHERE line IN ('M1', 'T2', 'L2', 'F1') AND direction IN ('Up', 'Inbound')
    AND destination IN ('Velmora Central', 'Tessary Quay')
"""


def filter_route_boards(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = BUSY_CITY_BOUND_BUSES,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Filter all bus route boards by the selected values of any of their columns."""
    return boards.filter_facets(route_board(spark, data_dir, choice=choice), selection)


FILTER_ROUTE_BOARDS_SQL = f"""
SELECT * FROM ({ROUTE_BOARD_SQL})
WHERE direction_label = 'Towards City' AND band IN ('red', 'maroon')
"""


def search_board(
    spark: SparkSession,
    data_dir: str,
    search: str = "CENTRAL t2 up",
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Return the station board rows that contain every word of the search text."""
    return boards.search_board(_load_visits(spark, data_dir, choice), search)


SEARCH_BOARD_SQL = f"""
{_SELECT_VISITS}
WHERE list_bool_and(list_transform(['central', 't2', 'up'], lambda word: list_bool_or(
    list_transform([trip_name, line, direction, origin, destination, at_label, peak_load::VARCHAR],
        lambda field: contains(lower(field), word)))))
"""


def facet_counts(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Count each station board's rows by line, direction, origin and destination."""
    return boards.count_facet_values(_load_visits(spark, data_dir, choice))


FACET_COUNTS_SQL = f"""
SELECT *, count(*) AS visits FROM (
    SELECT mode, service_date, station,
        unnest(['line', 'direction', 'origin', 'destination']) AS facet,
        unnest([line, direction, origin, destination]) AS facet_value
    FROM {_VISITS_SUBQUERY})
GROUP BY ALL
"""


def page_board(
    spark: SparkSession,
    data_dir: str,
    at_page: int = 1,
    peak_page: int = 2,
    station: str | None = None,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Return two pages per station board: one sorted by time label, one by peak load descending."""
    visits = _load_visits(spark, data_dir, choice, station)

    def get_page(
        label: str, sort_col: str, ascending: bool, page_number: int
    ) -> DataFrame:
        page_df = boards.paginate_board(visits, sort_col, ascending, page_number)
        output_cols = (
            "row_no",
            "trip_no",
            "position",
            "trip_name",
            "at_label",
            "peak_load",
        )
        return page_df.select(
            F.lit(label).alias("sort_by"), *STATION_BOARD_KEYS, *output_cols
        )

    time_page_df = get_page("at", "at_label", True, at_page)
    return time_page_df.union(get_page("peak", "peak_load", False, peak_page))


def _page_sql(sort_by: str, order_by: str, first_row: int) -> str:
    return f"""
SELECT '{sort_by}' AS sort_by, mode, service_date, station,
    row_number() OVER (PARTITION BY mode, service_date, station
        ORDER BY {order_by}, trip_no, position)::INT AS row_no,
    trip_no, position, trip_name, at_label, peak_load
FROM {_VISITS_SUBQUERY} QUALIFY row_no BETWEEN {first_row} AND {first_row + 9}
"""


PAGE_BOARD_SQL = "UNION ALL".join(
    [_page_sql("at", "at_label NULLS LAST", 1), _page_sql("peak", "peak_load DESC", 11)]
)


def page_route_boards(
    spark: SparkSession,
    data_dir: str,
    sort_by: str = "start_time",
    ascending: bool = True,
    page: int = 1,
    route: str | None = None,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Return one page per bus route board, sorted ascending or descending by any column."""
    board = route_board(spark, data_dir, route, choice)
    return boards.paginate_board(
        board, sort_by, ascending, page, keys=ROUTE_BOARD_KEYS, ties=["trip_no"]
    )


PAGE_ROUTE_BOARDS_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY service_date, route ORDER BY start_time NULLS LAST, trip_no)::INT AS row_no
FROM ({ROUTE_BOARD_SQL}) QUALIFY row_no <= 10
"""
