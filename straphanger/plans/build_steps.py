"""Queries that run each trip-building step in isolation to show its effect on the extracts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.functions.times import anchor_time_of_day
from straphanger.jobs.build import clean_calls
from straphanger.operators import assembly, cleaning
from straphanger.operators.assembly import BUS_HEADER, TRIP_KEY_COLUMNS
from straphanger.plans import sql_terms as sql
from straphanger.plans import trips
from straphanger.plans.trips import of_modes
from straphanger.settings import BUS, FERRY, LIGHT_RAIL, MODES, RAIL, RAIL_FAMILY
from straphanger.sources.lookups import Lookups
from straphanger.sources.tables import Tables

Modes = Collection[str]

# Modes whose rows carry their own date and whose trip endpoints are derived from their stops.
DATED_MODES = (LIGHT_RAIL, FERRY)

_ROW_COLUMNS = ("src_pos", "file_date", "trip_key", "seq", "stop", "occupancy_range")

_RAIL_ROW_COLUMNS = """src_pos, file_date, trip_name AS trip_key, node_seq_order AS seq,
    act_stop_stn AS stop, occupancy_range"""
_BUS_ROW_COLUMNS = """src_pos, file_date, trip_id AS trip_key, transit_stop_sequence AS seq,
    transit_stop AS stop, occupancy_range"""

_DATED_TRIPS = {LIGHT_RAIL: trips.LIGHT_RAIL_TRIPS_SQL, FERRY: trips.FERRY_TRIPS_SQL}
_RAIL_FAMILY_TRIPS = {RAIL: trips.RAIL_TRIPS_SQL} | _DATED_TRIPS
_ALL_TRIPS = _RAIL_FAMILY_TRIPS | {
    BUS: f"""SELECT service_date, trip_id AS trip_key, peak_load,
        {sql.timestamp_of("start_time")} AS start_time, list_transform(stops, lambda s: struct_pack(
            seq := s.seq, stop := s.stop, call_time := {sql.timestamp_of("s.actual_time")},
            load := s.load)) AS stops
    FROM ({trips.BUS_TRIPS_SQL})"""
}


def _load_conformed_extract(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    return cleaning.conform(mode, Tables(spark, data_dir).calls(mode))


def _anchor_to_service_date(time_of_day: Column) -> Column:
    return anchor_time_of_day(F.col("service_date"), time_of_day)


def _aggregate_by_trip(
    spark: SparkSession, data_dir: str, mode: str, agg_expr: Column
) -> DataFrame:
    calls = clean_calls(
        mode, Tables(spark, data_dir).calls(mode), Lookups(spark, data_dir)
    )
    if mode == BUS:
        calls = calls.withColumn(
            "call_time", _anchor_to_service_date(F.col("actual_time"))
        )
    return calls.groupBy(*TRIP_KEY_COLUMNS).agg(agg_expr)


def filter_card_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rail rows that hold the total across all fare card types."""
    return (
        _load_conformed_extract(spark, data_dir, RAIL)
        .filter(cleaning.is_card_total())
        .select(*_ROW_COLUMNS)
    )


FILTER_CARD_TOTALS_SQL = (
    f"SELECT {_RAIL_ROW_COLUMNS} FROM rail_calls WHERE card_type = 'All card types'"
)


def exclude_regional_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rail rows on regional lines."""
    urban_df = _load_conformed_extract(spark, data_dir, RAIL).filter(
        cleaning.is_urban_line()
    )
    return urban_df.select(*_ROW_COLUMNS, "reporting_line")


EXCLUDE_REGIONAL_LINES_SQL = f"""
SELECT {_RAIL_ROW_COLUMNS}, reporting_line FROM rail_calls WHERE NOT {sql.IS_REGIONAL}
"""


def fill_departure_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the departure time string for each rail row."""
    departure = cleaning.departure_time_expr().alias("departure")
    return _load_conformed_extract(spark, data_dir, RAIL).select(
        *_ROW_COLUMNS, departure
    )


FILL_DEPARTURE_TIME_SQL = (
    f"SELECT {_RAIL_ROW_COLUMNS}, {sql.RAIL_DEPARTURE} AS departure FROM rail_calls"
)


def conform_light_rail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the light rail extracts to the common schema."""
    return _load_conformed_extract(spark, data_dir, LIGHT_RAIL)


CONFORM_LIGHT_RAIL_SQL = """
SELECT src_pos, file_date, service_date AS row_date, stop_id_start_time AS trip_key,
    route_id AS line_name, direction, stop_seq AS seq, orig_stn AS stop,
    act_stn_dprt_time AS departure, seat_capacity AS capacity, occupancy_range
FROM light_rail_calls
"""


def conform_ferry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the ferry extracts to the common schema."""
    return _load_conformed_extract(spark, data_dir, FERRY)


CONFORM_FERRY_SQL = """
SELECT src_pos, file_date, run_date AS row_date, run_number AS trip_key, route_desc AS line_name,
    direction, stop_seq AS seq, location AS stop, deprt_actual AS departure, capacity,
    occupancy_range
FROM ferry_calls
"""

_DATED_ROWS = {LIGHT_RAIL: CONFORM_LIGHT_RAIL_SQL, FERRY: CONFORM_FERRY_SQL}
_RAIL_FAMILY_ROWS = _DATED_ROWS | {
    RAIL: f"SELECT {_RAIL_ROW_COLUMNS}, trip_zone AS line_name, seat_capacity AS capacity FROM rail_calls"
}


def map_line_codes(
    spark: SparkSession, data_dir: str, modes: Modes = RAIL_FAMILY
) -> DataFrame:
    """Map each row's line name to its short code, falling back to the name if it has no code."""
    df = of_modes(modes, lambda mode: _load_conformed_extract(spark, data_dir, mode))
    mapped_df = assembly.with_line_codes(df, Tables(spark, data_dir).line_codes)
    return mapped_df.select("mode", *_ROW_COLUMNS, "line")


MAP_LINE_CODES_SQL = f"""
SELECT mode, {", ".join(_ROW_COLUMNS)}, coalesce(line_code, line_name) AS line
FROM ({sql.union_modes("*", **_RAIL_FAMILY_ROWS)}) LEFT JOIN line_codes USING (line_name)
"""


def filter_service_date(
    spark: SparkSession, data_dir: str, modes: Modes = DATED_MODES
) -> DataFrame:
    """Keep the light rail and ferry rows whose date matches their file date."""
    df = of_modes(modes, lambda mode: _load_conformed_extract(spark, data_dir, mode))
    return df.filter(cleaning.matches_file_date())


FILTER_SERVICE_DATE_SQL = f"""
SELECT * FROM ({sql.union_modes("*", **_DATED_ROWS)}) WHERE row_date = strftime(file_date, '%Y-%m-%d')
"""


def fill_defaults(
    spark: SparkSession, data_dir: str, modes: Modes = MODES
) -> DataFrame:
    """Fill nulls with defaults: bus type for buses, capacity for other modes."""

    def fill_mode_defaults(mode: str) -> DataFrame:
        df = cleaning.fill_defaults(
            mode, _load_conformed_extract(spark, data_dir, mode)
        )
        return df.select(*_ROW_COLUMNS, "bus_type" if mode == BUS else "capacity")

    return of_modes(modes, fill_mode_defaults)


FILL_DEFAULTS_SQL = f"""
SELECT mode, {", ".join(_ROW_COLUMNS)}, coalesce(capacity, 0) AS capacity, NULL AS bus_type
FROM ({sql.union_modes("*", **_RAIL_FAMILY_ROWS)})
UNION ALL SELECT 'bus', {_BUS_ROW_COLUMNS}, NULL, coalesce(bus_configuration, 'Unknown') FROM bus_calls
"""


def resolve_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each bus row's route number, dropping rows with neither a route nor a variant."""
    return cleaning.resolve_route(_load_conformed_extract(spark, data_dir, BUS)).select(
        *_ROW_COLUMNS, "route"
    )


RESOLVE_ROUTE_SQL = f"""
SELECT {_BUS_ROW_COLUMNS}, {sql.BUS_ROUTE} AS route FROM bus_calls
WHERE route IS NOT NULL OR route_variant IS NOT NULL
"""


def drop_unknown_depot_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows for near-empty buses with an unknown depot."""
    non_idle_df = _load_conformed_extract(spark, data_dir, BUS).filter(
        cleaning.is_non_idle_bus_row()
    )
    return non_idle_df.select(*_ROW_COLUMNS, "depot")


DROP_UNKNOWN_DEPOT_IDLE_SQL = (
    f"SELECT {_BUS_ROW_COLUMNS}, depot FROM bus_calls WHERE NOT {sql.IS_IDLE_BUS}"
)


def keep_public_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the bus rows on public routes."""
    gtfs_routes = Tables(spark, data_dir).gtfs_routes
    return cleaning.filter_public_routes(resolve_route(spark, data_dir), gtfs_routes)


KEEP_PUBLIC_ROUTES_SQL = f"""
SELECT route, * EXCLUDE (route) FROM ({RESOLVE_ROUTE_SQL}) WHERE route IN {sql.PUBLIC_ROUTES}
"""


def filter_route_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the GTFS routes with the public bus route type."""
    return cleaning.filter_route_type(Tables(spark, data_dir).gtfs_routes)


FILTER_ROUTE_TYPE_SQL = "SELECT * FROM gtfs_routes WHERE route_type = 700"


def public_route_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public routes that trips are built for."""
    return cleaning.get_public_routes(Tables(spark, data_dir).gtfs_routes)


PUBLIC_ROUTE_SET_SQL = f"SELECT * FROM {sql.PUBLIC_ROUTES}"


def dedupe_bus_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned bus calls, deduplicated by trip and sequence number."""
    tables = Tables(spark, data_dir)
    return cleaning.bus_calls(tables.calls(BUS), tables.gtfs_routes)


DEDUPE_BUS_CALLS_SQL = f"""
SELECT service_date, trip_key, seq, route, direction, capacity, depot, bus_type, src_pos, stop,
    sched_time, actual_time, load
FROM {sql.BUS_CALLS}
"""


def trip_header_first_row(
    spark: SparkSession, data_dir: str, modes: Modes = RAIL_FAMILY
) -> DataFrame:
    """Return each trip's header fields from its first row, including nulls."""
    trips_df = of_modes(modes, lambda mode: trips.built_trips(spark, data_dir, mode))
    return trips_df.select(
        "mode",
        *TRIP_KEY_COLUMNS,
        "line",
        "origin",
        "destination",
        "direction",
        "capacity",
    )


TRIP_HEADER_FIRST_ROW_SQL = sql.union_modes(
    "service_date, trip_key, line, origin, destination, direction, capacity",
    **_RAIL_FAMILY_TRIPS,
)


def trip_header_first_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null route, direction, capacity, depot and bus type per bus trip."""
    header_aggs = [assembly.first_non_null(name).alias(name) for name in BUS_HEADER]
    return (
        dedupe_bus_calls(spark, data_dir).groupBy(*TRIP_KEY_COLUMNS).agg(*header_aggs)
    )


TRIP_HEADER_FIRST_VALID_SQL = f"""
SELECT service_date, trip_id AS trip_key, route, direction, capacity, depot, bus_type
FROM ({trips.BUS_TRIPS_SQL})
"""


def trip_start_time(
    spark: SparkSession, data_dir: str, modes: Modes = MODES
) -> DataFrame:
    """Return each trip's earliest call time, which is not necessarily at its first stop."""

    def compute_start_times(mode: str) -> DataFrame:
        start_time = (
            _anchor_to_service_date(F.min("actual_time"))
            if mode == BUS
            else F.min("call_time")
        )
        return _aggregate_by_trip(spark, data_dir, mode, start_time.alias("start_time"))

    return of_modes(modes, compute_start_times)


TRIP_START_TIME_SQL = sql.union_modes(
    "service_date, trip_key, start_time", **_ALL_TRIPS
)


def trip_peak_load(
    spark: SparkSession, data_dir: str, modes: Modes = MODES
) -> DataFrame:
    """Return the peak load of each trip."""
    peak_load = assembly.peak_load().alias("peak_load")
    return of_modes(
        modes, lambda mode: _aggregate_by_trip(spark, data_dir, mode, peak_load)
    )


TRIP_PEAK_LOAD_SQL = sql.union_modes("service_date, trip_key, peak_load", **_ALL_TRIPS)


def nest_trip_stops(
    spark: SparkSession, data_dir: str, modes: Modes = MODES
) -> DataFrame:
    """Collect each trip's calls into an array in stop order."""
    stops = assembly.collect_ordered_stops("seq", "stop", "call_time", "load").alias(
        "stops"
    )
    return of_modes(
        modes, lambda mode: _aggregate_by_trip(spark, data_dir, mode, stops)
    )


NEST_TRIP_STOPS_SQL = sql.union_modes("service_date, trip_key, stops", **_ALL_TRIPS)


def derive_endpoints(
    spark: SparkSession, data_dir: str, modes: Modes = DATED_MODES
) -> DataFrame:
    """Derive the origin and destination of each light rail and ferry trip from its stops."""
    trips_df = of_modes(modes, lambda mode: trips.built_trips(spark, data_dir, mode))
    return trips_df.select("mode", *TRIP_KEY_COLUMNS, "origin", "destination")


DERIVE_ENDPOINTS_SQL = sql.union_modes(
    "service_date, trip_key, origin, destination", **_DATED_TRIPS
)
