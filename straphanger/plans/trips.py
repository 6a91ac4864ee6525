"""Queries that build trips from the extract tables. Most also write the results to storage."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.days import ALL_TRIPS, DateRange, DateRangesByMode, TripChoice
from straphanger.jobs import build, extract_files
from straphanger.jobs.build import TripBuild
from straphanger.jobs.viewer import show_trips
from straphanger.operators import assembly, boards, cleaning
from straphanger.operators.entries import with_graded_capacity
from straphanger.plans import sql_terms as sql
from straphanger.scratch import materialise, new_scratch_path
from straphanger.settings import MODES, RAIL, RAIL_FAMILY
from straphanger.sinks.trip_store import DATASET_COLUMNS, TripStore
from straphanger.sources.lookups import Lookups
from straphanger.sources.tables import Tables, create_dataframe

BACKFILL_PERIODS = dict.fromkeys(MODES, DateRange.parse("20240324", "20240408"))
TRIP_REQUESTS = {
    "one_trip": TripChoice(RAIL, date(2024, 3, 27), "000-001"),
    "everything": ALL_TRIPS,
}


def of_modes(
    modes: Collection[str], get_mode_df: Callable[[str], DataFrame]
) -> DataFrame:
    """Union per-mode DataFrames by name, with ``mode`` prepended. Missing columns are null."""
    mode_dfs = [
        get_mode_df(mode).select(F.lit(mode).alias("mode"), "*") for mode in modes
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), mode_dfs
    )


def built_trips(spark: SparkSession, data_dir: str, mode: str = RAIL) -> DataFrame:
    """Build nested trips from all extracts of one mode, without storing them."""
    return build.build_trips(
        mode, Tables(spark, data_dir).calls(mode), Lookups(spark, data_dir)
    )


def _nested_trips_sql(
    calls_sql: str, trip_name_expr: str, header_order_by: str, endpoint_exprs: str
) -> str:
    return f"""
SELECT service_date, trip_key, {trip_name_expr} AS trip_name, line, origin, destination, direction,
    start_time, capacity, peak_load, stops
FROM (
    SELECT service_date, trip_key, {endpoint_exprs},
        first(line ORDER BY {header_order_by}) AS line,
        first(direction ORDER BY {header_order_by}) AS direction,
        first(capacity ORDER BY {header_order_by}) AS capacity,
        min(call_time) AS start_time, coalesce(max(load), 0) AS peak_load,
        list(struct_pack(seq, stop, call_time, load) ORDER BY position) AS stops
    FROM {calls_sql} GROUP BY service_date, trip_key)
"""


_REPORTED_ENDPOINTS = """first(origin ORDER BY src_pos) AS origin,
    first(destination ORDER BY src_pos) AS destination"""
_ENDPOINTS_FROM_STOPS = """first(stop ORDER BY position) FILTER (stop IS NOT NULL) AS origin,
    last(stop ORDER BY position) FILTER (stop IS NOT NULL) AS destination"""

RAIL_TRIPS_SQL = _nested_trips_sql(
    sql.RAIL_CALLS, sql.METRO_NAME, "src_pos", _REPORTED_ENDPOINTS
)
LIGHT_RAIL_TRIPS_SQL = _nested_trips_sql(
    sql.LIGHT_RAIL_CALLS, "trip_key", "position", _ENDPOINTS_FROM_STOPS
)
FERRY_TRIPS_SQL = _nested_trips_sql(
    sql.FERRY_CALLS, sql.FERRY_NAME, "position", _ENDPOINTS_FROM_STOPS
)
BUS_TRIPS_SQL = f"""
SELECT service_date, trip_key AS trip_id, first(route ORDER BY position) AS route,
    first(direction ORDER BY position) FILTER (direction IS NOT NULL) AS direction,
    min(actual_time) AS start_time,
    first(capacity ORDER BY position) FILTER (capacity IS NOT NULL) AS capacity,
    first(depot ORDER BY position) FILTER (depot IS NOT NULL) AS depot,
    first(bus_type ORDER BY position) AS bus_type, coalesce(max(load), 0) AS peak_load,
    list(struct_pack(seq, stop, sched_time, actual_time, load) ORDER BY position) AS stops
FROM {sql.BUS_CALLS} GROUP BY service_date, trip_key
"""

_TRIP_CHECK_COLUMNS = """len(stops)::INT AS stop_count,
    coalesce(list_sum(list_transform(stops, lambda s: s.load)), 0)::BIGINT AS load_sum"""

TRIP_INVENTORY_SQL = f"""
SELECT mode, service_date, trip_key, trip_name, line, direction, capacity, peak_load, start_time,
    {_TRIP_CHECK_COLUMNS}
FROM (SELECT 'rail' AS mode, * FROM ({RAIL_TRIPS_SQL})
    UNION ALL SELECT 'light_rail', * FROM ({LIGHT_RAIL_TRIPS_SQL})
    UNION ALL SELECT 'ferry', * FROM ({FERRY_TRIPS_SQL}))
UNION ALL
SELECT 'bus', service_date, trip_id, trip_id, route, direction, capacity, peak_load, NULL,
    {_TRIP_CHECK_COLUMNS}
FROM ({BUS_TRIPS_SQL})
"""


def process_service_day(
    spark: SparkSession,
    data_dir: str,
    day: str = "20240327",
    modes: Collection[str] = RAIL_FAMILY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and store one service day's trips for the given modes, and list the stored trips."""
    store = TripStore(spark, output_dir or new_scratch_path(spark, "store"))
    build.process_service_day(spark, day, modes, data_dir, store.folder)
    dataset = F.concat_ws("_", "mode", F.date_format("service_date", "yyyyMMdd")).alias(
        "dataset"
    )
    trip_cols = (
        "trip_key",
        "trip_name",
        "line",
        "start_time",
        "stop_count",
        "load_sum",
    )
    return store.inventory().select(dataset, *trip_cols)


PROCESS_SERVICE_DAY_SQL = f"""
SELECT mode || '_20240327' AS dataset, trip_key, trip_name, line, start_time, stop_count, load_sum
FROM ({TRIP_INVENTORY_SQL}) WHERE mode <> 'bus' AND service_date = DATE '2024-03-27'
"""


def backfill_trips(
    spark: SparkSession,
    data_dir: str,
    periods: DateRangesByMode = BACKFILL_PERIODS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill trips over each mode's date range, and list the stored trips."""
    store = TripStore(spark, output_dir or new_scratch_path(spark, "store"))
    build.backfill(spark, periods, data_dir, store.folder)
    return store.inventory().drop("trip_name", "start_time")


BACKFILL_TRIPS_SQL = f"""
SELECT * EXCLUDE (trip_name, start_time) FROM ({TRIP_INVENTORY_SQL})
WHERE service_date BETWEEN DATE '2024-03-24' AND DATE '2024-04-08'
"""


def replace_stored_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed a store with existing trips, overwrite days that have an extract, and return totals."""
    tables = Tables(spark, data_dir)
    job = TripBuild.from_folders(
        spark, data_dir, output_dir or new_scratch_path(spark, "store")
    )
    build.import_trips(tables.trips, tables.bus_trips, job.store)
    rebuilt_df = create_dataframe(spark, DATASET_COLUMNS, job.rebuild_all())
    totals_df = job.store.totals(*DATASET_COLUMNS, "line")
    return (
        totals_df.join(
            rebuilt_df.withColumn("source", F.lit("rebuilt")),
            list(DATASET_COLUMNS),
            "left",
        )
        .fillna({"source": "kept"})
        .select(*DATASET_COLUMNS, "line", "source", "trips", "stop_count", "load_sum")
    )


EXTRACT_DAYS_SQL = " UNION ".join(
    f"SELECT '{mode}' AS mode, file_date AS service_date FROM {mode}_calls"
    for mode in MODES
)

REPLACE_STORED_DAYS_SQL = f"""
SELECT mode, service_date, line, source, count(*) AS trips,
    sum(stop_count)::BIGINT AS stop_count, sum(load_sum)::BIGINT AS load_sum
FROM (
    SELECT mode, service_date, line, stop_count, load_sum, 'rebuilt' AS source
    FROM ({TRIP_INVENTORY_SQL})
    UNION ALL
    SELECT *, 'kept' FROM (
        SELECT mode, service_date, line, {_TRIP_CHECK_COLUMNS} FROM stored_trips
        UNION ALL SELECT 'bus', service_date, route, {_TRIP_CHECK_COLUMNS} FROM stored_bus_trips
    ) ANTI JOIN ({EXTRACT_DAYS_SQL}) USING (mode, service_date))
GROUP BY ALL
"""


def stop_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned stop events of all four modes to one flat table, and return it."""
    output_dir = output_dir or new_scratch_path(spark, "store")
    return TripBuild.from_folders(spark, data_dir, output_dir).store_stop_events()


def _events_sql(mode: str, calls_sql: str, trips_sql: str, time_exprs: str) -> str:
    return f"""
SELECT '{mode}' AS mode, service_date, trip_key, position, src_pos, trip.line, trip.direction,
    seq, stop, {time_exprs}, load
FROM {calls_sql} JOIN ({trips_sql}) AS trip USING (service_date, trip_key)
"""


_CALL_TIME_ONLY = "NULL::TIMESTAMP AS sched_time, call_time"
_BUS_TIMES = f"{sql.timestamp_of('sched_time')}, {sql.timestamp_of('actual_time')}"
_KEYED_BUS_TRIPS = (
    f"SELECT *, trip_id AS trip_key, route AS line FROM ({BUS_TRIPS_SQL})"
)

STOP_EVENTS_SQL = "UNION ALL".join(
    [
        _events_sql("rail", sql.RAIL_CALLS, RAIL_TRIPS_SQL, _CALL_TIME_ONLY),
        _events_sql(
            "light_rail", sql.LIGHT_RAIL_CALLS, LIGHT_RAIL_TRIPS_SQL, _CALL_TIME_ONLY
        ),
        _events_sql("ferry", sql.FERRY_CALLS, FERRY_TRIPS_SQL, _CALL_TIME_ONLY),
        _events_sql("bus", sql.BUS_CALLS, _KEYED_BUS_TRIPS, _BUS_TIMES),
    ]
)


def extract_to_station_board(
    spark: SparkSession,
    data_dir: str,
    station: str | None = None,
    trip_filter: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Build station boards from raw rail extracts, with each train's stop time and peak load."""
    tables = Tables(spark, data_dir)
    calls_df = TripChoice(day=trip_filter.day).of(
        cleaning.clean_rail_family_calls(RAIL, tables.calls(RAIL))
    )
    visits_df = trip_filter.of(assembly.build_rail_visits(calls_df, tables.line_codes))
    if station is not None:
        visits_df = visits_df.filter(F.col("station") == station)
    board_df = boards.rank_visits(
        with_graded_capacity(materialise(visits_df)), "trip_key"
    )
    trip_cols = ("trip_name", "line", "direction", "origin", "destination")
    call_cols = ("at_time", "peak_load", "band", "board_rank")
    return board_df.select(
        "service_date", "trip_key", "position", "station", *trip_cols, *call_cols
    )


EXTRACT_TO_STATION_BOARD_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY service_date, station
    ORDER BY at_time NULLS LAST, trip_key, position)::INT AS board_rank
FROM (
    SELECT service_date, trip_key, position, stop AS station, trip_name, line, direction, origin,
        destination, first_value(call_time) OVER (
            PARTITION BY service_date, trip_key, stop ORDER BY position) AS at_time,
        peak_load, {sql.band_of("peak_load", sql.GRADED_CAPACITY)} AS band
    FROM {sql.entries_of(f"({RAIL_TRIPS_SQL})", "stop", "call_time")} WHERE stop IS NOT NULL)
"""


def extract_to_trip_view(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, TripChoice] = TRIP_REQUESTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and store trips from all extracts, and return a per-stop view of each named request."""
    store_dir = output_dir or new_scratch_path(spark, "store")
    job = TripBuild.from_folders(spark, data_dir, store_dir, keeps_stops=True)
    job.rebuild_all()
    view_dfs = [
        show_trips(job.store, trip_filter).select(F.lit(name).alias("request"), "*")
        for name, trip_filter in requests.items()
    ]
    return reduce(DataFrame.union, view_dfs)


EXTRACT_TO_TRIP_VIEW_SQL = f"""
WITH named AS (
    SELECT * FROM (SELECT 'rail' AS mode, * FROM ({RAIL_TRIPS_SQL})
        UNION ALL SELECT 'light_rail', * FROM ({LIGHT_RAIL_TRIPS_SQL})
        UNION ALL SELECT 'ferry', * FROM ({FERRY_TRIPS_SQL}))
    QUALIFY trip_key = max(trip_key) OVER (PARTITION BY mode, service_date, trip_name)
), buses AS (
    SELECT * REPLACE (coalesce(capacity, 0) AS capacity), (len(stops) + 11) // 12 AS step
    FROM ({BUS_TRIPS_SQL})
), bus_stop_names AS (
    SELECT file_date AS service_date, transit_stop AS stop,
        {sql.stop_name_of("transit_stop_description")} AS stop_name
    FROM {sql.PUBLIC_BUS_ROWS}
    QUALIFY row_number() OVER (PARTITION BY file_date, transit_stop ORDER BY src_pos) = 1
), entries AS (
    SELECT mode, service_date, trip_name, position, line, capacity, seq, stop AS stop_name,
        strftime(call_time, '%H:%M') AS time_label, load, {sql.LOAD_DELTA} AS delta,
        {sql.GRADED_CAPACITY} AS graded,
        CASE WHEN list_max(list_transform(stops[2:], lambda s: s.load)) > 0
            THEN if(position = len(stops), 0, stops[position + 1].load)::DOUBLE END AS chart_load
    FROM {sql.entries_of("named", "seq", "stop", "call_time", "load")}
    UNION ALL
    SELECT 'bus', service_date, trip_id, position, route, capacity, seq, stop_name,
        actual_time[1:5], load, {sql.LOAD_DELTA}, capacity,
        CASE WHEN peak_load > 0 AND (position - 1) % step = 0 THEN
            avg(load) OVER (PARTITION BY service_date, trip_id, (position - 1) // step) END
    FROM {sql.entries_of("buses", "seq", "stop", "actual_time", "load")}
    LEFT JOIN bus_stop_names USING (service_date, stop)
)
SELECT unnest(if(mode = 'rail' AND service_date = DATE '2024-03-27' AND trip_name = '000-001',
        ['one_trip', 'everything'], ['everything'])) AS request,
    * EXCLUDE (delta, graded, chart_load), {sql.band_of("load", "graded")} AS load_band, delta,
    {sql.band_of("delta + graded / 2", "graded")} AS delta_band, chart_load
FROM entries
"""


def slim_rail_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compact pipe-delimited rail extract per day, and return the rows written."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "slim-extracts")
    return extract_files.write_slim_rail_extracts(
        tables.calls(RAIL), tables.line_codes, output_dir
    )


SLIM_RAIL_EXTRACT_SQL = f"""
SELECT file_date, act_stop_stn, {sql.RAIL_DEPARTURE} AS act_stn_dprt_time, segment_direction,
    trip_name, coalesce(line_code, trip_zone) AS trip_zone, orig_stn, dest_stn, node_seq_order,
    coalesce(seat_capacity, 0) AS seat_capacity, occupancy_range
FROM rail_calls LEFT JOIN line_codes ON line_name = trip_zone
WHERE card_type = 'All card types' AND NOT {sql.IS_REGIONAL}
"""
