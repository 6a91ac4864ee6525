"""Queries for the stop-by-stop profile and the load chart of every trip.

``choice`` pushes a mode, day or trip filter down to the source read.
"""

from pyspark.sql import DataFrame, SparkSession

from straphanger.days import ALL_TRIPS, TripChoice
from straphanger.operators import profiles
from straphanger.operators.entries import explode_entries
from straphanger.operators.profiles import CHART_POINTS, NextBy
from straphanger.plans import sql_terms as sql
from straphanger.sources.lookups import bus_stops
from straphanger.sources.tables import Tables


def rail_trip_profile(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Return per-stop load, load delta and their bands for rail, light rail and ferry trips."""
    return profiles.rail_trip_profile(Tables(spark, data_dir, choice).trips)


RAIL_TRIP_PROFILE_SQL = f"""
SELECT trip_no, position, seq, stop AS station, strftime(call_time, '%H:%M') AS time_label, load,
    if(load = 0, '0-20', load::VARCHAR) AS load_label, {sql.band_of("load", "graded")} AS load_band,
    delta, if(delta > 0, '+', '') || delta AS delta_label,
    {sql.band_of("delta + graded / 2", "graded")} AS delta_band
FROM (SELECT *, {sql.LOAD_DELTA} AS delta FROM {sql.ENTRIES})
"""


def bus_trip_profile(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Return per-stop load, load delta and their bands for bus trips, with stop names."""
    tables = Tables(spark, data_dir, choice)
    return profiles.build_bus_trip_profile(tables.bus_trips, bus_stops(tables))


BUS_TRIP_PROFILE_SQL = f"""
SELECT trip_no, position, seq, stop AS stop_id, stop_name, actual_time[1:5] AS time_label, load,
    {sql.band_of("load", "capacity")} AS load_band, delta,
    {sql.band_of("delta + capacity / 2", "capacity")} AS delta_band
FROM (SELECT *, {sql.LOAD_DELTA} AS delta FROM {sql.BUS_ENTRIES})
LEFT JOIN {sql.BUS_STOPS} AS known ON known.stop_id = stop
"""


def named_bus_stops(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Look up the stop name for each entry of every bus trip."""
    tables = Tables(spark, data_dir, choice)
    entries = explode_entries(tables.bus_trips, "stop").withColumnRenamed(
        "stop", "stop_id"
    )
    entries_with_names = profiles.with_stop_names(entries, bus_stops(tables))
    return entries_with_names.select("trip_no", "position", "stop_id", "stop_name")


NAMED_BUS_STOPS_SQL = (
    f"SELECT trip_no, position, stop_id, stop_name FROM ({BUS_TRIP_PROFILE_SQL})"
)


def load_deltas(
    spark: SparkSession,
    data_dir: str,
    next_by: NextBy = "position",
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Compute net boardings per rail-family entry, using the next entry by position by default."""
    entries = profiles.compute_load_deltas(
        Tables(spark, data_dir, choice).trips, next_by=next_by
    )
    return entries.select("trip_no", "position", "seq", "load", "delta")


LOAD_DELTAS_SQL = f"""
SELECT trip_no, position, seq, load,
    coalesce(lead(load) OVER (PARTITION BY trip_no ORDER BY position), 0) - load AS delta
FROM {sql.ENTRIES}
"""


def departing_loads(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Compute the departing passenger load at each stop of every rail-family trip."""
    entries = profiles.compute_departing_loads(
        Tables(spark, data_dir, choice).trips, "stop", "call_time"
    )
    return entries.select("trip_no", "position", "stop", "call_time", "departing_load")


DEPARTING_LOADS_SQL = f"""
SELECT trip_no, position, stop, call_time,
    lead(load, 1, 0) OVER (PARTITION BY trip_no ORDER BY position) AS departing_load
FROM {sql.ENTRIES}
"""


def rail_load_chart(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Build the labelled chart series of departing loads for each rail-family trip."""
    return profiles.rail_load_chart(Tables(spark, data_dir, choice).trips)


RAIL_LOAD_CHART_SQL = f"""
SELECT trip_no, position, concat_ws(' - ', stop, strftime(call_time, '%H:%M')) AS label,
    departing_load
FROM ({DEPARTING_LOADS_SQL}) QUALIFY max(departing_load) OVER (PARTITION BY trip_no) > 0
"""


def downsampled_loads(
    spark: SparkSession,
    data_dir: str,
    num_points: int = CHART_POINTS,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Downsample each bus trip's loads to about ``num_points`` means, keeping all-zero series."""
    series = profiles.downsample_loads(
        Tables(spark, data_dir, choice).bus_trips, num_points
    )
    point_columns = ("entry.stop", "entry.actual_time", "mean_load", "is_tail")
    return series.select("trip_no", "point_no", *point_columns)


DOWNSAMPLED_LOADS_SQL = f"""
WITH grouped AS (
    SELECT *, (len(stops) + 11) // 12 AS step, ((position - 1) // step + 1)::INT AS point_no
    FROM {sql.BUS_ENTRIES}
)
SELECT trip_no, point_no, first(stop ORDER BY position) AS stop,
    first(actual_time ORDER BY position) AS actual_time, avg(load) AS mean_load, false AS is_tail
FROM grouped GROUP BY trip_no, point_no
UNION ALL
SELECT trip_no, point_no + 1, stop, actual_time, load, true FROM grouped
WHERE position = len(stops) AND len(stops) % step <> 1
"""


def bus_load_chart(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Build a series of about twelve labelled mean loads for each bus trip with a nonzero load."""
    tables = Tables(spark, data_dir, choice)
    return profiles.build_bus_load_chart(tables.bus_trips, bus_stops(tables))


BUS_LOAD_CHART_SQL = f"""
SELECT trip_no, point_no, concat_ws(' - ', stop_name, actual_time[1:5]) AS label, mean_load, is_tail
FROM ({DOWNSAMPLED_LOADS_SQL}) LEFT JOIN {sql.BUS_STOPS} ON stop_id = stop
QUALIFY max(mean_load) OVER (PARTITION BY trip_no) > 0
"""


def flag_low_patronage(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Flag the trips of all modes that carry too few passengers to chart."""
    return profiles.flag_low_patronage(Tables(spark, data_dir, choice).all_trips)


FLAG_LOW_PATRONAGE_SQL = f"""
SELECT mode, trip_no, service_date, trip_name,
    len(list_filter(stops, lambda s, i: s.load > 0 AND (mode = 'bus' OR i > 1))) = 0
        AS low_patronage
FROM {sql.ALL_TRIPS}
"""
