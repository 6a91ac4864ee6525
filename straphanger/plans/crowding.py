"""Queries that analyse vehicle crowding by location, time and frequency."""

from pyspark.sql import DataFrame, SparkSession

from straphanger.analytics import crowding
from straphanger.plans import sql_terms as sql
from straphanger.sources.tables import Tables


def hourly_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls in each crowding band by line, direction, day type and hour."""
    return crowding.compute_hourly_crowding(Tables(spark, data_dir).trips)


HOURLY_CROWDING_SQL = f"""
SELECT mode, line, direction, {sql.DAY_TYPE} AS day_type, hour(call_time)::INT AS hour_of_day,
    count(*) AS calls, avg(load) AS mean_load, count(*) FILTER (band = 'grey') AS grey,
    count(*) FILTER (band = 'green') AS green, count(*) FILTER (band = 'darkorange') AS darkorange,
    count(*) FILTER (band = 'red') AS red, count(*) FILTER (band = 'maroon') AS maroon
FROM (SELECT *, {sql.band_of("load", "graded")} AS band FROM {sql.ENTRIES})
WHERE load IS NOT NULL AND call_time IS NOT NULL AND capacity > 0 GROUP BY ALL
"""


def most_crowded_trips(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the top trips by load factor for each line or bus route and day."""
    return crowding.find_most_crowded_trips(Tables(spark, data_dir).all_trips, top)


MOST_CROWDED_TRIPS_SQL = f"""
SELECT mode, service_date, line, row_number() OVER (PARTITION BY mode, service_date, line
        ORDER BY peak_load / graded DESC, trip_no)::INT AS crowding_rank,
    trip_no, trip_name, peak_load, peak_load / graded AS load_factor
FROM {sql.ALL_TRIPS} WHERE graded > 0 QUALIFY crowding_rank <= 5
"""


def max_load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stop where trips most often reach their peak load, per line and direction."""
    return crowding.find_max_load_points(Tables(spark, data_dir).all_trips)


MAX_LOAD_POINTS_SQL = f"""
WITH peaks AS (
    SELECT * FROM {sql.ALL_ENTRIES} WHERE load > 0
    QUALIFY row_number() OVER (PARTITION BY mode, trip_no ORDER BY load DESC, position) = 1
)
SELECT mode, line, direction, stop,
    (sum(count(*)) OVER (PARTITION BY mode, line, direction))::BIGINT AS trips,
    count(*) AS peaking_trips, avg(load) AS mean_peak_load
FROM peaks WHERE stop IS NOT NULL GROUP BY mode, line, direction, stop
QUALIFY row_number() OVER (PARTITION BY mode, line, direction ORDER BY count(*) DESC, stop) = 1
"""


def crowded_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments of consecutive stops where a trip stays in the highest crowding band."""
    return crowding.find_crowded_segments(Tables(spark, data_dir).all_trips)


CROWDED_STRETCHES_SQL = f"""
SELECT mode, trip_no, min(position) AS first_position, service_date, line,
    first(stop ORDER BY position) AS first_stop, last(stop ORDER BY position) AS last_stop,
    count(*)::INT AS entries, max(load) AS peak_load
FROM (
    SELECT *, position - row_number() OVER (PARTITION BY mode, trip_no ORDER BY position) AS run
    FROM {sql.ALL_ENTRIES} WHERE graded > 0 AND 4 * load > 3 * graded)
GROUP BY mode, trip_no, service_date, line, run
"""


def chronically_crowded_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled services in the highest crowding band on consecutive operating days."""
    return crowding.find_chronically_crowded_services(Tables(spark, data_dir).all_trips)


CHRONICALLY_CROWDED_SERVICES_SQL = f"""
WITH days AS (
    SELECT mode, line, trip_name, service_date, bool_or(4 * peak_load > 3 * graded) AS crowded
    FROM {sql.ALL_TRIPS} WHERE graded > 0 GROUP BY ALL
), numbered AS (
    SELECT *, count(*) OVER service AS days_run,
        count(*) FILTER (crowded) OVER service AS crowded_days,
        row_number() OVER (service ORDER BY service_date) - row_number() OVER (
            PARTITION BY mode, line, trip_name, crowded ORDER BY service_date) AS streak
    FROM days WINDOW service AS (PARTITION BY mode, line, trip_name)
)
SELECT mode, line, trip_name, days_run, crowded_days, count(*) AS longest_streak,
    min(service_date) AS streak_start
FROM numbered WHERE crowded GROUP BY mode, line, trip_name, days_run, crowded_days, streak
HAVING count(*) >= 3
QUALIFY row_number() OVER (
    PARTITION BY mode, line, trip_name ORDER BY count(*) DESC, min(service_date)) = 1
"""


def typical_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median, p90 and maximum load per service and station, for weekdays and weekends."""
    return crowding.compute_load_profile(Tables(spark, data_dir).trips)


TYPICAL_LOAD_PROFILE_SQL = f"""
SELECT mode, line, trip_name, {sql.DAY_TYPE} AS day_type, stop AS station,
    count(*) AS observations, median(load::DOUBLE) AS median_load,
    list(load ORDER BY load)[(9 * count(*) + 9) // 10] AS p90_load, max(load) AS max_load
FROM {sql.ENTRIES} WHERE stop IS NOT NULL AND load IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""


def depot_fleet_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet utilisation by depot and bus type."""
    return crowding.compute_fleet_utilisation(Tables(spark, data_dir).bus_trips)


DEPOT_FLEET_USE_SQL = f"""
SELECT depot, bus_type, count(*) AS trips, count(DISTINCT upper(route)) AS routes,
    count(*) / sum(count(*)) OVER (PARTITION BY depot) AS depot_share,
    count(*) FILTER (peak_load = 0) AS near_empty_trips,
    count(*) FILTER (capacity > 0 AND peak_load > capacity) AS overloaded_trips,
    avg(peak_load / nullif(capacity, 0)) AS mean_load_factor
FROM {sql.BUS_TRIPS} GROUP BY depot, bus_type
"""
