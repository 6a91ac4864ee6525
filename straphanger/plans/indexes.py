"""Queries that build daily trip indexes keyed by stop, route and display name."""

from pyspark.sql import DataFrame, SparkSession

from straphanger.days import ALL_TRIPS, TripChoice
from straphanger.operators import indexes
from straphanger.plans import sql_terms as sql
from straphanger.sources.tables import Tables


def stop_trip_index(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Collect the trips serving each station or bus stop into one list per day."""
    return indexes.build_stop_trip_index(Tables(spark, data_dir, choice).all_trips)


STOP_TRIP_INDEX_SQL = f"""
SELECT mode, service_date, stop, count(*) AS visits, list(trip_name ORDER BY trip_no) AS trips
FROM {sql.ALL_ENTRIES} WHERE stop IS NOT NULL GROUP BY ALL
"""


def stop_trip_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = indexes.TRIPS_PER_PAGE,
    choice: TripChoice = ALL_TRIPS,
) -> DataFrame:
    """Paginate the stop-to-trip index to handle stops with too many trips for one list."""
    return indexes.build_stop_trip_pages(
        Tables(spark, data_dir, choice).all_trips, page_size
    )


STOP_TRIP_PAGES_SQL = f"""
SELECT mode, service_date, stop, ((call_no - 1) // 100 + 1)::INT AS page_no,
    list(trip_name ORDER BY call_no) AS trips
FROM (
    SELECT *, row_number() OVER (PARTITION BY mode, service_date, stop ORDER BY trip_no) AS call_no
    FROM {sql.ALL_ENTRIES} WHERE stop IS NOT NULL)
GROUP BY ALL
"""


def route_trip_index(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Collect the trips on each bus route into one list per day."""
    return indexes.build_route_trip_index(Tables(spark, data_dir, choice).bus_trips)


ROUTE_TRIP_INDEX_SQL = """
SELECT service_date, upper(route) AS route, count(*) AS trips,
    list(trip_id ORDER BY trip_no) AS trip_ids
FROM stored_bus_trips GROUP BY ALL
"""


def dedupe_trips_by_name(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """Deduplicate trips by mode, day and display name, keeping the highest ``trip_no``."""
    return indexes.dedupe_trips_by_name(Tables(spark, data_dir, choice).all_trips)


DEDUPE_TRIPS_BY_NAME_SQL = f"""
SELECT mode, service_date, trip_name, trip_no, line, direction, len(stops)::INT AS stop_count,
    count(*) OVER same_name - 1 AS hidden_trips
FROM {sql.ALL_TRIPS} WINDOW same_name AS (PARTITION BY mode, service_date, trip_name)
QUALIFY trip_no = max(trip_no) OVER same_name
"""


def list_stations(
    spark: SparkSession, data_dir: str, choice: TripChoice = ALL_TRIPS
) -> DataFrame:
    """List the stations for each mode and day, in display order."""
    return indexes.list_stations(Tables(spark, data_dir, choice).trips)


LIST_STATIONS_SQL = f"""
SELECT DISTINCT mode, service_date, stop AS station,
    dense_rank() OVER (PARTITION BY mode, service_date ORDER BY stop)::INT AS station_rank
FROM {sql.ENTRIES} WHERE stop IS NOT NULL
"""
