"""Queries for headways, punctuality, connections, missed services and skipped stops."""

from pyspark.sql import DataFrame, SparkSession

from straphanger.analytics import reliability, service_gaps
from straphanger.plans import sql_terms as sql
from straphanger.settings import RAIL
from straphanger.sources.tables import Tables


def station_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways and expected wait time per station, line, direction and service date."""
    return reliability.compute_station_headways(Tables(spark, data_dir).trips)


STATION_HEADWAYS_SQL = f"""
WITH calls AS (
    SELECT * FROM {sql.ENTRIES} WHERE stop IS NOT NULL AND call_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_no, stop ORDER BY position) = 1
), gaps AS (
    SELECT *, epoch(call_time) - lag(epoch(call_time)) OVER (
        PARTITION BY mode, service_date, stop, line, direction ORDER BY call_time) AS gap
    FROM calls
)
SELECT mode, service_date, stop AS station, line, direction, count(*) AS calls,
    avg(gap) AS mean_headway, max(gap)::BIGINT AS max_headway,
    sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait
FROM gaps GROUP BY ALL HAVING count(*) > 1
"""


def bus_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bus punctuality per route and direction, including passenger-weighted delay."""
    return reliability.compute_bus_punctuality(Tables(spark, data_dir).bus_trips)


BUS_PUNCTUALITY_SQL = f"""
SELECT service_date, route, direction, count(*) AS calls, count(*) FILTER (delay < -60) AS early,
    count(*) FILTER (delay BETWEEN -60 AND 300) AS on_time, count(*) FILTER (delay > 300) AS late,
    avg(delay) AS mean_delay, sum(delay::BIGINT * load) / nullif(sum(load), 0) AS passenger_delay
FROM (SELECT *, {sql.DELAY} AS delay FROM {sql.BUS_ENTRIES}) WHERE delay IS NOT NULL GROUP BY ALL
"""


def rail_delay_and_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rail departure delay and dwell time by station and load bucket."""
    return reliability.compute_rail_delay_and_dwell(Tables(spark, data_dir).calls(RAIL))


RAIL_DELAY_AND_DWELL_SQL = f"""
WITH calls AS (
    SELECT act_stop_stn AS station, {sql.load_of("occupancy_range")} AS load,
        epoch({sql.time_of("act_stn_dprt_time")}) AS departed,
        departed - epoch({sql.time_of("pln_stn_dprt_time")}) AS delay,
        departed - epoch({sql.time_of("act_stn_arrv_time")}) AS dwell
    FROM rail_calls
    WHERE card_type = 'All card types' AND trip_name IS NOT NULL AND node_seq_order IS NOT NULL
    QUALIFY src_pos = min(src_pos) OVER (PARTITION BY file_date, trip_name, node_seq_order)
)
SELECT station, load // 100 * 100 AS load_group, count(*) AS calls,
    count(*) FILTER (delay > 300) AS late_calls, avg(delay) AS mean_delay,
    avg(dwell) FILTER (dwell >= 0) AS mean_dwell
FROM calls WHERE station IS NOT NULL AND load IS NOT NULL GROUP BY ALL
"""


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bunched arrivals on the same route, with the loads of the leading and trailing bus."""
    return reliability.detect_bus_bunching(Tables(spark, data_dir).bus_trips)


BUS_BUNCHING_SQL = f"""
WITH arrivals AS (
    SELECT * FROM (SELECT *, {sql.seconds_of("actual_time")} AS arrives FROM {sql.BUS_ENTRIES})
    WHERE direction IS NOT NULL AND stop IS NOT NULL AND arrives IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_no, stop ORDER BY position) = 1
)
SELECT trip_no, stop, service_date, route, direction, lag(trip_no) OVER queue AS leader_trip_no,
    arrives - lag(arrives) OVER queue AS gap_seconds, load, lag(load) OVER queue AS leader_load
FROM arrivals
WINDOW queue AS (PARTITION BY service_date, route, direction, stop ORDER BY arrives, trip_no)
QUALIFY gap_seconds <= 120
"""


def next_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next departure on another mode, and the wait time, for each interchange arrival."""
    return reliability.find_next_connections(Tables(spark, data_dir).trips)


NEXT_CONNECTION_SQL = f"""
WITH calls AS (
    SELECT trip_no, position, stop, mode, line, call_time, len(stops) AS entries FROM {sql.ENTRIES}
    WHERE stop IS NOT NULL AND call_time IS NOT NULL
), offers AS (
    SELECT * FROM (SELECT *, unnest(['rail', 'light_rail', 'ferry']) AS arriving_mode FROM calls)
    WHERE position < entries AND arriving_mode <> mode
), arrivals AS (
    SELECT * FROM calls AS a WHERE position > 1
        AND EXISTS (FROM offers AS d WHERE d.stop = a.stop AND d.arriving_mode = a.mode)
), connections AS (
    SELECT a.trip_no, a.position, d.trip_no AS next_trip_no, d.mode AS next_mode,
        d.line AS next_line, date_diff('second', a.call_time, d.call_time) AS wait_seconds
    FROM (SELECT *, unnest([call_time::DATE, call_time::DATE + 1]) AS leaves_on FROM arrivals) AS a
    JOIN offers AS d ON d.stop = a.stop AND d.arriving_mode = a.mode
        AND d.call_time::DATE = a.leaves_on
    WHERE wait_seconds BETWEEN 120 AND 1800
    QUALIFY row_number() OVER (
        PARTITION BY a.trip_no, a.position ORDER BY d.call_time, d.trip_no) = 1
)
SELECT trip_no, position, stop AS station, mode, call_time AS arrival_time, next_trip_no,
    next_mode, next_line, wait_seconds
FROM arrivals LEFT JOIN connections USING (trip_no, position)
"""


def bus_delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the added bus delay and passenger hours lost on each stop-to-stop segment."""
    return reliability.find_bus_delay_hotspots(Tables(spark, data_dir).bus_trips)


BUS_DELAY_HOTSPOTS_SQL = f"""
SELECT from_stop, stop AS to_stop, count(*) AS traversals, avg(gained) AS mean_seconds_gained,
    sum(gained::BIGINT * coalesce(load, 0)) / 3600 AS passenger_hours_lost
FROM (
    SELECT *, lag(stop) OVER along AS from_stop, delay - lag(delay) OVER along AS gained
    FROM (SELECT *, {sql.DELAY} AS delay FROM {sql.BUS_ENTRIES})
    WINDOW along AS (PARTITION BY trip_no ORDER BY position))
WHERE from_stop <> stop AND gained IS NOT NULL GROUP BY ALL
"""


def missed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a regular service did not run, across all modes."""
    return service_gaps.find_missed_services(Tables(spark, data_dir).all_trips)


MISSED_SERVICES_SQL = f"""
WITH runs AS (SELECT * EXCLUDE (stops), {sql.DAY_TYPE} AS day_type FROM {sql.ALL_TRIPS}),
services AS (
    SELECT mode, line, trip_name, day_type, count(DISTINCT service_date)::INT AS days_run,
        avg(peak_load) AS usual_peak_load
    FROM runs GROUP BY ALL
), calendar AS (
    SELECT mode, day_type, service_date, count(*) OVER (PARTITION BY mode, day_type) AS days
    FROM runs GROUP BY mode, day_type, service_date
)
SELECT mode, line, trip_name, service_date, days_run, usual_peak_load
FROM services JOIN calendar USING (mode, day_type)
ANTI JOIN runs USING (mode, line, trip_name, service_date)
WHERE days >= 5 AND 5 * days_run >= 4 * days
"""


def skipped_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stops each trip skipped from its usual stopping pattern, across all modes."""
    return service_gaps.find_skipped_stops(Tables(spark, data_dir).all_trips)


SKIPPED_STOPS_SQL = f"""
WITH runs AS (
    SELECT * EXCLUDE (stops), count(*) OVER (PARTITION BY mode, line, trip_name) AS runs,
        len(list_filter(stops, lambda s: coalesce(trim(s.stop, ' '), '') = '')) > 0
            AS has_unnamed_call
    FROM {sql.ALL_TRIPS}
), calls AS (
    SELECT mode, line, trip_name, trip_no, lower(trim(stop, ' ')) AS place,
        first(trim(stop, ' ') ORDER BY position) AS spelling
    FROM {sql.ALL_ENTRIES} WHERE trim(stop, ' ') <> '' GROUP BY ALL
), usual AS (
    SELECT mode, line, trip_name, place, max(spelling) AS stop, count(*) AS visits
    FROM calls GROUP BY ALL
)
SELECT mode, line, trip_name, service_date, trip_no, stop, has_unnamed_call
FROM runs JOIN usual USING (mode, line, trip_name)
ANTI JOIN (SELECT mode, trip_no, place FROM calls) USING (mode, trip_no, place)
WHERE runs >= 5 AND 5 * visits >= 4 * runs
"""
