"""Queries for passenger flows between stops, suburbs and origin-destination pairs."""

from pyspark.sql import DataFrame, SparkSession

from straphanger.analytics import flows
from straphanger.analytics.card_journeys import link_journeys
from straphanger.operators.dimensions import build_stop_directory, get_stop_locations
from straphanger.plans import sql_terms as sql
from straphanger.settings import BUS
from straphanger.sources.tables import Tables


def segment_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passenger load and running time per segment between consecutive stations."""
    return flows.compute_segment_loads(Tables(spark, data_dir).trips)


SEGMENT_LOADS_SQL = f"""
SELECT mode, line, from_stop, stop AS to_stop, count(*) AS traversals,
    sum(load)::BIGINT AS total_load, avg(load) AS mean_load, max(load) AS max_load,
    median(seconds) FILTER (seconds >= 0) AS median_seconds
FROM (
    SELECT *, lag(stop) OVER along AS from_stop,
        epoch(call_time) - epoch(lag(call_time) OVER along) AS seconds
    FROM {sql.ENTRIES} WINDOW along AS (PARTITION BY trip_no ORDER BY position))
WHERE from_stop <> stop GROUP BY ALL
"""


def direct_journey_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time and peak load for each station pair served by a direct trip."""
    return flows.compute_direct_journey_crowding(Tables(spark, data_dir).trips)


DIRECT_JOURNEY_CROWDING_SQL = f"""
WITH calls AS (SELECT trip_no, mode, position, stop, call_time, load FROM {sql.ENTRIES}),
rides AS (
    SELECT a.mode, a.stop AS from_stop, b.stop AS to_stop,
        epoch(b.call_time) - epoch(a.call_time) AS seconds,
        max(coalesce(b.load, 0)) OVER (PARTITION BY a.trip_no, a.position ORDER BY b.position)
            AS worst
    FROM calls AS a JOIN calls AS b ON a.trip_no = b.trip_no AND a.position < b.position
)
SELECT mode, from_stop, to_stop, count(*) AS journeys, avg(worst) AS mean_worst_load,
    max(worst) AS max_worst_load, avg(seconds) FILTER (seconds >= 0) AS mean_seconds
FROM rides WHERE from_stop <> to_stop GROUP BY ALL
"""


def origin_destination_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each line's origin-destination passenger flows from the observed loads."""
    return flows.estimate_origin_destination_flows(Tables(spark, data_dir).trips)


ORIGIN_DESTINATION_ESTIMATE_SQL = f"""
WITH calls AS (
    SELECT trip_no, mode, line, position, stop, lead(load, 1, 0) OVER along AS leaving,
        if(row_number() OVER along = 1, 0, load) AS arriving,
        CASE WHEN leaving < arriving THEN leaving / arriving ELSE 1 END AS staying
    FROM {sql.ENTRIES} WHERE stop IS NOT NULL AND load IS NOT NULL
    WINDOW along AS (PARTITION BY trip_no ORDER BY position)
), rides AS (
    SELECT a.mode, a.line, a.stop AS from_stop, b.stop AS to_stop,
        (a.leaving - a.arriving) * (1 - b.staying) * coalesce(product(b.staying) OVER (
            PARTITION BY a.trip_no, a.position ORDER BY b.position
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS flow
    FROM calls AS a JOIN calls AS b ON a.trip_no = b.trip_no AND a.position < b.position
    WHERE a.leaving > a.arriving
)
SELECT mode, line, from_stop, to_stop, sum(flow) AS passengers
FROM rides WHERE flow > 0 GROUP BY ALL
"""


def bus_passenger_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger-kilometres and capacity-kilometres per bus route and day."""
    tables = Tables(spark, data_dir)
    return flows.compute_bus_passenger_km(
        tables.bus_trips, get_stop_locations(tables.calls(BUS))
    )


BUS_PASSENGER_KM_SQL = rf"""
WITH places AS (
    SELECT transit_stop AS stop_id, radians(try_cast(latitude AS DOUBLE)) AS lat,
        radians(try_cast(longitude AS DOUBLE)) AS lon
    FROM bus_calls
    WHERE regexp_full_match(latitude || longitude, '[-+.\d]+')
        AND abs(try_cast(latitude AS DOUBLE)) <= 90 AND abs(try_cast(longitude AS DOUBLE)) <= 180
    QUALIFY row_number() OVER (PARTITION BY transit_stop ORDER BY src_pos) = 1
), legs AS (
    SELECT service_date, route, capacity, load, if(load IS NULL, NULL, 2 * 6371 * asin(sqrt(
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
    ))) AS km
    FROM {sql.BUS_ENTRIES}
    LEFT JOIN places AS a ON a.stop_id = stops[position - 1].stop
    LEFT JOIN places AS b ON b.stop_id = stop
    WHERE position > 1
)
SELECT service_date, route, count(*) AS legs, count(km) AS measured_legs,
    coalesce(sum(km), 0) AS vehicle_km, coalesce(sum(km * load), 0) AS passenger_km,
    coalesce(sum(km * capacity), 0) AS capacity_km
FROM legs GROUP BY ALL
"""


def suburb_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily bus crossings and passengers between consecutive suburbs."""
    tables = Tables(spark, data_dir)
    return flows.compute_suburb_flows(
        tables.bus_trips, build_stop_directory(tables.calls(BUS))
    )


SUBURB_FLOWS_SQL = f"""
SELECT service_date, from_suburb, suburb AS to_suburb, count(*) AS crossings,
    sum(coalesce(load, 0))::BIGINT AS passengers, count(DISTINCT upper(route)) AS routes
FROM (
    SELECT *, lag(suburb) OVER (PARTITION BY trip_no ORDER BY position) AS from_suburb
    FROM {sql.BUS_ENTRIES} JOIN {sql.BUS_STOPS} ON stop_id = stop WHERE suburb IS NOT NULL)
WHERE from_suburb <> suburb GROUP BY ALL
"""


def stopping_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each line's stopping patterns by trip count and report their mean peak load."""
    return flows.rank_stopping_patterns(Tables(spark, data_dir).trips)


STOPPING_PATTERNS_SQL = f"""
WITH calls AS (
    SELECT * FROM {sql.ENTRIES} WHERE stop IS NOT NULL
    QUALIFY stop IS DISTINCT FROM lag(stop) OVER (PARTITION BY trip_no ORDER BY position)
), runs AS (
    SELECT trip_no, mode, line, peak_load, string_agg(stop, ' > ' ORDER BY position) AS pattern
    FROM calls GROUP BY ALL
)
SELECT mode, line, pattern, row_number() OVER (
        PARTITION BY mode, line ORDER BY count(*) DESC, pattern)::INT AS pattern_rank,
    count(*) AS trips, avg(peak_load) AS mean_peak_load
FROM runs GROUP BY mode, line, pattern
"""


def card_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise fare card rides into journeys and list their transfer stops."""
    return link_journeys(Tables(spark, data_dir).read("card_rides"))


CARD_JOURNEYS_SQL = """
WITH rides AS (
    SELECT * EXCLUDE (ride_no), min(ride_no) AS ride_no FROM card_rides
    WHERE card_id IS NOT NULL AND on_stop IS NOT NULL AND off_stop IS NOT NULL
        AND off_time >= on_time
    GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER card AS place, coalesce(on_stop = lag(off_stop) OVER card
        AND epoch(on_time - lag(off_time) OVER card) BETWEEN 120 AND 1800
        AND (mode IS DISTINCT FROM lag(mode) OVER card
            OR line IS DISTINCT FROM lag(line) OVER card), false) AS is_change
    FROM rides WINDOW card AS (PARTITION BY card_id ORDER BY on_time, ride_no)
), numbered AS (
    SELECT *, sum((NOT is_change)::INT) OVER (PARTITION BY card_id ORDER BY place) AS journey
    FROM marked
)
SELECT arg_min(ride_no, place) AS first_ride_no, card_id, arg_min(on_stop, place) AS origin,
    arg_max(off_stop, place) AS destination, min(on_time) AS start_time,
    arg_max(off_time, place) AS end_time, count(*)::INT AS rides,
    list(on_stop ORDER BY place)[2:] AS change_stops
FROM numbered GROUP BY card_id, journey
"""
