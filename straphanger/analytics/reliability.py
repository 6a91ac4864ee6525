"""Service regularity and punctuality metrics, and their impact on passengers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from straphanger.analytics.flows import legs
from straphanger.functions.arrays import prevent_inlining, preceding
from straphanger.functions.loads import occupancy_floor
from straphanger.functions.times import (
    HOUR,
    MINUTE,
    clock_difference,
    clock_seconds,
    parse_timestamp,
    seconds_between,
    to_seconds,
)
from straphanger.operators.boards import STATION_BOARD_KEYS
from straphanger.operators.cleaning import conform, is_card_total
from straphanger.operators.entries import explode_entries, get_first_visits
from straphanger.operators.ordering import SlicedWindow, get_first_row_per_group
from straphanger.scratch import materialise
from straphanger.settings import RAIL

# How early or late a call can be and still count as on time.
EARLY_TOLERANCE_SECONDS = MINUTE
LATE_TOLERANCE_SECONDS = 5 * MINUTE

# Minimum time needed to transfer, and the maximum wait that still counts as a connection.
MIN_CONNECTION_SECONDS = 2 * MINUTE
MAX_CONNECTION_SECONDS = 30 * MINUTE


def compute_bus_delays(bus_trips: DataFrame) -> DataFrame:
    """Return ``load`` and ``delay`` (seconds) for entries with valid scheduled and actual times."""
    entries = explode_entries(bus_trips, "sched_time", "actual_time", "load")
    delay = clock_difference(F.col("sched_time"), F.col("actual_time"))
    return entries.withColumn("delay", prevent_inlining(delay)).filter(
        F.col("delay").isNotNull()
    )


def compute_bus_punctuality(bus_trips: DataFrame) -> DataFrame:
    """Count early, on-time and late calls per route and day, with mean and load-weighted delay."""
    delay = F.col("delay")
    return (
        compute_bus_delays(bus_trips)
        .groupBy("service_date", "route", "direction")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(delay < -EARLY_TOLERANCE_SECONDS).alias("early"),
            F.count_if(
                delay.between(-EARLY_TOLERANCE_SECONDS, LATE_TOLERANCE_SECONDS)
            ).alias("on_time"),
            F.count_if(delay > LATE_TOLERANCE_SECONDS).alias("late"),
            F.avg(delay).alias("mean_delay"),
            F.try_divide(
                F.sum(delay.cast("double") * F.col("load")), F.sum("load")
            ).alias("passenger_delay"),
        )
    )


def find_bus_delay_hotspots(bus_trips: DataFrame) -> DataFrame:
    """Compute the added delay and passenger hours lost between each pair of consecutive stops.

    Aggregates across routes to show where a bus lane or signal priority would help most.
    """
    delays = F.zip_with("stops.sched_time", "stops.actual_time", clock_difference)
    trips_with_delays = bus_trips.withColumn("delays", prevent_inlining(delays))
    added_delay = F.col("delay") - F.col("delay_before")
    return (
        legs(
            trips_with_delays,
            delay=F.col("delays"),
            delay_before=preceding(F.col("delays")),
        )
        .filter((F.col("from_stop") != F.col("to_stop")) & added_delay.isNotNull())
        .groupBy("from_stop", "to_stop")
        .agg(
            F.count("*").alias("traversals"),
            F.avg(added_delay).alias("mean_seconds_gained"),
            F.sum(added_delay / HOUR * F.coalesce("load", F.lit(0))).alias(
                "passenger_hours_lost"
            ),
        )
    )


def detect_bus_bunching(
    bus_trips: DataFrame, max_gap_seconds: int = 2 * MINUTE
) -> DataFrame:
    """Find buses that reach a stop within ``max_gap_seconds`` of the previous bus on the route."""
    timed_entries = F.filter(
        "stops", lambda entry: clock_seconds(entry["actual_time"]).isNotNull()
    )
    trips = bus_trips.filter(F.col("direction").isNotNull()).withColumn(
        "stops", timed_entries
    )
    arrivals = get_first_visits(trips, "actual_time", "load").withColumn(
        "second", clock_seconds(F.col("actual_time"))
    )
    partition_keys = ["service_date", "route", "direction", "stop"]
    arrival_window = SlicedWindow(
        arrivals, partition_keys, ["second", "trip_no"], sample_by="trip_no"
    )
    arrival_gaps = arrival_window.with_columns(
        leader=arrival_window.previous("trip_no", "second", "load")
    ).select(
        "trip_no",
        "stop",
        "service_date",
        "route",
        "direction",
        F.col("leader.trip_no").alias("leader_trip_no"),
        (F.col("second") - F.col("leader.second")).alias("gap_seconds"),
        "load",
        F.col("leader.load").alias("leader_load"),
    )
    return arrival_gaps.filter(F.col("gap_seconds") <= max_gap_seconds)


def compute_station_headways(trips: DataFrame) -> DataFrame:
    """Compute headways per line and station, and the expected wait for a random passenger arrival.

    Simultaneous calls only add zero-length headways, so calls are pre-aggregated by second. This
    bounds each window partition by the number of seconds in a day.
    """
    platform_key = (*STATION_BOARD_KEYS, "line", "direction")
    timed_entries = F.filter("stops", lambda entry: entry["call_time"].isNotNull())
    platform_window = Window.partitionBy(*platform_key).orderBy("second")
    headway, call_count = F.col("gap"), F.sum("count")
    return (
        get_first_visits(trips.withColumn("stops", timed_entries), "call_time")
        .withColumnRenamed("stop", "station")
        .groupBy(*platform_key, to_seconds(F.col("call_time")).alias("second"))
        .count()
        .withColumn(
            "gap",
            F.coalesce(
                F.col("second") - F.lag("second").over(platform_window), F.lit(0)
            ),
        )
        .groupBy(*platform_key)
        .agg(
            call_count.alias("calls"),
            F.try_divide(F.sum(headway), call_count - 1).alias("mean_headway"),
            F.max(headway).alias("max_headway"),
            F.try_divide(F.sum(F.pow(headway, 2)), 2 * F.sum(headway)).alias(
                "expected_wait"
            ),
        )
        .filter(F.col("calls") > 1)
    )


def compute_rail_delay_and_dwell(
    rail_extract: DataFrame, bucket_width: int = 100
) -> DataFrame:
    """Compute departure delay and dwell time per station and load bucket."""
    call_key = ["file_date", "trip_key", "seq"]
    time_columns = ("arrival", "departure", "planned_departure")
    valid_rows = (
        conform(RAIL, rail_extract).filter(is_card_total()).dropna(subset=call_key)
    )
    calls = (
        get_first_row_per_group(
            valid_rows, call_key, ["src_pos"], "stop", "occupancy_range", *time_columns
        )
        .withColumns({name: parse_timestamp(F.col(name)) for name in time_columns})
        .withColumn("load", occupancy_floor(F.col("occupancy_range")))
        .dropna(subset=["stop", "load"])
    )
    load_bucket = F.col("load") - F.col("load") % bucket_width
    delay = seconds_between(F.col("planned_departure"), F.col("departure"))
    dwell = seconds_between(F.col("arrival"), F.col("departure"))
    return calls.groupBy(
        F.col("stop").alias("station"), load_bucket.alias("load_group")
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(delay > LATE_TOLERANCE_SECONDS).alias("late_calls"),
        F.avg(delay).alias("mean_delay"),
        F.avg(F.when(dwell >= 0, dwell)).alias("mean_dwell"),
    )


def _asof_join_departures(
    ready_times: DataFrame, departures: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Find the first ``departure`` at or after each ``ready`` time, by ``station`` and ``mode``.

    This is a forward as-of join limited to ``tolerance_seconds``. Time is bucketed by that length
    and each departure is assigned to its own bucket and the previous one, so a window partition
    holds at most three rows per second of tolerance, regardless of station traffic.
    """

    def get_time_bucket(seconds: Column) -> Column:
        return F.floor(seconds / (tolerance_seconds + 1))

    departure_time = F.col("departure.second")
    bucketed_departures = departures.withColumn("ready", departure_time).withColumn(
        "slot",
        F.explode(
            F.array(
                get_time_bucket(departure_time) - 1, get_time_bucket(departure_time)
            )
        ),
    )
    bucketed_ready_times = ready_times.withColumns(
        {"slot": get_time_bucket(F.col("ready")), "is_asked": F.lit(True)}
    )
    lookahead_window = Window.partitionBy("station", "mode", "slot").orderBy(
        F.desc("ready")
    )
    return (
        bucketed_ready_times.unionByName(bucketed_departures, allowMissingColumns=True)
        .groupBy("station", "mode", "slot", "ready")
        .agg(
            F.min("departure").alias("departure"),
            F.bool_or("is_asked").alias("is_asked"),
        )
        .withColumn("departure", F.min("departure").over(lookahead_window))
        .filter(
            F.col("is_asked") & (departure_time - F.col("ready") <= tolerance_seconds)
        )
        .select("station", "mode", "ready", "departure")
    )


def find_next_connections(
    trips: DataFrame,
    min_wait: int = MIN_CONNECTION_SECONDS,
    max_wait: int = MAX_CONNECTION_SECONDS,
) -> DataFrame:
    """Find the next departure on another mode, and the wait time, for each interchange arrival."""
    calls = (
        explode_entries(
            trips.withColumn("entries", F.size("stops.stop")), "stop", "call_time"
        )
        .dropna(subset=["stop", "call_time"])
        .withColumns(
            {"station": F.col("stop"), "second": to_seconds(F.col("call_time"))}
        )
    )
    is_arrival = F.col("position") > 1
    is_departure = F.col("position") < F.col("entries")
    # The joins below only need the station and mode pairs from which a transfer is possible.
    interchanges = (
        calls.groupBy("station", "mode")
        .agg(F.max(is_departure.cast("int")).alias("departs"))
        .withColumn(
            "modes_departing", F.sum("departs").over(Window.partitionBy("station"))
        )
        .filter(F.col("modes_departing") > F.col("departs"))
        .select("station", "mode")
    )
    interchanges = materialise(interchanges)
    arrivals = (
        calls.filter(is_arrival)
        .join(interchanges, ["station", "mode"], "left_semi")
        .withColumn("ready", F.col("second") + min_wait)
    )
    departures = (
        calls.filter(is_departure)
        .select(
            "station", F.struct("second", "trip_no", "mode", "line").alias("departure")
        )
        .join(interchanges, "station")
        .filter(F.col("mode") != F.col("departure.mode"))
    )
    join_keys = ["station", "mode", "ready"]
    connections = _asof_join_departures(
        arrivals.select(*join_keys), departures, max_wait - min_wait
    )
    return arrivals.join(connections, join_keys, "left").select(
        "trip_no",
        "position",
        "station",
        "mode",
        F.col("call_time").alias("arrival_time"),
        F.col("departure.trip_no").alias("next_trip_no"),
        F.col("departure.mode").alias("next_mode"),
        F.col("departure.line").alias("next_line"),
        (F.col("departure.second") - F.col("second")).alias("wait_seconds"),
    )
