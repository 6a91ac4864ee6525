"""Detect missed trips and skipped stops by comparing each service with its usual pattern.

Extracts only record trips that ran, so each service's timetable is inferred from its history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.analytics.crowding import SERVICE_KEY
from straphanger.functions.times import day_type
from straphanger.operators.entries import get_first_visits
from straphanger.scratch import materialise

# Minimum occurrence rate and sample size for a service or stop to count as regular.
REGULARITY_THRESHOLD_PERCENT = 80
MIN_OBSERVATIONS = 5


def find_missed_services(all_trips: DataFrame) -> DataFrame:
    """Find the dates on which a regular service did not run, along with its mean peak load.

    Dates with no trips for an entire mode are treated as missing data, not as missed services.
    """
    trips_with_day_type = all_trips.withColumn(
        "day_type", day_type(F.col("service_date"))
    )
    # Both collected sets hold dates, so their size is bounded by the number of calendar days.
    dates_by_mode = trips_with_day_type.groupBy("mode", "day_type").agg(
        F.collect_set("service_date").alias("stored")
    )
    service_stats = trips_with_day_type.groupBy(*SERVICE_KEY, "day_type").agg(
        F.collect_set("service_date").alias("ran"),
        F.avg("peak_load").alias("usual_peak_load"),
    )
    days_observed = F.size("stored")
    days_run = F.size("ran")
    return (
        service_stats.join(dates_by_mode, ["mode", "day_type"])
        .filter(
            (days_observed >= MIN_OBSERVATIONS)
            & (100 * days_run >= REGULARITY_THRESHOLD_PERCENT * days_observed)
        )
        .select(
            *SERVICE_KEY,
            F.explode(F.array_except("stored", "ran")).alias("service_date"),
            days_run.alias("days_run"),
            "usual_peak_load",
        )
    )


def find_skipped_stops(all_trips: DataFrame) -> DataFrame:
    """Find the stops that a trip skipped but that its service regularly calls at.

    Stop names are trimmed and compared case-insensitively. ``has_unnamed_call`` flags trips with
    a call at an unnamed stop, which may be the stop reported as skipped.
    """

    def normalise_stop_name(name: Column) -> Column:
        trimmed_name = F.when(F.trim(name) != "", F.trim(name))
        return F.struct(
            F.lower(trimmed_name).alias("stop"), trimmed_name.alias("spelling")
        )

    trips = all_trips.withColumn(
        "stops", F.transform("stops.stop", normalise_stop_name)
    )
    run_counts = (
        trips.groupBy(*SERVICE_KEY)
        .agg(F.count("*").alias("runs"))
        .filter(F.col("runs") >= MIN_OBSERVATIONS)
    )
    # A service's regular stop count is roughly bounded by the length of its longest trip. Taking
    # the max spelling prefers a variant that is not all uppercase, if one exists.
    regular_stops = (
        get_first_visits(trips, "spelling")
        .groupBy(*SERVICE_KEY, "stop")
        .agg(F.count("*").alias("visits"), F.max("spelling").alias("spelling"))
        .join(run_counts, list(SERVICE_KEY))
        .filter(100 * F.col("visits") >= REGULARITY_THRESHOLD_PERCENT * F.col("runs"))
        .groupBy(*SERVICE_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("stop", "spelling"))).alias(
                "usual"
            )
        )
    )
    return (
        trips.join(materialise(regular_stops), list(SERVICE_KEY))
        .withColumn(
            "has_unnamed_call", F.size(F.array_compact("stops.stop")) < F.size("stops")
        )
        .withColumn(
            "skipped", F.explode(F.array_except(F.map_keys("usual"), "stops.stop"))
        )
        .withColumn("stop", F.element_at("usual", F.col("skipped")))
        .select(*SERVICE_KEY, "service_date", "trip_no", "stop", "has_unnamed_call")
    )
