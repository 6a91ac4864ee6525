"""Reports on the location, timing and frequency of vehicle crowding.

``all_trips`` is the output of :func:`straphanger.operators.entries.union_all_modes`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from straphanger.functions.arrays import following, preceding
from straphanger.functions.loads import GRADES, is_crowded, load_band
from straphanger.functions.times import day_type
from straphanger.operators.entries import (
    explode_entries,
    with_graded_capacity,
    with_peak_load,
)

SERVICE_KEY = ("mode", "line", "trip_name")


def compute_hourly_crowding(trips: DataFrame) -> DataFrame:
    """Count calls in each crowding band by line, direction, day type and hour."""
    graded_trips = with_graded_capacity(trips.filter(F.col("capacity") > 0))
    return (
        explode_entries(graded_trips, "call_time", "load")
        .dropna(subset=["call_time", "load"])
        .withColumn("band", load_band(F.col("load"), F.col("graded_capacity")))
        .groupBy(
            "mode",
            "line",
            "direction",
            day_type(F.col("service_date")).alias("day_type"),
            F.hour("call_time").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.avg("load").alias("mean_load"),
            *[F.count_if(F.col("band") == grade).alias(grade) for grade in GRADES],
        )
    )


def find_most_crowded_trips(all_trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` trips by load factor for each line and day."""
    line_day_key = ("mode", "service_date", "line")
    rank_window = Window.partitionBy(*line_day_key).orderBy(
        F.desc("load_factor"), "trip_no"
    )
    # Spark also applies the rank limit before the shuffle, so each task sends `top_n` rows per line.
    return (
        all_trips.filter(F.col("graded_capacity") > 0)
        .withColumn("load_factor", F.try_divide("peak_load", "graded_capacity"))
        .withColumn("crowding_rank", F.row_number().over(rank_window))
        .filter(F.col("crowding_rank") <= top_n)
        .select(
            *line_day_key,
            "crowding_rank",
            "trip_no",
            "trip_name",
            "peak_load",
            "load_factor",
        )
    )


def find_max_load_points(all_trips: DataFrame) -> DataFrame:
    """Find the stop where trips most often reach their peak load, per line and direction."""
    group_keys = ("mode", "line", "direction")
    peak_index = F.array_position("stops.load", F.col("peak_load")).cast("int") - 1
    stop_stats = (
        all_trips.filter(F.col("peak_load") > 0)
        .withColumn("stop", F.get("stops.stop", peak_index))
        .filter(F.col("stop").isNotNull())
        .groupBy(*group_keys, "stop")
        .agg(
            F.count("*").alias("peaking_trips"),
            F.avg("peak_load").alias("mean_peak_load"),
        )
    )
    load_point = F.struct("stop", "peaking_trips", "mean_peak_load")
    line_stats = stop_stats.groupBy(*group_keys).agg(
        F.sum("peaking_trips").alias("trips"),
        F.min_by(load_point, F.struct(-F.col("peaking_trips"), "stop")).alias("point"),
    )
    return line_stats.select(
        *group_keys,
        "point.stop",
        "trips",
        "point.peaking_trips",
        "point.mean_peak_load",
    )


def find_crowded_segments(all_trips: DataFrame) -> DataFrame:
    """Find each trip's runs of consecutive entries in the top crowding band, without a shuffle."""
    capacity = F.col("graded_capacity")
    crowded_flags = F.col("flags")

    def find_run_boundaries(neighbour_flags: Column) -> Column:
        """Return the positions of crowded entries whose neighbour on the given side is uncrowded."""
        boundary_flags = F.zip_with(
            crowded_flags,
            neighbour_flags,
            lambda current, neighbour: current & ~neighbour,
        )
        return F.array_compact(
            F.transform(
                boundary_flags,
                lambda is_boundary, index: F.when(is_boundary, index + 1),
            )
        )

    crowded_trips = all_trips.filter(
        is_crowded(F.col("peak_load"), capacity)
    ).withColumns(
        {
            "flags": F.transform("stops.load", lambda load: is_crowded(load, capacity)),
            "stations": F.col("stops.stop"),
            "loads": F.col("stops.load"),
        }
    )
    boundary_columns = {
        "firsts": find_run_boundaries(preceding(crowded_flags, False)),
        "lasts": find_run_boundaries(following(crowded_flags, False)),
    }
    runs = crowded_trips.withColumns(boundary_columns).select(
        "*", F.posexplode("firsts").alias("run", "first")
    )
    start_pos = F.col("first")
    end_pos = F.get("lasts", F.col("run"))
    return runs.select(
        "mode",
        "trip_no",
        start_pos.alias("first_position"),
        "service_date",
        "line",
        F.element_at("stations", start_pos).alias("first_stop"),
        F.element_at("stations", end_pos).alias("last_stop"),
        (end_pos - start_pos + 1).alias("entries"),
        F.array_max(F.slice("loads", start_pos, end_pos - start_pos + 1)).alias(
            "peak_load"
        ),
    )


def find_chronically_crowded_services(
    all_trips: DataFrame, min_streak: int = 3
) -> DataFrame:
    """Find services that were crowded on at least ``min_streak`` consecutive operating days."""
    service_days = (
        all_trips.filter(F.col("graded_capacity") > 0)
        .groupBy(*SERVICE_KEY, "service_date")
        .agg(
            F.bool_or(is_crowded(F.col("peak_load"), F.col("graded_capacity"))).alias(
                "crowded"
            )
        )
    )
    # Gaps and islands: days in the same streak share a running count of uncrowded days.
    running_window = Window.partitionBy(*SERVICE_KEY).orderBy("service_date")
    streaks = (
        service_days.withColumn(
            "streak_no", F.count_if(~F.col("crowded")).over(running_window)
        )
        .groupBy(*SERVICE_KEY, "streak_no")
        .agg(
            F.count("*").alias("days"),
            F.count_if("crowded").alias("length"),
            F.min(F.when(F.col("crowded"), F.col("service_date"))).alias("start"),
        )
    )
    service_stats = streaks.groupBy(*SERVICE_KEY).agg(
        F.sum("days").alias("days_run"),
        F.sum("length").alias("crowded_days"),
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), "start")).alias("streak_start"),
    )
    return service_stats.filter(F.col("longest_streak") >= min_streak)


def compute_load_profile(trips: DataFrame) -> DataFrame:
    """Compute the median, 90th percentile and maximum load per service, station and day type.

    Percentiles are exact and computed from a histogram, which stays small because loads are banded.
    """
    group_keys = (*SERVICE_KEY, "day_type", "station")
    histogram = (
        explode_entries(trips, "stop", "load")
        .dropna(subset=["stop", "load"])
        .withColumns(
            {"day_type": day_type(F.col("service_date")), "station": F.col("stop")}
        )
        .groupBy(*group_keys, "load")
        .count()
    )
    running_window = Window.partitionBy(*group_keys).orderBy("load")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_histogram = histogram.withColumns(
        {
            "up_to": F.sum("count").over(running_window),
            "total": F.sum("count").over(full_window),
        }
    )
    load = F.col("load")
    cumulative_count = F.col("up_to")
    total_count = F.col("total")
    lower_median = F.min(F.when(cumulative_count * 2 >= total_count, load))
    upper_median = F.min(F.when(cumulative_count * 2 > total_count, load))
    return cumulative_histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("observations"),
        (lower_median / 2 + upper_median / 2).alias("median_load"),
        F.min(F.when(cumulative_count * 10 >= total_count * 9, load)).alias("p90_load"),
        F.max(load).alias("max_load"),
    )


def compute_fleet_utilisation(bus_trips: DataFrame) -> DataFrame:
    """Compute utilisation per depot and bus type to identify undersized or oversized vehicles."""
    load_factor = F.when(F.col("capacity") > 0, F.col("peak_load") / F.col("capacity"))
    depot_trip_count = F.sum(F.count("*")).over(Window.partitionBy("depot"))
    return (
        with_peak_load(bus_trips)
        .groupBy("depot", "bus_type")
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct(F.upper("route")).alias("routes"),
            (F.count("*") / depot_trip_count).alias("depot_share"),
            F.count_if(F.col("peak_load") == 0).alias("near_empty_trips"),
            F.count_if(load_factor > 1).alias("overloaded_trips"),
            F.avg(load_factor).alias("mean_load_factor"),
        )
    )
