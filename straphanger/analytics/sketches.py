"""Sketches and other bounded-size summaries of the full trip history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straphanger.analytics.reliability import compute_bus_delays
from straphanger.functions.arrays import following, preceding
from straphanger.functions.times import week_start
from straphanger.operators.entries import explode_entries

DELAY_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}

# 2 ** 13 HyperLogLog registers take about 8 kB and have a standard error near 1.1%.
SKETCH_BITS = 13


def approx_delay_quantiles(bus_trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate delay quantiles per bus route, with relative rank error at most 1 / ``accuracy``."""
    quantiles = F.percentile_approx("delay", list(DELAY_QUANTILES.values()), accuracy)
    return (
        compute_bus_delays(bus_trips)
        .groupBy("route")
        .agg(
            F.count("*").alias("calls"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )


def build_daily_service_sketches(all_trips: DataFrame) -> DataFrame:
    """Count ``calls`` and build a mergeable HLL sketch of services per mode, stop and day."""
    # Hash trip names first because the sketch ignores empty strings.
    hashed_trips = all_trips.withColumn("service", F.xxhash64("trip_name"))
    return (
        explode_entries(hashed_trips, "stop")
        .filter(F.col("stop").isNotNull())
        .groupBy("mode", "stop", "service_date")
        .agg(
            F.count("*").alias("calls"),
            F.hll_sketch_agg("service", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_weekly_distinct_services(daily_sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct services per stop and week by merging the daily sketches."""
    week = week_start(F.col("service_date")).alias("week_start")
    return daily_sketches.groupBy("mode", "stop", week).agg(
        F.sum("calls").alias("calls"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("services"),
    )


def find_frequent_bus_corridors(
    bus_trips: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find three-stop corridors with more than 1 / ``support_denominator`` of all bus traversals.

    Counts are exact. The street network bounds the number of corridors, so the partial aggregates
    are as small as a sketch would be.
    """
    stops = F.col("stops.stop")
    corridor_columns = {
        "first_stop": preceding(stops),
        "second_stop": stops,
        "third_stop": following(stops),
    }
    corridor_counts = (
        explode_entries(bus_trips, **corridor_columns)
        .dropna(subset=list(corridor_columns))
        .groupBy(*corridor_columns)
        .agg(F.count("*").alias("passages"))
    )
    return corridor_counts.filter(
        F.col("passages") * support_denominator
        > corridor_counts.agg(F.sum("passages")).scalar()
    )
