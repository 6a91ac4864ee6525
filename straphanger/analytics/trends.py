"""Daily patronage trends, with patronage measured as the sum of trip peak loads.

Trips are pre-aggregated to one row per line and day, so the day count bounds each window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from straphanger.functions.times import day_type

LINE_DAY_KEY = ("mode", "line", "service_date")


def compute_daily_line_loads(all_trips: DataFrame) -> DataFrame:
    """Compute ``trips``, ``day_load`` and ``max_peak_load`` per line and operating day."""
    return all_trips.groupBy(*LINE_DAY_KEY).agg(
        F.count("*").alias("trips"),
        F.sum("peak_load").alias("day_load"),
        F.max("peak_load").alias("max_peak_load"),
    )


def compute_patronage_rollup(all_trips: DataFrame) -> DataFrame:
    """Roll up trips and peak loads per line and day, with line, mode and network totals."""
    level = (
        F.when(F.grouping("mode") == 1, "network")
        .when(F.grouping("line") == 1, "mode")
        .when(F.grouping("service_date") == 1, "line")
        .otherwise("day")
    )
    measures = {
        "trips": F.sum("trips"),
        "days": F.count_distinct("service_date"),
        "peak_load_sum": F.sum("day_load"),
        "mean_peak_load": F.sum("day_load") / F.sum("trips"),
        "max_peak_load": F.max("max_peak_load"),
    }
    totals = (
        compute_daily_line_loads(all_trips)
        .rollup(*LINE_DAY_KEY)
        .agg(
            level.alias("level"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
    )
    return totals.select("level", *LINE_DAY_KEY, *measures)


def compute_line_load_trend(all_trips: DataFrame) -> DataFrame:
    """Compute the week-over-week change and seven-day rolling mean of each line's daily load."""
    date_window = Window.partitionBy("mode", "line").orderBy(
        F.unix_date("service_date")
    )
    week_ago_load = F.max("day_load").over(date_window.rangeBetween(-7, -7))
    return compute_daily_line_loads(all_trips).select(
        *LINE_DAY_KEY,
        "day_load",
        week_ago_load.alias("week_ago_load"),
        F.try_divide(F.col("day_load") - week_ago_load, week_ago_load).alias(
            "change_ratio"
        ),
        F.avg("day_load").over(date_window.rangeBetween(-6, 0)).alias("seven_day_mean"),
    )


def detect_line_load_anomalies(
    all_trips: DataFrame, mad_threshold: float = 5, min_days: int = 5
) -> DataFrame:
    """Flag daily loads over ``mad_threshold`` median absolute deviations from the line's median.

    Weekdays and weekends use separate baselines, each requiring at least ``min_days`` of history.
    """
    day_type_window = Window.partitionBy("mode", "line", "day_type")
    deviation = F.abs(F.col("day_load") - F.col("usual_load"))
    has_enough_history = F.count("*").over(day_type_window) >= min_days
    return (
        compute_daily_line_loads(all_trips)
        .select(
            *LINE_DAY_KEY, day_type(F.col("service_date")).alias("day_type"), "day_load"
        )
        .withColumn("usual_load", F.median("day_load").over(day_type_window))
        .withColumn("spread", F.median(deviation).over(day_type_window))
        .withColumn(
            "is_anomaly",
            has_enough_history & (deviation > mad_threshold * F.col("spread")),
        )
    )
