"""Forecast a bus trip's final delay from its midpoint.

The model predicts the *drift*: the change in delay over the second half of the trip. Outliers
come from one-off incidents, so the model is fitted with a robust loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.functions.arrays import prevent_inlining, first_of, last_of
from straphanger.functions.times import (
    HOUR,
    MINUTE,
    clock_difference,
    clock_seconds,
    day_type,
)
from straphanger.models.history import HistoryModel, ModelSpec

MIN_DELAYS = 4

DELAY_DRIFT = ModelSpec(
    label="drift",
    levels=(
        ("day_type", "hour"),
        ("route", "direction"),
        ("route", "trip_id"),
        ("route", "trip_id", "day_type"),
    ),
    features=("stops_ahead", "drift_so_far"),
    is_robust=True,
)


def _build_midpoint_features(bus_trips: DataFrame) -> DataFrame:
    """Build features as of each trip's middle delay observation, along with its ``final_delay``."""

    def to_delay_struct(entry: Column, index: Column) -> Column:
        delay = clock_difference(entry["sched_time"], entry["actual_time"]).alias(
            "delay"
        )
        return F.struct(delay, index.alias("index"), entry["sched_time"].alias("due"))

    delays = F.col("delays")
    midpoint = F.get(delays, (F.size(delays) / 2).cast("int") - 1)
    valid_delays = F.filter(
        F.transform("stops", to_delay_struct), lambda x: x["delay"].isNotNull()
    )
    return (
        bus_trips.withColumn("delays", prevent_inlining(valid_delays))
        .filter(F.size(delays) >= MIN_DELAYS)
        .select(
            "trip_no",
            "trip_id",
            F.upper("route").alias("route"),
            "direction",
            day_type(F.col("service_date")).alias("day_type"),
            (F.floor(clock_seconds(midpoint["due"]) / HOUR) % 24).alias("hour"),
            (F.size("stops") - 1 - midpoint["index"]).alias("stops_ahead"),
            F.asinh((midpoint["delay"] - first_of(delays)["delay"]) / MINUTE).alias(
                "drift_so_far"
            ),
            midpoint["delay"].alias("midway_delay"),
            last_of(delays)["delay"].alias("final_delay"),
        )
    )


def train_bus_delay(bus_trips: DataFrame, model_dir: str) -> None:
    """Train and save a model of the change in delay over the second half of a trip."""
    drift = F.col("final_delay") - F.col("midway_delay")
    examples = _build_midpoint_features(bus_trips).withColumn("drift", drift)
    HistoryModel(bus_trips.sparkSession, DELAY_DRIFT, model_dir).train(examples)


def forecast_bus_delay(bus_trips: DataFrame, model_dir: str) -> DataFrame:
    """Return the midpoint, final and predicted delay for trips with enough valid stop times."""
    model = HistoryModel(bus_trips.sparkSession, DELAY_DRIFT, model_dir)
    scored = model.score(_build_midpoint_features(bus_trips))
    predicted_delay = (F.col("midway_delay") + F.col("prediction")).alias(
        "predicted_delay"
    )
    return scored.select("trip_no", "midway_delay", "final_delay", predicted_delay)
