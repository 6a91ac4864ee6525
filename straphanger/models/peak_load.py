"""Forecast a trip's peak load and crowding from its timetable only, never from its own loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.functions.loads import is_crowded
from straphanger.functions.times import HOUR, clock_seconds, day_type
from straphanger.models.history import HistoryModel, ModelSpec
from straphanger.operators.entries import with_peak_load
from straphanger.scratch import materialise

PEAK_LOAD = ModelSpec(
    label="peak_load",
    levels=(
        ("mode", "line", "day_type"),
        ("mode", "line", "day_type", "direction", "hour"),
        ("mode", "line", "day_type", "trip_name"),
        ("mode", "line", "day_type", "trip_name", "direction", "hour"),
    ),
)

BUS_CROWDING = ModelSpec(
    label="crowded",
    levels=(
        ("day_type", "direction", "hour"),
        ("day_type", "direction", "hour", "route"),
        ("day_type", "route", "trip_id"),
        ("day_type", "route", "trip_id", "capacity"),
    ),
    features=("capacity",),
    is_classifier=True,
)


def _with_time_features(trips: DataFrame, hour: Column) -> DataFrame:
    return trips.withColumns(
        {"day_type": day_type(F.col("service_date")), "hour": hour}
    )


def _build_trip_examples(trips: DataFrame) -> DataFrame:
    return _with_time_features(trips, F.hour("start_time"))


def _build_bus_examples(bus_trips: DataFrame) -> DataFrame:
    valid_trips = bus_trips.filter(F.col("capacity") > 0).withColumn(
        "route", F.upper("route")
    )
    return _with_time_features(
        valid_trips, F.floor(clock_seconds(F.col("start_time")) / HOUR) % 24
    )


def train_peak_load(trips: DataFrame, model_dir: str) -> None:
    """Train and save a peak load model for rail-family trips."""
    examples = with_peak_load(_build_trip_examples(trips))
    HistoryModel(trips.sparkSession, PEAK_LOAD, model_dir).train(examples)


def forecast_peak_load(trips: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_peak`` from a saved model."""
    scored = HistoryModel(trips.sparkSession, PEAK_LOAD, model_dir).score(
        _build_trip_examples(trips)
    )
    predicted_peak = F.greatest("prediction", F.lit(0.0)).alias("predicted_peak")
    return scored.select(*trips.columns, predicted_peak)


def with_baseline_peak(trips: DataFrame, training_trips: DataFrame) -> DataFrame:
    """Add ``baseline_peak``: the line's mean training peak, falling back to the global mean."""
    by_line = with_peak_load(training_trips).groupBy("mode", "line")
    stats = materialise(
        by_line.agg(F.sum("peak_load").alias("total"), F.count("*").alias("rows"))
    )
    global_mean = stats.agg(F.sum("total") / F.sum("rows")).scalar()
    baseline = F.coalesce(F.col("total") / F.col("rows"), global_mean, F.lit(0.0))
    joined = trips.join(stats, ["mode", "line"], "left")
    return joined.select(*trips.columns, baseline.alias("baseline_peak"))


def with_crowded_flag(bus_trips: DataFrame) -> DataFrame:
    """Add ``crowded``: whether a bus trip reached the top crowding band."""
    return bus_trips.withColumn(
        "crowded", is_crowded(F.array_max("stops.load"), F.col("capacity"))
    )


def train_bus_crowding(bus_trips: DataFrame, model_dir: str) -> None:
    """Train and save a crowding classifier for bus trips."""
    examples = with_crowded_flag(_build_bus_examples(bus_trips))
    HistoryModel(bus_trips.sparkSession, BUS_CROWDING, model_dir).train(examples)


def forecast_bus_crowding(bus_trips: DataFrame, model_dir: str) -> DataFrame:
    """Return the bus trips that have a positive capacity, with their crowding ``probability``."""
    model = HistoryModel(bus_trips.sparkSession, BUS_CROWDING, model_dir)
    scored = model.score(_build_bus_examples(bus_trips))
    return scored.select(*bus_trips.columns, F.col("prediction").alias("probability"))
