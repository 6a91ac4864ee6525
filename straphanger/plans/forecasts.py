"""Queries that train and save a model on earlier dates, then use it to score later dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.days import parse_day
from straphanger.models import bus_delay, missing_loads, peak_load, station_clusters
from straphanger.operators.entries import with_peak_load
from straphanger.scratch import new_scratch_path
from straphanger.sources.tables import Tables

FIRST_SCORED_DAY = "20240318"


def _train_test_split(
    trips: DataFrame, test_start_date: str
) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("service_date") < parse_day(test_start_date)
    return trips.filter(is_train), trips.filter(~is_train)


def peak_load_forecast(
    spark: SparkSession,
    data_dir: str,
    test_start_date: str = FIRST_SCORED_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the actual, baseline and predicted peak load of each rail-family test trip."""
    model_dir = output_dir or new_scratch_path(spark, "peak-load-model")
    train_df, test_df = _train_test_split(
        Tables(spark, data_dir).trips, test_start_date
    )
    peak_load.train_peak_load(train_df, model_dir)
    forecast = peak_load.forecast_peak_load(with_peak_load(test_df), model_dir)
    return peak_load.with_baseline_peak(forecast, train_df).select(
        "trip_no",
        F.col("peak_load").alias("actual_peak"),
        "baseline_peak",
        "predicted_peak",
    )


def bus_crowding_classifier(
    spark: SparkSession,
    data_dir: str,
    test_start_date: str = FIRST_SCORED_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top crowding band probability and true label for each bus test trip."""
    model_dir = output_dir or new_scratch_path(spark, "bus-crowding-model")
    train_df, test_df = _train_test_split(
        Tables(spark, data_dir).bus_trips, test_start_date
    )
    peak_load.train_bus_crowding(train_df, model_dir)
    forecast = peak_load.forecast_bus_crowding(
        peak_load.with_crowded_flag(test_df), model_dir
    )
    return forecast.select("trip_no", "crowded", "probability")


def bus_delay_forecast(
    spark: SparkSession,
    data_dir: str,
    test_start_date: str = FIRST_SCORED_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each bus test trip's actual final delay and the prediction made at its midpoint."""
    model_dir = output_dir or new_scratch_path(spark, "bus-delay-model")
    train_df, test_df = _train_test_split(
        Tables(spark, data_dir).bus_trips, test_start_date
    )
    bus_delay.train_bus_delay(train_df, model_dir)
    return bus_delay.forecast_bus_delay(test_df, model_dir)


def impute_missing_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing loads, plus a holdout set used to measure imputation error."""
    model_dir = output_dir or new_scratch_path(spark, "load-model")
    return missing_loads.impute_with_holdout(Tables(spark, data_dir).trips, model_dir)


def station_demand_clusters(
    spark: SparkSession,
    data_dir: str,
    num_clusters: int = 6,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster stations by daily demand profile and write each cluster's mean profile."""
    profiles = station_clusters.build_demand_profiles(Tables(spark, data_dir).trips)
    clustering = station_clusters.cluster_stations(profiles, num_clusters)
    output_dir = output_dir or new_scratch_path(spark, "station-clusters")
    clustering.clusters.write.parquet(
        f"{output_dir}/cluster_profiles", mode="overwrite"
    )
    return clustering.stations.drop("profile")
