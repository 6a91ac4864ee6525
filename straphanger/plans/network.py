"""Graph queries on the transit network."""

from pyspark.sql import DataFrame, SparkSession

from straphanger.network import components, importance, journeys, places, reach
from straphanger.plans.boards import MAIN_HUB
from straphanger.sources.tables import Tables


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's connected components to identify disconnected stops."""
    tables = Tables(spark, data_dir)
    return components.find_network_components(tables.trips, tables.bus_trips)


def fewest_rides(spark: SparkSession, data_dir: str, hub: str = MAIN_HUB) -> DataFrame:
    """Compute the minimum number of rides from the hub to each station."""
    return reach.fewest_rides(Tables(spark, data_dir).trips, hub)


def earliest_arrival(
    spark: SparkSession, data_dir: str, hub: str = MAIN_HUB
) -> DataFrame:
    """Compute the earliest arrival per station using actual times, leaving the hub at 07:00."""
    return reach.earliest_arrival(Tables(spark, data_dir).trips, hub)


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's centrality in the passenger flow graph."""
    return importance.compute_station_importance(Tables(spark, data_dir).trips)


def network_journey_estimate(
    spark: SparkSession, data_dir: str, transfer_share: float = journeys.TRANSFER_SHARE
) -> DataFrame:
    """Estimate journey flows, including line and mode transfers, that match observed loads."""
    legs = journeys.build_journey_legs(Tables(spark, data_dir).trips, transfer_share)
    return journeys.compute_journey_flows(legs)


def match_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve stop name variants to canonical places across the extracts of all modes."""
    return places.match_stop_names(Tables(spark, data_dir).extracts)
