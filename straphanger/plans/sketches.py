"""Approximate aggregation queries over the full history, with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from straphanger.analytics import sketches
from straphanger.plans import sql_terms as sql
from straphanger.scratch import new_scratch_path
from straphanger.sinks.partitioned import PartitionedTable
from straphanger.sources.tables import Tables


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate bus delay quantiles per route."""
    return sketches.approx_delay_quantiles(Tables(spark, data_dir).bus_trips)


def approx_distinct_services(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily service sketches per stop and merge them to estimate weekly distinct counts."""
    daily_sketches_df = sketches.build_daily_service_sketches(
        Tables(spark, data_dir).all_trips
    )
    table = PartitionedTable(
        spark, output_dir or new_scratch_path(spark, "sketches"), ["service_date"]
    )
    table.replace(daily_sketches_df)
    return sketches.estimate_weekly_distinct_services(
        table.read(daily_sketches_df.schema)
    )


def frequent_bus_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent sequences of three consecutive bus stops, across all routes."""
    return sketches.find_frequent_bus_corridors(Tables(spark, data_dir).bus_trips)


FREQUENT_BUS_CORRIDORS_SQL = f"""
SELECT *, count(*) AS passages FROM (
    SELECT stop AS first_stop, stops[position + 1].stop AS second_stop,
        stops[position + 2].stop AS third_stop
    FROM {sql.BUS_ENTRIES})
WHERE first_stop IS NOT NULL AND second_stop IS NOT NULL AND third_stop IS NOT NULL
GROUP BY 1, 2, 3 QUALIFY 1000 * count(*) > sum(count(*)) OVER ()
"""
