"""Jobs that load landed files and stored trips into warehouse tables for the predefined queries."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straphanger.days import DateRangesByMode, group_dates_by_mode
from straphanger.operators.dimensions import build_stop_directory
from straphanger.operators.ordering import Order, with_row_number
from straphanger.scratch import materialise
from straphanger.settings import BUS
from straphanger.sinks.partitioned import PartitionedTable
from straphanger.sinks.trip_store import TripStore
from straphanger.sources.extracts import ExtractSource
from straphanger.sources.lookups import Lookups
from straphanger.sources.schemas import TABLE_COLUMNS
from straphanger.sources.tables import Tables

# Each day has its own ID range, so days can be loaded independently and in any order.
TRIP_IDS_PER_DAY = 10**12


def _numbered(
    df: DataFrame, date_column: str, order_by: Order, id_column: str
) -> DataFrame:
    """Set ``id_column`` to a unique bigint that increases by date, then by ``order_by``."""
    day_offset = F.unix_date(date_column).cast("bigint") * TRIP_IDS_PER_DAY
    numbered_df = with_row_number(df, [date_column], order_by, "place", "bigint")
    return numbered_df.withColumn(id_column, day_offset + F.col("place"))


def archive_extracts(
    source: ExtractSource, date_ranges: DateRangesByMode, tables: Tables
) -> None:
    """Write extracts to one typed table per mode, overwriting the partitions of reloaded days.

    Loading bus data also rebuilds the stop directory, so board queries need not recompute it.
    """
    for mode, days in group_dates_by_mode(source.available(date_ranges)).items():
        table_name = f"{mode}_calls"
        calls_df = _numbered(
            source.read(mode, days).rows, "file_date", ["src_pos"], "src_pos"
        )
        table = PartitionedTable(tables.spark, tables.path(table_name), ["file_date"])
        table.replace(
            calls_df.select(*TABLE_COLUMNS[table_name]), [(day,) for day in days]
        )
        if mode == BUS:
            stops_df = build_stop_directory(tables.calls(BUS))
            PartitionedTable(tables.spark, tables.path("bus_stops")).overwrite(stops_df)


def archive_lookups(lookups: Lookups, tables: Tables) -> None:
    """Overwrite the line code and route tables. Safe even if ``lookups`` reads from them."""
    routes_df = lookups.gtfs_routes.withColumn("listing", F.lit("routes"))
    routes_df = with_row_number(
        routes_df, ["listing"], ["src_pos"], "src_pos", "bigint"
    )
    for table_name, df in (
        ("line_codes", lookups.line_codes),
        ("gtfs_routes", routes_df),
    ):
        table = PartitionedTable(tables.spark, tables.path(table_name))
        table.overwrite(materialise(df.select(*TABLE_COLUMNS[table_name])))


def snapshot_store(
    store: TripStore, tables: Tables, days: Collection[date] | None = None
) -> None:
    """Assign IDs to a store's trips and write them to ``stored_trips`` and ``stored_bus_trips``.

    If ``days`` is given, only those partitions are read and overwritten.
    """
    for table_name, trips_df, order_by in (
        ("stored_trips", store.trips(), ["mode", "trip_key"]),
        ("stored_bus_trips", store.bus_trips(), ["trip_id"]),
    ):
        filtered_df = (
            trips_df
            if days is None
            else trips_df.filter(F.col("service_date").isin(list(days)))
        )
        snapshot_df = _numbered(
            filtered_df, "service_date", order_by, "trip_no"
        ).select(*TABLE_COLUMNS[table_name])
        table = PartitionedTable(
            tables.spark, tables.path(table_name), ["service_date"]
        )
        if days is None:
            table.overwrite(snapshot_df)
        else:
            table.replace(snapshot_df, [(day,) for day in days])
