"""Bus stop and route dimensions, derived from the extracts and the GTFS timetable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from straphanger.functions.names import parse_stop_name
from straphanger.functions.parsing import parse_decimal
from straphanger.operators.cleaning import conform, filter_route_type
from straphanger.operators.ordering import get_first_row_per_group
from straphanger.scratch import materialise
from straphanger.settings import BUS, PUBLIC_BUS_ROUTE_TYPE

STOP_ATTRIBUTES = ("stop_name", "suburb", "latitude", "longitude")

_SOURCE_ATTRIBUTES = ("description", "suburb", "latitude", "longitude")


def _dedupe_stop_records(rows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate rows by ``stop_id`` and ``columns``, keeping the minimum ``src_pos``.

    Nearly all rows for a stop have the same values, so this hash aggregation leaves few to sort.
    """
    stop_rows = rows.withColumnRenamed("stop", "stop_id").filter(
        F.col("stop_id").isNotNull()
    )
    return stop_rows.groupBy("stop_id", *columns).agg(F.min("src_pos").alias("src_pos"))


def _get_first_stop_records(rows: DataFrame, *group_keys: str) -> DataFrame:
    """Return the first record in source order for each ``stop_id`` within ``group_keys``."""
    records = _dedupe_stop_records(rows, *group_keys, *_SOURCE_ATTRIBUTES)
    return get_first_row_per_group(
        records, [*group_keys, "stop_id"], ["src_pos"], *_SOURCE_ATTRIBUTES
    )


def _with_stop_name(records: DataFrame) -> DataFrame:
    parsed = records.withColumn("description", parse_stop_name(F.col("description")))
    return parsed.withColumnRenamed("description", "stop_name")


def daily_stops(bus_rows: DataFrame) -> DataFrame:
    """Return each stop's name, suburb and coordinates per day, from cleaned bus rows."""
    return _with_stop_name(_get_first_stop_records(bus_rows, "service_date"))


def build_stop_directory(bus_extract: DataFrame) -> DataFrame:
    """Build one undated record per stop from its first occurrence in the raw bus extracts.

    The result is materialised so that joins are planned with its actual size. With an estimate
    based on the extracts, Spark would shuffle all trips before finding it could broadcast the stops.
    """
    return materialise(
        _with_stop_name(_get_first_stop_records(conform(BUS, bus_extract)))
    )


def get_stop_locations(bus_extract: DataFrame) -> DataFrame:
    """Return each stop's first valid ``latitude`` and ``longitude`` pair, in degrees."""
    coordinates = {
        name: parse_decimal(F.col(name)) for name in ("latitude", "longitude")
    }
    rows = _dedupe_stop_records(conform(BUS, bus_extract), *coordinates).withColumns(
        coordinates
    )
    is_in_range = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return materialise(
        get_first_row_per_group(
            rows.filter(is_in_range), ["stop_id"], ["src_pos"], *coordinates
        )
    )


def to_stop_list(stops_by_day: DataFrame) -> DataFrame:
    """Convert daily stops to the stop list schema, first and last seen on their service date."""
    seen_date_cols = [
        F.col("service_date").alias(name) for name in ("first_seen", "last_seen")
    ]
    return stops_by_day.select("stop_id", *STOP_ATTRIBUTES, *seen_date_cols)


def merge_stop_lists(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Upsert ``arriving`` into ``current``, keeping the latest attributes for each stop.

    ``arriving`` takes precedence when ``last_seen`` is equal. Stops are never deleted, the merge
    is idempotent, and days can be merged in any order.
    """
    records = current.withColumn("is_new", F.lit(False)).unionByName(
        arriving.withColumn("is_new", F.lit(True))
    )
    merged = records.groupBy("stop_id").agg(
        F.max_by(F.struct(*STOP_ATTRIBUTES), F.struct("last_seen", "is_new")).alias(
            "latest"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("stop_id", "latest.*", "first_seen", "last_seen")


def stop_history(bus_extract: DataFrame) -> DataFrame:
    """Build an SCD Type 2 stop history, with a new version whenever a stop is renamed or moved."""
    # Deduplicate to one row per stop and day first, so the day count bounds each window partition.
    stop_window = Window.partitionBy("stop_id").orderBy("file_date")
    attributes = F.struct(*_SOURCE_ATTRIBUTES)
    return (
        _get_first_stop_records(conform(BUS, bus_extract), "file_date")
        .withColumn(
            "has_changed", ~attributes.eqNullSafe(F.lag(attributes).over(stop_window))
        )
        .filter("has_changed")
        .select(
            "stop_id",
            F.row_number().over(stop_window).alias("version_no"),
            *_SOURCE_ATTRIBUTES,
            F.col("file_date").alias("valid_from"),
            F.lead("file_date").over(stop_window).alias("valid_to"),
        )
    )


def build_route_dimension(
    gtfs_routes: DataFrame, route_type: int = PUBLIC_BUS_ROUTE_TYPE
) -> DataFrame:
    """Return each public ``route`` and its ``long_name``, keeping the last row for duplicates."""
    return (
        filter_route_type(gtfs_routes, route_type)
        .filter(F.col("route_short_name").isNotNull())
        .groupBy(F.col("route_short_name").alias("route"))
        .agg(F.max_by("route_long_name", "src_pos").alias("long_name"))
    )
