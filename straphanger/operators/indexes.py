"""Daily indexes for looking up trips by stop, route or display name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.operators.boards import ROUTE_BOARD_KEYS, get_route_trips
from straphanger.operators.entries import explode_entries
from straphanger.operators.ordering import (
    SLICE,
    hash_prefixed_keys,
    with_row_number,
    slice_groups,
)

STOP_DAY_KEYS = ("mode", "service_date", "stop")

TRIPS_PER_PAGE = 100


def _collect_sorted(sort_col: str, value_col: str) -> Column:
    """Collect the values of ``value_col`` into an array sorted by ``sort_col``."""
    return F.sort_array(F.collect_list(F.struct(sort_col, value_col)))[value_col]


def _build_ordered_lists(
    rows: DataFrame, keys: Sequence[str], value_col: str, *output_cols: str
) -> DataFrame:
    """Count and collect ``value_col`` per key in ``trip_no`` order, sorting slices separately."""
    sliced = slice_groups(rows, keys, ["trip_no"], sample_by="trip_no")
    grouped = sliced.groupBy(*hash_prefixed_keys([*keys, SLICE]))
    partial_lists = grouped.agg(_collect_sorted("trip_no", value_col).alias("part"))
    merged = partial_lists.groupBy(*keys).agg(
        F.sum(F.size("part")), F.flatten(_collect_sorted(SLICE, "part"))
    )
    return merged.toDF(*keys, *output_cols)


def _calls(all_trips: DataFrame) -> DataFrame:
    return explode_entries(all_trips, "stop").filter(F.col("stop").isNotNull())


def build_stop_trip_pages(
    all_trips: DataFrame, page_size: int = TRIPS_PER_PAGE
) -> DataFrame:
    """Paginate the trip names for each stop and day, with one name per call and one row per page.

    Every page except a stop's last has exactly ``page_size`` names. Use this format for storage:
    row and task sizes stay bounded regardless of how busy a stop is.
    """
    if page_size < 1:
        raise ValueError("page_size counts from 1")
    order_by = ["trip_no", "position"]
    calls = with_row_number(
        _calls(all_trips), STOP_DAY_KEYS, order_by, "call_no", "bigint", "trip_no"
    )
    page_no = (F.floor((F.col("call_no") - 1) / page_size) + 1).cast("int")
    grouped = calls.withColumn("page_no", page_no).groupBy(
        *hash_prefixed_keys([*STOP_DAY_KEYS, "page_no"])
    )
    pages = grouped.agg(_collect_sorted("call_no", "trip_name").alias("trips"))
    return pages.select(*STOP_DAY_KEYS, "page_no", "trips")


def build_stop_trip_index(all_trips: DataFrame) -> DataFrame:
    """Build the unpaginated form of :func:`build_stop_trip_pages`, one row per stop and day."""
    return _build_ordered_lists(
        _calls(all_trips), STOP_DAY_KEYS, "trip_name", "visits", "trips"
    )


def build_route_trip_index(bus_trips: DataFrame) -> DataFrame:
    """Collect the trip IDs for each route and day, grouping routes case-insensitively."""
    return _build_ordered_lists(
        get_route_trips(bus_trips), ROUTE_BOARD_KEYS, "trip_id", "trips", "trip_ids"
    )


def dedupe_trips_by_name(all_trips: DataFrame) -> DataFrame:
    """Keep the last trip per mode, day and display name, and count the duplicates dropped."""
    keys = ("mode", "service_date", "trip_name")
    trip_struct = F.struct(
        "trip_no", "line", "direction", F.size("stops").alias("stop_count")
    )
    deduped = all_trips.groupBy(*keys).agg(
        F.max_by(trip_struct, "trip_no").alias("last"),
        (F.count("*") - 1).alias("hidden_trips"),
    )
    return deduped.select(*keys, "last.*", "hidden_trips")


def list_stations(trips: DataFrame) -> DataFrame:
    """Return the distinct stations per mode and day, ranked by name in code point order."""
    stations = trips.select(
        "mode", "service_date", F.explode("stops.stop").alias("station")
    )
    distinct_stations = stations.filter(F.col("station").isNotNull()).distinct()
    return with_row_number(
        distinct_stations, ["mode", "service_date"], ["station"], "station_rank"
    )
