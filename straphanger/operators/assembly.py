"""Assemble calls into trips, as one nested record per trip or as a flat table of stop events.

Trips are keyed by ``service_date`` and ``trip_key``, so one job can build any number of days. Shuffles
do not preserve row order, so order-dependent logic sorts by ``seq`` and ``src_pos``.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from straphanger.functions.arrays import first_of, last_of
from straphanger.functions.names import shorten_ferry_trip, shorten_metro_trip
from straphanger.functions.times import anchor_time_of_day
from straphanger.operators.ordering import (
    Order,
    SlicedWindow,
    hash_prefixed_keys,
    sort_key,
)
from straphanger.settings import BUS, FERRY, LIGHT_RAIL, RAIL

TRIP_KEY_COLUMNS = ("service_date", "trip_key")

RAIL_FAMILY_HEADER_COLUMNS = ("line_name", "direction", "capacity")
BUS_HEADER = ("route", "direction", "capacity", "depot", "bus_type")

_TRIP_NAME_FORMATTERS = {
    RAIL: shorten_metro_trip,
    LIGHT_RAIL: lambda line, trip_key: trip_key,
    FERRY: shorten_ferry_trip,
}


def _seq_sort_key() -> Column:
    """Return the sequence number, replacing null with a sentinel that sorts last."""
    return F.coalesce("seq", F.lit(2**31))


def stop_order() -> Order:
    """Return the sort order of a trip's calls: sequence number (nulls last), then source position."""
    return [_seq_sort_key(), "src_pos"]


def collect_ordered_stops(*fields: str) -> Column:
    """Aggregate a trip's calls into an array of ``fields`` structs, in stop order."""
    calls = F.collect_list(
        F.struct(sort_key(stop_order()), F.struct(*fields).alias("entry"))
    )
    return F.sort_array(calls)["entry"]


def first_row_agg(order: Order, *columns: str) -> Column:
    """Aggregate a trip to the ``columns`` of its first row in ``order``, including nulls."""
    return F.min_by(F.struct(*columns), sort_key(order))


def first_non_null(column: str) -> Column:
    """Aggregate a trip to its first non-null ``column``. Assumes one call per sequence number."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), _seq_sort_key()))


def peak_load() -> Column:
    """Aggregate a trip to its maximum load, or 0 if all loads are null."""
    return F.coalesce(F.max("load"), F.lit(0))


def with_line_codes(df: DataFrame, line_codes: DataFrame) -> DataFrame:
    """Replace ``line_name`` with ``line``: its short code, falling back to the name."""
    joined = df.join(line_codes, "line_name", "left")
    return joined.withColumn("line", F.coalesce("line_code", "line_name")).drop(
        *line_codes.columns
    )


def with_origin_destination(trips: DataFrame) -> DataFrame:
    """Set ``origin`` and ``destination`` to the first and last non-null stop of each trip."""
    stop_names = F.array_compact("stops.stop")
    return trips.withColumns(
        {"origin": first_of(stop_names), "destination": last_of(stop_names)}
    )


def _group_by_trip(calls: DataFrame, buckets_per_day: int | None) -> GroupedData:
    """Group calls by trip. Bucketing limits each task to a few days, avoiding a shuffle on write."""
    if buckets_per_day is None:
        return calls.groupBy(*hash_prefixed_keys(TRIP_KEY_COLUMNS))
    bucketed = calls.withColumn("bucket", F.pmod(F.hash("trip_key"), buckets_per_day))
    return bucketed.repartition("service_date", "bucket").groupBy(
        *hash_prefixed_keys(TRIP_KEY_COLUMNS), "bucket"
    )


def build_rail_family_trips(
    mode: str,
    calls: DataFrame,
    line_codes: DataFrame,
    buckets_per_day: int | None = None,
) -> DataFrame:
    """Nest rail, light rail or ferry calls into trips, in one shuffle.

    For rail, the header, origin and destination come from the first row in source order. For the
    other two modes, the header comes from the first call, and origin and destination from the stops.
    """
    if mode == RAIL:
        header = first_row_agg(
            ["src_pos"], *RAIL_FAMILY_HEADER_COLUMNS, "origin", "destination"
        )
    else:
        header = first_row_agg(stop_order(), *RAIL_FAMILY_HEADER_COLUMNS)
    trips = _group_by_trip(calls, buckets_per_day).agg(
        header.alias("header"),
        F.min("call_time").alias("start_time"),
        peak_load().alias("peak_load"),
        collect_ordered_stops("seq", "stop", "call_time", "load").alias("stops"),
    )
    trips = with_line_codes(trips.select("*", "header.*"), line_codes)
    if mode != RAIL:
        trips = with_origin_destination(trips)
    return trips.select(
        *TRIP_KEY_COLUMNS,
        _TRIP_NAME_FORMATTERS[mode](F.col("line"), F.col("trip_key")).alias(
            "trip_name"
        ),
        "line",
        "origin",
        "destination",
        "direction",
        "start_time",
        "capacity",
        "peak_load",
        "stops",
    )


def bus_trips(calls: DataFrame, buckets_per_day: int | None = None) -> DataFrame:
    """Nest bus calls into trips. Times remain time-of-day strings and compare lexicographically."""
    trips = _group_by_trip(calls, buckets_per_day).agg(
        *[first_non_null(name).alias(name) for name in BUS_HEADER],
        F.min("actual_time").alias("start_time"),
        peak_load().alias("peak_load"),
        collect_ordered_stops("seq", "stop", "sched_time", "actual_time", "load").alias(
            "stops"
        ),
    )
    return trips.select(
        "service_date",
        F.col("trip_key").alias("trip_id"),
        "route",
        "direction",
        "start_time",
        "capacity",
        "depot",
        "bus_type",
        "peak_load",
        "stops",
    )


def _select_event_columns(calls: DataFrame) -> DataFrame:
    call_cols = ("seq", "stop", "sched_time", "call_time", "load")
    return calls.select(
        "mode",
        *TRIP_KEY_COLUMNS,
        "position",
        "src_pos",
        "line",
        "direction",
        *call_cols,
    )


def build_rail_family_events(
    calls_by_mode: Mapping[str, DataFrame], line_codes: DataFrame
) -> DataFrame:
    """Build one row per entry of the equivalent nested trips, with the trip's line and direction.

    Trips need not fit in a single partition, so this tolerates skew from feeds that put a large
    share of their rows under one placeholder key.
    """
    call_cols = (
        *TRIP_KEY_COLUMNS,
        "src_pos",
        "line_name",
        "direction",
        "seq",
        "stop",
        "call_time",
        "load",
    )
    mode_dfs = [
        df.select(F.lit(mode).alias("mode"), *call_cols)
        for mode, df in calls_by_mode.items()
    ]
    trip_window = SlicedWindow(
        reduce(DataFrame.union, mode_dfs),
        ["mode", *TRIP_KEY_COLUMNS],
        stop_order(),
        "src_pos",
    )
    # The header comes from the first call, or for rail from the first row in source order.
    seq = F.when(F.col("mode") != RAIL, F.col("seq"))
    header = F.struct(
        sort_key([seq.isNull(), seq, "src_pos"]), "line_name", "direction"
    )
    events = trip_window.with_columns(
        position=trip_window.row_number().cast("int"),
        header=trip_window.minimum(header),
    )
    events = events.withColumns(
        {
            "line_name": F.col("header.line_name"),
            "direction": F.col("header.direction"),
            "sched_time": F.lit(None).cast("timestamp_ntz"),
        }
    )
    return _select_event_columns(with_line_codes(events, line_codes))


def build_rail_visits(calls: DataFrame, line_codes: DataFrame) -> DataFrame:
    """Return rail calls at a non-null ``station``, with ``position``, trip header and peak load.

    ``at_time`` is the trip's first call time at that station. Trips need not fit in one partition.
    """
    header = F.struct("src_pos", *RAIL_FAMILY_HEADER_COLUMNS, "origin", "destination")
    call = F.struct(sort_key(stop_order()), "call_time")
    trip_window = SlicedWindow(calls, TRIP_KEY_COLUMNS, stop_order(), "src_pos")
    visits = trip_window.with_columns(
        position=trip_window.row_number().cast("int"),
        header=trip_window.minimum(header),
        peak_load=F.coalesce(-trip_window.minimum(-F.col("load")), F.lit(0)),
        at_time=trip_window.minimum_per("stop", call)["call_time"],
    )
    visit_cols = (
        "position",
        F.col("stop").alias("station"),
        "at_time",
        "peak_load",
        "header.*",
    )
    station_visits = visits.filter(F.col("stop").isNotNull()).select(
        F.lit(RAIL).alias("mode"), *TRIP_KEY_COLUMNS, *visit_cols
    )
    trip_name = shorten_metro_trip(F.col("line"), F.col("trip_key"))
    return with_line_codes(station_visits.drop("src_pos"), line_codes).withColumn(
        "trip_name", trip_name
    )


def build_bus_events(calls: DataFrame) -> DataFrame:
    """Build bus events like :func:`build_rail_family_events`, anchoring times to the service date."""
    # There is one call per sequence number, so the route length bounds the window partition size.
    trip_window = Window.partitionBy(*hash_prefixed_keys(TRIP_KEY_COLUMNS)).orderBy(
        *stop_order()
    )
    unbounded_window = trip_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    service_date = F.col("service_date")
    events = calls.withColumns(
        {
            "mode": F.lit(BUS),
            "position": F.row_number().over(trip_window),
            "line": F.first("route", ignorenulls=True).over(unbounded_window),
            "direction": F.first("direction", ignorenulls=True).over(unbounded_window),
            "sched_time": anchor_time_of_day(service_date, F.col("sched_time")),
            "call_time": anchor_time_of_day(service_date, F.col("actual_time")),
        }
    )
    return _select_event_columns(events)
