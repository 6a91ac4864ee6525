"""Trip load profiles: passenger load and load change at each stop.

Load is the number of passengers on board on arrival at a stop.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.functions.arrays import slice_after, following, mean_of, peak_of
from straphanger.functions.loads import delta_band, delta_label, load_band, load_label
from straphanger.functions.names import concat_label
from straphanger.functions.times import clock_label, strip_seconds
from straphanger.operators.entries import (
    conform_bus_trips,
    explode_entries,
    get_trip_key_columns,
    with_graded_capacity,
)
from straphanger.settings import BUS

CHART_POINTS = 12

NextBy = Literal["sequence", "position"]


def compute_load_deltas(
    trips: DataFrame, *fields: str, next_by: NextBy = "sequence"
) -> DataFrame:
    """Explode trips into stop entries with ``seq``, ``load``, ``fields`` and ``delta``.

    ``delta`` is the next load minus the current load. With ``next_by="sequence"``, the next entry
    is the one at position ``seq + 1``. This matches the viewer, but is the adjacent entry only
    when sequence numbers are consecutive from 1. With ``next_by="position"``, it is always the
    adjacent entry. A missing or null next load is treated as 0.
    """
    if next_by not in ("sequence", "position"):
        raise ValueError(f"next_by must be 'sequence' or 'position', not {next_by!r}")
    trips = trips.withColumn("loads", F.col("stops.load"))
    entries = explode_entries(trips, "seq", "load", *fields)
    next_load = F.get("loads", F.col("seq" if next_by == "sequence" else "position"))
    delta = F.coalesce(next_load, F.lit(0)) - F.col("load")
    return entries.withColumn("delta", delta).drop("loads")


def compute_departing_loads(trips: DataFrame, *fields: str) -> DataFrame:
    """Explode trips into stop entries with ``fields`` and ``departing_load``.

    The departing load is the next entry's load, or 0 at the last stop.
    """
    return explode_entries(
        trips, *fields, departing_load=following(F.col("stops.load"), 0)
    )


def with_stop_names(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``stop_name`` by joining on ``stop_id``, and on ``service_date`` if ``stops`` has it.

    Rows with no matching stop are kept.
    """
    join_keys = [name for name in ("service_date", "stop_id") if name in stops.columns]
    return df.join(stops.select(*join_keys, "stop_name"), join_keys, "left")


def rail_trip_profile(
    trips: DataFrame, next_by: NextBy = "sequence", leading: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the load and load delta at each stop of rail-family trips, with labels and bands.

    ``leading`` sets the first output columns and defaults to the trip key columns.
    """
    entries = compute_load_deltas(
        with_graded_capacity(trips), "stop", "call_time", next_by=next_by
    )
    load = F.col("load")
    delta = F.col("delta")
    capacity = F.col("graded_capacity")
    return entries.select(
        *(leading or get_trip_key_columns(trips)),
        "position",
        "seq",
        F.col("stop").alias("station"),
        clock_label(F.col("call_time")).alias("time_label"),
        "load",
        load_label(load).alias("load_label"),
        load_band(load, capacity).alias("load_band"),
        "delta",
        delta_label(delta).alias("delta_label"),
        delta_band(delta, capacity).alias("delta_band"),
    )


def build_bus_trip_profile(
    bus_trips: DataFrame,
    stops: DataFrame,
    next_by: NextBy = "sequence",
    leading: Sequence[Column | str] = (),
) -> DataFrame:
    """Build the bus equivalent of :func:`rail_trip_profile`, with stop names joined in."""
    entries = compute_load_deltas(bus_trips, "stop", "actual_time", next_by=next_by)
    return with_stop_names(entries.withColumnRenamed("stop", "stop_id"), stops).select(
        *(leading or get_trip_key_columns(bus_trips)),
        "position",
        "seq",
        "stop_id",
        "stop_name",
        strip_seconds(F.col("actual_time")).alias("time_label"),
        "load",
        load_band(F.col("load"), F.col("capacity")).alias("load_band"),
        "delta",
        delta_band(F.col("delta"), F.col("capacity")).alias("delta_band"),
    )


def _departs_empty() -> Column:
    """Check whether a trip departs every stop in the lowest band.

    The first load is skipped because it is measured on arrival at the first stop.
    """
    return peak_of(slice_after(F.col("stops.load"), F.lit(1))) == 0


def _arrives_empty() -> Column:
    """Check whether a trip arrives at every stop in the lowest band."""
    return peak_of(F.col("stops.load")) == 0


def flag_low_patronage(all_trips: DataFrame) -> DataFrame:
    """Flag trips whose charted loads are all zero.

    Buses use arriving loads; other modes use departing loads.
    """
    is_empty = F.when(F.col("mode") == BUS, _arrives_empty()).otherwise(
        _departs_empty()
    )
    return all_trips.select(
        "mode", "trip_no", "service_date", "trip_name", is_empty.alias("low_patronage")
    )


def rail_load_chart(trips: DataFrame) -> DataFrame:
    """Return labelled departing loads for rail-family trips with a non-zero departing load."""
    label = concat_label(F.col("stop"), clock_label(F.col("call_time")))
    points = compute_departing_loads(
        trips.filter(~_departs_empty()), "stop", "call_time"
    )
    return points.select(
        *get_trip_key_columns(trips), "position", label.alias("label"), "departing_load"
    )


def downsample_loads(trips: DataFrame, num_points: int = CHART_POINTS) -> DataFrame:
    """Downsample each trip to at most ``num_points`` buckets of adjacent entries, plus a tail.

    Each point has its bucket's ``mean_load`` and first ``entry``. The tail point repeats the last
    entry so that the chart ends at the terminus. It is omitted when the bucket size is above 1
    and the last entry is alone in the final bucket, since that entry already has its own point.
    """
    if num_points < 1:
        raise ValueError("points must be at least 1")
    size = F.col("size")
    step = F.col("step")
    num_buckets = F.col("groups")
    point_numbers = F.sequence(F.lit(1), num_buckets + (size % step != 1).cast("int"))
    start = F.when(F.col("is_tail"), size).otherwise((F.col("point_no") - 1) * step + 1)
    return (
        trips.withColumns({"loads": F.col("stops.load"), "size": F.size("stops")})
        .filter(size > 0)
        .withColumn("step", F.ceil(size / num_points).cast("int"))
        .withColumn("groups", F.ceil(size / step).cast("int"))
        .withColumn("point_no", F.explode(point_numbers))
        .withColumn("is_tail", F.col("point_no") > num_buckets)
        .withColumn("entry", F.get("stops", start - 1))
        .withColumn("mean_load", mean_of(F.slice("loads", start, step)))
        .drop("loads", "size", "step", "groups")
    )


def build_bus_load_chart(
    bus_trips: DataFrame, stops: DataFrame, num_points: int = CHART_POINTS
) -> DataFrame:
    """Return about ``num_points`` labelled mean loads for each bus trip with a non-zero load."""
    series = downsample_loads(bus_trips.filter(~_arrives_empty()), num_points)
    enriched_series = with_stop_names(
        series.withColumn("stop_id", F.col("entry.stop")), stops
    )
    label = concat_label(F.col("stop_name"), strip_seconds(F.col("entry.actual_time")))
    point_cols = ("point_no", label.alias("label"), "mean_load", "is_tail")
    return enriched_series.select(*get_trip_key_columns(bus_trips), *point_cols)


def _dedupe_by_trip_name(trips: DataFrame) -> DataFrame:
    last_trip = F.max_by(F.struct("line", "capacity", "stops"), "trip_key").alias(
        "last"
    )
    key_cols = ("mode", "service_date", "trip_name")
    return trips.groupBy(*key_cols).agg(last_trip).select(*key_cols, "last.*")


def _chart_point_means() -> Column:
    """Return an array with each chart bucket's mean load at its first entry and null elsewhere."""
    loads = F.col("stops.load")
    step = F.ceil(F.size("stops") / CHART_POINTS).cast("int")
    return F.transform(
        loads,
        lambda _, index: F.when(
            index % step == 0, mean_of(F.slice(loads, index + 1, step))
        ),
    )


def build_trip_view(
    trips: DataFrame, bus_trips: DataFrame, daily_stops: DataFrame
) -> DataFrame:
    """Build the trip page data for all modes: header, stop table and ``chart_load``.

    Pages are looked up by trip name, so when trips share a name on the same day, the one with the
    highest trip key is used.
    """
    key_cols = ("mode", "service_date", "trip_name")
    chart_load = (
        F.try_element_at("chart", F.col("position")).cast("double").alias("chart_load")
    )
    leading = (*key_cols, "line", "capacity", chart_load)

    departing_loads = F.when(~_departs_empty(), following(F.col("stops.load"), 0))
    deduped_trips = _dedupe_by_trip_name(trips).withColumn("chart", departing_loads)
    rail_family_df = rail_trip_profile(deduped_trips, leading=leading)
    rail_family_df = rail_family_df.withColumnRenamed("station", "stop_name")

    bus_df = conform_bus_trips(bus_trips).fillna({"capacity": 0})
    bus_df = bus_df.withColumn("chart", F.when(~_arrives_empty(), _chart_point_means()))
    bus_df = build_bus_trip_profile(bus_df, daily_stops, leading=leading)

    entry_cols = (
        "seq",
        "stop_name",
        "time_label",
        "load",
        "load_band",
        "delta",
        "delta_band",
    )
    output_cols = (*key_cols, "position", "line", "capacity", *entry_cols, "chart_load")
    return rail_family_df.select(*output_cols).union(bus_df.select(*output_cols))
