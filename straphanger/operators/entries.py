"""Transformations of nested trips shared by most reports.

An *entry* is one element of a trip's ``stops`` array. Its *position* is 1-based and may differ
from its ``seq``, the sequence number reported in the extract.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.functions.arrays import first_positions, peak_of
from straphanger.functions.loads import effective_capacity
from straphanger.settings import BUS


def with_peak_load(trips: DataFrame) -> DataFrame:
    """Add ``peak_load``: the trip's maximum load, or 0 if no load is known."""
    return trips.withColumn("peak_load", peak_of(F.col("stops.load")))


def with_graded_capacity(trips: DataFrame) -> DataFrame:
    """Add ``graded_capacity`` to rail-family trips: the effective capacity used to grade loads."""
    return trips.withColumn(
        "graded_capacity", effective_capacity(F.col("line"), F.col("capacity"))
    )


def explode_entries(
    trips: DataFrame, *fields: str, **aligned_arrays: Column
) -> DataFrame:
    """Explode trips to one row per entry, with the trip's columns, ``position`` and ``fields``.

    Each array in ``aligned_arrays`` adds a column, matched to the entries by position. Only the
    requested fields are read from storage.
    """
    arrays = {field: F.col(f"stops.{field}") for field in fields} | aligned_arrays
    zipped = F.arrays_zip(*[array.alias(name) for name, array in arrays.items()])
    exploded = trips.select("*", F.posexplode(zipped).alias("index", "entry"))
    return exploded.select(
        *trips.columns, (F.col("index") + 1).alias("position"), "entry.*"
    )


def get_first_visits(trips: DataFrame, *fields: str) -> DataFrame:
    """Return the first entry for each trip and stop, with ``stop`` and ``fields``."""
    trips = trips.withColumn("firsts", first_positions(F.col("stops.stop")))
    is_first_visit = F.element_at("firsts", F.col("position")) == F.col("position")
    entries = explode_entries(trips, "stop", *fields)
    return entries.filter(F.col("stop").isNotNull() & is_first_visit).drop("firsts")


def get_trip_key_columns(trips: DataFrame) -> list[str]:
    """Return the columns that identify a trip: ``trip_no`` if present, else its natural key."""
    if "trip_no" in trips.columns:
        return ["trip_no"]
    candidate_cols = ("mode", "service_date", "trip_key", "trip_name", "trip_id")
    return [name for name in candidate_cols if name in trips.columns]


def conform_bus_trips(bus_trips: DataFrame) -> DataFrame:
    """Conform bus trips to the ``mode``, ``trip_name`` and ``line`` columns of the other modes."""
    renamed = bus_trips.withColumnsRenamed({"trip_id": "trip_name", "route": "line"})
    return renamed.withColumn("mode", F.lit(BUS))


def union_all_modes(trips: DataFrame, bus_trips: DataFrame) -> DataFrame:
    """Union the trips of all modes, adding ``peak_load`` and ``graded_capacity``.

    Entries keep only the fields common to all modes: ``stop`` and ``load``.
    """

    def select_common_columns(rows: DataFrame) -> DataFrame:
        return with_peak_load(rows).select(
            "mode",
            "service_date",
            "trip_no",
            "trip_name",
            "line",
            "direction",
            "graded_capacity",
            "peak_load",
            F.arrays_zip("stops.stop", "stops.load").alias("stops"),
        )

    buses = conform_bus_trips(bus_trips).withColumn(
        "graded_capacity", F.col("capacity")
    )
    return select_common_columns(with_graded_capacity(trips)).unionByName(
        select_common_columns(buses)
    )
