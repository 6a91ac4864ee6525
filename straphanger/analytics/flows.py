"""Passenger flows between consecutive stops, between suburbs and from origin to destination."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from straphanger.functions.arrays import (
    slice_after,
    fingerprint,
    following,
    build_sparse_table,
    range_max,
    preceding,
    running_totals,
)
from straphanger.functions.times import seconds_between, to_seconds
from straphanger.operators.entries import explode_entries, with_peak_load
from straphanger.operators.ordering import with_row_number
from straphanger.scratch import materialise

EARTH_RADIUS_KM = 6371.0


def legs(trips: DataFrame, *fields: str, **aligned_arrays: Column) -> DataFrame:
    """Return one row per pair of consecutive entries, with ``from_stop``, ``to_stop`` and ``load``.

    Loads are measured on arrival, so ``load`` comes from the later entry, as do ``fields``.
    """
    stops = F.col("stops.stop")
    entries = explode_entries(
        trips,
        "load",
        *fields,
        from_stop=preceding(stops),
        to_stop=stops,
        **aligned_arrays,
    )
    return entries.filter(F.col("position") > 1)


def _null_if_negative(seconds: Column) -> Column:
    return F.when(seconds >= 0, seconds)


def compute_segment_loads(trips: DataFrame) -> DataFrame:
    """Compute passenger loads and median running time per segment between consecutive stations."""
    segment_key = ("mode", "line", "from_stop", "to_stop")
    running_time = _null_if_negative(
        seconds_between(F.col("left_at"), F.col("call_time"))
    )
    # Pre-aggregate by running time so the exact median uses counts instead of every traversal.
    running_time_histogram = (
        legs(trips, "call_time", left_at=preceding(F.col("stops.call_time")))
        .filter(F.col("from_stop") != F.col("to_stop"))
        .groupBy(*segment_key, running_time.alias("seconds"))
        .agg(
            F.count("*").alias("rows"),
            F.count("load").alias("loads"),
            F.sum("load").alias("load_sum"),
            F.max("load").alias("load_max"),
        )
    )
    return running_time_histogram.groupBy(*segment_key).agg(
        F.sum("rows").alias("traversals"),
        F.sum("load_sum").alias("total_load"),
        F.try_divide(F.sum("load_sum"), F.sum("loads")).alias("mean_load"),
        F.max("load_max").alias("max_load"),
        F.percentile("seconds", 0.5, F.col("rows")).alias("median_seconds"),
    )


def compute_direct_journey_crowding(trips: DataFrame) -> DataFrame:
    """Compute travel time and peak load for each station pair connected by a direct trip.

    Station pairs are exploded from each trip row and evaluated in constant time, avoiding a
    self-join. Partial aggregation means each task emits only one row per station pair.
    """
    trip_arrays = trips.withColumns(
        {
            "stations": F.col("stops.stop"),
            "maxima": build_sparse_table(F.col("stops.load")),
            "seconds": F.transform(
                "stops.call_time", lambda call_time: to_seconds(call_time)
            ),
        }
    )
    position = F.col("position")
    leg_count = F.col("stops_passed") + 1
    station_pairs = explode_entries(
        trip_arrays, from_stop=F.col("stations"), left_at=F.col("seconds")
    ).select(
        "*",
        F.posexplode(slice_after(F.col("stations"), position)).alias(
            "stops_passed", "to_stop"
        ),
    )
    max_load = range_max(F.col("maxima"), position + 1, position + leg_count)
    worst_load = F.coalesce(max_load, F.lit(0))
    duration = F.element_at("seconds", position + leg_count) - F.col("left_at")
    return (
        station_pairs.filter(F.col("from_stop") != F.col("to_stop"))
        .withColumn("worst_load", worst_load)
        .groupBy("mode", "from_stop", "to_stop")
        .agg(
            F.count("*").alias("journeys"),
            F.avg("worst_load").alias("mean_worst_load"),
            F.max("worst_load").alias("max_worst_load"),
            F.avg(_null_if_negative(duration)).alias("mean_seconds"),
        )
    )


def with_occupancy(trips: DataFrame) -> DataFrame:
    """Drop entries with a null stop or load, and add the occupancy at each remaining entry.

    Adds the ``arriving`` and ``leaving`` arrays. Vehicles are assumed to start and end trips empty.
    """
    valid_entries = F.filter(
        "stops", lambda entry: entry["stop"].isNotNull() & entry["load"].isNotNull()
    )
    return (
        trips.withColumn("stops", valid_entries)
        .withColumn("leaving", following(F.col("stops.load"), 0))
        .withColumn("arriving", preceding(F.col("leaving"), 0))
    )


def estimate_origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Estimate passengers per station pair, assuming all on board are equally likely to alight.

    The fraction of a stop's boardings still on board at a later stop is the product of the
    retention rates at the intermediate stops. Cumulative sums of log rates give that product for
    any two stops. Passengers are tracked only until the vehicle is next empty.
    """

    def compute_log_retention(arriving: Column, leaving: Column) -> Column:
        is_partial_alighting = (leaving > 0) & (leaving < arriving)
        return F.when(is_partial_alighting, F.log(leaving / arriving)).otherwise(0.0)

    def compute_alighting_share(arriving: Column, leaving: Column) -> Column:
        return F.when(leaving < arriving, (arriving - leaving) / arriving)

    profiles = with_occupancy(trips).withColumns(
        {
            "stations": F.col("stops.stop"),
            "log_stayed": running_totals(
                F.zip_with("arriving", "leaving", compute_log_retention), "double"
            ),
            "shares": F.zip_with("arriving", "leaving", compute_alighting_share),
        }
    )
    position = F.col("position")
    boardings = explode_entries(
        profiles,
        from_stop=F.col("stations"),
        boarded=F.zip_with(
            "arriving", "leaving", lambda arriving, leaving: leaving - arriving
        ),
    ).filter(F.col("boarded") > 0)

    stops_until_empty = F.array_position(
        slice_after(F.col("leaving"), position), 0
    ).cast("int")
    downstream_shares = F.slice("shares", position + 1, stops_until_empty)
    last_passed_pos = position + F.col("stops_passed")
    retention_rate = F.exp(
        F.element_at("log_stayed", last_passed_pos)
        - F.element_at("log_stayed", position)
    )
    return (
        boardings.select(
            "*", F.posexplode(downstream_shares).alias("stops_passed", "share")
        )
        .filter(F.col("share").isNotNull())
        .groupBy(
            "mode",
            "line",
            "from_stop",
            F.get("stations", last_passed_pos).alias("to_stop"),
        )
        .agg(
            F.sum(F.col("boarded") * retention_rate * F.col("share")).alias(
                "passengers"
            )
        )
    )


def _great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs of ``latitude`` and ``longitude``."""

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(end[field] - start[field]) / 2), 2)

    cos_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(haversine("latitude") + cos_product * haversine("longitude"))
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def compute_bus_passenger_km(bus_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute vehicle-, passenger- and capacity-kilometres per bus route and day.

    A leg is measured if its load and both stops' coordinates are known. Legs are pre-aggregated
    by stop pair, so each distance is joined and computed once per route and day.
    """
    segments = (
        legs(bus_trips)
        .groupBy("service_date", "route", "from_stop", "to_stop")
        .agg(
            F.count("*").alias("legs"),
            F.count("load").alias("vehicle"),
            F.sum("load").alias("passenger"),
            F.sum(F.when(F.col("load").isNotNull(), F.col("capacity"))).alias(
                "capacity"
            ),
        )
    )
    for endpoint in ("from", "to"):
        coordinates = F.struct("latitude", "longitude").alias(f"{endpoint}_place")
        stop_locations = locations.select(
            F.col("stop_id").alias(f"{endpoint}_stop"), coordinates
        )
        segments = segments.join(stop_locations, f"{endpoint}_stop", "left")
    km = F.col("km")
    return (
        segments.withColumn(
            "km", _great_circle_km(F.col("from_place"), F.col("to_place"))
        )
        .groupBy("service_date", "route")
        .agg(
            F.sum("legs").alias("legs"),
            F.sum(F.when(km.isNotNull(), F.col("vehicle")).otherwise(0)).alias(
                "measured_legs"
            ),
            *[
                F.coalesce(F.sum(km * F.col(unit)), F.lit(0.0)).alias(f"{unit}_km")
                for unit in ("vehicle", "passenger", "capacity")
            ],
        )
    )


def compute_suburb_flows(bus_trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Count buses and passengers crossing between suburbs, skipping stops with no known suburb.

    Trips with the same stop sequence have the same crossings. They are aggregated before the first
    shuffle, so the join and the window process stopping patterns instead of individual trips.
    """
    pattern_key = ("service_date", "route", "pattern")
    trips_with_pattern = bus_trips.withColumns(
        {"route": F.upper("route"), "pattern": fingerprint(F.col("stops.stop"))}
    )
    calls = (
        explode_entries(trips_with_pattern, "stop", "load")
        .groupBy(*pattern_key, "position", F.col("stop").alias("stop_id"))
        .agg(
            F.count("*").alias("buses"),
            F.sum(F.coalesce("load", F.lit(0))).alias("load"),
        )
    )
    suburb_lookup = stops.select("stop_id", F.col("suburb").alias("to_suburb")).dropna()
    pattern_window = Window.partitionBy(*pattern_key).orderBy("position")
    return (
        calls.join(suburb_lookup, "stop_id")
        .withColumn("from_suburb", F.lag("to_suburb").over(pattern_window))
        .filter(F.col("from_suburb") != F.col("to_suburb"))
        .groupBy("service_date", "from_suburb", "to_suburb")
        .agg(
            F.sum("buses").alias("crossings"),
            F.sum("load").alias("passengers"),
            F.count_distinct("route").alias("routes"),
        )
    )


def rank_stopping_patterns(trips: DataFrame) -> DataFrame:
    """Rank each line's stopping patterns by trip count."""
    stop_names = F.col("named")
    deduplicated_stops = F.filter(
        stop_names, lambda stop, index: ~stop.eqNullSafe(F.get(stop_names, index - 1))
    )
    patterns = (
        with_peak_load(trips)
        .withColumn("named", F.array_compact("stops.stop"))
        .filter(F.size(stop_names) > 0)
        .groupBy(
            "mode", "line", F.array_join(deduplicated_stops, " > ").alias("pattern")
        )
        .agg(F.count("*").alias("trips"), F.avg("peak_load").alias("mean_peak_load"))
    )
    order_by = [-F.col("trips"), "pattern"]
    ranked_patterns = with_row_number(
        materialise(patterns), ["mode", "line"], order_by, "pattern_rank"
    )
    return ranked_patterns.select(
        "mode", "line", "pattern", "pattern_rank", "trips", "mean_peak_load"
    )
