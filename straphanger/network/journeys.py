"""Infer end-to-end passenger journeys, including transfers, from observed loads.

Loads are reported in bands, so passengers are modelled as *parties* of one band width each:

1. Parties board when a trip's load increases and alight when it decreases, in FIFO order.
   The resulting rides sum to the observed load on every segment.
2. A sample of the alighting parties are transfer candidates. Each is matched with at most one party
   that boards another line at that station shortly after, and their two rides are linked.
3. Chains of linked rides form the journeys.

Loads alone cannot identify transfers, so the transfer share is an assumption and matching is by hash.
The result is one deterministic solution that fits the loads, with size linear in the boardings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.analytics.flows import with_occupancy
from straphanger.analytics.reliability import (
    MAX_CONNECTION_SECONDS,
    MIN_CONNECTION_SECONDS,
)
from straphanger.functions.arrays import first_of, last_of
from straphanger.functions.loads import BAND_WIDTH
from straphanger.functions.times import seconds_between, to_seconds
from straphanger.operators.entries import explode_entries
from straphanger.operators.ordering import with_row_number
from straphanger.scratch import ScratchTables, materialise, scratch_space

TRANSFER_SHARE = 0.3

# Parties ready in one time bucket board in the next, so no wait exceeds the maximum.
_TIME_BUCKET_SECONDS = (MAX_CONNECTION_SECONDS - MIN_CONNECTION_SECONDS) // 2
_SAMPLING_BUCKETS = 1_000_000


def _party_indexes(baseline_col: str, load_col: str) -> Column:
    """Repeat each entry's index once per party by which ``load_col`` exceeds ``baseline_col``."""

    def to_party_count(load: Column) -> Column:
        return F.round(load / BAND_WIDTH).cast("int")

    deltas = F.zip_with(
        baseline_col,
        load_col,
        lambda baseline, load: to_party_count(load) - to_party_count(baseline),
    )
    return F.flatten(
        F.transform(deltas, lambda count, index: F.array_repeat(index, count))
    )


def build_party_rides(trips: DataFrame) -> DataFrame:
    """Build one row per party and trip, keyed by ``ride``, with its boarding and alighting calls."""
    indexed_stops = F.transform(
        "stops", lambda entry, index: entry.withField("position", index + 1)
    )
    parties = explode_entries(
        with_occupancy(trips.withColumn("stops", indexed_stops)),
        boards=_party_indexes("arriving", "leaving"),
        alights=_party_indexes("leaving", "arriving"),
    )
    boarding_call = F.get("stops", F.col("boards"))
    alighting_call = F.get("stops", F.col("alights"))
    return parties.select(
        F.struct("trip_no", F.col("position").alias("party_no")).alias("ride"),
        "mode",
        "line",
        *[
            boarding_call[field].alias(f"from_{field}")
            for field in ("position", "stop", "call_time")
        ],
        *[
            alighting_call[field].alias(f"to_{field}")
            for field in ("position", "stop", "call_time")
        ],
    )


def _match_transfers(rides: DataFrame, changing_share: float) -> DataFrame:
    """Pair ``ride`` with ``next_ride`` by matching row numbers per station and time bucket."""
    is_sampled = (
        F.pmod(F.hash("ride"), _SAMPLING_BUCKETS) < changing_share * _SAMPLING_BUCKETS
    )
    # A ride with a negative duration could create a cycle, so it ends its journey.
    is_chronological = F.col("to_call_time") >= F.coalesce(
        "from_call_time", "to_call_time"
    )

    def select_candidates(
        df: DataFrame, station_col: str, time_bucket: Column, is_boarding: bool
    ) -> DataFrame:
        return df.select(
            F.col(station_col).alias("station"),
            time_bucket.alias("slot"),
            F.lit(is_boarding).alias("is_boarding"),
            F.struct("ride", F.struct("mode", "line").alias("line")).alias("party"),
        ).filter(F.col("slot").isNotNull())

    ready_bucket = F.floor(
        (to_seconds(F.col("to_call_time")) + MIN_CONNECTION_SECONDS)
        / _TIME_BUCKET_SECONDS
    )
    sampled_rides = rides.filter(is_sampled & is_chronological)
    alighting = select_candidates(sampled_rides, "to_stop", ready_bucket + 1, False)
    boarding = select_candidates(
        rides,
        "from_stop",
        F.floor(to_seconds(F.col("from_call_time")) / _TIME_BUCKET_SECONDS),
        True,
    )
    hash_order = [F.xxhash64("party.ride"), "party.ride"]
    candidates = alighting.union(boarding)
    ranked = with_row_number(
        candidates, ["station", "slot", "is_boarding"], hash_order, "turn"
    )
    pairs = ranked.groupBy("station", "slot", "turn").agg(
        F.max(F.when(~F.col("is_boarding"), F.col("party"))).alias("off"),
        F.max(F.when(F.col("is_boarding"), F.col("party"))).alias("on"),
    )
    transfers = pairs.filter(F.col("off.line") != F.col("on.line"))
    return transfers.select("off.ride", F.col("on.ride").alias("next_ride"))


def _number_onward_legs(transfers: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Assign ``journey`` and ``leg_no`` to each ``ride`` that follows a transfer."""
    onward_rides = transfers.select(F.col("next_ride").alias("ride"))
    frontier = transfers.join(onward_rides, "ride", "left_anti").select(
        F.col("ride").alias("journey"),
        F.lit(2).alias("leg_no"),
        F.col("next_ride").alias("ride"),
    )
    legs = frontier = scratch.save(frontier)
    while not frontier.isEmpty():
        frontier = scratch.save(
            frontier.join(transfers, "ride").select(
                "journey",
                (F.col("leg_no") + 1).alias("leg_no"),
                F.col("next_ride").alias("ride"),
            )
        )
        legs = legs.union(frontier)
    return legs


def build_journey_legs(
    trips: DataFrame, changing_share: float = TRANSFER_SHARE
) -> DataFrame:
    """Build the rides of all parties, each labelled with its ``journey`` and ``leg_no``."""
    if not 0 <= changing_share <= 1:
        raise ValueError("changing_share must lie between 0 and 1")
    rides = materialise(build_party_rides(trips))
    with scratch_space(trips.sparkSession) as scratch:
        onward_legs = materialise(
            _number_onward_legs(
                scratch.save(_match_transfers(rides, changing_share)), scratch
            )
        )
    return rides.join(onward_legs, "ride", "left").withColumns(
        {
            "journey": F.coalesce("journey", "ride"),
            "leg_no": F.coalesce("leg_no", F.lit(1)),
            "passengers": F.lit(BAND_WIDTH),
        }
    )


def compute_journey_flows(legs: DataFrame) -> DataFrame:
    """Aggregate passengers and mean travel time by origin, destination and sequence of lines."""
    endpoint_cols = ("from_stop", "to_stop", "from_call_time", "to_call_time")
    journeys = legs.groupBy("journey", "passengers").agg(
        F.sort_array(
            F.collect_list(F.struct("leg_no", "mode", "line", *endpoint_cols))
        ).alias("legs")
    )
    first_leg = first_of(F.col("legs"))
    last_leg = last_of(F.col("legs"))
    travel_seconds = seconds_between(
        first_leg["from_call_time"], last_leg["to_call_time"]
    )
    return journeys.groupBy(
        first_leg["from_stop"].alias("origin"),
        last_leg["to_stop"].alias("destination"),
        F.array_join("legs.mode", " > ").alias("modes"),
        F.array_join("legs.line", " > ").alias("lines"),
        (F.size("legs") - 1).alias("changes"),
    ).agg(
        F.sum("passengers").alias("passengers"),
        F.avg(F.when(travel_seconds >= 0, travel_seconds)).alias("mean_seconds"),
    )
