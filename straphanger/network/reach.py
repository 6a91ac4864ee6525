"""Single-source shortest paths from a hub, computed for all service days at once.

Both searches add one ride per iteration, expanding only the frontier of stations whose cost improved
in the previous iteration, and stop when no cost improves. There is no limit on the number of rides.

Each call is boarded in at most one iteration, and no iteration shuffles the timetable itself.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.functions.arrays import slice_after, let, prefix_scan
from straphanger.functions.times import HOUR, add_seconds, seconds_between
from straphanger.operators.entries import explode_entries
from straphanger.scratch import ScratchTables, materialise, scratch_space
from straphanger.session import get_num_partitions

STATION_DAY_KEY = ["service_date", "station"]


class _Timetable:
    """Nested ``runs`` bucketed by ``trip_no``, and their ``calls`` bucketed by station and day.

    Both are always the streamed side of a shuffle hash join with an iteration's rows. A sort-merge
    join would re-sort them in every iteration.
    """

    def __init__(self, runs: DataFrame, calls: DataFrame, scratch: ScratchTables):
        self._buckets = get_num_partitions(runs.sparkSession, calls.count())
        self._runs = scratch.save_in_buckets(runs, ["trip_no"], self._buckets)
        self._calls = scratch.save_in_buckets(calls, STATION_DAY_KEY, self._buckets)

    def calls_at(self, stations: DataFrame) -> DataFrame:
        """Join the timetable's calls to ``stations`` on station and day."""
        return self._calls.join(stations.hint("shuffle_hash"), STATION_DAY_KEY)

    def runs_of(self, calls: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate ``calls`` by run with ``agg_exprs``, and join the result to the matching runs."""
        run_aggregates = (
            calls.repartition(self._buckets, "trip_no")
            .groupBy("trip_no")
            .agg(*agg_exprs)
        )
        return self._runs.join(run_aggregates.hint("shuffle_hash"), "trip_no")


def _compute_min_costs(
    trips: DataFrame,
    hub: str,
    expand_frontier: Callable[[DataFrame], DataFrame],
    scratch: ScratchTables,
) -> DataFrame:
    """Compute the minimum ``cost`` per station and day, starting from 0 at ``hub``.

    ``expand_frontier`` takes stations with their costs and returns candidate costs after one more
    ride. Each input row also has its previous cost in ``known``, or null if it is newly reached.
    """
    initial_state = {
        "station": F.lit(hub),
        "cost": F.lit(0),
        "known": F.lit(None).cast("int"),
        "is_improved": F.lit(True),
    }
    min_costs = scratch.save(
        trips.select("service_date").distinct().withColumns(initial_state)
    )
    while not (frontier := min_costs.filter("is_improved")).isEmpty():
        previous_costs = min_costs.select(
            *STATION_DAY_KEY, "cost", F.col("cost").alias("known")
        )
        candidate_costs = expand_frontier(frontier).select(*STATION_DAY_KEY, "cost")
        min_costs = scratch.save(
            previous_costs.unionByName(candidate_costs, allowMissingColumns=True)
            .groupBy(*STATION_DAY_KEY)
            .agg(
                F.min("cost").alias("cost"),
                F.min("known").alias("known"),
                (~F.min("cost").eqNullSafe(F.min("known"))).alias("is_improved"),
            )
        )
    return materialise(min_costs.drop("known", "is_improved"))


def fewest_rides(trips: DataFrame, hub: str) -> DataFrame:
    """Compute the minimum ``rides`` from ``hub`` to each station, per day, ignoring times."""
    with scratch_space(trips.sparkSession) as scratch:
        # Times are ignored, so deduplicate each day's trips by stop pattern.
        patterns = trips.select(
            "service_date", F.array_compact("stops.stop").alias("stations")
        )
        distinct_patterns = patterns.distinct().withColumn(
            "trip_no", F.monotonically_increasing_id()
        )
        patterns = scratch.save(distinct_patterns)
        calls = explode_entries(patterns, station=F.col("stations")).drop("stations")
        timetable = _Timetable(patterns, calls, scratch)

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            boarded_runs = timetable.runs_of(
                timetable.calls_at(frontier),
                F.min("position").alias("position"),
                (F.min("cost") + 1).alias("cost"),
            )
            downstream_stations = slice_after(F.col("stations"), F.col("position"))
            return boarded_runs.withColumn("station", F.explode(downstream_stations))

        return _compute_min_costs(
            patterns, hub, expand_frontier, scratch
        ).withColumnRenamed("cost", "rides")


def _filter_reachable_calls(calls: Column, boardings: Column) -> Column:
    """Filter a trip's calls to those positioned after a boarding and no earlier than it in time.

    The boarding calls are excluded, since their stations have already been reached by then.
    """

    def to_event(position: Column, departure: Column) -> Column:
        return F.struct(position.alias("position"), departure.alias("leaves"))

    def select_reachable(events: Column) -> Column:
        def get_call_if_reachable(event: Column, earliest_departure: Column) -> Column:
            call = F.element_at(calls, event["position"])
            return F.when(
                event["leaves"].isNull() & (earliest_departure <= call["cost"]), call
            )

        return F.array_compact(
            F.zip_with(
                events, prefix_scan(events["leaves"], F.least), get_call_if_reachable
            )
        )

    arrival_positions = F.array_except(
        F.transform(calls, lambda _, index: index + 1), boardings["position"]
    )
    arrivals = F.transform(
        arrival_positions,
        lambda position: to_event(position, F.lit(None).cast("bigint")),
    )
    return let(F.sort_array(F.concat(arrivals, boardings)), select_reachable)


def earliest_arrival(
    trips: DataFrame, hub: str, start_second: int = 7 * HOUR
) -> DataFrame:
    """Compute the earliest arrival at each station, leaving ``hub`` at ``start_second`` each day.

    A traveller can board any call at or after their arrival at its station, and alight at any
    later entry whose time is not before that call. Transfers take no time.
    """
    start_time = add_seconds(
        F.col("service_date").cast("timestamp_ntz"), F.lit(start_second)
    )

    def to_call(entry: Column) -> Column:
        cost = seconds_between(start_time, entry["call_time"])
        call = F.struct(entry["stop"].alias("station"), cost.alias("cost"))
        return F.when(entry["stop"].isNotNull() & (cost >= 0), call)

    with scratch_space(trips.sparkSession) as scratch:
        valid_calls = F.array_compact(F.transform("stops", to_call))
        runs = scratch.save(
            trips.select("service_date", "trip_no", valid_calls.alias("stops"))
        )
        calls = explode_entries(runs, "station", leaves=F.col("stops.cost")).drop(
            "stops"
        )
        timetable = _Timetable(runs, calls, scratch)

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            # Skip calls at or after the previous best arrival: an earlier iteration covered them.
            departure = F.col("leaves")
            previous_cost = F.col("known")
            is_new = (departure >= F.col("cost")) & (
                previous_cost.isNull() | (departure < previous_cost)
            )
            boardings = F.collect_list(F.struct("position", "leaves")).alias(
                "boardings"
            )
            boarded_runs = timetable.runs_of(
                timetable.calls_at(frontier).filter(is_new), boardings
            )
            reachable_calls = F.inline(
                _filter_reachable_calls(F.col("stops"), F.col("boardings"))
            )
            return boarded_runs.select("service_date", reachable_calls)

        return _compute_min_costs(runs, hub, expand_frontier, scratch).select(
            *STATION_DAY_KEY,
            add_seconds(start_time, F.col("cost")).alias("arrival_time"),
            F.col("cost").cast("bigint").alias("travel_seconds"),
        )
