"""Streaming jobs over bus extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.functions.loads import is_crowded, occupancy_floor
from straphanger.operators.ordering import nulls_last, sort_key
from straphanger.settings import BUS
from straphanger.streaming.base import IncrementalJob

# A trip raises an alert when it is crowded at this many consecutive stops.
MIN_CONSECUTIVE_CROWDED_STOPS = 3


class BusCallDedupe(IncrementalJob):
    """Incrementally deduplicates bus calls by file date, trip and stop sequence number.

    Keeps the row with the earliest scheduled arrival so far, breaking ties by source position.
    """

    mode = BUS
    keys = ("file_date", "trip_id", "seq")

    def summarise(self, df: DataFrame) -> DataFrame:
        call_columns = (
            "transit_stop",
            "schd_arrive_time",
            "actual_arrive_time",
            "occupancy_range",
        )
        return (
            df.withColumnRenamed("transit_stop_sequence", "seq")
            .dropna(subset=list(self.keys))
            .withColumns(
                {"winner": F.struct("src_pos", *call_columns), "rows_seen": F.lit(1)}
            )
        )

    def combiners(self) -> dict[str, Column]:
        ordering = sort_key([*nulls_last("winner.schd_arrive_time"), "winner.src_pos"])
        return {"winner": F.min_by("winner", ordering), "rows_seen": F.sum("rows_seen")}

    def read(self) -> DataFrame:
        return super().read().select(*self.keys, "winner.*", "rows_seen")


class CrowdingAlerts(IncrementalJob):
    """Maintains one alert per bus trip in the top crowding band at several consecutive stops.

    The table stores every trip with a crowded stop, since late-arriving data can complete a
    consecutive run. Once such a run exists, ``first_seq`` is set and the row becomes an alert.
    """

    mode = BUS
    keys = ("file_date", "trip_id")

    def summarise(self, df: DataFrame) -> DataFrame:
        return (
            df.dropna(subset=["trip_id", "transit_stop_sequence"])
            .withColumn("peak_load", occupancy_floor(F.col("occupancy_range")))
            .filter(is_crowded(F.col("peak_load"), F.col("total_capacity")))
            .withColumn("crowded_seqs", F.array("transit_stop_sequence"))
        )

    def combiners(self) -> dict[str, Column]:
        # The set size is bounded by the trip's stop count, regardless of its row count.
        seqs = F.sort_array(F.array_distinct(F.flatten(F.collect_set("crowded_seqs"))))
        run_starts = F.zip_with(
            seqs,
            F.slice(seqs, MIN_CONSECUTIVE_CROWDED_STOPS, F.size(seqs)),
            lambda first, last: F.when(
                last.cast("bigint") - first == MIN_CONSECUTIVE_CROWDED_STOPS - 1, first
            ),
        )
        return {
            "crowded_seqs": seqs,
            "peak_load": F.max("peak_load"),
            "first_seq": F.array_min(run_starts),
        }

    def read(self) -> DataFrame:
        alerts = super().read().filter(F.col("first_seq").isNotNull())
        crowded_stops = F.size("crowded_seqs").cast("bigint").alias("crowded_stops")
        return alerts.select(*self.keys, "first_seq", crowded_stops, "peak_load")
