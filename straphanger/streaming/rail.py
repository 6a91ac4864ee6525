"""Streaming jobs for rail extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.functions.arrays import fingerprint
from straphanger.functions.loads import occupancy_floor
from straphanger.functions.times import QUARTER_HOUR, parse_timestamp, floor_time
from straphanger.operators import cleaning
from straphanger.operators.assembly import TRIP_KEY_COLUMNS, with_line_codes
from straphanger.settings import DEFAULT_RULES, RAIL, CleaningRules
from straphanger.streaming.base import IncrementalJob


class RailTripHeaders(IncrementalJob):
    """Maintains one row per rail trip and updates it with late-arriving records."""

    mode = RAIL
    keys = TRIP_KEY_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        line_codes: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self._line_codes = line_codes
        self._rules = rules
        super().__init__(spark, folder)

    def summarise(self, df: DataFrame) -> DataFrame:
        calls = cleaning.clean_rail_family_calls(RAIL, df, self._rules)
        return with_line_codes(calls, self._line_codes).withColumns(
            {
                "start_time": F.col("call_time"),
                "stop_count": F.lit(1),
                "peak_load": F.coalesce("load", F.lit(0)),
            }
        )

    def combiners(self) -> dict[str, Column]:
        return {
            "src_pos": F.min("src_pos"),
            "line": F.min_by("line", "src_pos"),
            "direction": F.min_by("direction", "src_pos"),
            "start_time": F.min("start_time"),
            "stop_count": F.sum("stop_count"),
            "peak_load": F.max("peak_load"),
        }

    def read(self) -> DataFrame:
        return super().read().drop("src_pos")


class StationLoadWindows(IncrementalJob):
    """Maintains train and arriving passenger totals per station in 15-minute windows.

    Redelivered source rows are deduplicated across batches. To support this, the table stores each
    distinct row's contribution to its window, keyed by the row's fingerprint (the ``line`` column).
    """

    mode = RAIL
    keys = ("day", "station", "window_start", "line")

    def summarise(self, df: DataFrame) -> DataFrame:
        card_totals = (
            cleaning.conform(RAIL, df).filter(cleaning.is_card_total()).drop("src_pos")
        )
        departure_time = parse_timestamp(cleaning.departure_time_expr())
        load = F.coalesce(occupancy_floor(F.col("occupancy_range")), F.lit(0))
        return card_totals.select(
            fingerprint(F.struct("*")).alias("line"),
            departure_time.cast("date").alias("day"),
            F.col("stop").alias("station"),
            floor_time(departure_time, QUARTER_HOUR).alias("window_start"),
            load.alias("load"),
        ).dropna(subset=["day", "station"])

    def combiners(self) -> dict[str, Column]:
        return {"load": F.max("load")}

    def read(self) -> DataFrame:
        by_window = super().read().groupBy("station", "window_start")
        load_aggs = F.sum("load").alias("total_load"), F.max("load").alias("peak_load")
        return by_window.agg(F.count("*").alias("calls"), *load_aggs)
