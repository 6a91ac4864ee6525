"""Streaming job for light rail extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.functions.loads import occupancy_floor
from straphanger.functions.names import clean_light_rail_stop
from straphanger.functions.times import parse_date, parse_timestamp
from straphanger.operators.cleaning import SOURCE_COLUMNS, conform
from straphanger.settings import LIGHT_RAIL
from straphanger.sinks.partitioned import PartitionedTable
from straphanger.sources.schemas import TABLE_COLUMNS, to_ddl
from straphanger.streaming.base import IncrementalJob

_QUARANTINE_COLUMNS = TABLE_COLUMNS["light_rail_calls"] | {
    "reason": "string",
    "batch_id": "bigint",
}


class LateCallMerge(IncrementalJob):
    """Upserts each call into its service date partition, regardless of the extract date.

    Calls delivered more than once are deduplicated, keeping the latest delivery. Rows with a
    missing or invalid key are written to a quarantine table.
    """

    mode = LIGHT_RAIL
    keys = ("service_date", "trip_key", "seq")

    def summarise(self, df: DataFrame) -> DataFrame:
        calls = conform(LIGHT_RAIL, df).withColumns(
            {
                "service_date": parse_date(F.col("row_date")),
                "stop": clean_light_rail_stop(F.col("stop")),
                "call_time": parse_timestamp(F.col("departure")),
                "load": occupancy_floor(F.col("occupancy_range")),
                "delivered_on": F.array("file_date"),
            }
        )
        call_struct = F.struct("file_date", "src_pos", "stop", "call_time", "load")
        return calls.dropna(subset=list(self.keys)).withColumn("newest", call_struct)

    def combiners(self) -> dict[str, Column]:
        # Store delivery dates as a set so that replaying a file does not count it twice.
        delivery_dates = F.array_distinct(F.flatten(F.collect_set("delivered_on")))
        return {"newest": F.max("newest"), "delivered_on": F.sort_array(delivery_dates)}

    def process(self, df: DataFrame, batch_id: int) -> None:
        source_cols = {
            name: F.col(column) for name, column in SOURCE_COLUMNS[LIGHT_RAIL].items()
        }
        reason = (
            F.when(parse_date(source_cols["row_date"]).isNull(), "bad_date")
            .when(source_cols["trip_key"].isNull(), "no_trip_key")
            .when(source_cols["seq"].isNull(), "no_sequence")
        )
        flagged_df = df.withColumns({"reason": reason, "batch_id": F.lit(batch_id)})
        self._quarantine().replace(flagged_df.filter(F.col("reason").isNotNull()))
        super().process(df, batch_id)

    def read(self) -> DataFrame:
        calls = super().read()
        delivery_count = F.size("delivered_on").cast("bigint").alias("deliveries")
        return calls.select(*self.keys, "newest.*", delivery_count).drop("src_pos")

    def quarantined(self) -> DataFrame:
        """Return the raw rows that lack a valid date, trip key or sequence, with the ``reason``."""
        return self._quarantine().read(to_ddl(_QUARANTINE_COLUMNS))

    def _quarantine(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/quarantine", ["batch_id"])
