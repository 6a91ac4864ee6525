"""Base class for streaming jobs that append each micro-batch to a stored table.

Extract rows can arrive days late and must still be included, so a watermark could never safely
evict state. The jobs therefore keep no state on the executors. Each micro-batch is reduced to
order-independent partial aggregates, which are appended and merged with earlier ones on read.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from straphanger.scratch import released_afterwards
from straphanger.sinks.partitioned import PartitionedTable
from straphanger.sinks.summary_log import SummaryLog
from straphanger.sources.schemas import TABLE_COLUMNS
from straphanger.sources.tables import create_dataframe
from straphanger.streaming.arrivals import StreamSource


class IncrementalJob(ABC):
    """Incrementally aggregates one mode's extract rows into a table under ``folder``.

    The directory also contains the streaming checkpoint and any ``rejected_lines`` from raw files.
    Restarting a job on the same directory resumes it without losing or duplicating rows.
    """

    mode: ClassVar[str]
    # Key columns of the stored table. The first is the date partition column.
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        empty_df = create_dataframe(spark, TABLE_COLUMNS[f"{self.mode}_calls"])
        schema = self._combine(self.summarise(empty_df)).schema
        self._table = SummaryLog(spark, folder, schema, self._combine, self.keys[0])

    @abstractmethod
    def summarise(self, df: DataFrame) -> DataFrame:
        """Map each valid extract row to a single-row partial aggregate."""

    @abstractmethod
    def combiners(self) -> dict[str, Column]:
        """Map each stored column to the expression that merges its partial aggregates per key."""

    def read(self) -> DataFrame:
        """Return the merged result for all rows processed so far."""
        return self._table.read()

    def process(self, df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, Spark retries with the same batch."""
        self._table.append(self.summarise(df), batch_id)

    def start(self, source: StreamSource, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``1 minute``), or run it once."""
        quarantine = PartitionedTable(
            self.spark, f"{self.folder}/rejected_lines", ["batch_id"]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with released_afterwards(batch_df.sparkSession):
                scan = source.scan(batch_df, batch_id, self.mode)
                if scan.rejects is not None:
                    quarantine.replace(
                        scan.rejects.withColumn("batch_id", F.lit(batch_id))
                    )
                self.process(scan.rows, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            source.stream(self.spark, self.mode)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: StreamSource) -> DataFrame:
        """Process all files that have arrived since the last run and return the result."""
        self.start(source).awaitTermination()
        return self.read()

    def _combine(self, summaries: DataFrame) -> DataFrame:
        agg_exprs = [
            combiner.alias(name) for name, combiner in self.combiners().items()
        ]
        return summaries.groupBy(*self.keys).agg(*agg_exprs)
