"""A date-partitioned table with exactly-once appends whose cost scales with the batch size."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from straphanger.sinks.partitioned import PartitionedTable
from straphanger.storage import Storage, literal_path

# When a tier reaches this many segments, they are compacted into one segment in the next tier.
SEGMENTS_PER_TIER = 16


class _Segment(NamedTuple):
    tier: int
    last_batch: int


class SummaryLog:
    """A log-structured table of summaries stored under ``folder``.

    ``combine`` merges summaries by key and must be associative and commutative.

    Each batch is appended as a segment and is committed once the journal lists it. Segments are
    merged on read. Tiered compaction keeps both write and read amplification logarithmic. Data
    files are never modified or deleted, because readers may still be using them; segments that
    the journal no longer references can be cleaned up later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        day_column: str,
    ):
        self._spark = spark
        self._schema = schema
        self._combine = combine
        self._day_column = day_column
        self._root = f"{folder}/summaries"
        self._journal = f"{folder}/journal.json"
        self._storage = Storage(spark)

    def read(self) -> DataFrame:
        """Return one row per key. Filters on the day column prune partitions in each segment."""
        return self._combine(self._rows_of(self._segments()))

    def append(self, summaries: DataFrame, batch_id: int) -> None:
        """Append a batch, unless this or a later ``batch_id`` is already committed."""
        segments = self._segments()
        if segments and segments[-1].last_batch >= batch_id:
            return
        segments.append(self._write(summaries, _Segment(0, batch_id)))
        tier = 0
        while (
            len(to_compact := [seg for seg in segments if seg.tier == tier])
            >= SEGMENTS_PER_TIER
        ):
            tier += 1
            segments[-len(to_compact) :] = [
                self._write(self._rows_of(to_compact), _Segment(tier, batch_id))
            ]
        self._storage.write_text(self._journal, json.dumps(segments))

    def _segments(self) -> list[_Segment]:
        return [
            _Segment(*entry)
            for entry in json.loads(self._storage.read_text(self._journal) or "[]")
        ]

    def _folder(self, segment: _Segment) -> str:
        return f"{self._root}/segment={segment.last_batch}_{segment.tier}"

    def _write(self, summaries: DataFrame, segment: _Segment) -> _Segment:
        table = PartitionedTable(self._spark, self._folder(segment), [self._day_column])
        table.overwrite(self._combine(summaries))
        return segment

    def _rows_of(self, segments: Sequence[_Segment]) -> DataFrame:
        reader = (
            self._spark.read.option("basePath", self._root)
            if segments
            else self._spark.read
        )
        folders = [literal_path(self._folder(segment)) for segment in segments]
        return reader.load(folders, "parquet", self._schema).select(*self._schema.names)
