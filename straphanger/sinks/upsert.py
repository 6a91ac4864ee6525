"""A small Parquet table with crash-safe batch upserts."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from straphanger.sinks.partitioned import PartitionedTable
from straphanger.storage import Storage

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class UpsertTable:
    """A table stored under ``folder`` and updated with ``merge(stored_rows, changes)``.

    The table has two copies, and a journal points to the active one. An upsert overwrites the
    inactive copy and then updates the journal, so readers never see a partial write. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: MergeFunction,
    ):
        self._schema = schema
        self._merge = merge
        self._copies = [
            PartitionedTable(spark, f"{folder}/copy-{index}") for index in (0, 1)
        ]
        self._journal = f"{folder}/journal.json"
        self._storage = Storage(spark)

    def read(self) -> DataFrame:
        """Read the active copy of the table."""
        return self._copies[self._current()].read(self._schema)

    def upsert(self, changes: DataFrame) -> None:
        """Merge ``changes`` into the table."""
        inactive_index = 1 - self._current()
        self._copies[inactive_index].overwrite(self._merge(self.read(), changes))
        self._storage.write_text(self._journal, json.dumps({"current": inactive_index}))

    def _current(self) -> int:
        return json.loads(self._storage.read_text(self._journal) or "{}").get(
            "current", 0
        )
