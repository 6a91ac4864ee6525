"""Hive-style partitioned tables in which a rerun overwrites only the affected partitions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from straphanger.formats import PARQUET, FileFormat
from straphanger.storage import Storage, map_concurrently, literal_path


@dataclass(frozen=True)
class PartitionedTable:
    """A table stored at ``folder`` and partitioned by the ``partition_by`` columns."""

    spark: SparkSession
    folder: str
    partition_by: Sequence[str] = ()
    file_format: FileFormat = PARQUET

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the table with an explicit schema. Return no rows if it does not exist."""
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = (
            [literal_path(self.folder)]
            if Storage(self.spark).exists(self.folder)
            else []
        )
        reader = self.spark.read.options(**self.file_format.read_options)
        return reader.load(paths, self.file_format.name, read_schema).select(
            *read_schema.names
        )

    def has(self, partition: tuple) -> bool:
        """Return whether the partition exists."""
        return Storage(self.spark).exists(self._partition_folder(partition))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._save(self._balanced(rows), "static")

    def replace(
        self,
        rows: DataFrame,
        covered: Collection[tuple] = (),
        is_gathered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged.

        Partitions in ``covered`` are overwritten even if they have no new rows, so a day whose
        new extract is empty does not keep stale data. Set ``is_gathered`` to skip the shuffle when
        each task already holds rows for only a few partitions.
        """
        storage = Storage(self.spark)
        folders = (
            list(map(self._partition_folder, covered))
            if storage.exists(self.folder)
            else []
        )
        old_part_files = map_concurrently(storage.any_part_in, folders)
        self._save(rows if is_gathered else self._balanced(rows), "dynamic")
        for folder, old_part_file in zip(folders, old_part_files):
            if old_part_file and storage.exists(old_part_file):
                self._writer(rows.drop(*self.partition_by).limit(0)).save(folder)

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so small partitions produce one file and large ones are split across tasks."""
        return rows.hint("rebalance", *self.partition_by)

    def _save(self, rows: DataFrame, overwrite_mode: str) -> None:
        writer = self._writer(rows).option("partitionOverwriteMode", overwrite_mode)
        writer.partitionBy(*self.partition_by).save(self.folder)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format(self.file_format.name).mode("overwrite")
        return writer.options(**self.file_format.write_options)

    def _partition_folder(self, values: tuple) -> str:
        levels = [
            f"{name}={value}"
            for name, value in zip(self.partition_by, values, strict=True)
        ]
        return "/".join([self.folder, *levels])
