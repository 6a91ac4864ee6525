"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from straphanger.storage import Storage, literal_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Thread-local Spark property, which ``session.run_jobs_concurrently`` propagates to its jobs.
_SCOPE_PROPERTY = "straphanger.scratch.scope"


@cache
def _create_local_temp_dir() -> str:
    return f"file:{Path(tempfile.mkdtemp(prefix='straphanger-')).resolve()}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _create_local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, under the innermost ``released_afterwards`` scope if any."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or get_checkpoint_dir(spark)
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created by queries built in this block.

    Their DataFrames read from those tables, so write or display the results before the block ends.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with Storage(spark).temporary_folder(get_checkpoint_dir(spark)) as temp_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, temp_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def materialise(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    This truncates the lineage like ``checkpoint()``, but the result is columnar and has size
    statistics, which Spark uses to decide whether to broadcast the table in a later join.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "table")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(literal_path(folder))


class ScratchTables:
    """Temporary tables that an iterative job writes between iterations."""

    def __init__(self, folder: str):
        self._folder = folder

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows``. The result is valid until the ``scratch_space`` context exits."""
        return materialise(rows, f"{self._folder}/{uuid.uuid4().hex}")

    def save_in_buckets(
        self, rows: DataFrame, bucket_cols: Sequence[str], num_buckets: int
    ) -> DataFrame:
        """Like :meth:`save`, but bucketed so joins on ``bucket_cols`` do not shuffle this table."""
        spark = rows.sparkSession
        table_name = f"scratch_{uuid.uuid4().hex}"
        writer = rows.repartition(num_buckets, *bucket_cols).write.bucketBy(
            num_buckets, *bucket_cols
        )
        writer.saveAsTable(table_name, "parquet", path=f"{self._folder}/{table_name}")
        try:
            return spark.table(table_name)
        finally:
            # Drop only the catalog entry. The files remain and the DataFrame keeps its bucket spec.
            spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchTables]:
    """Yield scratch tables that are deleted on exit. Results must be materialised elsewhere."""
    with Storage(spark).temporary_folder(get_checkpoint_dir(spark)) as temp_dir:
        yield ScratchTables(temp_dir)
