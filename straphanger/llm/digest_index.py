"""Exact deduplication against a persistent index of every text seen so far.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. Each new batch is
reduced to its distinct digests, filtered by a sort-merge anti join with the index, and appended.
Only the batch is shuffled, never the index.
"""

import json
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.llm.frames import deduplicate_by_key, row_key, salted_join
from straphanger.scratch import materialise, scratch_space
from straphanger.storage import Storage


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # ``lower`` is much faster and is equivalent for ASCII-only text.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def text_digest(column: str) -> Column:
    """Return the 32-byte SHA-256 digest of the ASCII-lowercased text, treating null as empty."""
    return F.unhex(
        F.sha2(ascii_lower(F.coalesce(F.col(column).cast("string"), F.lit(""))), 256)
    )


class DigestIndex:
    """Digest index in ``folder``, created by the first batch. Supports one writer at a time.

    ``buckets`` is fixed at creation and defaults to the session's number of shuffle partitions.
    Allow one bucket per ten million distinct texts that the index is expected to hold.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = self._storage.qualified(folder)
        self._new_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def _layout(self, id_type: str) -> dict:
        path = f"{self._folder}/layout.json"
        if not self._storage.exists(path):
            self._storage.make_folder(f"{self._folder}/digests")
            layout = {"buckets": self._new_buckets, "id_type": id_type}
            self._storage.write_text(path, json.dumps(layout))
        return json.loads(self._storage.read_text(path))

    @contextmanager
    def _table(self, buckets: int, id_type: str) -> Iterator[str]:
        """Temporarily register the index as a catalog table, which Spark requires for bucketing."""
        name = f"digest_index_{uuid.uuid4().hex}"
        location = f"{self._folder}/digests".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {name} (digest binary, keep_id {id_type}, batch string) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def _append(self, groups_df: DataFrame, batch: str) -> DataFrame:
        """Append new digests to the index and return each group joined to its index entry."""
        layout = self._layout(
            groups_df.schema["best"].dataType["id"].dataType.simpleString()
        )
        # Match the bucket count: with more partitions than buckets, Spark would shuffle the index.
        groups_df = groups_df.repartition(layout["buckets"], "digest").hint("merge")
        with self._table(**layout) as table_name:
            new_groups_df = groups_df.join(
                self._spark.table(table_name), "digest", "left_anti"
            )
            new_groups_df.select("digest", "best.id", F.lit(batch)).write.insertInto(
                table_name
            )

            is_new = (F.col("batch") == batch) & F.col("keep_id").eqNullSafe(
                F.col("best.id")
            )
            kept_serial = F.when(is_new, F.col("best.serial")).alias("kept_serial")
            joined_df = groups_df.join(self._spark.table(table_name), "digest")
            return materialise(
                joined_df.select("digest", "keep_id", "group_size", kept_serial)
            )

    def _enter(
        self, docs_df: DataFrame, batch: str, id_column: str, text_column: str
    ) -> tuple[DataFrame, DataFrame]:
        """Index a batch and return its per-row digests and duplicate groups, without the text."""
        digests_df = materialise(
            docs_df.select(
                F.col(id_column).alias("id"),
                text_digest(text_column).alias("digest"),
                F.monotonically_increasing_id().alias("serial"),
            )
        )
        groups_df = digests_df.groupBy("digest").agg(
            F.max(F.struct("id", "serial")).alias("best"),
            F.count("*").alias("group_size"),
        )
        # Materialise the groups, or Spark joins before aggregating and shuffles every duplicate.
        with scratch_space(self._spark) as scratch:
            return digests_df, self._append(scratch.save(groups_df), batch)

    def add(
        self,
        docs_df: DataFrame,
        batch: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Index a batch and return each row's ID, ``keep_id``, ``group_size``, ``kept``, ``digest``.

        Texts are compared in full, ignoring ASCII case and treating null as empty. A text indexed
        by an earlier batch is never kept, and ``keep_id`` refers to its row in that batch.
        Otherwise, exactly one row per duplicate group is kept: the one with the largest ID, with
        nulls ranked lowest. ``group_size`` is the number of rows with that text in this batch. No
        other input columns are read or returned.

        This is idempotent: re-adding the same rows under the same ``batch`` name returns the same
        results and leaves the index unchanged, so a job that fails at any point is safe to retry.
        """
        digests_df, groups_df = self._enter(docs_df, batch, id_column, text_column)
        is_kept = F.col("serial").eqNullSafe(F.col("kept_serial")).alias("kept")
        return salted_join(digests_df, groups_df, ["digest"], "serial").select(
            F.col("id").alias(id_column), "keep_id", "group_size", is_kept, "digest"
        )

    def keep_new(
        self,
        docs_df: DataFrame,
        batch: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Index a batch like ``add`` and return its new, deduplicated rows with all columns."""
        _, groups_df = self._enter(docs_df, batch, id_column, text_column)
        new_groups_df = groups_df.filter(F.col("kept_serial").isNotNull())
        keys_df = new_groups_df.select(row_key(F.col("keep_id"), F.col("digest")))
        return deduplicate_by_key(
            docs_df, row_key(F.col(id_column), text_digest(text_column)), keys_df
        )
