"""Shared DataFrame helpers for row keys, column naming and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from straphanger.functions.arrays import let, running_totals

# Number of buckets that a salted join distributes each key's rows across.
NUM_SALT_BUCKETS = 1024


def unique_column_name(df: DataFrame, label: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{label}"
    while name in existing_names:
        name += "_"
    return name


def to_valid_utf8(column: str) -> Column:
    """Cast a column to string, converting invalid UTF-8 bytes to replacement characters."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def text_hash(column: str) -> Column:
    """Return a cheap text hash to distinguish rows with null or duplicate ids."""
    return F.xxhash64(F.col(column).cast("string"))


def row_key(row_id: Column, content_hash: Column) -> Column:
    """Build a non-null key from a row's id and a hash or digest of its text."""
    return F.concat_ws(":", F.hex(content_hash), row_id.cast("string"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_name = unique_column_name(df, "result")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_lookup_value(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join a (unique key, value) lookup, adding its value as ``name`` (null if unmatched)."""
    key_name = unique_column_name(df, "key")
    keyed_df = df.drop(name).withColumn(key_name, key)
    return keyed_df.join(lookup_df.toDF(key_name, name), key_name, "left").drop(
        key_name
    )


def deduplicate_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``df`` per key in ``keys_df``, a single column of unique keys.

    Duplicates are pruned before the shuffle. Rows are ranked by a hash of all their columns, so
    the result does not depend on partitioning.
    """
    key_name = unique_column_name(df, "key")
    rank_name = unique_column_name(df, "rank")
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    return (
        df.withColumns({key_name: key, rank_name: row_hash})
        .withColumn(
            rank_name,
            F.row_number().over(Window.partitionBy(key_name).orderBy(rank_name)),
        )
        .filter(F.col(rank_name) == 1)
        .join(keys_df.toDF(key_name), key_name)
        .drop(key_name, rank_name)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Join ``df`` to a lookup with one row per key, salting the join keys to handle skew.

    The salt is a hash of the ``salt_by`` column. Lookup rows are replicated only for the salts in
    use. ``df`` is scanned twice, so it should be materialised.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")


def find_match_spans(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``text``.

    Spark does not expose match offsets, so they are computed as a running total of match and gap
    lengths. The pattern must not match the empty string.
    """

    def to_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(start.alias("start"), end.alias("end"), match.alias("text"))

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, running_totals(lengths, "int"), to_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), build_spans)
