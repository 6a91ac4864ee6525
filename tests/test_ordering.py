import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from straphanger.operators import ordering
from straphanger.operators.ordering import SLICE, SlicedWindow, nulls_last, slice_groups
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return skewed data in which a third of the rows have a null key and the same ``time``."""
    is_hot_key = F.col("id") % 3 == 0
    return spark.range(6000).select(
        "id",
        F.when(~is_hot_key, F.pmod(F.hash("id"), F.col("id") % 50 + 1)).alias("key"),
        F.when(is_hot_key, 5)
        .when(F.col("id") % 7 != 0, F.col("id") % 11)
        .alias("time"),
    )


@pytest.mark.parametrize("rows_per_slice", [1, 100, 1_000_000])
def test_sliced_window_matches_native_window(rows, monkeypatch, rows_per_slice):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", rows_per_slice)
    order_cols = [*nulls_last("time"), "id"]
    sparse_col = F.when(F.col("id") % 997 == 5, F.col("id"))
    sliced_window = SlicedWindow(rows, ["key"], order_cols)
    actual_df = sliced_window.with_columns(
        place=sliced_window.row_number(),
        before=sliced_window.previous("id"),
        least=sliced_window.minimum(F.hash("id")),
        least_of_time=sliced_window.minimum_per("time", F.hash("id")),
        latest=sliced_window.latest(sparse_col),
    )
    native_window = Window.partitionBy("key").orderBy(*order_cols)
    expected_df = rows.select(
        "*",
        F.row_number().over(native_window),
        F.lag(F.struct("id")).over(native_window),
        F.min(F.hash("id")).over(Window.partitionBy("key")),
        F.min(F.hash("id")).over(Window.partitionBy("key", "time")),
        F.last(sparse_col, ignorenulls=True).over(native_window),
    )
    assert_same_rows(actual_df, expected_df)


def test_skewed_group_with_ties_is_split_into_balanced_slices(rows):
    sliced_df = slice_groups(rows, ["key"], ["time", "id"], rows_per_slice=160)
    sizes = [
        row["count"]
        for row in sliced_df.filter("key IS NULL").groupBy(SLICE).count().collect()
    ]
    assert sum(sizes) == 2000
    assert max(sizes) < 2 * 160


def test_slice_size_grows_to_respect_max_cuts(rows, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_CUTS", 10)
    sliced_df = slice_groups(rows, ["key"], ["id"], rows_per_slice=1)
    assert (
        0
        < sliced_df.filter(F.col(SLICE) > 0).select("key", SLICE).distinct().count()
        <= 10
    )
    assert sliced_df.count() == 6000


def test_slice_search_at_max_depth_can_be_planned_and_joined(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 1)
    df = spark.range(ordering.MAX_CUTS).withColumn("key", F.lit("hot"))
    numbered_df = ordering.with_row_number(df, ["key"], ["id"], "place")
    expected_df = spark.range(1, ordering.MAX_CUTS + 1).selectExpr(
        "id AS place", "id - 1 AS id"
    )
    assert numbered_df.join(expected_df, ["place", "id"]).count() == ordering.MAX_CUTS


def test_with_row_number_handles_empty_input(rows):
    assert (
        ordering.with_row_number(
            rows.filter("id < 0"), ["key"], ["id"], "place"
        ).count()
        == 0
    )
