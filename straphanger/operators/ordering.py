"""Order within groups that may be far too large for one task.

A plain window sends a whole group to one task, and one hub station, trunk route or landed file
can hold a large share of all rows. Here a narrow scan first finds such groups, and they are cut
into slices of consecutive rows that are sorted side by side. What a slice must know of the others,
such as how many rows precede it, is summarised per slice and joined back. The rows themselves are
shuffled once, as for a plain window.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from straphanger.functions.arrays import prevent_inlining
from straphanger.scratch import materialise

SLICE = "slice"
ROWS_PER_SLICE = 100_000

# Each cut is chosen from this many sampled rows, which keeps slices close to their intended size.
SAMPLES_PER_CUT = 16

# The cuts are broadcast, so their number is bounded. Data that would need more gets longer slices.
MAX_CUTS = 65_535

Order = Sequence[Column | str]


def nulls_last(name: str) -> list[Column]:
    """Ascending sort keys for a column, with its nulls at the end."""
    return [F.col(name).isNull(), F.col(name)]


def directional_sort_keys(
    rows: DataFrame, name: str, ascending: bool = True
) -> list[Column]:
    """Ascending sort keys that put a column in either direction, with its nulls at the end.

    Slices are cut by comparing whole keys, so a falling order is made of reversed values.
    """
    value = F.col(name)
    data_type = rows.schema[name].dataType
    if ascending:
        return nulls_last(name)
    if isinstance(data_type, NumericType):
        reverse = (
            F.bitwise_not(value) if isinstance(data_type, IntegralType) else -value
        )
    else:
        digits = F.translate(
            F.hex(value.cast("string")), "0123456789ABCDEF", "FEDCBA9876543210"
        )
        # The last mark puts a text after all those that begin with it.
        reverse = F.concat(digits, F.lit("Z"))
    return [value.isNull(), reverse]


def sort_key(order: Order) -> Column:
    """One value that compares as the ascending columns of ``order`` do."""
    columns = [F.col(column) if isinstance(column, str) else column for column in order]
    return F.struct(
        *[column.alias(f"key_{index}") for index, column in enumerate(columns)]
    )


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Grouping keys behind their hash, for windows and aggregates that sort their input.

    A sort compares just the first key as a number, and the others one by one where that ties.
    """
    return [F.xxhash64(*keys), *keys]


def get_first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, *columns: str
) -> DataFrame:
    """``columns`` of each group's first row, nulls included. Groups shrink before the shuffle."""
    first = F.min_by(F.struct(*columns), sort_key(order))
    return (
        rows.groupBy(*hash_prefixed_keys(keys))
        .agg(first.alias("first"))
        .select(*keys, "first.*")
    )


def _compute_slice_boundaries(
    keyed: DataFrame, rows_per_slice: int
) -> tuple[DataFrame | None, int]:
    """The sorted keys at which each large group is cut, and the most cuts that one group has."""
    samples_per_cut = min(SAMPLES_PER_CUT, rows_per_slice)
    is_sampled = F.pmod("_draw", rows_per_slice // samples_per_cut) == 0
    samples = keyed.filter(is_sampled).select("_group", "_key").persist()
    try:
        sizes = samples.groupBy("_group").count()
        total, largest = sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
        stride = max(samples_per_cut, math.ceil(total / MAX_CUTS))
        if largest < stride:
            return None, 0
        sample_no = F.row_number().over(Window.partitionBy("_group").orderBy("_key"))
        cuts = (
            samples.withColumn("is_cut", sample_no % stride == 0)
            .filter("is_cut")
            .groupBy("_group")
            .agg(F.sort_array(F.collect_list("_key")).alias("_cuts"))
        )
        return (
            keyed.sparkSession.createDataFrame(cuts.toArrow(), cuts.schema),
            largest // stride,
        )
    finally:
        samples.unpersist()


def _slice_if_large(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    rows_per_slice: int,
    sample_by: str | None,
) -> DataFrame | None:
    """``rows`` with their ``slice``, or ``None`` if no group is large enough to be cut."""
    keyed = rows.withColumns({"_group": F.xxhash64(*keys), "_key": sort_key(order)})
    draw = F.xxhash64(sample_by) if sample_by else F.xxhash64("_group", "_key")
    cuts, most_cuts = _compute_slice_boundaries(
        keyed.withColumn("_draw", draw), rows_per_slice
    )
    if cuts is None:
        return None
    sliced = keyed.join(F.broadcast(cuts.withColumn(SLICE, F.lit(0))), "_group", "left")
    # A binary search for the number of cuts before the row, unrolled to stay in generated code.
    for power in reversed(range(most_cuts.bit_length())):
        further = F.col(SLICE) + 2**power
        is_past = F.get("_cuts", further - 1) < F.col("_key")
        sliced = sliced.withColumn(
            SLICE, F.when(is_past, further).otherwise(F.col(SLICE))
        )
    # Inlined into a later join key, the search would triple in size with every step.
    return sliced.select(*rows.columns, prevent_inlining(F.col(SLICE)).alias(SLICE))


def slice_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    rows_per_slice: int | None = None,
    sample_by: str | None = None,
) -> DataFrame:
    """Add ``slice``, which counts from 0 and rises with ``order`` within each group.

    Cuts come from a hash of the rows, so a retried task puts each row in the same slice again.
    Slices are only about ``rows_per_slice`` long. Where sizes show, use :func:`number_rows`.
    """
    sliced = _slice_if_large(
        rows, keys, order, rows_per_slice or ROWS_PER_SLICE, sample_by
    )
    return (
        rows.withColumn(SLICE, F.lit(0))
        if sliced is None
        else sliced.fillna({SLICE: 0})
    )


class SlicedWindow:
    """Window functions over ``keys`` and ``order`` that spread a large group over many tasks.

    Ask for the expressions that are needed, then hand them to :meth:`with_columns`. The rows are
    scanned more than once, so they must be deterministic, and materialised if they are costly.

    ``sample_by`` may name a stored column that is all but unique within a group, such as the trip
    of an entry. The first scan then draws its sample before any entries are unpacked.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Order,
        sample_by: str | None = None,
    ):
        self._rows = rows
        self._keys = keys
        self._order = order
        self._sliced = _slice_if_large(rows, keys, order, ROWS_PER_SLICE, sample_by)
        self._slice_keys = hash_prefixed_keys(
            keys if self._sliced is None else [*keys, SLICE]
        )
        self._in_slice = Window.partitionBy(*self._slice_keys).orderBy(*order)
        self._slices = Window.partitionBy(*keys).orderBy(SLICE)
        self._summaries: dict[str, Column] = {}

    def _from_other_slices(self, summary: Column) -> Column:
        """A value computed across the slices of a large group. Null in a group left whole."""
        if self._sliced is None:
            return F.lit(None)
        name = f"_summary_{len(self._summaries)}"
        self._summaries[name] = summary
        return F.col(name)

    def row_number(self) -> Column:
        """The row's place in its group, counting from 1."""
        earlier = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        offset = self._from_other_slices(F.sum(F.count("*")).over(earlier))
        return F.coalesce(offset, F.lit(0)) + F.row_number().over(self._in_slice)

    def previous(self, *columns: str) -> Column:
        """``columns`` of the row before, as a struct. Null for the first row of a group."""
        row = F.struct(*columns)
        last_in_slice = F.max_by(row, sort_key(self._order))
        before_slice = self._from_other_slices(F.lag(last_in_slice).over(self._slices))
        return F.coalesce(F.lag(row).over(self._in_slice), before_slice)

    def latest(self, value: Column) -> Column:
        """The last non-null ``value`` up to and including the row."""
        earlier = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        last_in_slice = F.max_by(
            value, F.when(value.isNotNull(), sort_key(self._order))
        )
        before_slice = self._from_other_slices(
            F.last(last_in_slice, True).over(earlier)
        )
        so_far = self._in_slice.rowsBetween(Window.unboundedPreceding, 0)
        return F.coalesce(F.last(value, True).over(so_far), before_slice)

    def minimum_per(self, name: str, value: Column) -> Column:
        """The smallest non-null ``value`` among the group's rows that agree in column ``name``."""
        in_slice = F.min(value).over(Window.partitionBy(*self._slice_keys, name))
        if self._sliced is None:
            return in_slice
        subgroup = F.struct(*self._keys, name).alias("_subgroup")
        label = f"_minimum_{len(self._sliced.columns)}"
        cut = self._sliced.filter(F.col(SLICE).isNotNull())
        minima = materialise(cut.groupBy(subgroup).agg(F.min(value).alias(label)))
        joined = self._sliced.select("*", subgroup).join(minima, "_subgroup", "left")
        self._sliced = joined.drop("_subgroup")
        return F.coalesce(label, in_slice)

    def minimum(self, value: Column) -> Column:
        """The smallest non-null ``value`` in the whole group."""
        whole = (Window.unboundedPreceding, Window.unboundedFollowing)
        of_slices = F.min(F.min(value)).over(self._slices.rowsBetween(*whole))
        in_slice = F.min(value).over(self._in_slice.rowsBetween(*whole))
        return F.coalesce(self._from_other_slices(of_slices), in_slice)

    def with_columns(self, **columns: Column) -> DataFrame:
        """The rows with ``columns`` added or replaced."""
        if self._sliced is None:
            return self._rows.withColumns(columns)
        # Structs are equal when their null fields agree, so groups with a null key match too.
        slice_id = F.struct(*self._keys, SLICE).alias("_slice_id")
        summaries = (
            self._sliced.filter(F.col(SLICE).isNotNull())
            .groupBy(*self._keys, SLICE)
            .agg(*[summary.alias(name) for name, summary in self._summaries.items()])
            .select(slice_id, *self._summaries)
        )
        # Only groups that were cut have summaries, so there are at most two for every cut.
        return (
            self._sliced.select("*", slice_id)
            .join(F.broadcast(summaries), "_slice_id", "left")
            .withColumns(columns)
            .select(*dict.fromkeys([*self._rows.columns, *columns]))
        )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    data_type: str = "int",
    sample_by: str | None = None,
) -> DataFrame:
    """Add ``name``, which counts from 1 within each group, however large the group is."""
    window = SlicedWindow(rows, keys, order, sample_by)
    return window.with_columns(**{name: window.row_number().cast(data_type)})
