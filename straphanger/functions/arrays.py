"""Expressions over arrays such as a trip's entries. They are evaluated per row, with no shuffle."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CombineFunction = Callable[[Column, Column], Column]


def following(values: Column, after_last: float | None = None) -> Column:
    """Return the next value (lead) for each element, using ``after_last`` for the last."""
    return F.slice(F.array_append(values, F.lit(after_last)), 2, F.size(values))


def preceding(values: Column, before_first: float | None = None) -> Column:
    """Return the previous value (lag) for each element, using ``before_first`` for the first."""
    return F.slice(F.array_prepend(values, F.lit(before_first)), 1, F.size(values))


def first_of(values: Column) -> Column:
    """Return the first element, or null for an empty array."""
    return F.try_element_at(values, F.lit(1))


def last_of(values: Column) -> Column:
    """Return the last element, or null for an empty array."""
    return F.try_element_at(values, F.lit(-1))


def slice_after(values: Column, position: Column) -> Column:
    """Return the elements after the 1-based ``position``."""
    return F.slice(values, position + 1, F.size(values))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _floor_log2(number: Column) -> Column:
    return F.octet_length(F.bin(number)) - 1


def _powers_of_two(values: Column) -> Column:
    """Return the powers of two up to the array's length."""
    exponents = F.sequence(F.lit(0), _floor_log2(F.array_size(values)))
    return F.transform(
        exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
    )


def _combine_with_lag(
    values: Column, offset: Column, combine: CombineFunction
) -> Column:
    """Combine each element with the one ``offset`` positions before it, if there is one."""

    def combine_element(value: Column, index: Column) -> Column:
        return F.when(index < offset, value).otherwise(
            combine(values[index - offset], value)
        )

    return F.transform(values, combine_element)


def prefix_scan(values: Column, combine: CombineFunction) -> Column:
    """Compute an inclusive prefix scan using the associative function ``combine``.

    The offset doubles on each pass, for O(n log n) work in total. Appending one result at a time
    would copy the array n times.
    """

    def scan(elements: Column) -> Column:
        return F.aggregate(
            _powers_of_two(elements),
            elements,
            lambda acc, offset: _combine_with_lag(acc, offset, combine),
        )

    return let(values, scan)


def running_totals(values: Column, element_type: str = "bigint") -> Column:
    """Return the inclusive cumulative sum at each element."""
    return prefix_scan(values.cast(f"array<{element_type}>"), operator.add)


def build_sparse_table(values: Column) -> Column:
    """Build a sparse table: level k holds the maximum of the 2**k elements ending at each index."""

    def append_level(levels: Column, offset: Column) -> Column:
        next_level = let(
            last_of(levels), lambda level: _combine_with_lag(level, offset, F.greatest)
        )
        return F.concat(levels, F.array(next_level))

    return F.aggregate(_powers_of_two(values), F.array(values), append_level)


def range_max(sparse_table: Column, start: Column, end: Column) -> Column:
    """Return the maximum of an inclusive, 1-based range in O(1). See :func:`build_sparse_table`."""
    level = _floor_log2(end - start + 1)
    width = F.call_function("shiftleft", F.lit(1), level)
    return F.greatest(
        sparse_table[level][start + width - 2], sparse_table[level][end - 1]
    )


def first_positions(values: Column) -> Column:
    """Map each element to the position of its first occurrence. Duplicates are found by sorting."""
    positions = F.slice(F.sequence(F.lit(1), F.size(values)), 1, F.size(values))

    def fill_first_positions(sorted_pairs: Column) -> Column:
        def get_position_if_first(pair: Column, index: Column) -> Column:
            is_duplicate = (index > 0) & pair["value"].eqNullSafe(
                F.get(sorted_pairs, index - 1)["value"]
            )
            return F.when(~is_duplicate, pair["position"])

        group_starts = F.transform(sorted_pairs, get_position_if_first)
        forward_filled = prefix_scan(
            group_starts, lambda previous, current: F.coalesce(current, previous)
        )
        return F.sort_array(
            F.arrays_zip(sorted_pairs["position"], forward_filled.alias("first"))
        )["first"]

    pairs = F.sort_array(
        F.arrays_zip(values.alias("value"), positions.alias("position"))
    )
    has_duplicates = F.size(F.array_distinct(values)) < F.size(values)
    return F.when(has_duplicates, let(pairs, fill_first_positions)).otherwise(positions)


def mean_of(values: Column) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    non_null_values = F.array_compact(values)
    total = F.aggregate(non_null_values, F.lit(0.0), lambda acc, value: acc + value)
    return F.try_divide(total, F.size(non_null_values))


def peak_of(loads: Column) -> Column:
    """Return the maximum load, or 0 if there are no non-null loads."""
    return F.coalesce(F.array_max(loads), F.lit(0))


def fingerprint(values: Column) -> Column:
    """Hash an array or struct to a 32-byte SHA-256 key that is cheaper to shuffle."""
    return F.unhex(F.sha2(F.to_json(values), 256))


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters and joins reuse the computed column.

    The optimiser inlines a column's expression into each filter or join key that references it, so
    an expensive expression is evaluated repeatedly. It cannot inline through a generator.
    """
    return F.explode(F.array(value))
