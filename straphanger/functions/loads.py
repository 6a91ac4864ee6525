"""Expressions that parse passenger loads from occupancy bands and grade them against capacity."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from straphanger.functions.parsing import regexp_full_match
from straphanger.settings import DOUBLE_CAPACITY_LINES

# Extracts report occupancy in bands 20 passengers wide. The lowest band maps to a load of 0.
BAND_WIDTH = 20
LOWEST_BAND = "0-20"

# Crowding grades: one for zero load, three bounded by load factor, and one for anything higher.
EMPTY_GRADE = "grey"
GRADE_UPPER_BOUNDS = {"green": 0.25, "darkorange": 0.5, "red": 0.75}
CROWDED_GRADE = "maroon"
GRADES = (EMPTY_GRADE, *GRADE_UPPER_BOUNDS, CROWDED_GRADE)


def is_well_formed_band(band: Column) -> Column:
    """Check whether a band is exactly two unsigned integers separated by a dash."""
    return regexp_full_match(band, "[0-9]+-[0-9]+")


def occupancy_floor(band: Column) -> Column:
    """Convert a band to a load: ``0-20`` gives 0 and ``21-40`` gives 20. Null if unparseable."""
    lower_text = F.substring_index(band, "-", 1)
    lower_bound = F.when(
        regexp_full_match(lower_text, "[0-9]+"), lower_text.try_cast("int")
    )
    return lower_bound - (lower_bound > 0).cast("int")


def effective_capacity(
    line: Column, capacity: Column, doubled: Sequence[str] = DOUBLE_CAPACITY_LINES
) -> Column:
    """Return the capacity used to grade a rail, light rail or ferry load."""
    return capacity.cast("bigint") * F.when(line.isin(*doubled), 2).otherwise(1)


def load_band(load: Column, capacity: Column) -> Column:
    """Return the crowding grade of a load. With capacity 0, any non-negative load is crowded."""
    signed_infinity = F.when(load < 0, float("-inf")).when(load >= 0, float("inf"))
    load_factor = F.when(capacity == 0, signed_infinity).otherwise(
        F.try_divide(load, capacity)
    )
    grade = F.when(load_factor == 0, EMPTY_GRADE)
    for name, upper_bound in GRADE_UPPER_BOUNDS.items():
        grade = grade.when(load_factor <= upper_bound, name)
    return grade.when(load_factor.isNotNull(), CROWDED_GRADE)


def delta_band(delta: Column, capacity: Column) -> Column:
    """Grade a change in load on a scale where zero change maps to half of capacity."""
    return load_band(delta + capacity / 2, capacity)


def is_crowded(load: Column, capacity: Column) -> Column:
    """Check whether a load is in the top grade. False if either input is null or capacity is 0."""
    threshold = max(GRADE_UPPER_BOUNDS.values())
    return F.coalesce((capacity > 0) & (load > capacity * threshold), F.lit(False))


def load_percentage(load: Column, capacity: Column) -> Column:
    """Return load as a floored percentage of capacity (may exceed 100). Zero load is always 0."""
    percent = F.floor(F.try_divide(load.cast("bigint") * 100, capacity))
    return F.when(load == 0, 0).otherwise(percent.try_cast("int"))


def load_label(load: Column) -> Column:
    """Format a load for display. 0 is shown as its band, since the vehicle may not be empty."""
    return F.when(load == 0, LOWEST_BAND).otherwise(load.cast("string"))


def delta_label(delta: Column) -> Column:
    """Format a change in load for display, prefixing increases with a plus sign."""
    return F.concat(F.when(delta > 0, "+").otherwise(""), delta.cast("string"))
