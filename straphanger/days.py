"""Service dates, ranges and filters that identify the data jobs build, overwrite and resume."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straphanger.settings import BUS, MODES


def parse_day(text: str) -> date:
    """Parse a ``yyyyMMdd`` date, raising ``ValueError`` for other formats and invalid dates."""
    if not re.fullmatch("[0-9]{8}", text):
        raise ValueError(f"{text!r} is not a day in yyyyMMdd form")
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real day: {error}") from error


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a non-null column's distinct dates, sorted. Low cardinality keeps this small."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. A reversed range is empty."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: str, end: str) -> "DateRange":
        """Build a range from two ``yyyyMMdd`` strings."""
        return cls(parse_day(start), parse_day(end))

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def days(self) -> list[date]:
        """Return every date in the range, in order."""
        num_days = (self.end - self.start).days + 1
        return [self.start + timedelta(offset) for offset in range(num_days)]


# The requested date range for each mode.
DateRangesByMode = Mapping[str, DateRange]

ALL_DAYS: DateRangesByMode = dict.fromkeys(
    MODES, DateRange(date(1900, 1, 1), date(9999, 1, 1))
)


class Dataset(NamedTuple):
    """A (mode, service date) key, the unit in which extracts arrive and trips are stored."""

    mode: str
    service_date: date

    @property
    def name(self) -> str:
        """The stem of the dataset's file names, such as ``rail_20240327``."""
        return f"{self.mode}_{self.service_date:%Y%m%d}"


def group_dates_by_mode(datasets: Iterable[Dataset]) -> dict[str, list[date]]:
    """Return the sorted service dates for each mode in ``datasets``."""
    dates_by_mode = defaultdict(list)
    for mode, day in sorted(datasets):
        dates_by_mode[mode].append(day)
    return dict(dates_by_mode)


@dataclass(frozen=True)
class TripChoice:
    """A filter on mode, service date and trip name. ``None`` matches any value."""

    mode: str | None = None
    day: date | None = None
    trip_name: str | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df``. Partition pruning applies to tables partitioned by mode or date.

        Data without a ``mode`` column is treated as bus data, where ``trip_id`` is the trip name.
        """
        mode_col = F.col("mode") if "mode" in df.columns else F.lit(BUS)
        name_col = F.col("trip_id" if "trip_id" in df.columns else "trip_name")
        filters = (
            (mode_col, self.mode),
            (F.col("service_date"), self.day),
            (name_col, self.trip_name),
        )
        for column, value in filters:
            if value is not None:
                df = df.filter(column == value)
        return df


ALL_TRIPS = TripChoice()
