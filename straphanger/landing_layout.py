"""Path conventions for daily extracts in the landing zone. A *feed* is a mode's name in paths."""

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from straphanger.days import DateRange, parse_day
from straphanger.functions.times import parse_compact_date
from straphanger.settings import FeedNames


def landing_path(sender: Column, feed: Column, day: Column) -> Column:
    """Build an extract's landing path: ``{sender}/{feed}/{yyyy-MM}/{feed}_{yyyyMMdd}.txt``."""
    file_name = F.concat(feed, F.date_format(day, "'_'yyyyMMdd'.txt'"))
    return F.concat_ws("/", sender, feed, F.date_format(day, "yyyy-MM"), file_name)


def parse_extract_date_string(path: str, feed: str) -> str | None:
    """Return the eight-digit date in a ``feed`` extract's name, or ``None`` for other files."""
    match = re.fullmatch(rf"(?:.*/)?{re.escape(feed)}_([0-9]{{8}})\.txt", path)
    return match[1] if match else None


def parse_extract_date(path: str, feed: str) -> date | None:
    """Return the date of a ``feed`` extract, or ``None`` for other files and invalid dates."""
    try:
        return parse_day(parse_extract_date_string(path, feed) or "")
    except ValueError:
        return None


def file_date() -> Column:
    """Parse the extract date from the ``file_path`` column."""
    return parse_compact_date(F.regexp_extract("file_path", r"_([0-9]{8})\.txt$", 1))


@dataclass(frozen=True)
class LandingLayout:
    """Directory layout of a landing zone.

    ``feed_names`` overrides a mode's feed name, which defaults to the mode itself. If ``is_flat``
    is set, extracts are in the root directory instead of sender and month subdirectories. When
    senders conflict on a trip, ``senders_first`` take precedence in order, then the rest by name.
    """

    feed_names: FeedNames = field(default_factory=dict)
    is_flat: bool = False
    senders_first: Sequence[str] = ()

    def feed(self, mode: str) -> str:
        """Return the feed name used for ``mode`` in directory and file names."""
        return self.feed_names.get(mode, mode)

    def search_pattern(self, mode: str, date_range: DateRange) -> str:
        """Return a glob that covers a date range's extracts and prunes most other months."""
        if self.is_flat:
            return f"{self.feed(mode)}_*"
        month_prefix = os.path.commonprefix(
            [f"{date_range.start:%Y-%m}", f"{date_range.end:%Y-%m}"]
        )
        return f"*/{self.feed(mode)}/{month_prefix}*"

    def filed_day(self, path: str, mode: str) -> date | None:
        """Return the extract date if ``path`` matches the layout for ``mode``, else ``None``."""
        day = parse_extract_date(path, self.feed(mode))
        if day is None:
            return None
        folders = path.split("/")[:-1]
        matches_layout = (
            not folders
            if self.is_flat
            else folders[1:] == [self.feed(mode), f"{day:%Y-%m}"]
        )
        return day if matches_layout else None

    def precedence(self, path: str) -> tuple[int, str]:
        """Return a sort key that orders files by sender priority (highest first), then by path."""
        sender = path.partition("/")[0]
        preferred = self.senders_first
        return preferred.index(sender) if sender in preferred else len(preferred), path


DEFAULT_LAYOUT = LandingLayout()
