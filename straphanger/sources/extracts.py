"""Sources for daily extracts: raw text files from data providers, or archived Parquet tables.

Both sources return a mode's columns plus ``file_date`` and ``src_pos``, so the jobs that build
trips can use either.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.days import Dataset, DateRange, DateRangesByMode
from straphanger.landing_layout import (
    DEFAULT_LAYOUT,
    LandingLayout,
    parse_extract_date,
    file_date,
)
from straphanger.operators.ordering import nulls_last, sort_key
from straphanger.session import run_jobs_concurrently
from straphanger.settings import MODES, RAIL, CleaningRules
from straphanger.sources.delimited import (
    NULL_TOKENS,
    ScanResult,
    absent_columns,
    read_pipe_separated,
)
from straphanger.sources.schemas import EXTRACT_COLUMNS
from straphanger.sources.tables import Tables, create_dataframe
from straphanger.sources.text_files import FileParts, TextFiles, find_files

logger = logging.getLogger(__name__)


def _get_absent_columns_by_day(
    files: TextFiles, mode: str
) -> dict[date, list[frozenset[str]]]:
    """Return the distinct sets of missing columns for each date.

    The size of the collected result is bounded by the number of dates and by the schema.
    """
    missing_df = (
        files.headers.withColumn("absent", absent_columns(EXTRACT_COLUMNS[mode]))
        .filter(F.size("absent") > 0)
        .groupBy(file_date(), "absent")
        .agg(F.min("file_path"))
    )
    missing_by_day = defaultdict(list)
    for day, missing_columns, path in missing_df.collect():
        logger.warning(
            "%s lacks %s, which will be null", path, ", ".join(missing_columns)
        )
        missing_by_day[day].append(frozenset(missing_columns))
    return dict(missing_by_day)


def scan_files(
    files: TextFiles,
    mode: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    containing: str | None = None,
) -> ScanResult:
    """Read one mode's extracts, adding ``file_date`` from the file name to rows and rejects."""
    read = partial(
        read_pipe_separated, files, EXTRACT_COLUMNS[mode], null_tokens, containing
    )
    scan, missing_by_day = run_jobs_concurrently(
        files.headers.sparkSession,
        partial(read, file_date=file_date()),
        partial(_get_absent_columns_by_day, files, mode),
    )
    return replace(scan, absent_columns=missing_by_day)


def scan_extracts(
    spark: SparkSession, folder: str, mode: str, numbered: bool = False
) -> ScanResult:
    """Recursively read all extracts for ``mode`` under ``folder``."""
    all_files = find_files(spark, folder).items()
    extracts = {
        path: uris for path, uris in all_files if parse_extract_date(path, mode)
    }
    return scan_files(TextFiles(spark, extracts, numbered), mode)


class ExtractSource(Protocol):
    """A source of daily extracts."""

    def available(self, date_ranges: DateRangesByMode) -> set[Dataset]:
        """Return the datasets that have an extract within each mode's date range."""

    def read(
        self, mode: str, days: Collection[date], rules: CleaningRules | None = None
    ) -> ScanResult:
        """Read the current contents of a mode's extracts for ``days``.

        Implementations may filter out rail rows in which no field contains ``rules.card_total``,
        and must do so if ``rules.card_total_in_any_field`` is set.
        """


@dataclass(frozen=True)
class ParquetExtractSource:
    """Extracts stored as one Parquet table per mode."""

    tables: Tables

    def available(self, date_ranges: DateRangesByMode) -> set[Dataset]:
        date_dfs = [
            self.tables.calls(mode)
            .filter(F.col("file_date").between(date_range.start, date_range.end))
            .select(F.lit(mode).alias("mode"), "file_date")
            for mode, date_range in date_ranges.items()
            if self.tables.has(f"{mode}_calls")
        ]
        rows = (
            reduce(DataFrame.union, date_dfs).distinct().collect() if date_dfs else []
        )
        return {Dataset(*row) for row in rows}

    def read(
        self, mode: str, days: Collection[date], rules: CleaningRules | None = None
    ) -> ScanResult:
        df = self.tables.calls(mode).filter(F.col("file_date").isin(sorted(days)))
        if mode == RAIL and rules and rules.card_total_in_any_field:
            df = df.filter(
                F.concat_ws("|", *EXTRACT_COLUMNS[RAIL]).contains(rules.card_total)
            )
        return ScanResult(df)


@dataclass(frozen=True)
class RawExtractSource:
    """Pipe-separated extracts under ``folder``, combining rows from all data providers.

    When providers conflict, the layout determines precedence. An optional ``ranks`` table, such as
    an arrival log, overrides it. That table has one ``rank`` per ``file_path``, or per
    ``file_path`` and ``line_no`` if deliveries overlapped. Unranked rows sort last.
    """

    spark: SparkSession
    folder: str
    layout: LandingLayout = DEFAULT_LAYOUT
    null_tokens: tuple[str, ...] = NULL_TOKENS
    ranks: DataFrame | None = None

    def available(self, date_ranges: DateRangesByMode) -> set[Dataset]:
        return {
            Dataset(mode, day)
            for mode, date_range in date_ranges.items()
            for day in self._deliveries(mode, date_range)
        }

    def read(
        self, mode: str, days: Collection[date], rules: CleaningRules | None = None
    ) -> ScanResult:
        files_by_day = (
            self._deliveries(mode, DateRange(min(days), max(days))) if days else {}
        )
        extracts = {
            path: uris
            for day in days
            for path, uris in files_by_day.get(day, {}).items()
        }
        sorted_extracts = {
            path: extracts[path]
            for path in sorted(extracts, key=self.layout.precedence)
        }
        join_keys = [] if self.ranks is None else self.ranks.drop("rank").columns
        files = TextFiles(self.spark, sorted_extracts, numbered="line_no" in join_keys)
        required_text = rules.card_total if rules and mode == RAIL else None
        scan = scan_files(files, mode, self.null_tokens, required_text)
        if not join_keys:
            return scan
        src_pos = sort_key([*nulls_last("rank"), "src_pos"])
        ranked_df = scan.rows.join(self.ranks, join_keys, "left").withColumn(
            "src_pos", src_pos
        )
        return replace(scan, rows=ranked_df.drop("rank"))

    def file_paths(self) -> DataFrame:
        """Return the ``file_path`` of every file in the landing folder, including non-extracts."""
        paths = [(path,) for path in find_files(self.spark, self.folder)]
        return create_dataframe(self.spark, {"file_path": "string"}, paths)

    def _deliveries(self, mode: str, date_range: DateRange) -> dict[date, FileParts]:
        files_by_day: dict[date, dict] = {}
        pattern = self.layout.search_pattern(mode, date_range)
        for path, uris in find_files(self.spark, self.folder, pattern).items():
            day = self.layout.filed_day(path, mode)
            if day and day in date_range:
                files_by_day.setdefault(day, {})[path] = uris
        return files_by_day


def open_extracts(
    spark: SparkSession, folder: str, layout: LandingLayout = DEFAULT_LAYOUT
) -> ExtractSource:
    """Return a Parquet source if ``folder`` has extract tables, otherwise a raw file source."""
    tables = Tables(spark, folder)
    if any(tables.has(f"{mode}_calls") for mode in MODES):
        return ParquetExtractSource(tables)
    return RawExtractSource(spark, folder, layout)
