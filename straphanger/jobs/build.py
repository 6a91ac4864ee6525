"""Jobs that build the trip store from extracts: daily runs, backfills and resumable backfills."""

import json
import logging
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.days import (
    ALL_DAYS,
    Dataset,
    DateRange,
    DateRangesByMode,
    group_dates_by_mode,
    parse_day,
)
from straphanger.landing_layout import DEFAULT_LAYOUT, LandingLayout
from straphanger.operators import assembly, cleaning, dimensions
from straphanger.operators.entries import with_peak_load
from straphanger.session import run_jobs_concurrently
from straphanger.settings import BUS, DEFAULT_RULES, MODES, CleaningRules
from straphanger.sinks.partitioned import PartitionedTable
from straphanger.sinks.trip_store import DATASET_COLUMNS, TripStore
from straphanger.sources.delimited import ScanResult
from straphanger.sources.extracts import ExtractSource, open_extracts
from straphanger.sources.lookups import Lookups
from straphanger.sources.schemas import to_ddl
from straphanger.sources.tables import create_dataframe
from straphanger.storage import Storage

logger = logging.getLogger(__name__)

DAYS_PER_COMMIT = 32

# Allow for skew: one day may hold this fraction of the rows, however many days are in the batch.
BUSIEST_DAY_SHARE = 1 / 3

_REJECT_COLUMNS = {
    **DATASET_COLUMNS,
    "file_path": "string",
    "reason": "string",
    "line_text": "string",
    "occurrences": "bigint",
}


def clean_calls(
    mode: str, raw_df: DataFrame, lookups: Lookups, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned stop calls from the raw extract rows of any mode."""
    if mode == BUS:
        return cleaning.bus_calls(raw_df, lookups.gtfs_routes, rules)
    return cleaning.clean_rail_family_calls(mode, raw_df, rules)


def build_trips(
    mode: str,
    raw_df: DataFrame,
    lookups: Lookups,
    rules: CleaningRules = DEFAULT_RULES,
    buckets_per_day: int | None = None,
) -> DataFrame:
    """Build nested trips from the raw extract rows of any mode."""
    calls_df = clean_calls(mode, raw_df, lookups, rules)
    if mode == BUS:
        return assembly.bus_trips(calls_df, buckets_per_day)
    return assembly.build_rail_family_trips(
        mode, calls_df, lookups.line_codes, buckets_per_day
    )


@dataclass(frozen=True)
class BuildReport:
    """The datasets that a run ``built``, and the requested datasets with a ``missing`` extract.

    ``absent_columns`` maps a built dataset to the columns missing from any of its files.
    """

    built: list[Dataset]
    missing: list[Dataset]
    absent_columns: dict[Dataset, list[str]] = field(default_factory=dict)


class BackfillCheckpoint:
    """Persists which datasets a resumable backfill has completed, and in which run."""

    def __init__(self, store: TripStore):
        self._store = store
        self._storage = Storage(store.spark)
        self._path = f"{store.folder}/completed.json"

    def read(self) -> dict[Dataset, int]:
        """Return the run number for each completed dataset."""
        entries = json.loads(self._storage.read_text(self._path) or "[]")
        return {
            Dataset(mode, date.fromisoformat(day)): run_no
            for mode, day, run_no in entries
        }

    def record(self, datasets: Collection[Dataset], run_no: int) -> None:
        """Mark ``datasets`` as fully written by run ``run_no``."""
        completed = self.read() | dict.fromkeys(datasets, run_no)
        entries = [
            (mode, day.isoformat(), run)
            for (mode, day), run in sorted(completed.items())
        ]
        self._storage.write_text(self._path, json.dumps(entries))

    def report(self) -> DataFrame:
        """Return each completed dataset with ``written_by_run`` and its stored totals."""
        rows = [(*dataset, run_no) for dataset, run_no in self.read().items()]
        schema = DATASET_COLUMNS | {"written_by_run": "int"}
        completed_df = create_dataframe(self._store.spark, schema, rows)
        totals_df = self._store.totals(*DATASET_COLUMNS)
        return completed_df.join(totals_df, list(DATASET_COLUMNS), "left").fillna(0)


@dataclass(frozen=True)
class TripBuild:
    """Builds trips from ``extracts`` into ``store``, fully overwriting each dataset it builds.

    A file missing a required column produces no trips. To avoid losing a stored day to such a
    file, the build fails before writing unless ``may_empty_days`` is set. With ``keeps_stops``,
    each day's bus stops are also stored.
    """

    extracts: ExtractSource
    lookups: Lookups
    store: TripStore
    rules: CleaningRules = DEFAULT_RULES
    may_empty_days: bool = False
    keeps_stops: bool = False

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        lookup_dir: str | None = None,
        layout: LandingLayout = DEFAULT_LAYOUT,
        rules: CleaningRules = DEFAULT_RULES,
        **options: bool,
    ) -> "TripBuild":
        """Create a job for raw or archived extracts. ``lookup_dir`` defaults to ``input_dir``."""
        extracts = open_extracts(spark, input_dir, layout)
        lookups = Lookups(spark, lookup_dir or input_dir)
        return cls(extracts, lookups, TripStore(spark, output_dir), rules, **options)

    def trips(self, mode: str, days: Collection[date]) -> DataFrame:
        """Return the nested trips for a mode on ``days`` without storing them."""
        return self._build(mode, self._read(mode, days), days)

    def process_day(self, day: date, modes: Collection[str]) -> BuildReport:
        """Build one day. Nothing is written unless every requested mode has an extract for it."""
        report = self._take_stock(dict.fromkeys(modes, DateRange(day, day)))
        if report.missing:
            missing_names = ", ".join(dataset.name for dataset in report.missing)
            raise FileNotFoundError(f"no extract found for {missing_names}")
        return replace(report, absent_columns=self._store(report.built))

    def backfill(self, date_ranges: DateRangesByMode) -> BuildReport:
        """Build a date range per mode in one job. Days without an extract are reported."""
        report = self._take_stock(date_ranges)
        for dataset in report.missing:
            logger.warning("no extract found for %s", dataset.name)
        Storage(self.store.spark).make_folder(self.store.folder)
        return replace(report, absent_columns=self._store(report.built))

    def rebuild_all(self) -> list[Dataset]:
        """Build every dataset that has an extract. Stored days without one are left unchanged."""
        datasets = sorted(self._available(ALL_DAYS))
        self._store(datasets)
        return datasets

    def resume(
        self,
        date_ranges: DateRangesByMode = ALL_DAYS,
        run_no: int | None = None,
        days_per_commit: int = DAYS_PER_COMMIT,
    ) -> list[Dataset]:
        """Build and return the datasets that are not yet in the checkpoint.

        Days are checkpointed only after their trips are stored, so a partially written day is
        rebuilt. After an interruption, at most ``days_per_commit`` days are reprocessed.
        """
        checkpoint = BackfillCheckpoint(self.store)
        completed = checkpoint.read()
        run_no = run_no or max(completed.values(), default=0) + 1
        pending = sorted(self._available(date_ranges) - completed.keys())
        days = sorted({dataset.service_date for dataset in pending})
        for start in range(0, len(days), days_per_commit):
            batch_days = set(days[start : start + days_per_commit])
            batch = [
                dataset for dataset in pending if dataset.service_date in batch_days
            ]
            self._store(batch)
            checkpoint.record(batch, run_no)
        return pending

    def store_stop_events(self, date_ranges: DateRangesByMode = ALL_DAYS) -> DataFrame:
        """Write the stop calls of all modes to one flat table in the store, and return it."""
        datasets = self._available(date_ranges)
        dates_by_mode = group_dates_by_mode(datasets)
        raw_by_mode = {
            mode: self._read(mode, dates_by_mode.get(mode, ())).rows
            for mode in date_ranges
        }
        calls_by_mode = {
            mode: clean_calls(mode, raw_by_mode[mode], self.lookups, self.rules)
            for mode in date_ranges
        }
        event_dfs = (
            [assembly.build_bus_events(calls_by_mode.pop(BUS))]
            if BUS in calls_by_mode
            else []
        )
        if calls_by_mode:
            event_dfs.append(
                assembly.build_rail_family_events(
                    calls_by_mode, self.lookups.line_codes
                )
            )
        all_events_df = reduce(DataFrame.union, event_dfs)
        table = self._side_table("stop_events")
        table.replace(all_events_df, datasets)
        return table.read(all_events_df.schema)

    def rejected_lines(self) -> DataFrame:
        """Return the quarantined lines of processed extracts, with file and rejection reason."""
        return self._side_table("rejected_lines").read(to_ddl(_REJECT_COLUMNS))

    def _available(self, date_ranges: DateRangesByMode) -> set[Dataset]:
        if not date_ranges or not set(date_ranges) <= set(MODES):
            raise ValueError(
                f"choose one or more of {', '.join(MODES)}, not {list(date_ranges)}"
            )
        return self.extracts.available(date_ranges)

    def _take_stock(self, date_ranges: DateRangesByMode) -> BuildReport:
        available = self._available(date_ranges)
        requested = {
            Dataset(mode, day)
            for mode, date_range in date_ranges.items()
            for day in date_range.days()
        }
        return BuildReport(
            built=sorted(available), missing=sorted(requested - available)
        )

    def _read(self, mode: str, days: Collection[date]) -> ScanResult:
        return self.extracts.read(mode, days, self.rules)

    def _build(self, mode: str, scan: ScanResult, days: Collection[date]) -> DataFrame:
        """Build trips partitioned by day, so that nesting and writing share one shuffle."""
        shuffle_partitions = int(
            self.store.spark.conf.get("spark.sql.shuffle.partitions")
        )
        buckets_per_day = math.ceil(
            shuffle_partitions * max(1 / max(len(days), 1), BUSIEST_DAY_SHARE)
        )
        return build_trips(mode, scan.rows, self.lookups, self.rules, buckets_per_day)

    def _store(self, datasets: Collection[Dataset]) -> dict[Dataset, list[str]]:
        """Build and store datasets, and return the columns missing from their files."""
        spark = self.store.spark
        dates_by_mode = group_dates_by_mode(datasets)
        read_jobs = [
            partial(self._read, mode, days) for mode, days in dates_by_mode.items()
        ]
        scans = dict(zip(dates_by_mode, run_jobs_concurrently(spark, *read_jobs)))
        missing_columns = self._check_columns(scans)
        trips_by_mode = {
            mode: self._build(mode, scan, dates_by_mode[mode])
            for mode, scan in scans.items()
        }
        run_jobs_concurrently(
            spark,
            partial(self.store.replace, trips_by_mode, datasets),
            partial(self._store_stops, scans, datasets),
            partial(self._quarantine, scans, datasets),
        )
        return missing_columns

    def _check_columns(
        self, scans: Mapping[str, ScanResult]
    ) -> dict[Dataset, list[str]]:
        missing_columns = {}
        for mode, scan in scans.items():
            for day, missing_sets in scan.absent_columns.items():
                dataset = Dataset(mode, day)
                missing_columns[dataset] = sorted(frozenset.union(*missing_sets))
                lacks_required = any(
                    cleaning.drops_all_rows(mode, columns, self.rules)
                    for columns in missing_sets
                )
                if (
                    lacks_required
                    and not self.may_empty_days
                    and self.store.has(dataset)
                ):
                    column_names = ", ".join(missing_columns[dataset])
                    raise ValueError(
                        f"{dataset.name} would lose its trips: a file lacks {column_names}"
                    )
        return missing_columns

    def _store_stops(
        self, scans: Mapping[str, ScanResult], datasets: Collection[Dataset]
    ) -> None:
        if self.keeps_stops and BUS in scans:
            bus_df = cleaning.clean_public_bus_rows(
                scans[BUS].rows, self.lookups.gtfs_routes, self.rules
            )
            self.store.replace_bus_stops(dimensions.daily_stops(bus_df), datasets)

    def _quarantine(
        self, scans: Mapping[str, ScanResult], datasets: Collection[Dataset]
    ) -> None:
        reject_dfs = [
            scan.rejects.withColumn("mode", F.lit(mode))
            for mode, scan in scans.items()
            if scan.rejects is not None
        ]
        if reject_dfs:
            all_rejects_df = reduce(DataFrame.union, reject_dfs).withColumnRenamed(
                "file_date", "service_date"
            )
            self._side_table("rejected_lines").replace(all_rejects_df, datasets)

    def _side_table(self, name: str) -> PartitionedTable:
        table_dir = f"{self.store.folder}/{name}"
        return PartitionedTable(self.store.spark, table_dir, list(DATASET_COLUMNS))


def process_service_day(
    spark: SparkSession,
    day: str,
    modes: Collection[str],
    input_dir: str,
    output_dir: str,
) -> BuildReport:
    """Build and store the trips of one ``yyyyMMdd`` day for the requested modes."""
    return TripBuild.from_folders(spark, input_dir, output_dir).process_day(
        parse_day(day), modes
    )


def backfill(
    spark: SparkSession, date_ranges: DateRangesByMode, input_dir: str, output_dir: str
) -> BuildReport:
    """Build and store trips for each mode's date range, skipping days without an extract."""
    return TripBuild.from_folders(spark, input_dir, output_dir).backfill(date_ranges)


def import_trips(
    trips_df: DataFrame, bus_trips_df: DataFrame, store: TripStore
) -> None:
    """Import trips built by another system into the store, using the display name as the key."""
    keyed_trips_df = with_peak_load(trips_df).withColumn("trip_key", F.col("trip_name"))
    run_jobs_concurrently(
        store.spark,
        partial(store.replace_trips, keyed_trips_df),
        partial(store.replace_bus_trips, with_peak_load(bus_trips_df)),
    )
