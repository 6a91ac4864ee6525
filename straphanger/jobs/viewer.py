"""Web viewer jobs: load boards from published exports, audit exports and show individual trips."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.days import TripChoice
from straphanger.functions.loads import load_band, load_percentage
from straphanger.functions.names import direction_label
from straphanger.functions.times import parse_timestamp
from straphanger.operators.boards import get_station_visits, with_terminal_suburbs
from straphanger.operators.entries import with_graded_capacity, with_peak_load
from straphanger.operators.ordering import with_row_number, directional_sort_keys
from straphanger.operators.profiles import build_trip_view
from straphanger.published_layout import STOP_LIST_FILE
from straphanger.scratch import materialise
from straphanger.session import run_jobs_concurrently
from straphanger.settings import BUS
from straphanger.sinks.trip_store import TripStore
from straphanger.sources.delimited import ScanResult
from straphanger.sources.published import Exports, resolve_catalog_relative_path

_BOARD_KEY = ("file_path", "mode", "service_date", "board")
_POSITION_COLUMNS = ("trip_index", "position")


@dataclass(frozen=True)
class BoardRequest:
    """Filters and sort order for a board query. ``board`` is a station or bus route.

    A filter set to ``None`` matches all values.
    """

    mode: str | None = None
    day: date | None = None
    board: str | None = None
    sort_by: str = "at_label"
    ascending: bool = True


def _resolve_catalog_paths(catalogs: ScanResult) -> DataFrame:
    return catalogs.rows.withColumn(
        "file_path", resolve_catalog_relative_path(F.col("dataset_path"))
    )


def _build_board_rows(trips_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Build one row per call for station boards and one row per trip for bus route boards."""

    def with_call_time(entry: Column) -> Column:
        return entry.withField("call_time", parse_timestamp(entry["actual_time"]))

    def select_output(
        df: DataFrame, capacity_column: str, percent: Column
    ) -> DataFrame:
        return df.select(
            *_BOARD_KEY,
            *_POSITION_COLUMNS,
            "trip_name",
            "line",
            direction_label(F.col("direction")).alias("direction_label"),
            "origin",
            "destination",
            "at_label",
            "peak_load",
            percent.cast("int").alias("peak_percent"),
            load_band(F.col("peak_load"), F.col(capacity_column)).alias("band"),
        )

    trips_df = trips_df.fillna({"capacity": 0})
    is_bus = F.col("mode") == BUS
    non_bus_df = trips_df.filter(~is_bus).withColumn(
        "stops", F.transform("stops", with_call_time)
    )
    visits_df = get_station_visits(with_graded_capacity(non_bus_df)).withColumnRenamed(
        "station", "board"
    )

    bus_df = trips_df.filter(is_bus & F.col("line").isNotNull()).drop(
        "origin", "destination"
    )
    bus_runs_df = with_terminal_suburbs(
        with_peak_load(bus_df), stops_df, ["stop_list"]
    ).withColumns(
        {
            "board": F.upper("line"),
            "position": F.lit(1),
            "at_label": F.col("start_time"),
        }
    )
    percent = load_percentage(F.col("peak_load"), F.col("capacity"))
    return select_output(visits_df, "graded_capacity", F.lit(None)).union(
        select_output(bus_runs_df, "capacity", percent)
    )


def _execute_board_request(
    name: str, request: BoardRequest, df: DataFrame, files_df: DataFrame
) -> DataFrame:
    df = df.join(files_df, "file_path", "left_semi")
    if request.board is not None:
        raw_board = F.lit(request.board)
        normalised_board = F.when(F.col("mode") == BUS, F.upper(raw_board)).otherwise(
            raw_board
        )
        df = df.filter(F.col("board") == normalised_board)
    sort_keys = [
        *directional_sort_keys(df, request.sort_by, request.ascending),
        *_POSITION_COLUMNS,
    ]
    numbered_df = with_row_number(df, ["file_path", "board"], sort_keys, "row_no")
    detail_columns = df.drop(*_BOARD_KEY).columns
    return numbered_df.select(
        F.lit(name).alias("request"), *_BOARD_KEY, "row_no", *detail_columns
    )


def load_boards(reader: Exports, requests: Mapping[str, BoardRequest]) -> ScanResult:
    """Load the sorted boards for each named request from the datasets listed in the catalogs.

    Only the requested datasets are read. Bus suburbs come from the stop list in the catalog's
    directory. Nulls sort last, and ties are broken by trip and position. Requested files that are
    missing or unreadable are returned as rejects.
    """
    catalogs = reader.catalogs()
    stop_list_path = F.when(
        F.col("mode") == BUS, resolve_catalog_relative_path(F.lit(STOP_LIST_FILE))
    )
    catalog_df = materialise(
        _resolve_catalog_paths(catalogs).withColumn("stop_list", stop_list_path)
    )
    files_by_request = {
        name: TripChoice(req.mode, req.day).of(catalog_df)
        for name, req in requests.items()
    }
    requested_df = reduce(DataFrame.union, files_by_request.values()).groupBy(
        "file_path"
    )
    requested_df = requested_df.agg(F.min("stop_list").alias("stop_list"))
    files_df = reader.file_paths()

    # Readers need the paths on the driver. The result is no larger than the existing file listing.
    existing_paths = (
        requested_df.join(files_df, "file_path", "left_semi").toArrow().to_pydict()
    )
    trips, lookups = run_jobs_concurrently(
        reader.spark,
        partial(reader.trips, existing_paths["file_path"]),
        partial(reader.lookups, existing_paths["stop_list"]),
    )
    stops_df = lookups.rows.withColumnsRenamed(
        {"file_path": "stop_list", "lookup_id": "stop_id"}
    )
    boards_df = materialise(
        _build_board_rows(trips.rows.join(requested_df, "file_path"), stops_df)
    )
    results = [
        _execute_board_request(name, req, boards_df, files_by_request[name])
        for name, req in requests.items()
    ]

    missing_df = requested_df.join(files_df, "file_path", "left_anti")
    rejects = [scan.rejects for scan in (catalogs, trips, lookups)]
    rejects.append(missing_df.select("file_path", F.lit("absent_file")))
    return ScanResult(
        reduce(DataFrame.union, results), reduce(DataFrame.union, rejects)
    )


def audit_exports(reader: Exports) -> DataFrame:
    """Count integrity errors that would break the viewer, by export, ``fault`` and ``subject``.

    Each top-level directory is an export. File errors are ``unreadable``, ``absent`` (in a catalog
    but missing) and ``unlisted`` (a dataset in no catalog). ``unknown_stop`` and ``unknown_route``
    flag bus references that are missing from the export's lookups.
    """

    def count_subjects(
        df: DataFrame, subject: str | Column, path_column: str = "file_path"
    ) -> DataFrame:
        export_folder = F.substring_index(path_column, "/", 1).alias("export_folder")
        subjects_df = df.filter(F.col(path_column).contains("/")).select(
            export_folder, subject
        )
        non_null_df = subjects_df.toDF("export_folder", "subject").dropna()
        return non_null_df.groupBy(*non_null_df.columns).agg(
            F.count("*").alias("occurrences")
        )

    def find_unmatched(references_df: DataFrame, kind: str) -> DataFrame:
        lookup_keys_df = count_subjects(
            lookups.rows.filter(F.col("kind") == kind), "lookup_id"
        )
        return references_df.join(
            lookup_keys_df, ["export_folder", "subject"], "left_anti"
        )

    scans = run_jobs_concurrently(
        reader.spark, reader.catalogs, reader.trips, reader.lookups
    )
    catalogs, trips, lookups = scans
    files_df = reader.file_paths()
    catalog_df = _resolve_catalog_paths(catalogs)
    missing_df = catalog_df.join(files_df, "file_path", "left_anti")
    unlisted_df = files_df.filter("is_dataset").join(
        catalog_df, "file_path", "left_anti"
    )
    bus_df = trips.rows.filter(F.col("mode") == BUS)
    faults = {
        "unreadable": count_subjects(
            reduce(DataFrame.union, [scan.rejects for scan in scans]), "file_path"
        ),
        "absent": count_subjects(missing_df, "file_path", path_column="catalog_path"),
        "unlisted": count_subjects(unlisted_df, "file_path"),
        "unknown_stop": find_unmatched(
            count_subjects(bus_df, F.explode("stops.stop")), "stop"
        ),
        "unknown_route": find_unmatched(count_subjects(bus_df, "line"), "route"),
    }
    fault_dfs = [df.withColumn("fault", F.lit(fault)) for fault, df in faults.items()]
    report_df = reduce(DataFrame.union, fault_dfs)
    return report_df.select("export_folder", "fault", "subject", "occurrences")


def show_trips(store: TripStore, trip_filter: TripChoice) -> DataFrame:
    """Return each matching trip's header, stop table and chart values. Other days are not read."""
    stops_df = replace(trip_filter, trip_name=None).of(store.bus_stops())
    return build_trip_view(
        trip_filter.of(store.trips()), trip_filter.of(store.bus_trips()), stops_df
    )
