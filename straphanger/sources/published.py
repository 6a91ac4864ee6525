"""Readers for published JSON: daily trip arrays, stop and route lookups, and their catalogs."""

import posixpath
import re
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from straphanger import published_layout as layout
from straphanger.days import parse_day
from straphanger.functions.arrays import prevent_inlining, last_of
from straphanger.functions.names import map_name
from straphanger.functions.parsing import parse_int
from straphanger.functions.times import parse_compact_date, service_date_label
from straphanger.settings import BUS, FEED_NAMES, MODE_LABELS, FeedNames
from straphanger.sources.delimited import ScanResult
from straphanger.sources.json_files import (
    JSON_ARRAY,
    JSON_OBJECT,
    parse_json_strict,
    read_json_files,
)
from straphanger.sources.tables import create_dataframe
from straphanger.storage import Storage


def _file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def resolve_catalog_relative_path(path: Column) -> Column:
    """Resolve ``path`` relative to the parent directory of ``catalog_path``."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        should_pop = (segment == "..") & (last_of(acc) != "..")
        parent = F.slice(acc, 1, F.size(acc) - 1)
        return F.when(should_pop, parent).otherwise(F.array_append(acc, segment))

    raw_segments = F.split(
        F.concat(F.regexp_replace("catalog_path", "[^/]+$", ""), path), "/"
    )
    segments = F.filter(raw_segments, lambda segment: ~segment.isin("", "."))
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def _modes_by_feed(feed_names: FeedNames) -> dict[str, str]:
    return {feed: mode for mode, feed in (FEED_NAMES | dict(feed_names)).items()}


def _dataset_pattern(feed_names: FeedNames) -> str:
    return (
        rf"({'|'.join(map(re.escape, _modes_by_feed(feed_names)))})_([0-9]{{8}})\.json"
    )


def _with_dataset_columns(
    df: DataFrame, name: Column, feed_names: FeedNames
) -> DataFrame:
    """Add ``mode`` and ``service_date`` from the first match in ``name``; drop unparsed rows."""
    modes = _modes_by_feed(feed_names)
    pattern = _dataset_pattern(feed_names)
    return (
        df.withColumn("mode", map_name(F.regexp_extract(name, pattern, 1), modes))
        .withColumn(
            "service_date", parse_compact_date(F.regexp_extract(name, pattern, 2))
        )
        .filter(F.col("service_date").isNotNull())
    )


def _parse_lenient_int(text: Column) -> Column:
    """Parse an integer, even if it was exported as a float because its column contained nulls."""
    return parse_int(F.regexp_replace(text, r"\.0+$", ""))


def _parse_trips(json_df: DataFrame) -> DataFrame:
    """Parse each JSON ``value`` into a nested trip. Fields with the wrong type become null."""
    keys = {
        *layout.TRIP_KEYS.values(),
        *layout.BUS_TRIP_KEYS.values(),
        layout.STOPS_KEY,
    }
    parsed = F.from_json("value", ", ".join(f"{key} string" for key in sorted(keys)))
    trip, is_bus = F.col("trip"), F.col("mode") == BUS

    def get_field(name: str) -> Column:
        bus_value, non_bus_value = (
            trip[key_map[name]] if name in key_map else F.lit(None)
            for key_map in (layout.BUS_TRIP_KEYS, layout.TRIP_KEYS)
        )
        return F.when(is_bus, bus_value).otherwise(non_bus_value)

    def parse_stop(values: Column) -> Column:
        # Bus tuples have the scheduled time at index 2, which shifts later fields by one.
        offset = is_bus.cast("int")
        return F.struct(
            _parse_lenient_int(F.get(values, 0)).alias("seq"),
            F.get(values, 1).alias("stop"),
            F.when(is_bus, F.get(values, 2)).alias("sched_time"),
            F.get(values, offset + 2).alias("actual_time"),
            _parse_lenient_int(F.get(values, offset + 3)).alias("load"),
        )

    stops = trip[layout.STOPS_KEY]
    per_element = F.transform(
        F.from_json(stops, JSON_ARRAY), lambda x: F.from_json(x, JSON_ARRAY)
    )
    stop_tuples = F.coalesce(F.from_json(stops, f"array<{JSON_ARRAY}>"), per_element)
    string_columns = (
        "trip_name",
        "line",
        "direction",
        "origin",
        "destination",
        "start_time",
    )
    return json_df.withColumn("trip", prevent_inlining(parsed)).select(
        "file_path",
        (F.col("index") + 1).alias("trip_index"),
        "mode",
        "service_date",
        *[get_field(name).alias(name) for name in string_columns],
        _parse_lenient_int(get_field("capacity")).alias("capacity"),
        get_field("depot").alias("depot"),
        get_field("bus_type").alias("bus_type"),
        F.transform(stop_tuples, parse_stop).alias("stops"),
    )


def _parse_lookups(json_df: DataFrame) -> DataFrame:
    is_stop = _file_name() == layout.STOP_LIST_FILE
    return (
        json_df.groupBy("file_path", F.col("key").alias("lookup_id"))
        .agg(F.max_by("value", "index").alias("value"))
        .withColumn(
            "stop", F.from_json(F.when(is_stop, F.col("value")), "array<string>")
        )
        .withColumn("place", F.from_json(F.get("stop", 2), "array<string>"))
        .select(
            "file_path",
            "lookup_id",
            F.when(is_stop, "stop").otherwise("route").alias("kind"),
            F.when(is_stop, F.get("stop", 0)).otherwise(F.col("value")).alias("name"),
            F.get("stop", 1).alias("suburb"),
            F.get("place", 0).alias("latitude"),
            F.get("place", 1).alias("longitude"),
        )
    )


def _parse_catalog_entries(folders: DataFrame, feed_names: FeedNames) -> DataFrame:
    names = F.explode(F.from_json("value", JSON_ARRAY))
    entries = folders.withColumn("name", names).withColumn(
        "dataset_path", F.concat("key", "name")
    )
    # Each window partition is bounded by one catalog file, which was already parsed as a whole.
    recency_window = Window.partitionBy("file_path", "mode").orderBy(
        F.desc("service_date"), "dataset_path"
    )
    return _with_dataset_columns(entries, F.col("dataset_path"), feed_names).select(
        F.col("file_path").alias("catalog_path"),
        "mode",
        F.row_number().over(recency_window).alias("date_rank"),
        "dataset_path",
        "service_date",
        map_name(F.col("mode"), MODE_LABELS).alias("mode_label"),
        service_date_label(F.col("service_date")).alias("date_label"),
    )


class Exports:
    """Reader for the published files under ``folder``, which may contain multiple exports.

    Invalid files are reported as rejects instead of failing the read. ``include_paths`` restricts
    a read to the given paths, and no other files are opened.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feed_names: FeedNames = FEED_NAMES
    ):
        self.spark = spark
        self._feed_names = feed_names
        self._dataset_name = re.compile(rf"{_dataset_pattern(feed_names)}(\.gz)?")
        self._files = Storage(spark).list_files(folder)

    def file_paths(self) -> DataFrame:
        """Return every ``file_path`` with an ``is_dataset`` flag based on its file name."""
        rows = [
            (path, self._is_dataset(posixpath.basename(path))) for path in self._files
        ]
        return create_dataframe(
            self.spark, {"file_path": "string", "is_dataset": "boolean"}, rows
        )

    def catalogs(self) -> ScanResult:
        """Read each catalog's dataset entries with labels, ranked newest first within each mode."""
        files = self._named(lambda name: name == layout.CATALOG_FILE)
        scan = read_json_files(self.spark, files, JSON_OBJECT, nan_is_null=False)
        return ScanResult(
            _parse_catalog_entries(scan.rows, self._feed_names), scan.rejects
        )

    def trips(self, include_paths: Collection[str] | None = None) -> ScanResult:
        """Read typed, nested trips from files named ``{feed}_{yyyyMMdd}.json`` or ``.json.gz``."""
        scan = read_json_files(
            self.spark, self._named(self._is_dataset, include_paths), JSON_ARRAY
        )
        json_df = _with_dataset_columns(scan.rows, _file_name(), self._feed_names)
        return ScanResult(_parse_trips(json_df), scan.rejects)

    def lookups(self, include_paths: Collection[str] | None = None) -> ScanResult:
        """Read stop and route lookups as one row per file and key, keeping the last duplicate."""
        names = (layout.STOP_LIST_FILE, layout.ROUTE_LIST_FILE)
        files = self._named(lambda name: name in names, include_paths)
        scan = read_json_files(self.spark, files, JSON_OBJECT)
        return ScanResult(_parse_lookups(scan.rows), scan.rejects)

    def _named(
        self,
        name_filter: Callable[[str], bool],
        include_paths: Collection[str] | None = None,
    ) -> dict[str, str]:
        paths = (
            self._files
            if include_paths is None
            else sorted(self._files.keys() & include_paths)
        )
        return {
            path: self._files[path]
            for path in paths
            if name_filter(posixpath.basename(path))
        }

    def _is_dataset(self, name: str) -> bool:
        match = self._dataset_name.fullmatch(name)
        try:
            return bool(match and parse_day(match[2]))
        except ValueError:
            return False


def parse_catalogs(
    documents: DataFrame, feed_names: FeedNames = FEED_NAMES
) -> DataFrame:
    """Parse catalogs from ``file_path`` and ``body`` columns, like :meth:`Exports.catalogs`."""
    catalogs = documents.filter(_file_name() == layout.CATALOG_FILE)
    folders = F.explode(parse_json_strict(F.col("body"), JSON_OBJECT))
    return _parse_catalog_entries(catalogs.select("file_path", folders), feed_names)


def service_date_menu(catalogs: DataFrame) -> DataFrame:
    """Return each mode's distinct published dates, ranked newest first, with listing counts."""
    grouped = catalogs.groupBy("mode", "mode_label", "service_date", "date_label")
    menu_rank = F.row_number().over(
        Window.partitionBy("mode").orderBy(F.desc("service_date"))
    )
    return grouped.agg(F.count("*").alias("listings"), menu_rank.alias("menu_rank"))
