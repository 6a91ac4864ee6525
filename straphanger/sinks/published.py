"""Writers for the web viewer's JSON files: trip datasets, lookups and the catalog."""

import json
import posixpath
import re
from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger import published_layout as layout
from straphanger.days import Dataset
from straphanger.functions.names import map_name
from straphanger.operators.entries import conform_bus_trips, with_peak_load
from straphanger.operators.ordering import with_row_number
from straphanger.settings import BUS, FEED_NAMES, FeedNames
from straphanger.sinks.text_files import write_json_items
from straphanger.sources.tables import create_dataframe
from straphanger.storage import Storage

# Readers parse each file whole, so each day is split into volumes of at most this many trips.
TRIPS_PER_VOLUME = 100_000
_VOLUME_PREFIX = f"{layout.DATASET_FOLDER}/volume-"
_VOLUME_PATH = f"{_VOLUME_PREFIX}%05d/%s"

ARRAY_BRACKETS = ("[", "]")
OBJECT_BRACKETS = ("{", "}")

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def _serialize_stop_tuples(*fields: str) -> Column:
    """Serialize a trip's stops to JSON, with each stop as a tuple of ``fields``.

    Spark arrays cannot mix types, so stops are serialized as objects and the keys are stripped.
    A value cannot be mistaken for a key because quotes inside values are escaped.
    """
    stops_json = F.to_json(
        F.arrays_zip(*[f"stops.{field}" for field in fields]), _JSON_OPTIONS
    )
    pattern = ",".join(f'"{field}":(.*?)' for field in fields)
    replacement = ",".join(f"${group}" for group in range(1, len(fields) + 1))
    return F.regexp_replace(stops_json, rf"(?s)\{{{pattern}\}}", f"[{replacement}]")


def _dataset_name_column(feed_names: FeedNames, extension: str) -> Column:
    suffix = F.date_format("service_date", f"'_'yyyyMMdd'{extension}'")
    return F.concat(map_name(F.col("mode"), feed_names), suffix)


def format_dataset_name(dataset: Dataset, feed_names: FeedNames = FEED_NAMES) -> str:
    """Return the published file name for a mode and service date."""
    stem = Dataset(
        feed_names.get(dataset.mode, dataset.mode), dataset.service_date
    ).name
    return f"{stem}.json.gz" if dataset.mode == BUS else f"{stem}.json"


def _build_json_records(
    trips: DataFrame,
    json_keys: Mapping[str, str],
    stops: Column,
    dataset: Column,
    order: str,
) -> DataFrame:
    header = F.struct(*[F.col(column).alias(key) for column, key in json_keys.items()])
    prefix = F.regexp_replace(F.to_json(header, _JSON_OPTIONS), r"}\z", "")
    return trips.select(
        dataset.alias("dataset"),
        order,
        F.concat(prefix, F.lit(f',"{layout.STOPS_KEY}":'), stops, F.lit("}")).alias(
            "record"
        ),
    )


def serialize_trips(
    trips: DataFrame, feed_names: FeedNames = FEED_NAMES, order: str = "trip_no"
) -> DataFrame:
    """Serialize each rail-family trip to a JSON ``record``, with ``dataset`` and a sort column."""
    stops = _serialize_stop_tuples("seq", "stop", "call_time", "load")
    return _build_json_records(
        trips, layout.TRIP_KEYS, stops, _dataset_name_column(feed_names, ".json"), order
    )


def serialize_bus_trips(
    bus_trips: DataFrame, feed_names: FeedNames = FEED_NAMES, order: str = "trip_no"
) -> DataFrame:
    """Serialize each bus trip to a JSON ``record``, with ``dataset`` and a sort column."""
    trips = conform_bus_trips(with_peak_load(bus_trips))
    stops = _serialize_stop_tuples("seq", "stop", "sched_time", "actual_time", "load")
    return _build_json_records(
        trips,
        layout.BUS_TRIP_KEYS,
        stops,
        _dataset_name_column(feed_names, ".json.gz"),
        order,
    )


def _write_empty_files(
    spark: SparkSession,
    folder: str,
    paths: Collection[str],
    brackets: tuple[str, str],
    compression: str | None = None,
) -> None:
    if paths:
        empty_items = create_dataframe(
            spark, {"file_path": "string"}, [(path,) for path in paths]
        )
        empty_items = empty_items.withColumn("item", F.lit(""))
        write_json_items(empty_items, folder, ["item"], brackets, compression)


def with_trip_index(records: DataFrame, order: str = "trip_no") -> DataFrame:
    """Add ``trip_index``, the 1-based row number within each dataset, sorted by ``order``."""
    return with_row_number(records, ["dataset"], [order], "trip_index", "bigint")


def write_datasets(
    records: DataFrame,
    folder: str,
    compression: str | None = None,
    expected_datasets: Collection[str] = (),
    trips_per_volume: int = TRIPS_PER_VOLUME,
) -> list[str]:
    """Write each dataset as JSON arrays in ``trip_index`` order and return the paths written.

    Volume n is written to ``processed/volume-0000n/{dataset}``. Every volume except a dataset's
    last has exactly ``trips_per_volume`` trips. A dataset in ``expected_datasets`` with no records
    gets one empty volume.
    """
    volume = F.floor((F.col("trip_index") - 1) / trips_per_volume) + 1
    path = F.format_string(_VOLUME_PATH, volume, "dataset").alias("file_path")
    items = records.select(path, "trip_index", F.col("record").alias("item"))
    written_paths = write_json_items(
        items, folder, ["trip_index"], ARRAY_BRACKETS, compression
    )
    empty_paths = {_VOLUME_PATH % (1, name) for name in expected_datasets} - set(
        written_paths
    )
    _write_empty_files(
        records.sparkSession, folder, empty_paths, ARRAY_BRACKETS, compression
    )
    return sorted([*written_paths, *empty_paths])


def update_catalog(
    spark: SparkSession, folder: str, written_paths: Collection[str]
) -> None:
    """Add ``written_paths`` to the export catalog, replacing old entries for the same datasets.

    Also update the volume list, which maps each dataset to its volumes. Stale volumes left by
    earlier runs of the rewritten datasets are emptied.
    """
    storage = Storage(spark)
    catalog_path = f"{folder}/{layout.CATALOG_FILE}"
    old_catalog = json.loads(storage.read_text(catalog_path) or "{}")
    old_paths = {
        f"{parent}{name}".removeprefix("./")
        for parent, names in old_catalog.items()
        for name in names
    }
    replaced_names = set(map(posixpath.basename, written_paths))
    stale_paths = {
        path
        for path in old_paths - set(written_paths)
        if posixpath.basename(path) in replaced_names
    }

    pattern = f"{_VOLUME_PREFIX}[0-9]+"
    stale_volumes = {
        path for path in stale_paths if re.fullmatch(pattern, posixpath.dirname(path))
    }
    gzip_volumes = {path for path in stale_volumes if path.endswith(".gz")}
    _write_empty_files(spark, folder, gzip_volumes, ARRAY_BRACKETS, "gzip")
    _write_empty_files(spark, folder, stale_volumes - gzip_volumes, ARRAY_BRACKETS)

    catalog = defaultdict(list)
    volumes = defaultdict(list)
    for path in sorted((old_paths - stale_paths).union(written_paths)):
        parent, slash, name = path.rpartition("/")
        catalog[f"./{parent}{slash}"].append(name)
        volumes[name].append(path)
    storage.write_text(
        f"{folder}/{layout.VOLUME_LIST_FILE}", json.dumps(volumes, indent=1)
    )
    storage.write_text(catalog_path, json.dumps(catalog, indent=1))


def _write_json_objects(
    df: DataFrame, folder: str, key: str, value: Column, expected_paths: Collection[str]
) -> None:
    """Write one JSON object per ``file_path``, and ``{}`` for ``expected_paths`` with no rows."""
    entry_json = F.to_json(F.create_map(key, value))
    member = entry_json.substr(F.lit(2), F.length(entry_json) - 2)
    written_paths = write_json_items(
        df.withColumn("item", member), folder, [key], OBJECT_BRACKETS
    )
    _write_empty_files(
        df.sparkSession,
        folder,
        set(expected_paths) - set(written_paths),
        OBJECT_BRACKETS,
    )


def write_stop_lists(
    stops: DataFrame, folder: str, path: Column, expected_paths: Collection[str]
) -> None:
    """Write one JSON lookup per ``path``, from stop ID to ``[name, suburb, [latitude, longitude]]``.

    Each lookup has one entry per stop, so its size depends on the network, not the data volume.
    """
    elements = (F.col("stop_name"), F.col("suburb"), F.array("latitude", "longitude"))
    value = F.array(*[element.cast("variant") for element in elements])
    _write_json_objects(
        stops.withColumn("file_path", path), folder, "stop_id", value, expected_paths
    )


def write_route_list(routes: DataFrame, folder: str) -> None:
    """Write the JSON lookup from route to long name."""
    routes = routes.withColumn("file_path", F.lit(layout.ROUTE_LIST_FILE))
    _write_json_objects(
        routes, folder, "route", F.col("long_name"), [layout.ROUTE_LIST_FILE]
    )
