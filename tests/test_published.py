"""Tests for writing and reading the viewer's JSON exports. All corrupt files are synthetic."""

import gzip
import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from straphanger.jobs import publish
from straphanger.sinks import published as writers
from straphanger.sources.published import Exports
from straphanger.sources.tables import create_dataframe
from tests.builders import (
    DAY,
    at,
    bus_trip,
    collect_column,
    read_visible_files,
    table,
    trip,
    write_files,
)
from tests.compare import assert_same_rows

NEXT_DAY = DAY + timedelta(1)


def load_json_files(directory):
    return {
        path: json.loads(gzip.decompress(content) if path.endswith(".gz") else content)
        for path, content in read_visible_files(directory).items()
    }


def daily_stops(spark, *rows):
    string_columns = dict.fromkeys(
        ["stop_id", "stop_name", "suburb", "latitude", "longitude"], "string"
    )
    rows_with_location = [(*row, None, "1.50", "2") for row in rows]
    return create_dataframe(
        spark, {"service_date": "date", **string_columns}, rows_with_location
    )


def test_export_trips_writes_tuple_layout_and_catalog(spark, tmp_path):
    rows = [
        trip(['É "x"'], [None], start_time=at("08:00"), trip_no=9),
        trip([], trip_name="first"),
    ]
    bus_df = table(spark, "stored_bus_trips", [bus_trip([40], trip_id="007")])
    publish.export_trips(table(spark, "stored_trips", rows), bus_df, str(tmp_path))

    files = load_json_files(tmp_path)
    datasets = ["bus_20240327.json.gz", "rail_20240327.json"]
    assert files["directory.json"] == {"./processed/volume-00001/": datasets}
    first_trip, second_trip = files["processed/volume-00001/rail_20240327.json"]
    assert (first_trip["TRIP_NAME"], first_trip["STOPS"]) == ("first", [])
    assert second_trip == {
        "TRIP_NAME": "1A",
        "LINE": "T1",
        "ORIG_STN": None,
        "DEST_STN": None,
        "TIME": "2024-03-27 08:00:00",
        "SEAT_CAPACITY": 80,
        "SEGMENT_DIRECTION": None,
        "STOPS": [[1, 'É "x"', "2024-03-27 08:00:00", None]],
    }
    (bus_record,) = files["processed/volume-00001/bus_20240327.json.gz"]
    assert (bus_record["TRIP_ID"], bus_record["PEAK_LOAD"]) == ("007", 40)
    assert bus_record["STOPS"] == [[1, "01", "08:00:00", "08:00:00", 40]]


def test_serialization_preserves_special_characters_in_stop_names(spark):
    stop_names = [
        '","load":1},{"seq":2',
        "}",
        "ends with,",
        "$1\\",
        "line\nbreaks\u2028",
    ]
    (row,) = writers.serialize_trips(
        table(spark, "stored_trips", [trip(stop_names)])
    ).collect()
    assert [stop[1] for stop in json.loads(row.record)["STOPS"]] == stop_names


def test_datasets_support_custom_feed_names(spark, tmp_path):
    trips_df = table(spark, "stored_trips", [trip("A")])
    bus_df = table(spark, "stored_bus_trips", [])
    feed_names = {"rail": "TRAIN"}
    publish.export_trips(trips_df, bus_df, str(tmp_path), feed_names)
    assert "processed/volume-00001/TRAIN_20240327.json" in read_visible_files(tmp_path)
    reader = Exports(spark, str(tmp_path), feed_names)
    assert collect_column(reader.trips().rows, "mode") == ["rail"]
    assert collect_column(reader.catalogs().rows, "mode") == ["rail"]


def test_large_dataset_is_split_into_volumes_and_overwritten_on_rerun(spark, tmp_path):
    def write_and_read(names, day):
        rows = [trip("A", trip_name=name, service_date=day) for name in names]
        records_df = writers.with_trip_index(
            writers.serialize_trips(table(spark, "stored_trips", rows))
        )
        written_datasets = writers.write_datasets(
            records_df, str(tmp_path), trips_per_volume=10
        )
        writers.update_catalog(spark, str(tmp_path), written_datasets)
        return Exports(spark, str(tmp_path)).trips().rows

    names = [f"trip {i}" for i in range(25)]
    assert (
        collect_column(
            write_and_read(names, DAY), "trip_name", "file_path", "trip_index"
        )
        == names
    )
    files = load_json_files(tmp_path)
    assert [
        len(files[path]) for path in files["volumes.json"]["rail_20240327.json"]
    ] == [10, 10, 5]

    write_and_read(["next day"], NEXT_DAY)
    assert collect_column(write_and_read(["again"], DAY), "trip_name") == [
        "again",
        "next day",
    ]
    assert len(load_json_files(tmp_path)["volumes.json"]["rail_20240327.json"]) == 1
    assert collect_column(
        Exports(spark, str(tmp_path)).catalogs().rows, "dataset_path", "date_rank"
    ) == [
        "./processed/volume-00001/rail_20240328.json",
        "./processed/volume-00001/rail_20240327.json",
    ]


def test_reader_rejects_corrupt_trip_files_and_loads_valid_ones(spark, tmp_path):
    valid_content = (
        '[{"TRIP_NAME": "NaN", "LINE": NaN, "STOPS": [[1.0, "\\u00c9", NaN, 20]]}]'
    )
    files = {
        "a b/rail_20240201.json": valid_content,
        "a b/rail_20240202.json": valid_content[:-3],
        "a b/rail_20240203.json": valid_content + " x",
        "a b/rail_20240204.json": "[]",
        "a b/rail_20240205.json": "",
        "a b/bus_20240206.json.gz": gzip.compress(valid_content.encode())[:30],
        "a b/rail_20240230.json": valid_content,
    }
    scan = Exports(spark, write_files(tmp_path, files)).trips()
    expected = [("NaN", None, [(1, "É", None, None, 20)])]
    assert_same_rows(scan.rows.select("trip_name", "line", "stops"), expected)
    assert dict(scan.rejects.collect()) == {
        "a b/rail_20240202.json": "invalid_json",
        "a b/rail_20240203.json": "invalid_json",
        "a b/rail_20240205.json": "unreadable_file",
        "a b/bus_20240206.json.gz": "unreadable_file",
    }


def test_reader_rejects_content_other_than_a_single_json_array(spark, tmp_path):
    suffixes = [
        ',"x":1',
        ',"x":[]',
        "}",
        "]",
        ",[]",
        '},"file":{"value":[{}]',
        " []",
        ",",
    ]
    payloads = [f"[{{}}]{suffix}" for suffix in suffixes] + [
        '{"TRIP_NAME": "1A"}',
        "[{},]",
        "null",
    ]
    files = {f"{i}/rail_20240201.json": payload for i, payload in enumerate(payloads)}
    scan = Exports(spark, write_files(tmp_path, files)).trips()
    assert scan.rows.isEmpty()
    assert dict(scan.rejects.collect()) == dict.fromkeys(files, "invalid_json")


def test_type_mismatches_become_null_without_dropping_trips(spark, tmp_path):
    trips = [
        {"STOPS": [5, [2, "B", None, 20]], "TRIP_NAME": "odd stop"},
        {"SEAT_CAPACITY": {"a": 1}, "STOPS": "none", "TRIP_NAME": "odd header"},
        7,
        {"TRIP_NAME": "sound", "SEAT_CAPACITY": 80, "STOPS": []},
    ]
    export_dir = write_files(tmp_path, {"_old/rail_20240201.json": json.dumps(trips)})
    assert_same_rows(
        Exports(spark, export_dir)
        .trips()
        .rows.select("trip_index", "trip_name", "capacity", "stops"),
        [
            (1, "odd stop", None, [(None,) * 5, (2, "B", None, None, 20)]),
            (2, "odd header", None, None),
            (3, None, None, None),
            (4, "sound", 80, []),
        ],
    )


def test_io_failure_raises_instead_of_skipping_file(spark, tmp_path):
    trips_df = table(spark, "stored_trips", [trip("A")])
    bus_df = table(spark, "stored_bus_trips", [])
    publish.export_trips(trips_df, bus_df, str(tmp_path))
    # Overwriting the file invalidates its sidecar checksum, so the file system read fails.
    write_files(tmp_path, {"processed/volume-00001/rail_20240327.json": "[{}]"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Exports(spark, str(tmp_path)).trips()


def test_reader_rejects_malformed_catalog(spark, tmp_path):
    scan = Exports(
        spark, write_files(tmp_path, {"a/directory.json": '{"./": ['})
    ).catalogs()
    assert_same_rows(scan.rejects, [("a/directory.json", "invalid_json")])


def test_unquoted_nan_at_end_of_large_file_is_parsed_as_null(spark, tmp_path):
    payload = json.dumps(
        [{"TRIP_NAME": 'N "NaN" \\'}] * 50_000 + [{"TRIP_NAME": float("nan")}]
    )
    trips_df = (
        Exports(spark, write_files(tmp_path, {"rail_20240201.json": payload}))
        .trips()
        .rows
    )
    assert_same_rows(
        trips_df.groupBy("trip_name").count(), [('N "NaN" \\', 50_000), (None, 1)]
    )


def test_duplicate_lookup_key_keeps_last_value(spark, tmp_path):
    files = {
        "stoplist.json": '{"01": ["old", "A", ["1", "2"]], "01": [NaN, "B", ["-3.50", NaN]]}',
        "busroutes.json": '{"007": "To City"}',
        "cut/busroutes.json": '{"007": "To Ci',
    }
    scan = Exports(spark, write_files(tmp_path, files)).lookups()
    assert_same_rows(
        scan.rows.drop("file_path"),
        [
            ("01", "stop", None, "B", "-3.50", None),
            ("007", "route", "To City", None, None, None),
        ],
    )
    assert collect_column(scan.rejects, "file_path") == ["cut/busroutes.json"]


def test_rerun_overwrites_route_list_even_with_empty_input(spark, tmp_path):
    schema = {"route": "string", "long_name": "string"}
    routes_df = create_dataframe(spark, schema, [("07", None), ("7", "X")])
    writers.write_route_list(routes_df, str(tmp_path))
    assert load_json_files(tmp_path) == {"busroutes.json": {"07": None, "7": "X"}}
    writers.write_route_list(routes_df.filter(F.lit(False)), str(tmp_path))
    assert load_json_files(tmp_path) == {"busroutes.json": {}}


def test_publishes_one_stop_list_per_day(spark, tmp_path):
    stops_df = daily_stops(spark, (DAY, "01", "A St"), (NEXT_DAY, "02", "B St"))
    publish.publish_daily_stop_lists(stops_df, [DAY, NEXT_DAY], str(tmp_path))
    publish.publish_daily_stop_lists(daily_stops(spark), [NEXT_DAY], str(tmp_path))
    assert load_json_files(tmp_path) == {
        "2024-03-27/stoplist.json": {"01": ["A St", None, ["1.50", "2"]]},
        "2024-03-28/stoplist.json": {},
    }


def test_stop_list_merge_keeps_latest_values_regardless_of_batch_order(spark, tmp_path):
    older_df = daily_stops(spark, (DAY, "01", "Old St"), (DAY, "02", "Closed St"))
    newer_df = daily_stops(spark, (NEXT_DAY, "01", None))
    for batch_df in (newer_df, older_df, older_df):
        publish.StopList(spark, str(tmp_path / "table")).merge(batch_df)

    stop_list = publish.StopList(spark, str(tmp_path / "table"))
    assert_same_rows(
        stop_list.read().select("stop_id", "stop_name", "first_seen", "last_seen"),
        [("01", None, DAY, NEXT_DAY), ("02", "Closed St", DAY, DAY)],
    )
    stop_list.publish(str(tmp_path / "export"))
    assert list(load_json_files(tmp_path / "export")["stoplist.json"]) == ["01", "02"]
