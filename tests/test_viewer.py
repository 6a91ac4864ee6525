"""End-to-end tests from raw files to viewer output. All input files are synthetic."""

import gzip
import json
from datetime import date

from straphanger import cli
from straphanger.days import Dataset, DateRange
from straphanger.jobs.publish import publish_landed_days
from straphanger.jobs.viewer import BoardRequest, audit_exports, load_boards
from straphanger.sources.published import Exports
from tests.builders import collect_column, read_visible_files, write_files
from tests.compare import assert_same_rows

LANDED_FILES = {
    "routes.txt": "route_short_name,route_type,route_long_name\nV7,700,To City",
    "s/rail/2024-05/rail_20240501.txt": "TRIP_NAME|NOTE\nB|All card types\nA|xAll card types\nC|",
    "s/rail/2024-05/rail_20240502.txt": "TRIP_NAME|NOTE\nC|Child",
    "s/bus/2024-05/bus_20240501.txt": (
        "ROUTE|TRIP_ID|TRANSIT_STOP|TRANSIT_STOP_DESCRIPTION|OCCUPANCY_RANGE\n"
        "V7|01|0042|0042 - A St, X|41-60"
    ),
}


def rail_trip(name, clock, load):
    return {"TRIP_NAME": name, "STOPS": [[1, "Ash", f"2024-05-01 {clock}", load]]}


def export(base_dir):
    rail_trips = list(map(rail_trip, "abc", ["08:00:00", "?", "09:00:00"], [20, 0, 20]))
    stops = [
        [1, "01", None, None, 60],
        [2, "02", None, None, 0],
        [3, "02", None, None, 0],
    ]
    bus_trips = [{"ROUTE": "v7", "CAPACITY": 50, "TIME": "25:00:00", "STOPS": stops}]
    catalog_entries = [
        "rail_20240501.json",
        "bus_20240501.json.gz",
        "ferry_20240501.json",
    ]
    files = {
        "e/directory.json": json.dumps(
            {"./p/": catalog_entries + ["rail_20240502.json"] * 2}
        ),
        "e/p/rail_20240501.json": json.dumps(rail_trips),
        "e/p/bus_20240501.json.gz": gzip.compress(json.dumps(bus_trips).encode()),
        "e/p/ferry_20240501.json": "[{",
        "e/p/rail_20240503.json": json.dumps(rail_trips),
        "e/stoplist.json": '{"01": ["A St", "NORTH END", ["1", "2"]]}',
        "e/busroutes.json": '{"V7": "To City"}',
    }
    return write_files(base_dir, files)


def published(folder):
    return {
        path: content
        for path, content in read_visible_files(folder).items()
        if ".json" in path
    }


def test_out_of_order_incremental_publish_matches_batch_publish(spark, tmp_path):
    landing_dir = write_files(tmp_path / "in", LANDED_FILES)
    days = DateRange.parse("20240501", "20240502")
    batch_result = publish_landed_days(
        spark, ["rail", "bus"], days, landing_dir, str(tmp_path / "all")
    )
    assert batch_result.report.missing == [Dataset("bus", days.end)]
    assert_same_rows(
        batch_result.records.drop("record"),
        [
            ("rail_20240501.json", 1, "A"),
            ("rail_20240501.json", 2, "B"),
            ("bus_20240501.json.gz", 1, "01"),
        ],
    )
    files = published(tmp_path / "all")
    assert json.loads(files["processed/volume-00001/rail_20240502.json"]) == []
    assert json.loads(files["2024-05-01/stoplist.json"]) == {
        "0042": ["A St", None, [None, None]]
    }

    for day in ("20240502", "20240501"):
        path_args = ["--input", landing_dir, "--output", str(tmp_path / "singly")]
        cli.main(["publish-days", day, day, "rail", "bus", *path_args])
    assert published(tmp_path / "singly") == files


def test_board_sorts_in_both_directions_and_reads_only_requested_dataset(
    spark, tmp_path
):
    board_key = "rail", date(2024, 5, 1), "Ash"
    requests = {
        "latest": BoardRequest(*board_key, ascending=False),
        "quietest": BoardRequest(*board_key, sort_by="peak_load"),
    }
    boards = load_boards(Exports(spark, export(tmp_path)), requests)
    assert collect_column(boards.rows, "trip_name", "request", "row_no") == [
        *"cab",
        *"bac",
    ]
    assert boards.rejects.isEmpty()


def test_route_board_shows_suburbs_and_reports_skipped_datasets(
    spark, tmp_path, capsys
):
    output_dir = str(tmp_path / "board")
    cli.main(
        ["board", "V7", "--exports", export(tmp_path / "exports"), "--save", output_dir]
    )
    columns = (
        "board",
        "line",
        "origin",
        "destination",
        "at_label",
        "peak_percent",
        "band",
    )
    expected = [("V7", "v7", "North End", None, "25:00:00", 120, "maroon")]
    assert_same_rows(spark.read.parquet(output_dir).select(*columns), expected)
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "passed over e/p/ferry_20240501.json: invalid_json",
        "passed over e/p/rail_20240502.json: absent_file",
    ]


def test_export_audit_detects_each_issue_type(spark, tmp_path):
    assert_same_rows(
        audit_exports(Exports(spark, export(tmp_path))),
        [
            ("e", "unreadable", "e/p/ferry_20240501.json", 1),
            ("e", "absent", "e/p/rail_20240502.json", 2),
            ("e", "unlisted", "e/p/rail_20240503.json", 1),
            ("e", "unknown_stop", "02", 2),
            ("e", "unknown_route", "v7", 1),
        ],
    )


def test_trip_command_looks_up_trip_by_mode_day_and_name(spark, tmp_path):
    store_args = ["--store", str(tmp_path / "store")]
    output_dir = str(tmp_path / "view")
    cli.main(
        [
            "day",
            "20240501",
            "bus",
            "--input",
            write_files(tmp_path / "in", LANDED_FILES),
            *store_args,
        ]
    )
    cli.main(
        [
            "trip",
            "01",
            "--mode",
            "bus",
            "--day",
            "20240501",
            *store_args,
            "--save",
            output_dir,
        ]
    )
    trip_df = spark.read.parquet(output_dir).select(
        "line", "capacity", "stop_name", "delta", "chart_load"
    )
    assert_same_rows(trip_df, [("V7", 0, "A St", -40, 40.0)])
