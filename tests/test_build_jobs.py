import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from straphanger import cli
from straphanger.days import Dataset, DateRange
from straphanger.jobs import build
from straphanger.jobs.build import BackfillCheckpoint, TripBuild
from straphanger.settings import DEFAULT_LINE_CODES
from straphanger.sinks.trip_store import TripStore
from straphanger.sources.lookups import Lookups
from tests.builders import collect_column, read_visible_files, write_files
from tests.compare import assert_same_rows

MAY_PERIODS = {"rail": DateRange.parse("20240501", "20240504")}

LOOKUP_FILES = {
    "line_codes.csv": 'line_name,line_code\n"Hills, Inner Line",T1\n',
    "routes.txt": "route_short_name,route_type,route_long_name\n007,700,To City\n",
}


def make_rail_file(day, *trips, card_type="All card types"):
    lines = [f"{name}|{card_type}|Hills, Inner Line|Ash|21-40" for name in trips]
    header = "TRIP_NAME|CARD_TYPE|TRIP_ZONE|ACT_STOP_STN|OCCUPANCY_RANGE"
    return {f"sender/rail/2024-05/rail_202405{day:02}.txt": "\n".join([header, *lines])}


@pytest.fixture
def landing(tmp_path):
    extracts = (
        make_rail_file(1, "1A", "1B")
        | make_rail_file(2, "2A")
        | make_rail_file(4, "4A")
    )
    write_files(tmp_path / "landing", LOOKUP_FILES | extracts)
    return tmp_path / "landing"


@pytest.fixture
def store(spark, tmp_path):
    return TripStore(spark, str(tmp_path / "store"))


def make_job(landing, store):
    return TripBuild.from_folders(store.spark, str(landing), store.folder)


def test_backfill_reports_missing_days_and_continues(spark, landing, store, caplog):
    report = build.backfill(spark, MAY_PERIODS, str(landing), store.folder)
    assert report.missing == [Dataset("rail", date(2024, 5, 3))]
    assert "rail_20240503" in caplog.text
    assert_same_rows(
        store.trips().select(F.day("service_date"), "trip_key", "line", "peak_load"),
        [
            (1, "1A", "T1", 20),
            (1, "1B", "T1", 20),
            (2, "2A", "T1", 20),
            (4, "4A", "T1", 20),
        ],
    )


@pytest.mark.parametrize("days", [("20240504", "20240501"), ("20230101", "20230102")])
def test_backfill_writes_nothing_for_reversed_or_missing_range(
    spark, landing, store, tmp_path, days
):
    report = build.backfill(
        spark, {"rail": DateRange.parse(*days)}, str(landing), store.folder
    )
    assert report.built == []
    assert (tmp_path / "store").is_dir()
    assert store.inventory().isEmpty()


def test_rerun_overwrites_only_target_partition(spark, landing, store, tmp_path):
    build.backfill(spark, MAY_PERIODS, str(landing), store.folder)
    other_partition = tmp_path / "store/trips/mode=rail/service_date=2024-05-02"
    files_before = read_visible_files(other_partition)

    write_files(landing, make_rail_file(1, "1C"))
    build.process_service_day(spark, "20240501", ["rail"], str(landing), store.folder)
    assert collect_column(store.trips(), "trip_key") == ["1C", "2A", "4A"]

    write_files(landing, make_rail_file(1, "1C", card_type="Child"))
    build.process_service_day(spark, "20240501", ["rail"], str(landing), store.folder)
    assert collect_column(store.trips(), "trip_key") == ["2A", "4A"]
    assert read_visible_files(other_partition) == files_before


@pytest.mark.parametrize(
    ("day", "modes", "error", "message"),
    [
        ("20240501", [], ValueError, "one or more"),
        ("20240501", ["tram"], ValueError, "tram"),
        ("20240431", ["rail"], ValueError, "not a real day"),
        ("2024-05-01", ["rail"], ValueError, "yyyyMMdd"),
        ("20240501", ["rail", "ferry"], FileNotFoundError, "ferry_20240501"),
    ],
)
def test_invalid_request_raises_before_writing(
    spark, landing, store, tmp_path, day, modes, error, message
):
    with pytest.raises(error, match=message):
        build.process_service_day(spark, day, modes, str(landing), store.folder)
    assert not (tmp_path / "store").exists()


def test_lookups_default_line_codes_but_require_routes_file(spark, tmp_path):
    lookups = Lookups(spark, str(tmp_path))
    assert dict(lookups.line_codes.collect()) == DEFAULT_LINE_CODES
    with pytest.raises(FileNotFoundError, match="routes.txt"):
        lookups.gtfs_routes.count()


def test_quarantine_reflects_latest_delivery(landing, store):
    write_files(landing, make_rail_file(1, "1A", "too|long"))
    job = make_job(landing, store)
    job.backfill(MAY_PERIODS)
    assert collect_column(job.rejected_lines(), "reason") == ["too_many_fields"]

    write_files(landing, make_rail_file(1, "1A"))
    job.backfill(MAY_PERIODS)
    assert job.rejected_lines().isEmpty()


def test_redelivered_file_is_parsed_with_new_header(landing, store):
    job = make_job(landing, store)
    job.process_day(date(2024, 5, 1), ["rail"])
    (path,) = make_rail_file(1)
    write_files(landing, {path: "CARD_TYPE|TRIP_NAME\nAll card types|1C"})
    job.process_day(date(2024, 5, 1), ["rail"])
    assert collect_column(store.trips(), "trip_key") == ["1C"]


def test_renamed_card_type_column_does_not_empty_partition_unless_allowed(
    landing, store, capsys
):
    command = [
        "day",
        "20240502",
        "rail",
        "--input",
        str(landing),
        "--store",
        store.folder,
    ]
    cli.main(command)
    (path,) = make_rail_file(2)
    write_files(landing, {path: "FARE_CARD|TRIP_NAME\nAll card types|2B\nChild|2C"})
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "rail_20240502 would lose its trips" in capsys.readouterr().err
    assert collect_column(store.trips(), "trip_key") == ["2A"]

    cli.main([*command, "--totals-in-any-field"])
    assert collect_column(store.trips(), "trip_key") == ["2B"]
    cli.main([*command, "--may-empty-days"])
    assert "card_type" in capsys.readouterr().out
    assert store.trips().isEmpty()


def test_single_day_snapshot_and_publish_leave_other_days_unchanged(
    landing, store, tmp_path
):
    tables_args = ["--tables", str(tmp_path / "tables")]
    snapshot_command = ["snapshot", "--store", store.folder, *tables_args]
    publish_command = ["publish", "--output", str(tmp_path / "export"), *tables_args]

    def get_other_day_mtimes():
        files = read_visible_files(tmp_path / "tables") | read_visible_files(
            tmp_path / "export"
        )
        day_paths = [path for path in files if "0502" in path.replace("-", "")]
        return {
            path: next(tmp_path.glob(f"*/{path}")).stat().st_mtime_ns
            for path in day_paths
        }

    make_job(landing, store).backfill(MAY_PERIODS)
    cli.main(snapshot_command)
    cli.main(publish_command)
    mtimes_before = get_other_day_mtimes()

    write_files(landing, make_rail_file(1, "1C"))
    make_job(landing, store).process_day(date(2024, 5, 1), ["rail"])
    cli.main([*snapshot_command, "--day", "20240501"])
    cli.main([*publish_command, "--day", "20240501"])
    assert len(mtimes_before) == 2 and get_other_day_mtimes() == mtimes_before
    export = read_visible_files(tmp_path / "export")
    (trip,) = json.loads(export["processed/volume-00001/rail_20240501.json"])
    assert trip["TRIP_NAME"] == "1C"
    assert len(json.loads(export["volumes.json"])) == 3


def test_resumed_backfill_skips_completed_days(landing, store, tmp_path, monkeypatch):
    real_replace = TripStore.replace

    def crash_on_second_day(self, trips, covered):
        if Dataset("rail", date(2024, 5, 2)) not in covered:
            return real_replace(self, trips, covered)
        real_replace(
            self, {"rail": trips["rail"].withColumn("trip_key", F.lit("half"))}, covered
        )
        raise OSError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TripStore, "replace", crash_on_second_day)
        make_job(landing, store).resume(MAY_PERIODS, days_per_commit=1)
    first_partition = tmp_path / "store/trips/mode=rail/service_date=2024-05-01"
    committed_files = read_visible_files(first_partition)

    assert len(make_job(landing, store).resume(MAY_PERIODS)) == 2
    assert collect_column(store.trips(), "trip_key") == ["1A", "1B", "2A", "4A"]
    assert collect_column(
        BackfillCheckpoint(store).report(), "written_by_run", "service_date"
    ) == [1, 2, 2]
    assert read_visible_files(first_partition) == committed_files

    store_files = read_visible_files(tmp_path / "store")
    assert make_job(landing, store).resume(MAY_PERIODS) == []
    assert read_visible_files(tmp_path / "store") == store_files


def test_stop_events_overwrite_only_requested_days(landing, store):
    make_job(landing, store).store_stop_events(MAY_PERIODS)
    write_files(landing, make_rail_file(1, "1C"))
    first_day = {"rail": DateRange.parse("20240501", "20240501")}
    events = make_job(landing, store).store_stop_events(first_day)
    assert collect_column(events, "trip_key") == ["1C", "2A", "4A"]


def test_cli_builds_station_board_and_export_end_to_end(
    spark, landing, tmp_path, capsys
):
    bus_extract = "ROUTE|TRIP_ID|TRANSIT_STOP|TRANSIT_STOP_DESCRIPTION\n007|01|0042|0042 - A St, X"
    write_files(landing, {"sender/bus/2024-05/bus_20240501.txt": bus_extract})
    input_args = ["--input", landing]
    store_args = ["--store", tmp_path / "store"]
    tables_args = ["--tables", tmp_path / "tables"]
    for command in (
        [
            "backfill",
            "--rail",
            "20240501",
            "20240504",
            "--resume",
            *input_args,
            *store_args,
        ],
        ["day", "20240501", "bus", *input_args, *store_args],
        ["archive", *input_args, *tables_args, "--lookups", landing],
        ["snapshot", *store_args, *tables_args],
        ["publish", *tables_args, "--output", tmp_path / "export"],
        ["missing", "20240503", "20240503", *input_args],
        [
            "query",
            "station_board",
            "--station",
            "Ash",
            *tables_args,
            "--save",
            tmp_path / "board",
        ],
    ):
        cli.main([str(arg) for arg in command])

    assert "rail_20240503.txt" in capsys.readouterr().out
    board = spark.read.parquet(str(tmp_path / "board"))
    assert collect_column(board, "trip_name", "trip_no") == ["1A", "1B", "2A", "4A"]
    export = read_visible_files(tmp_path / "export")
    assert json.loads(export["stoplist.json"]) == {"0042": ["A St", None, [None, None]]}
    assert json.loads(export["busroutes.json"]) == {"007": "To City"}
    assert len([path for path in export if path.startswith("processed/")]) == 4


def test_builds_prefiltered_flat_files_without_card_type_column(store, tmp_path):
    extract = "TRIP_NAME|FARE_GROUP\n1A|All card types\n1B|Child"
    raw_dir = write_files(tmp_path / "raw", {"TRAIN_20240501.txt": extract})
    filtered_dir = str(tmp_path / "reduced")
    feed_args = ["--feed", "rail=TRAIN"]
    cli.main(["prefilter", "--input", raw_dir, "--output", filtered_dir, *feed_args])
    path_args = ["--input", filtered_dir, "--store", store.folder]
    cli.main(
        ["day", "20240501", "rail", "--flat", "--totals-only", *path_args, *feed_args]
    )
    assert collect_column(store.trips(), "trip_key") == ["1A"]


def test_cli_reports_missing_extract(spark, landing, store, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "day",
                "20240503",
                "rail",
                "--input",
                str(landing),
                "--store",
                store.folder,
            ]
        )
    assert "no extract found for rail_20240503" in capsys.readouterr().err


def test_cli_reports_missing_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "list_stations", "--tables", str(tmp_path)])
    assert "there is no table stored_trips" in capsys.readouterr().err
