"""Tests for reading and filtering raw extracts. The malformed files are synthetic."""

from datetime import date
from urllib.request import urlopen

import pytest
from pyspark.sql import functions as F

from straphanger.days import Dataset, DateRange
from straphanger.jobs import extract_files
from straphanger.landing_layout import LandingLayout
from straphanger.operators.quality import find_missing_days
from straphanger.sinks.text_files import write_lines, write_named_files
from straphanger.sources.extracts import RawExtractSource, scan_extracts
from straphanger.sources.gtfs import scan_gtfs_routes
from straphanger.sources.tables import create_dataframe
from straphanger.sources.text_files import TextFiles, find_files
from tests.builders import DAY, collect_column, read_visible_files, table, write_files
from tests.compare import assert_same_rows

MAY_PERIOD = DateRange.parse("20240501", "20240503")


def test_columns_are_mapped_by_per_file_header(spark, tmp_path, caplog):
    files = {
        "a [1]/ferry_20240501.txt": "﻿RUN_NUMBER|STOP_SEQ|LOCATION\r\n007|1| Quay \r\n",
        "b/ferry_20240502.txt": 'remark|stop_seq|Run_Number\nx|tbc|"R\n|2|NA',
        "b/ferry_20240431.txt": "RUN_NUMBER\nno such day",
        "b/ferry_20240503.txt_temp": "RUN_NUMBER\nstray",
        "b/ferry_20240504.txt": "",
    }
    rows = scan_extracts(spark, write_files(tmp_path, files), "ferry").rows
    assert_same_rows(
        rows.select(F.day("file_date"), "run_number", "stop_seq", "location"),
        [(1, "007", 1, " Quay "), (2, '"R', None, None), (2, None, 2, None)],
    )
    assert (
        "b/ferry_20240502.txt lacks capacity, deprt_actual, direction, location"
        in caplog.text
    )


def test_malformed_lines_are_quarantined_with_file_and_reason(spark, tmp_path):
    files = {
        "in/bus_20240501.txt": "TRIP_ID|ROUTE\n1|A\n\n\nTRIP_ID|ROUTE\ncut\n2|B|more\n"
    }
    write_files(tmp_path, files)
    scan = scan_extracts(spark, str(tmp_path / "in"), "bus")
    assert collect_column(
        extract_files.quarantine_rejects(scan, str(tmp_path)), "trip_id"
    ) == ["1"]
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert set(collect_column(rejects, "file_path")) == {"bus_20240501.txt"}
    assert_same_rows(
        rejects.select("reason", "occurrences"),
        [
            ("blank_line", 2),
            ("repeated_header", 1),
            ("too_few_fields", 1),
            ("too_many_fields", 1),
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [-1, 2**20])
def test_line_order_is_preserved_across_file_splits(spark, tmp_path, broadcast_limit):
    texts = [f"line {number}" for number in range(3000)]
    write_files(
        tmp_path, {"a.txt": "\n".join(texts[:2000]), "b.txt": "\n".join(texts[2000:])}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    lines = TextFiles(session, find_files(session, str(tmp_path))).lines()
    assert lines.select("src_pos.block").distinct().count() > 10
    assert collect_column(lines, "line_text", "src_pos") == texts


def test_gtfs_route_scan_parses_quoted_fields(spark, tmp_path):
    header = 'route_type,"route_long_name",route_short_name'
    lines = [header, '700,"A, ""B""", 007', "", 'x,"",9,y', "2"]
    folder = write_files(tmp_path, {"gtfs/routes.txt": "\n".join(lines)})
    assert_same_rows(
        scan_gtfs_routes(spark, folder).select(
            "route_short_name", "route_type", "route_long_name"
        ),
        [(" 007", 700, 'A, "B"'), ("9", None, None), (None, 2, None)],
    )


def test_reads_only_extracts_matching_layout_and_date_range(spark, tmp_path):
    paths = [
        "a/BOAT/2024-05/BOAT_20240501.txt",
        "b/BOAT/2024-05/BOAT_20240501.txt",
        "a/BOAT/2024-04/BOAT_20240502.txt",
        "a/BOAT/2024-05/old/BOAT_20240503.txt",
        "a/BOAT/2024-05/BOAT_20240504.txt",
        "BOAT_20240502.txt",
    ]
    folder = write_files(tmp_path, {path: f"RUN_NUMBER\n{path[0]}" for path in paths})
    extracts = RawExtractSource(
        spark, folder, LandingLayout({"ferry": "BOAT"}, senders_first=["b"])
    )
    assert extracts.available({"ferry": MAY_PERIOD, "bus": MAY_PERIOD}) == {
        Dataset("ferry", MAY_PERIOD.start)
    }
    assert collect_column(
        extracts.read("ferry", MAY_PERIOD.days()).rows, "run_number", "src_pos"
    ) == ["b", "a"]
    assert extracts.read("bus", MAY_PERIOD.days()).rows.isEmpty()

    missing_days = find_missing_days(extracts.file_paths(), MAY_PERIOD, ["BOAT"])
    assert_same_rows(
        missing_days.select("sender", F.day("missing_date")), zip("aabb", [2, 3, 2, 3])
    )
    assert find_missing_days(
        extracts.file_paths(), DateRange(MAY_PERIOD.end, MAY_PERIOD.start)
    ).isEmpty()


def test_scan_reads_hidden_folders_but_skips_uncommitted_output(spark, tmp_path):
    data_dirs = ["a", "_late", "a/_old", "only/.hidden/_deeper"]
    staging_dirs = [f"_work-{'0' * 32}", "a/_temporary/0", ".spark-staging-1"]
    files = {
        f"{path}/rail_20240501.txt": f"TRIP_NAME\n{path}"
        for path in data_dirs + staging_dirs
    }
    rows = scan_extracts(
        spark, write_files(tmp_path, files | {"a/_SUCCESS": ""}), "rail"
    ).rows
    assert collect_column(rows, "trip_name") == sorted(data_dirs)


def test_ranks_order_sender_rows_by_file_or_line(spark, tmp_path):
    a, b = (f"{sender}/ferry/2024-05/ferry_20240501.txt" for sender in "ab")
    folder = write_files(tmp_path, {a: "RUN_NUMBER\na1\na2", b: "RUN_NUMBER\nb1\nb2"})

    def read_with_ranks(columns, rows):
        ranks = create_dataframe(
            spark, {"file_path": "string", **dict.fromkeys(columns, "int")}, rows
        )
        scan = RawExtractSource(spark, folder, ranks=ranks).read(
            "ferry", MAY_PERIOD.days()
        )
        return collect_column(scan.rows, "run_number", "src_pos")

    assert read_with_ranks(["rank"], [(b, 7)]) == ["b1", "b2", "a1", "a2"]
    interleaved_ranks = [(b, 2, 1), (a, 2, 2), (a, 3, 3), (b, 3, 4)]
    assert read_with_ranks(["line_no", "rank"], interleaved_ranks) == [
        "b1",
        "a1",
        "a2",
        "b2",
    ]


def test_rows_and_rejects_come_from_single_scan(spark, tmp_path):
    folder = write_files(tmp_path, {"bus_20240501.txt": "TRIP_ID|ROUTE\n1|A\ncut"})
    scan = scan_extracts(spark, folder, "bus")
    write_files(tmp_path, {"bus_20240501.txt": "overwritten"})
    assert (
        collect_column(scan.rows, "trip_id"),
        collect_column(scan.rejects, "line_text"),
    ) == (["1"], ["cut"])


def find_written_files(spark, folder):
    """Return the contents of the part files written by ``write_lines``, keyed by logical path."""
    uris_by_path = find_files(spark, str(folder)).items()
    return {path: [urlopen(uri).read() for uri in uris] for path, uris in uris_by_path}


def whole_files(spark, folder):
    return {
        path: b"".join(parts)
        for path, parts in find_written_files(spark, folder).items()
    }


def test_prefiltering_keeps_header_and_order_and_is_idempotent(spark, tmp_path):
    files = {
        "s/rail_20240501.txt": "H\nz|All card types\nChild\nall card types\nAll card types, cut\n",
        "s/rail_20240502.txt": "H\nChild\n",
        "s/rail_20240503.txt": "All card types\nChild\nAll card types\n",
        "s/light_rail_20240501.txt": "H\nAll card types\n",
    }
    write_files(tmp_path / "raw", files)
    for source, target in (("raw", "once"), ("once", "twice")):
        extract_files.prefilter_rail_extracts(
            spark, str(tmp_path / source), str(tmp_path / target)
        )
        assert whole_files(spark, tmp_path / target) == {
            "s/rail_20240501.txt": b"H\nz|All card types\nAll card types, cut\n",
            "s/rail_20240502.txt": b"H\n",
            "s/rail_20240503.txt": b"All card types\nAll card types\n",
        }


def make_numbered_lines(spark, count, path="big.txt"):
    text = F.col("id").cast("string")
    return spark.range(count).withColumns({"file_path": F.lit(path), "line_text": text})


def test_large_file_round_trips_through_part_files(spark, tmp_path):
    write_lines(
        make_numbered_lines(spark, 2000).repartition(7), str(tmp_path), ["id"], 160
    )
    assert (
        max(
            part.count(b"\n") for part in find_written_files(spark, tmp_path)["big.txt"]
        )
        == 160
    )
    lines = TextFiles(spark, find_files(spark, str(tmp_path)), numbered=True).lines()
    assert_same_rows(
        lines.select("file_path", "header", "line_no", "line_text"),
        [("big.txt", "0", number + 1, str(number)) for number in range(2000)],
    )


def test_small_and_large_files_share_layout_and_overwrite_each_other(spark, tmp_path):
    write_lines(make_numbered_lines(spark, 1, "a/other.txt"), str(tmp_path), ["id"])
    for count in (3, 50, 20, 2):
        write_lines(make_numbered_lines(spark, count), str(tmp_path), ["id"], 8)
        expected = "".join(f"{number}\n" for number in range(count)).encode()
        assert whole_files(spark, tmp_path) == {
            "a/other.txt": b"0\n",
            "big.txt": expected,
        }
        assert all("/part-" in path for path in read_visible_files(tmp_path))


def test_max_records_per_file_setting_does_not_drop_lines(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    write_named_files(make_numbered_lines(session, 5), str(tmp_path), [-F.col("id")])
    assert read_visible_files(tmp_path) == {"big.txt": b"4\n3\n2\n1\n0\n"}


@pytest.mark.parametrize("write", [write_lines, write_named_files])
def test_failed_write_preserves_existing_file(spark, tmp_path, write):
    write(make_numbered_lines(spark, 2), str(tmp_path), ["id"])
    failing_col = F.when(F.col("id") == 90, F.raise_error("disk full")).otherwise(
        F.col("line_text")
    )
    with pytest.raises(Exception, match="disk full"):
        lines = make_numbered_lines(spark, 100).withColumn("line_text", failing_col)
        write(lines, str(tmp_path), ["id"])
    assert whole_files(spark, tmp_path) == {"big.txt": b"0\n1\n"}
    assert not list(tmp_path.glob("_*"))


@pytest.mark.parametrize("path", ["../outside.txt", "/outside.txt"])
def test_write_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(ValueError, match="within the output folder"):
        write_named_files(
            make_numbered_lines(spark, 1, path), str(tmp_path / "out"), ["id"]
        )
    assert read_visible_files(tmp_path) == {}


def test_slim_extracts_preserve_special_values_and_overwrite_only_target_day(
    spark, tmp_path
):
    def write(stations, **overrides):
        rows = [{"act_stop_stn": station} for station in stations]
        extract = table(
            spark, "rail_calls", rows, **{"card_type": "All card types"} | overrides
        )
        codes = table(spark, "line_codes", [])
        return extract_files.write_slim_rail_extracts(extract, codes, str(tmp_path))

    stations = [None, "", " Ébre ", 'a|"b"\\', "NA"]
    assert_same_rows(
        write(stations).select("act_stop_stn"), [(name,) for name in stations]
    )
    (content,) = read_visible_files(tmp_path).values()
    assert content.startswith(b"ACT_STOP_STN|ACT_STN_DPRT_TIME|SEGMENT_DIRECTION|")

    write(["other day"], file_date=date(2024, 1, 1))
    assert collect_column(write(["again"]), "act_stop_stn") == ["again", "other day"]
    assert collect_column(write(["no totals"], card_type="Child"), "act_stop_stn") == [
        "other day"
    ]


def test_invalid_rows_are_quarantined_unchanged(spark, tmp_path):
    valid_fields = {
        "run_number": "R",
        "route_desc": "F",
        "location": "Q",
        "stop_seq": 1,
    }
    rows = [
        {"occupancy_range": "0-20"},
        {"occupancy_range": "100+", "deprt_actual": "late"},
    ]
    extract = table(spark, "ferry_calls", rows, **valid_fields)
    report = extract_files.quarantine_faulty_rows({"ferry": extract}, str(tmp_path))
    assert_same_rows(
        report, [("ferry", 2, "bad_band", DAY), ("ferry", 2, "bad_time", DAY)]
    )
    quarantined = spark.read.parquet(str(tmp_path / "ferry")).select(*extract.columns)
    assert_same_rows(quarantined, extract.filter("src_pos = 2"))
