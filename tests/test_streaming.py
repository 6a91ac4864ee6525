from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from straphanger import cli
from straphanger.formats import PARQUET, PIPE_SEPARATED
from straphanger.sinks import summary_log
from straphanger.sinks.partitioned import PartitionedTable
from straphanger.sinks.summary_log import SummaryLog
from straphanger.streaming.arrivals import RawStreamSource, TableStreamSource
from straphanger.streaming.bus import BusCallDedupe, CrowdingAlerts
from straphanger.streaming.light_rail import LateCallMerge
from straphanger.streaming.rail import RailTripHeaders, StationLoadWindows
from tests.builders import (
    DAY,
    at,
    collect_column,
    read_visible_files,
    table,
    write_files,
)
from tests.compare import assert_same_rows

TOTAL_ROW_DEFAULTS = {
    "card_type": "All card types",
    "trip_name": "1A",
    "act_stop_stn": "Ash",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends an input file and restarts the job from its checkpoint."""

    def append_and_run(
        job_class, rows, *job_args, file_format=PARQUET, **common_fields
    ):
        source = TableStreamSource(str(tmp_path / "arrivals"), file_format)
        batch_df = table(
            spark, f"{job_class.mode}_calls", rows, **common_fields
        ).coalesce(1)
        batch_df.write.save(
            source.folder, file_format.name, "append", **file_format.write_options
        )
        return job_class(spark, str(tmp_path / "job"), *job_args).catch_up(source)

    return append_and_run


def make_rail_row(src_pos, departure_time, occupancy_range, **overrides):
    time_field = {
        "act_stn_dprt_time": f"{overrides.get('file_date', DAY)} {departure_time}"
    }
    return (
        {"src_pos": src_pos, "occupancy_range": occupancy_range}
        | time_field
        | TOTAL_ROW_DEFAULTS
        | overrides
    )


def test_late_row_updates_trip_without_rewriting_files(spark, deliver, tmp_path):
    line_codes_df = table(
        spark, "line_codes", [{"line_name": "Hills Line", "line_code": "T1"}]
    )
    initial_rows = [
        make_rail_row(5, "08:05:00", "41-60", segment_direction="Up"),
        make_rail_row(6, "09:00:00", "0-20", file_date=DAY + timedelta(1)),
    ]
    deliver(RailTripHeaders, initial_rows, line_codes_df, file_format=PIPE_SEPARATED)
    files_before = read_visible_files(tmp_path / "job/summaries")

    late_rows = [make_rail_row(1, "08:00:00", "100+", trip_zone="Hills Line")]
    trips_df = deliver(
        RailTripHeaders, late_rows, line_codes_df, file_format=PIPE_SEPARATED
    )
    updated_trip = trips_df.orderBy("service_date").first()
    assert tuple(updated_trip) == (DAY, "1A", "T1", None, at("08:00"), 2, 40)
    files_after = read_visible_files(tmp_path / "job/summaries")
    assert (
        files_before.items() < files_after.items()
        and len(files_after) == len(files_before) + 1 == 3
    )


def test_compaction_limits_segment_count_and_preserves_totals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(summary_log, "SEGMENTS_PER_TIER", 2)
    job = BusCallDedupe(spark, str(tmp_path))
    assert job.read().isEmpty()
    for batch_id, row_count in enumerate([1, 0, 2, 1, 1]):
        batch_df = table(
            spark, "bus_calls", [{}] * row_count, trip_id="01", transit_stop_sequence=1
        )
        job.process(batch_df, batch_id)
    assert collect_column(job.read(), "rows_seen") == [5]
    assert len(job.read().inputFiles()) == 2


def test_deduplicates_rows_across_batches(deliver):
    deliver(
        StationLoadWindows,
        [make_rail_row(src_pos, "08:14:59", "41-60") for src_pos in (1, 2)],
    )
    second_batch = [
        make_rail_row(3, "08:14:59", "41-60"),
        make_rail_row(4, "08:14:59", "41-60", orig_stn=""),
        make_rail_row(5, "08:15:00", "unknown"),
    ]
    assert_same_rows(
        deliver(StationLoadWindows, second_batch),
        [("Ash", at("08:00"), 2, 80, 40), ("Ash", at("08:15"), 1, 0, 0)],
    )


def crash_before_the_table_changes(patch):
    def failing_append(self, changes_df, batch_id):
        raise OSError("cluster lost")

    patch.setattr(SummaryLog, "append", failing_append)


def crash_with_the_batch_half_written(patch):
    original_overwrite = PartitionedTable.overwrite

    def failing_overwrite(self, df):
        original_overwrite(self, df.replace(40, 999, "load"))
        raise OSError("cluster lost")

    patch.setattr(PartitionedTable, "overwrite", failing_overwrite)


def crash_before_spark_commits_the_batch(patch):
    original_append = SummaryLog.append

    def append_then_fail(self, changes_df, batch_id):
        original_append(self, changes_df, batch_id)
        raise OSError("cluster lost")

    patch.setattr(SummaryLog, "append", append_then_fail)


@pytest.mark.parametrize(
    "crash",
    [
        crash_before_the_table_changes,
        crash_with_the_batch_half_written,
        crash_before_spark_commits_the_batch,
    ],
)
def test_crash_recovery_counts_rows_exactly_once(deliver, monkeypatch, crash):
    deliver(StationLoadWindows, [make_rail_row(1, "08:00:00", "21-40")])
    expect_failure = pytest.raises(StreamingQueryException, match="cluster lost")
    with monkeypatch.context() as patch, expect_failure:
        crash(patch)
        deliver(StationLoadWindows, [make_rail_row(2, "08:01:00", "41-60")])
    totals_df = deliver(StationLoadWindows, [make_rail_row(3, "08:02:00", "81-100")])
    assert_same_rows(totals_df, [("Ash", at("08:00"), 3, 140, 80)])


def test_higher_ranked_bus_row_replaces_stored_row(deliver):
    call_key = {"trip_id": "01", "transit_stop_sequence": 1}
    deliver(BusCallDedupe, [{}, {"schd_arrive_time": "08:05:00"}], **call_key)
    second_batch = [{"src_pos": 9}, {"src_pos": 8}, {"src_pos": 7, "trip_id": None}]
    deduplicated_df = deliver(
        BusCallDedupe, second_batch, schd_arrive_time="08:00:00", **call_key
    )
    assert_same_rows(deduplicated_df.select("src_pos", "rows_seen"), [(8, 4)])


def test_late_call_merge_keeps_latest_delivery_and_is_idempotent(
    spark, deliver, tmp_path
):
    call_key = {"service_date": str(DAY), "stop_id_start_time": "T", "stop_seq": 1}
    resent_rows = [{"file_date": DAY + timedelta(1), "orig_stn": "New Light Rail"}]
    deliver(LateCallMerge, resent_rows, **call_key)
    original_rows = [
        {"orig_stn": "Old"},
        {"service_date": "27/03/2024"},
        {"stop_seq": None},
    ]
    calls_df = deliver(LateCallMerge, resent_rows + original_rows, **call_key)
    assert_same_rows(
        calls_df.select("service_date", "stop", "deliveries"), [(DAY, "New", 2)]
    )
    quarantined_df = LateCallMerge(spark, str(tmp_path / "job")).quarantined()
    assert collect_column(quarantined_df, "reason") == ["bad_date", "no_sequence"]


def test_late_row_triggers_alert_for_consecutive_crowded_stops(deliver):
    def deliver_crowded_stops(*stop_sequences):
        rows = [{"transit_stop_sequence": seq} for seq in stop_sequences]
        crowded_fields = {"total_capacity": 70, "occupancy_range": "61-80"}
        return deliver(CrowdingAlerts, rows, trip_id="01", **crowded_fields)

    assert deliver_crowded_stops(1, 3, 5, 5, 6).isEmpty()
    assert_same_rows(deliver_crowded_stops(4, 3), [(DAY, "01", 3, 5, 60)])


def test_streams_raw_extracts_from_landing_dir(spark, tmp_path):
    # The truncated line and the extract in the wrong month's directory are synthetic.
    landing_dir = tmp_path / "landing zone"
    job_dir = str(tmp_path / "job")
    first_extract = (
        "TRIP_ID|TRANSIT_STOP_SEQUENCE|TRANSIT_STOP\ncut\n01|1|first\n01|1|repeat"
    )
    second_extract = "TRANSIT_STOP|TRIP_ID|TRANSIT_STOP_SEQUENCE\nlate|01|1\nnext|01|2"
    for files in (
        {
            "b/bus/2024-03/bus_20240327.txt": first_extract,
            "b/bus/2024-04/bus_20240328.txt": first_extract,
        },
        {"a/bus/2024-03/bus_20240327.txt": second_extract},
    ):
        path_args = ["--input", write_files(landing_dir, files), "--output", job_dir]
        cli.main(["stream", "bus-calls", *path_args])

    deduplicated_df = (
        BusCallDedupe(spark, job_dir)
        .read()
        .select("file_date", "transit_stop", "rows_seen")
    )
    assert_same_rows(deduplicated_df, [(DAY, "first", 3), (DAY, "next", 1)])
    assert collect_column(
        spark.read.parquet(f"{job_dir}/rejected_lines"), "line_text"
    ) == ["cut"]


def test_running_stream_processes_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = BusCallDedupe(spark, str(tmp_path / "job"))
    query = job.start(RawStreamSource(str(landing_dir)), every="200 milliseconds")
    try:
        extract = {
            "bus/2024-03/bus_20240327.txt": "TRIP_ID|TRANSIT_STOP_SEQUENCE\n01|1"
        }
        write_files(tmp_path / "upload", extract)
        (tmp_path / "upload").rename(landing_dir / "sender")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(job.read(), "trip_id") == ["01"]
