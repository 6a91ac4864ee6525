"""Tests for scans and shuffles in physical plans, and for scratch table storage and cleanup."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from straphanger import scratch
from straphanger.days import TripChoice
from straphanger.jobs.build import TripBuild, import_trips
from straphanger.plans import boards, crowding, flows, profiles, quality, trips
from straphanger.session import run_jobs_concurrently
from straphanger.settings import MODES
from straphanger.sinks.trip_store import TripStore
from straphanger.sources.delimited import parse_pipe_separated
from straphanger.sources.schemas import EXTRACT_COLUMNS
from straphanger.sources.tables import Tables
from straphanger.sources.text_files import TextFiles, find_files
from tests.builders import DAY, collect_column, table, trip, write_files


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (profiles.rail_trip_profile, 0),
        (profiles.rail_load_chart, 0),
        (boards.search_board, 0),
        (crowding.crowded_stretches, 0),
        (quality.trip_integrity_audit, 0),
        (trips.built_trips, 1),
        (boards.station_board, 1),
        (flows.direct_journey_crowding, 1),
        (flows.origin_destination_estimate, 1),
    ],
)
def test_query_has_expected_shuffle_count(spark, data_dir, explain, query, shuffles):
    assert (
        len(re.findall(r"\(\d+\) Exchange", explain(query(spark, data_dir))))
        == shuffles
    )


@pytest.mark.parametrize(("mode", "shuffles"), [("rail", 1), ("bus", 2)])
def test_trip_aggregation_reuses_service_date_partitioning(
    spark, data_dir, tmp_path, explain, mode, shuffles
):
    plan = explain(
        TripBuild.from_folders(spark, data_dir, str(tmp_path)).trips(mode, [DAY])
    )
    partition_keys = re.findall(r"hashpartitioning\((.*service_date.*)\)", plan)
    assert len(partition_keys) == shuffles and re.match(
        r"service_date#\d+, bucket", partition_keys[-1]
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (trips.built_trips, "EqualTo(card_type,All card types)"),
        (boards.filter_board_facets, "In(line, [F1,L2,M1,T2])"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, explain, query, pushed):
    assert pushed in "".join(
        re.findall("PushedFilters: .*", explain(query(spark, data_dir)))
    )


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (crowding.hourly_crowding, "call_time:timestamp_ntz,load:int"),
    ],
)
def test_scan_prunes_unused_nested_stop_fields(spark, data_dir, explain, query, fields):
    read_schemas = re.findall(
        "ReadSchema: .*stops:array<struct<(.*?)>", explain(query(spark, data_dir))
    )
    assert set(read_schemas) == {fields}


@pytest.mark.parametrize("query", [boards.page_board, crowding.most_crowded_trips])
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, explain, query):
    assert re.search(r"row_number\(\), \d+, Partial", explain(query(spark, data_dir)))


def test_service_date_filter_prunes_store_partitions(
    spark, awkward_dir, tmp_path, explain
):
    tables = Tables(spark, awkward_dir)
    store = TripStore(spark, str(tmp_path))
    import_trips(tables.trips, tables.bus_trips, store)
    plan = explain(store.trips().filter("service_date = DATE '2024-03-10'"))
    assert re.search("PartitionFilters: .*2024-03-10", plan)


@pytest.mark.parametrize(
    "query",
    [boards.station_board, profiles.rail_trip_profile, profiles.rail_load_chart],
)
def test_trip_filter_skips_other_date_partitions(spark, tmp_path, query):
    trips_df = table(
        spark, "stored_trips", [trip("AB"), trip("AB", trip_name="2B", mode="ferry")]
    )
    trips_df.write.partitionBy("service_date").parquet(
        str(tmp_path / "stored_trips.parquet")
    )
    # This deliberately invalid Parquet file fails any scan that does not prune its partition.
    write_files(
        tmp_path, {"stored_trips.parquet/service_date=2024-01-01/part-0": "no Parquet"}
    )
    result_df = query(spark, str(tmp_path), choice=TripChoice("ferry", DAY, "2B"))
    assert collect_column(result_df, "trip_no") == [2, 2]


def test_scratch_scope_releases_tables_created_within_it(spark):
    outer_df = scratch.materialise(spark.range(3))
    with scratch.released_afterwards(spark):
        (scoped_df,) = run_jobs_concurrently(
            spark, lambda: scratch.materialise(outer_df)
        )
        paths = [Path(uri.removeprefix("file://")) for uri in scoped_df.inputFiles()]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert scratch.materialise(outer_df).count() == 3


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    with scratch.scratch_space(spark) as scratch_tables:
        scoped_df = scratch_tables.save(spark.range(3))
        materialised_df = scratch.materialise(scoped_df)
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    paths = [uri.removeprefix("file://") for uri in scoped_df.inputFiles()]
    assert paths and all(
        path.startswith(checkpoint_dir) and not Path(path).exists() for path in paths
    )
    assert materialised_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("mode", MODES)
def test_extract_reader_codegen_stays_under_jit_method_size_limit(
    spark, awkward_dir, tmp_path, capsys, mode
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    base_dir = write_files(
        tmp_path, {f"sender/{mode}/2024-03/{mode}_20240327.txt": "HEADER"}
    )
    job = TripBuild.from_folders(session, base_dir, base_dir, awkward_dir)
    job.trips(mode, [DAY]).explain("codegen")
    files = TextFiles(session, find_files(session, base_dir))
    parse_pipe_separated(files, EXTRACT_COLUMNS[mode], containing="total").explain(
        "codegen"
    )
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    # HotSpot interprets methods larger than 8,000 bytes instead of JIT-compiling them.
    assert max(method_sizes) < 8000
