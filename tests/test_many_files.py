"""Tests that reading many small export files takes few tasks and JVM calls (synthetic data)."""

from straphanger.sources.published import Exports
from straphanger.storage import Storage
from tests.builders import write_files


def write_single_trip_exports(folder, count):
    return write_files(
        folder, {f"e{i}/p/rail_20240501.json": "[{}]" for i in range(count)}
    )


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    trips = (
        Exports(spark, write_single_trip_exports(tmp_path, 100 * cores)).trips().rows
    )
    assert trips.select("file_path").distinct().count() == 100 * cores
    # Each task that reads input writes one file of parsed trips, so this counts the read tasks.
    assert len(trips.inputFiles()) <= cores + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_jvm_calls_do_not_scale_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    real_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        commands.append(command)
        return real_send(command, *args, **kwargs)

    def count_jvm_calls(num_files):
        commands.clear()
        Exports(
            spark, write_single_trip_exports(tmp_path / str(num_files), num_files)
        ).trips()
        return sum(command.startswith("c\n") for command in commands)

    monkeypatch.setattr(client, "send_command", record_and_send)
    baseline_calls = count_jvm_calls(40)
    assert count_jvm_calls(400) < baseline_calls + 100


def test_large_listing_includes_hidden_and_special_character_folders(spark, tmp_path):
    special_paths = [
        "e1/_old/.deep/a.json",
        "e2/a,b [c]{d}*/é 100%.json",
        "e3/day=1/a.json",
    ]
    expected_paths = [*special_paths, *(f"e{i}/a.json" for i in range(40))]
    ignored_paths = ["e4/_temporary/a.json", "e5/_SUCCESS", "e6/a.json._COPYING_"]
    folder = write_files(
        tmp_path, dict.fromkeys([*expected_paths, *ignored_paths], "[]")
    )
    assert list(Storage(spark).list_files(folder)) == sorted(expected_paths)


def test_listing_skips_missing_folder_and_continues(spark, tmp_path):
    folder = f"file:{write_files(tmp_path, {'here/a.json': '[]'})}"
    entries = Storage(spark)._entries([f"{folder}/gone", f"{folder}/here"])
    assert entries == [f"{folder}/here/a.json"]
