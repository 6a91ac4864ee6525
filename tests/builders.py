"""Helpers for building small test inputs."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from straphanger.sources.schemas import TABLE_COLUMNS
from straphanger.sources.tables import create_dataframe

DAY = date(2024, 3, 27)


def at(clock: str, day: date = DAY) -> datetime:
    """Return the datetime for a time of day such as ``08:15`` on ``day``."""
    return datetime.fromisoformat(f"{day} {clock}")


def table(
    spark: SparkSession, name: str, rows: Sequence[Mapping], **defaults
) -> DataFrame:
    """Build a DataFrame from partial rows, numbered in input order. Dates default to ``DAY``."""
    columns = TABLE_COLUMNS[name]
    date_defaults = {
        name: DAY for name, data_type in columns.items() if data_type == "date"
    }
    records = [
        date_defaults | {"src_pos": i, "trip_no": i} | defaults | row
        for i, row in enumerate(rows, 1)
    ]
    return create_dataframe(
        spark, columns, [tuple(map(row.get, columns)) for row in records]
    )


def trip(
    stops: Sequence, loads: Sequence | None = None, times=None, seqs=None, **overrides
) -> dict:
    """Build a stored rail trip. Defaults to a load of 20 and a call every 5 minutes from 08:00."""
    count = len(stops)
    times = times or [
        at("08:00") + timedelta(minutes=5 * index) for index in range(count)
    ]
    entries = zip(
        seqs or range(1, count + 1), stops, times, loads or [20] * count, strict=True
    )
    calls = [
        dict(zip(("seq", "stop", "call_time", "load"), entry)) for entry in entries
    ]
    defaults = {"mode": "rail", "trip_name": "1A", "line": "T1", "capacity": 80}
    return defaults | {"stops": calls} | overrides


def bus_trip(loads: Sequence, **overrides) -> dict:
    """Build a stored bus trip with one on-time stop per minute from 08:00."""
    stop_times = [f"08:{index:02}:00" for index in range(len(loads))]
    calls = [
        {
            "seq": seq,
            "stop": f"0{seq}",
            "sched_time": time,
            "actual_time": time,
            "load": load,
        }
        for seq, (time, load) in enumerate(zip(stop_times, loads), 1)
    ]
    defaults = {"trip_id": "1", "route": "B1", "capacity": 100, "bus_type": "Midi"}
    return defaults | {"stops": calls} | overrides


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write each file to its relative path under ``folder`` and return the folder path."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_visible_files(folder: Path) -> dict[str, bytes]:
    """Read all files under ``folder``, skipping files and folders prefixed with ``.`` or ``_``."""
    paths = [
        path.relative_to(folder) for path in sorted(folder.rglob("*")) if path.is_file()
    ]
    visible_paths = [
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    ]
    return {str(path): (folder / path).read_bytes() for path in visible_paths}


def collect_column(rows: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, the column itself."""
    return [row[name] for row in rows.orderBy(*(order_by or [name])).collect()]
