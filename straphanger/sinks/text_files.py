"""Distributed text file writers that guarantee line order.

Tasks write to a hidden staging folder, and files are committed only once all are complete. A
failed run therefore leaves no partial files, and a rerun overwrites the files it produces.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from straphanger.operators.ordering import Order
from straphanger.storage import Storage, map_concurrently

LINES_PER_PART = 1_000_000


def write_lines(
    lines: DataFrame, folder: str, order: Order, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write each ``line_text`` to its ``file_path`` under ``folder``, for files of any size.

    Each logical file becomes a folder, named after its escaped path, of part files with at most
    ``lines_per_part`` lines. Large files are written by multiple tasks, and ``find_files`` treats
    the parts as one file. ``lines`` is scanned twice, so materialise it if it is expensive.
    """
    (
        lines.repartitionByRange("file_path", *order)
        .sortWithinPartitions("file_path", *order)
        .select("file_path", "line_text")
        .write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=lines_per_part
        )
        .mode("overwrite")
        .partitionBy("file_path")
        .text(folder, compression="none")
    )


def _validate_relative_path(path: str) -> str:
    """Validate and return a data-derived path, preventing traversal out of the output folder."""
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain path within the output folder")
    return path


def _repartition_by_file(lines: DataFrame) -> DataFrame:
    """Repartition by ``file_path`` across many tasks, since creating even small files is slow."""
    spark = lines.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), "file_path"
    )


def _write_and_commit(
    df: DataFrame, folder: str, order: Order, compression: str | None = None
) -> list[str]:
    """Stage lines that are already partitioned by file, then move the files to their final paths."""
    storage = Storage(df.sparkSession)
    with storage.temporary_folder(folder) as staging_folder:
        lines = df.sortWithinPartitions("file_path", *order).select(
            "file_path", "line_text"
        )
        # Override cluster defaults: write one file per path and compress only when requested.
        writer = lines.write.options(
            maxRecordsPerFile=0, compression=compression or "none"
        )
        writer.partitionBy("file_path").text(f"{staging_folder}/files")
        staged = {
            _validate_relative_path(
                unquote(re.search("/file_path=([^/]*)/[^/]*$", part)[1])
            ): part
            for part in storage.glob(staging_folder, "files/*/part-*")
        }
        map_concurrently(
            lambda path: storage.move(staged[path], f"{folder}/{path}"), staged
        )
    return sorted(staged)


def write_named_files(lines: DataFrame, folder: str, order: Order) -> list[str]:
    """Write ``line_text`` values to a single file at each ``file_path`` and return the paths.

    Each file is written by one task, so the caller must keep file sizes bounded.
    """
    return _write_and_commit(_repartition_by_file(lines), folder, order)


def write_json_items(
    items: DataFrame,
    folder: str,
    order: Order,
    brackets: tuple[str, str],
    compression: str | None = None,
) -> list[str]:
    """Like :func:`write_named_files`, but write comma-separated ``item`` values in brackets.

    This produces a JSON array or object without holding it in memory.
    """
    opening, closing = brackets
    file_window = Window.partitionBy("file_path").orderBy(*order)
    prefix = F.when(F.row_number().over(file_window) == 1, opening).otherwise("")
    suffix = F.when(F.lead("file_path").over(file_window).isNull(), closing).otherwise(
        ","
    )
    lines = _repartition_by_file(items).withColumn(
        "line_text", F.concat(prefix, "item", suffix)
    )
    return _write_and_commit(lines, folder, order, compression)
