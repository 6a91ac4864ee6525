"""Order-preserving line reader for text files with a header."""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.operators.ordering import with_row_number
from straphanger.scratch import materialise
from straphanger.sources.schemas import to_ddl
from straphanger.sources.tables import create_dataframe
from straphanger.storage import Storage, literal_path, uri_to_path

_PART_COLUMNS = {
    "uri": "string",
    "file_no": "int",
    "file_path": "string",
    "first_uri": "string",
}
_HEADER_COLUMNS = {"first_uri": "string", "header": "string"}
_SCAN_COLUMNS = {
    "uri": "string",
    "block": "bigint",
    "row": "bigint",
    "line_text": "string",
}

# Prefix of the partition directories created by ``write_lines``, followed by the escaped file path.
_FILE_PARTITION_PREFIX = "file_path="

# Setting the maximum split size equal to the file open cost makes Spark use one task per file.
_TASK_PER_FILE_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), str(2**40)
) | {"spark.sql.files.maxPartitionNum": str(2**31 - 1)}

FileParts = Mapping[str, Sequence[str]]


def _part_sort_key(uri: str) -> list[int]:
    return [int(digits) for digits in re.findall("[0-9]+", uri.rpartition("/")[2])]


def find_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> dict[str, list[str]]:
    """Map the relative path of each file under ``folder`` to the URIs of its parts.

    A logical file may be a directory of numbered ``part-*`` files. Output from ``write_lines`` is
    always included under its logical path, regardless of ``pattern``.
    """
    files = defaultdict(list)
    for path, uri in (
        Storage(spark)
        .list_files(folder, f"{{{pattern},{_FILE_PARTITION_PREFIX}*}}")
        .items()
    ):
        name = re.sub("/part-[^/]*$", "", path)
        files[
            (
                unquote(name[len(_FILE_PARTITION_PREFIX) :])
                if name.startswith(_FILE_PARTITION_PREFIX)
                else name
            )
        ].append(uri)
    return {path: sorted(files[path], key=_part_sort_key) for path in sorted(files)}


def _paths(uris: Collection[str]) -> list[str]:
    return [literal_path(uri_to_path(uri)) for uri in uris]


def _scan_one_task_per_file(spark: SparkSession, uris: Collection[str]) -> DataFrame:
    """Read text with one task per file, using a cloned session so other scans are unaffected."""
    session = spark._jsparkSession.cloneSession()
    for key, value in _TASK_PER_FILE_CONF.items():
        session.conf().set(key, value)
    return DataFrame(
        session.read().text(spark._jvm.PythonUtils.toSeq(_paths(uris))), spark
    )


def _read_first_lines(spark: SparkSession, uris: Collection[str]) -> DataFrame:
    """Read the first line of each non-empty file. Each task opens one file and reads one line."""
    if not uris:
        return create_dataframe(spark, _HEADER_COLUMNS)
    # The DataFrame API has no per-partition limit, so this step uses the RDD API.
    lines = (
        _scan_one_task_per_file(spark, uris).select(F.input_file_name(), "value").rdd
    )
    first_lines = lines.mapPartitions(lambda rows: map(tuple, islice(rows, 1)))
    return spark.createDataFrame(first_lines, to_ddl(_HEADER_COLUMNS))


class TextFiles:
    """Text file reader that tracks line order across files, in the order they are given.

    Each line has a ``src_pos`` sort key built from the file number, split offset and row position
    within the task, which requires no shuffle. A consecutive ``line_no`` does require a shuffle,
    so it is added only when ``numbered`` is set.

    Headers are read eagerly by Spark tasks on construction, so file bodies need only one scan.
    """

    def __init__(self, spark: SparkSession, files: FileParts, numbered: bool = False):
        parts = [(uri, path, uris[0]) for path, uris in files.items() for uri in uris]
        rows = [
            (uri, index, path, first_uri)
            for index, (uri, path, first_uri) in enumerate(parts)
        ]
        headers = _read_first_lines(spark, [uris[0] for uris in files.values()]).hint(
            "rebalance"
        )
        listing = create_dataframe(spark, _PART_COLUMNS, rows)
        self._spark = spark
        self._numbered = numbered
        self._uris = [uri for uri, *_ in parts]
        self._parts = materialise(headers.join(listing, "first_uri"))

    @property
    def headers(self) -> DataFrame:
        """The ``file_path`` and ``header`` of each non-empty file."""
        return self._parts.filter(F.col("uri") == F.col("first_uri")).select(
            "file_path", "header"
        )

    def lines(
        self, per_header: Mapping[str, Column] | None = None, **per_file: Column
    ) -> DataFrame:
        """Read all lines, including headers: ``file_path``, ``header``, ``src_pos``, ``line_text``.

        Extra columns are computed once per header (``per_header``) or file path (``per_file``).
        """
        per_header = dict(per_header or {})
        header_hash = F.xxhash64("header").alias("layout")
        parts = self._parts.select(
            "uri", "file_no", "file_path", header_hash
        ).withColumns(per_file)
        headers = (
            self._parts.select("header", header_hash).distinct().withColumns(per_header)
        )
        lines = (
            self._scan()
            .join(parts, "uri")
            .join(headers, "layout")
            .withColumn("src_pos", F.struct("file_no", "block", "row"))
            .select(
                "file_path", "header", "src_pos", "line_text", *per_header, *per_file
            )
        )
        if self._numbered:
            return with_row_number(
                materialise(lines), ["file_path"], ["src_pos"], "line_no", "bigint"
            )
        return lines

    def _scan(self) -> DataFrame:
        if not self._uris:
            return create_dataframe(self._spark, _SCAN_COLUMNS)
        return self._spark.read.text(_paths(self._uris)).select(
            F.input_file_name().alias("uri"),
            F.input_file_block_start().alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line_text"),
        )
