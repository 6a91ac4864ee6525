"""File sources for streaming jobs. Files must appear atomically, and each path is read once.

Spark ignores directories starting with ``_`` or ``.``, so uploads can be staged there.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from straphanger.formats import PARQUET, FileFormat
from straphanger.landing_layout import DEFAULT_LAYOUT, LandingLayout
from straphanger.operators.ordering import with_row_number
from straphanger.sources.delimited import ScanResult
from straphanger.sources.extracts import scan_files
from straphanger.sources.schemas import TABLE_COLUMNS, to_ddl
from straphanger.sources.text_files import TextFiles
from straphanger.storage import Storage, literal_path

FILES_PER_BATCH = 1000

# Size of the ``src_pos`` range reserved for each micro-batch of raw extracts.
POSITIONS_PER_BATCH = 10**12

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


class StreamSource(Protocol):
    """A directory-based streaming source of extract rows for one mode."""

    def stream(self, spark: SparkSession, mode: str) -> DataFrame:
        """Return a streaming DataFrame of incoming data."""

    def scan(self, batch_df: DataFrame, batch_id: int, mode: str) -> ScanResult:
        """Return the extract rows for one micro-batch of the stream."""


@dataclass(frozen=True)
class TableStreamSource:
    """Streams files with an extract table's schema, including ``src_pos`` and ``file_date``."""

    folder: str
    file_format: FileFormat = PARQUET
    files_per_batch: int = FILES_PER_BATCH

    def stream(self, spark: SparkSession, mode: str) -> DataFrame:
        reader = _build_stream_reader(spark, self.files_per_batch).options(
            **self.file_format.read_options
        )
        schema = to_ddl(TABLE_COLUMNS[f"{mode}_calls"])
        return reader.load(literal_path(self.folder), self.file_format.name, schema)

    def scan(self, batch_df: DataFrame, batch_id: int, mode: str) -> ScanResult:
        return ScanResult(batch_df)


@dataclass(frozen=True)
class RawStreamSource:
    """Streams raw extracts, each delivered as a single file. Rows are numbered in arrival order.

    The stream contains only the URIs of new files. Each micro-batch is read like other landed
    extracts, so column order may vary by file and malformed lines become rejects.
    """

    folder: str
    layout: LandingLayout = DEFAULT_LAYOUT
    files_per_batch: int = FILES_PER_BATCH

    def stream(self, spark: SparkSession, mode: str) -> DataFrame:
        pattern = f"{self.layout.feed(mode)}_????????.txt"
        reader = _build_stream_reader(spark, self.files_per_batch).options(
            pathGlobFilter=pattern
        )
        files = reader.load(literal_path(self.folder), "binaryFile", _FILE_SCHEMA)
        return files.select(F.input_file_name().alias("uri"))

    def scan(self, batch_df: DataFrame, batch_id: int, mode: str) -> ScanResult:
        spark = batch_df.sparkSession
        # Safe to collect: a micro-batch has one row per file and at most `files_per_batch` rows.
        uris = Storage(spark).by_path_within(
            self.folder, [row.uri for row in batch_df.collect()]
        )
        valid_paths = [path for path in uris if self.layout.filed_day(path, mode)]
        files = {
            path: [uris[path]]
            for path in sorted(valid_paths, key=self.layout.precedence)
        }
        scan = scan_files(TextFiles(spark, files), mode)
        numbered_df = with_row_number(
            scan.rows, ["file_date"], ["src_pos"], "place", "bigint"
        )
        df = numbered_df.withColumn(
            "src_pos", batch_id * POSITIONS_PER_BATCH + F.col("place")
        )
        return ScanResult(df.select(*TABLE_COLUMNS[f"{mode}_calls"]), scan.rejects)
