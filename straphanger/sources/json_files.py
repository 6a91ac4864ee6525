"""Reader for files that each contain a single JSON document.

Validity applies to a whole file, so each is parsed as a unit and the files are distributed across
tasks. Only the top-level array or object is typed, and its members remain strings, so a member of
an unexpected type never invalidates a file.
"""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.functions.arrays import prevent_inlining, let
from straphanger.scratch import materialise
from straphanger.sources.delimited import ScanResult
from straphanger.sources.tables import create_dataframe
from straphanger.storage import Storage, uri_to_path

JSON_ARRAY = "array<string>"
JSON_OBJECT = "map<string, string>"

# Matches up to the next NaN outside a string literal. Legacy exports wrote NaN for null.
_UNQUOTED_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'

_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_strict(body: Column, data_type: str) -> Column:
    """Parse ``body`` as a JSON array or object, returning null if any of it is invalid.

    ``from_json`` ignores trailing text and returns partial results for malformed input. To detect
    both, the body is wrapped in an object between two sentinel keys, which must be the only keys
    after parsing. The sentinel is a hash of the body, so the body's content cannot spoof it.
    """
    sentinel = F.hex(F.xxhash64(body))
    wrapped_json = F.format_string(
        '{"file":{"%s":%s,"%s":null}}', sentinel, body, sentinel
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed["damage"].isNull() & (
            F.map_keys(parsed["file"]) == F.array(sentinel, sentinel)
        )
        return F.when(is_valid, F.get(F.map_values(parsed["file"]), 0))

    schema = f"file map<string, {data_type}>, damage string"
    return let(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)


def _replace_nan_with_null(body: Column) -> Column:
    replaced = F.regexp_replace(body, _UNQUOTED_NAN_PATTERN, "$1null")
    return F.when(body.contains("NaN"), replaced).otherwise(body)


def _gunzip(content: Column) -> Column:
    """Decompress gzip content, returning null if it is corrupt.

    Spark's built-in readers cannot distinguish corruption from a retryable read failure.
    """

    def decompress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for compressed in (file for batch in batches for file in batch):
            try:
                body = gzip.decompress(compressed.as_py())
            except (EOFError, gzip.BadGzipFile, zlib.error):
                body = None
            yield pa.array([body], pa.binary())

    return F.arrow_udf(decompress, "binary")(content)


def _read_file_bodies(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Return the ``uri`` and ``body`` of each non-empty file."""
    dfs = [create_dataframe(spark, {"uri": "string", "body": "string"})]
    for is_gzipped in {uri.endswith(".gz") for uri in uris}:
        paths = [uri_to_path(uri) for uri in uris if uri.endswith(".gz") == is_gzipped]
        files_df = (
            Storage(spark).whole_files(paths).withColumn("uri", F.input_file_name())
        )
        body = _gunzip(F.col("content")) if is_gzipped else F.col("content")
        dfs.append(files_df.select("uri", body.cast("string")))
    return reduce(DataFrame.union, dfs)


def read_json_files(
    spark: SparkSession,
    files: Mapping[str, str],
    data_type: str,
    nan_is_null: bool = True,
) -> ScanResult:
    """Read JSON files from a path-to-URI mapping, decompressing any gzip files.

    Each top-level member becomes a row with ``file_path``, a 0-based ``index``, ``key`` (objects
    only) and ``value``. Each file is read once and yields either all its members or a single
    reject with a ``reason``.
    """
    body = _replace_nan_with_null(F.col("body")) if nan_is_null else F.col("body")
    content = prevent_inlining(
        let(body, lambda text: parse_json_strict(text, data_type))
    )
    member_columns = (
        ["index", "key", "value"] if data_type == JSON_OBJECT else ["index", "value"]
    )
    parsed_df = materialise(
        _read_file_bodies(spark, list(files.values()))
        .withColumn("content", content)
        .withColumn(
            "is_valid", F.when(F.col("body").isNotNull(), F.col("content").isNotNull())
        )
        .select("uri", "is_valid", F.posexplode_outer("content").alias(*member_columns))
    )
    files_df = create_dataframe(
        spark, {"file_path": "string", "uri": "string"}, list(files.items())
    )
    is_valid = F.col("is_valid")
    reason = F.when(is_valid.isNull(), "unreadable_file").when(
        ~is_valid, "invalid_json"
    )
    status_df = parsed_df.filter(F.coalesce("index", F.lit(0)) == 0)
    rejects = files_df.join(status_df, "uri", "left").select(
        "file_path", reason.alias("reason")
    )
    rows = (
        parsed_df.dropna(subset="index")
        .join(files_df, "uri")
        .select("file_path", *member_columns)
    )
    return ScanResult(rows, rejects.dropna())
