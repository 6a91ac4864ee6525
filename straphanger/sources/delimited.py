"""Readers for delimited files that resolve columns by name from each file's header.

Spark's CSV source applies a schema by position, so it misreads files whose column order varies,
and it does not report why a line is malformed. These readers split each line and look up fields
by their index in that file's header, so files with different layouts are read in a single scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.functions.arrays import prevent_inlining
from straphanger.functions.parsing import parse_int
from straphanger.scratch import materialise
from straphanger.sources.schemas import ColumnTypes
from straphanger.sources.text_files import TextFiles

# Values that data providers use to represent null in pipe-separated files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

REPEATED_HEADER = "repeated_header"


@dataclass(frozen=True)
class ScanResult:
    """A source's valid ``rows`` and, if it can be malformed, its ``rejects`` with a ``reason``.

    For daily files, ``absent_columns`` maps each date to the sets of columns missing from its files.
    """

    rows: DataFrame
    rejects: DataFrame | None = None
    absent_columns: Mapping[date, Sequence[frozenset[str]]] = field(
        default_factory=dict
    )


def _get_column_indexes(header_names: Column, columns: ColumnTypes) -> Column:
    """Return each column's 0-based index in the header, or -1 if it is missing."""
    expected = F.lit(list(columns))
    return F.transform(
        expected, lambda name: F.array_position(header_names, name).cast("int") - 1
    )


def _parse_fields(
    lines: DataFrame, fields: Column, columns: ColumnTypes, null_tokens: Sequence[str]
) -> DataFrame:
    """Parse ``fields`` into typed columns using each file's column indexes in ``places``."""
    raw_values = {
        name: F.get("fields", F.get("places", i)) for i, name in enumerate(columns)
    }
    tokens = F.lit(list(null_tokens)).cast("array<string>")

    def parse_column(name: str) -> Column:
        text = F.col(name)
        if columns[name] == "int":
            return parse_int(text)
        return F.when(~F.array_contains(tokens, text), text)

    return (
        lines.withColumn("fields", fields)
        .withColumns(raw_values)
        .withColumns({name: parse_column(name) for name in columns})
        .drop("header", "line_text", "fields", "places")
    )


def _split_on_pipes(text: Column) -> Column:
    return F.split(text, r"\|")


def _count_pipes(column: str) -> Column:
    """Count the pipes in a string column. This is much cheaper than splitting on them."""
    return F.octet_length(column) - F.octet_length(F.replace(column, F.lit("|")))


def _parse_header_names() -> Column:
    return _split_on_pipes(F.lower("header"))


def absent_columns(columns: ColumnTypes) -> Column:
    """Return the sorted names of the ``columns`` missing from a pipe-separated ``header``."""
    return F.array_except(F.lit(sorted(columns)), _parse_header_names())


def parse_pipe_separated(
    files: TextFiles,
    columns: ColumnTypes,
    null_tokens: Sequence[str] = NULL_TOKENS,
    containing: str | None = None,
    **per_file: Column,
) -> DataFrame:
    """Parse lines into typed columns. Invalid lines get ``rejected_text`` and a ``reason``."""
    text = F.col("line_text")
    is_valid = F.col("reason").isNull()
    field_count_diff = _count_pipes("line_text") - F.col("pipes")
    reason = (
        F.when(text == F.col("header"), REPEATED_HEADER)
        .when(field_count_diff == 0, None)
        .when(text == "", "blank_line")
        .when(field_count_diff < 0, "too_few_fields")
        .otherwise("too_many_fields")
    )
    layout = {
        "places": _get_column_indexes(_parse_header_names(), columns),
        "pipes": _count_pipes("header"),
    }
    lines = files.lines(layout, **per_file).withColumn(
        "reason", prevent_inlining(reason)
    )
    if containing is not None:
        lines = lines.filter(~is_valid | text.contains(containing))
    lines = lines.withColumn("rejected_text", F.when(~is_valid, text)).drop("pipes")
    return _parse_fields(
        lines, F.when(is_valid, _split_on_pipes(text)), columns, null_tokens
    )


def read_pipe_separated(
    files: TextFiles,
    columns: ColumnTypes,
    null_tokens: Sequence[str] = NULL_TOKENS,
    containing: str | None = None,
    **per_file: Column,
) -> ScanResult:
    """Read unquoted, pipe-separated files in one scan. Header matching is case-insensitive.

    Lines that repeat the header or have the wrong number of fields are rejected and counted in
    ``occurrences``. If ``containing`` is set, valid lines without that substring are filtered out
    before splitting.
    """
    lines = materialise(
        parse_pipe_separated(files, columns, null_tokens, containing, **per_file)
    )
    reason = F.col("reason")
    # Each file's first line also matches its header, so exclude it from the reject count.
    occurrences = F.count("*") - (reason == REPEATED_HEADER).cast("int")
    rejects = (
        lines.filter(reason.isNotNull())
        .groupBy(
            "file_path", *per_file, reason, F.col("rejected_text").alias("line_text")
        )
        .agg(occurrences.alias("occurrences"))
        .filter(F.col("occurrences") > 0)
    )
    return ScanResult(
        lines.filter(reason.isNull()).drop("reason", "rejected_text"), rejects
    )


def read_comma_separated(files: TextFiles, columns: ColumnTypes) -> DataFrame:
    """Read CSV files. Quoted fields are supported, but multiline fields are not.

    Empty lines are skipped, missing and empty fields become null, and extra fields are ignored.
    """
    max_fields = (
        files.headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    )
    field_names = [f"field_{index}" for index in range(max_fields)]
    schema = ", ".join(f"{name} string" for name in field_names)

    def split_csv(text: Column) -> Column:
        record = F.from_csv(text, schema, {"escape": '"'})
        return F.array(*[record[name] for name in field_names])

    text = F.col("line_text")
    lines = files.lines(
        {"places": _get_column_indexes(split_csv(F.lower("header")), columns)}
    )
    header_lines = (
        lines.filter(text == F.col("header"))
        .groupBy("file_path")
        .agg(F.min("src_pos").alias("src_pos"))
    )
    records = lines.filter(text != "").join(
        header_lines, ["file_path", "src_pos"], "left_anti"
    )
    return _parse_fields(records, split_csv(text), columns, [""])
