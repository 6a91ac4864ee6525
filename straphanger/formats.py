"""File formats for stored tables and streaming sources."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format, with the read and write options needed to round-trip data."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

_PIPE_CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Pipe-delimited CSV with a header. Null is written as an empty field and an empty string as "".
# The reader needs a non-empty nullValue to distinguish them, and it rejects mismatched headers.
PIPE_SEPARATED = FileFormat(
    "csv",
    _PIPE_CSV_OPTIONS,
    _PIPE_CSV_OPTIONS | {"nullValue": "\0", "enforceSchema": "false"},
)
