"""Lookup tables required for trip building and the bus boards."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.operators.dimensions import build_stop_directory
from straphanger.scratch import materialise
from straphanger.settings import BUS, DEFAULT_LINE_CODES
from straphanger.sources.gtfs import ROUTES_FILE, scan_gtfs_routes
from straphanger.sources.schemas import TABLE_COLUMNS, to_ddl
from straphanger.sources.tables import Tables, create_dataframe
from straphanger.storage import Storage, literal_path

LINE_CODES_FILE = "line_codes.csv"


@dataclass(frozen=True)
class Lookups:
    """Lookup tables in a directory, each stored as Parquet or in its source text format.

    Lookups are loaded lazily, so rail jobs do not require GTFS routes and bus jobs do not require
    line codes.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def line_codes(self) -> DataFrame:
        """The line codes of ``line_codes.parquet`` or ``line_codes.csv``, else the default ones."""
        tables = Tables(self.spark, self.folder)
        columns = TABLE_COLUMNS["line_codes"]
        if tables.has("line_codes"):
            return tables.line_codes
        path = f"{self.folder}/{LINE_CODES_FILE}"
        if not Storage(self.spark).exists(path):
            return create_dataframe(
                self.spark, columns, list(DEFAULT_LINE_CODES.items())
            )
        reader = self.spark.read.options(header=True, escape='"', enforceSchema=False)
        # Deduplicate on the join key, since a repeated line name would duplicate its trips.
        codes_by_name = reader.csv(literal_path(path), to_ddl(columns)).groupBy(
            "line_name"
        )
        return codes_by_name.agg(F.min("line_code").alias("line_code"))

    @cached_property
    def gtfs_routes(self) -> DataFrame:
        """Routes from ``gtfs_routes.parquet``, falling back to the GTFS ``routes.txt``."""
        tables = Tables(self.spark, self.folder)
        if tables.has("gtfs_routes"):
            return tables.gtfs_routes
        if not Storage(self.spark).exists(f"{self.folder}/{ROUTES_FILE}"):
            raise FileNotFoundError(
                f"buses need a {ROUTES_FILE} or its table in {self.folder}"
            )
        # Materialising provides size statistics, so Spark can broadcast without shuffling first.
        return materialise(scan_gtfs_routes(self.spark, self.folder, ROUTES_FILE))


def bus_stops(tables: Tables) -> DataFrame:
    """Return the archived stop directory, or derive it from all bus extracts if it is missing."""
    if tables.has("bus_stops"):
        return tables.read("bus_stops")
    return build_stop_directory(tables.calls(BUS))
