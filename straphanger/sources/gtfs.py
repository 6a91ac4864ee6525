"""Reader for the routes in a GTFS feed."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from straphanger.sources.delimited import read_comma_separated
from straphanger.sources.schemas import GTFS_ROUTE_COLUMNS
from straphanger.sources.text_files import TextFiles, find_files

ROUTES_FILE = "routes.txt"


def scan_gtfs_routes(
    spark: SparkSession, folder: str, pattern: str = "*", numbered: bool = False
) -> DataFrame:
    """Read route short name, type and long name from each ``routes.txt`` at or below ``pattern``."""
    matches = find_files(spark, folder, pattern)
    files = {
        path: uris
        for path, uris in matches.items()
        if PurePosixPath(path).name == ROUTES_FILE
    }
    return read_comma_separated(TextFiles(spark, files, numbered), GTFS_ROUTE_COLUMNS)
