"""Access to a directory of Parquet tables, each stored at ``{name}.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from straphanger.days import ALL_TRIPS, TripChoice
from straphanger.operators.entries import union_all_modes
from straphanger.settings import MODES
from straphanger.sources.schemas import TABLE_COLUMNS, ColumnTypes, to_ddl
from straphanger.storage import Storage, literal_path


def create_dataframe(
    spark: SparkSession, columns: ColumnTypes, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a DataFrame from in-memory rows, using Arrow to avoid starting Python workers."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), StructType.fromDDL(to_ddl(columns)))


@dataclass(frozen=True)
class Tables:
    """Lazily loaded extract, lookup and stored trip tables in ``folder``.

    ``choice`` filters the stored trips before they reach downstream queries.
    """

    spark: SparkSession
    folder: str
    choice: TripChoice = ALL_TRIPS

    def path(self, name: str) -> str:
        """Return the table's path, which may be a Parquet file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return Storage(self.spark).exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        columns = TABLE_COLUMNS[name]
        reader = self.spark.read.schema(to_ddl(columns))
        try:
            return reader.parquet(literal_path(self.path(name))).select(*columns)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(
                    f"there is no table {name} in {self.folder}"
                ) from error
            raise

    def calls(self, mode: str) -> DataFrame:
        """Read the raw extract rows for one mode."""
        return self.read(f"{mode}_calls")

    @property
    def extracts(self) -> dict[str, DataFrame]:
        """Raw extract rows, keyed by mode."""
        return {mode: self.calls(mode) for mode in MODES}

    @property
    def line_codes(self) -> DataFrame:
        """Lookup table mapping full line names to short codes."""
        return self.read("line_codes")

    @property
    def gtfs_routes(self) -> DataFrame:
        """Routes from the GTFS timetable."""
        return self.read("gtfs_routes")

    @property
    def trips(self) -> DataFrame:
        """Stored rail, light rail and ferry trips."""
        return self.choice.of(self.read("stored_trips"))

    @property
    def bus_trips(self) -> DataFrame:
        """Stored bus trips."""
        return self.choice.of(self.read("stored_bus_trips"))

    @property
    def all_trips(self) -> DataFrame:
        """Stored trips for all modes, unioned into a common schema."""
        return union_all_modes(self.trips, self.bus_trips)
