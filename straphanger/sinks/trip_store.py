"""Storage for built trips, partitioned by mode and service date."""

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.days import Dataset
from straphanger.operators.entries import conform_bus_trips
from straphanger.session import run_jobs_concurrently
from straphanger.settings import BUS, RAIL_FAMILY
from straphanger.sinks.partitioned import PartitionedTable
from straphanger.sources import schemas

DATASET_COLUMNS = {"mode": "string", "service_date": "date"}

_TRIP_COLUMNS = {
    **DATASET_COLUMNS,
    "trip_key": "string",
    **schemas.TRIP_COLUMNS,
    "peak_load": "int",
    "stops": schemas.TRIP_STOPS_TYPE,
}
_BUS_TRIP_COLUMNS = {
    **DATASET_COLUMNS,
    **schemas.BUS_TRIP_COLUMNS,
    "peak_load": "int",
    "stops": schemas.BUS_TRIP_STOPS_TYPE,
}
_STOP_COLUMNS = {**DATASET_COLUMNS, **schemas.TABLE_COLUMNS["bus_stops"]}


class TripStore:
    """Parquet tables in ``folder``: ``trips`` (rail family), ``bus_trips`` and ``bus_stops``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._trips = PartitionedTable(spark, f"{folder}/trips", list(DATASET_COLUMNS))
        self._bus_trips = PartitionedTable(
            spark, f"{folder}/bus_trips", list(DATASET_COLUMNS)
        )
        self._bus_stops = PartitionedTable(
            spark, f"{folder}/bus_stops", list(DATASET_COLUMNS)
        )

    def has(self, dataset: Dataset) -> bool:
        """Return whether the dataset's partition exists."""
        return (self._bus_trips if dataset.mode == BUS else self._trips).has(dataset)

    def trips(self) -> DataFrame:
        """Read the stored rail, light rail and ferry trips."""
        return self._trips.read(schemas.to_ddl(_TRIP_COLUMNS))

    def bus_trips(self) -> DataFrame:
        """Read the stored bus trips."""
        return self._bus_trips.read(schemas.to_ddl(_BUS_TRIP_COLUMNS))

    def bus_stops(self) -> DataFrame:
        """Read the stored bus stops for each service date."""
        return self._bus_stops.read(schemas.to_ddl(_STOP_COLUMNS))

    def replace(
        self, trips_by_mode: Mapping[str, DataFrame], covered: Collection[Dataset]
    ) -> None:
        """Overwrite the ``covered`` datasets with trips that are already partitioned by date."""
        rail_family_dfs = [
            trips.withColumn("mode", F.lit(mode))
            for mode, trips in trips_by_mode.items()
            if mode in RAIL_FAMILY
        ]
        write_jobs = []
        if rail_family_dfs:
            combined_df = reduce(DataFrame.unionByName, rail_family_dfs).select(
                *_TRIP_COLUMNS
            )
            write_jobs.append(
                partial(self._trips.replace, combined_df, covered, is_gathered=True)
            )
        if BUS in trips_by_mode:
            bus_df = (
                trips_by_mode[BUS]
                .withColumn("mode", F.lit(BUS))
                .select(*_BUS_TRIP_COLUMNS)
            )
            write_jobs.append(
                partial(self._bus_trips.replace, bus_df, covered, is_gathered=True)
            )
        run_jobs_concurrently(self.spark, *write_jobs)

    def replace_trips(
        self, trips: DataFrame, covered: Collection[Dataset] = ()
    ) -> None:
        """Overwrite the rail-family partitions present in ``trips`` or listed in ``covered``."""
        self._trips.replace(trips.select(*_TRIP_COLUMNS), covered)

    def replace_bus_trips(
        self, bus_trips: DataFrame, covered: Collection[Dataset] = ()
    ) -> None:
        """Overwrite the bus trip partitions present in ``bus_trips`` or listed in ``covered``."""
        bus_df = bus_trips.withColumn("mode", F.lit(BUS))
        self._bus_trips.replace(bus_df.select(*_BUS_TRIP_COLUMNS), covered)

    def replace_bus_stops(
        self, stops: DataFrame, covered: Collection[Dataset] = ()
    ) -> None:
        """Overwrite the bus stop partitions present in ``stops`` or listed in ``covered``."""
        bus_stops_df = stops.withColumn("mode", F.lit(BUS))
        self._bus_stops.replace(bus_stops_df.select(*_STOP_COLUMNS), covered)

    def inventory(self) -> DataFrame:
        """Return one row per stored trip, with ``stop_count`` and ``load_sum`` control totals."""
        loads = F.col("stops.load")
        load_sum = F.aggregate(
            F.array_compact(loads),
            F.lit(0).cast("bigint"),
            lambda acc, load: acc + load,
        )
        metrics = {"stop_count": F.size(loads), "load_sum": load_sum}
        header_columns = (
            "trip_key",
            "trip_name",
            "line",
            "direction",
            "capacity",
            "peak_load",
        )
        bus_df = conform_bus_trips(self.bus_trips()).withColumn(
            "trip_key", F.col("trip_name")
        )
        return (
            self.trips()
            .withColumns(metrics)
            .select(*DATASET_COLUMNS, *header_columns, "start_time", *metrics)
            .unionByName(
                bus_df.withColumns(metrics).select(
                    *DATASET_COLUMNS, *header_columns, *metrics
                ),
                allowMissingColumns=True,
            )
        )

    def totals(self, *keys: str) -> DataFrame:
        """Aggregate the inventory by ``keys`` into ``trips``, ``stop_count`` and ``load_sum``."""
        sums = [F.sum(name).alias(name) for name in ("stop_count", "load_sum")]
        return self.inventory().groupBy(*keys).agg(F.count("*").alias("trips"), *sums)
