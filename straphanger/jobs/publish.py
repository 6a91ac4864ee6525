"""Jobs that publish trips and stop lists as JSON files for the web viewer."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.days import Dataset, DateRange, group_dates_by_mode
from straphanger.jobs.build import BuildReport, TripBuild
from straphanger.landing_layout import DEFAULT_LAYOUT, LandingLayout
from straphanger.operators import cleaning, dimensions
from straphanger.published_layout import STOP_LIST_FILE
from straphanger.scratch import new_scratch_path
from straphanger.session import run_jobs_concurrently
from straphanger.settings import BUS, DEFAULT_RULES, FEED_NAMES, FeedNames
from straphanger.sinks import published
from straphanger.sinks.trip_store import TripStore
from straphanger.sinks.upsert import UpsertTable
from straphanger.sources.extracts import RawExtractSource
from straphanger.sources.lookups import Lookups
from straphanger.sources.schemas import to_ddl
from straphanger.sources.tables import Tables

# Export subdirectory for the table that backs the cumulative stop list.
STOP_TABLE_FOLDER = "stop-table"

_STOP_LIST_COLUMNS = {
    "stop_id": "string",
    **dict.fromkeys(dimensions.STOP_ATTRIBUTES, "string"),
    "first_seen": "date",
    "last_seen": "date",
}


def export_trips(
    trips_df: DataFrame,
    bus_trips_df: DataFrame,
    output_dir: str,
    feed_names: FeedNames = FEED_NAMES,
    order_by: str = "trip_no",
    expected_datasets: Collection[Dataset] = (),
) -> DataFrame:
    """Publish one JSON dataset per mode and day, sorted by ``order_by``, and return the records.

    ``expected_datasets`` are published even if they have no trips. Other datasets already in the
    catalog are left unchanged. Bus datasets are compressed because they are by far the largest.
    """

    def write_records(
        records_df: DataFrame, is_bus: bool
    ) -> tuple[DataFrame, list[str]]:
        indexed_df = published.with_trip_index(records_df, order_by)
        datasets = [
            dataset for dataset in expected_datasets if (dataset.mode == BUS) == is_bus
        ]
        expected = [
            published.format_dataset_name(dataset, feed_names) for dataset in datasets
        ]
        compression = "gzip" if is_bus else None
        return indexed_df, published.write_datasets(
            indexed_df, output_dir, compression, expected
        )

    (records_df, uncompressed), (bus_records_df, compressed) = run_jobs_concurrently(
        trips_df.sparkSession,
        partial(
            write_records,
            published.serialize_trips(trips_df, feed_names, order_by),
            is_bus=False,
        ),
        partial(
            write_records,
            published.serialize_bus_trips(bus_trips_df, feed_names, order_by),
            is_bus=True,
        ),
    )
    published.update_catalog(
        trips_df.sparkSession, output_dir, uncompressed + compressed
    )
    return records_df.union(bus_records_df)


def publish_daily_stop_lists(
    daily_stops_df: DataFrame, days: Collection[date], output_dir: str
) -> None:
    """Write ``{yyyy-MM-dd}/stoplist.json`` for each of ``days``, replacing an earlier one."""
    path = F.concat_ws("/", F.col("service_date").cast("string"), F.lit(STOP_LIST_FILE))
    expected_paths = [f"{day}/{STOP_LIST_FILE}" for day in days]
    published.write_stop_lists(daily_stops_df, output_dir, path, expected_paths)


class StopList:
    """Cumulative list of all bus stops ever seen, stored as a table under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = to_ddl(_STOP_LIST_COLUMNS)
        self._table = UpsertTable(spark, folder, schema, dimensions.merge_stop_lists)

    def read(self) -> DataFrame:
        """Return one row per stop, with its latest attributes and first and last seen dates."""
        return self._table.read()

    def merge(self, daily_stops_df: DataFrame) -> None:
        """Upsert daily stops, keeping the stored values where they are more recent."""
        self._table.upsert(dimensions.to_stop_list(daily_stops_df))

    def publish(self, output_dir: str) -> None:
        """Write the list as the JSON object that the viewer loads."""
        published.write_stop_lists(
            self.read(), output_dir, F.lit(STOP_LIST_FILE), [STOP_LIST_FILE]
        )


def _publish_bus_lookups(
    daily_stops_df: DataFrame, routes_df: DataFrame, output_dir: str
) -> None:
    """Upsert daily stops into the cumulative stop list, then publish it and the route list."""
    stop_list = StopList(
        daily_stops_df.sparkSession, f"{output_dir}/{STOP_TABLE_FOLDER}"
    )
    stop_list.merge(daily_stops_df)
    stop_list.publish(output_dir)
    published.write_route_list(dimensions.build_route_dimension(routes_df), output_dir)


def publish_export(
    tables: Tables, output_dir: str, feed_names: FeedNames = FEED_NAMES
) -> None:
    """Publish the viewer's files, applying any mode and day filter set on ``tables``.

    Files for other days are left unchanged. Bus lookups are skipped if the network has no buses.
    """
    trip_filter = tables.choice
    if trip_filter.trip_name is not None:
        raise ValueError("days are published whole, so no trip can be chosen")
    if trip_filter.mode in (None, BUS) and tables.has(f"{BUS}_calls"):
        bus_df = trip_filter.of(
            cleaning.clean_public_bus_rows(tables.calls(BUS), tables.gtfs_routes)
        )
        _publish_bus_lookups(
            dimensions.daily_stops(bus_df), tables.gtfs_routes, output_dir
        )
    export_trips(tables.trips, tables.bus_trips, output_dir, feed_names)


@dataclass(frozen=True)
class PublishResult:
    """The build report, published records and rejected lines of a publish run."""

    report: BuildReport
    records: DataFrame
    rejected_lines: DataFrame


def publish_landed_days(
    spark: SparkSession,
    modes: Collection[str],
    date_range: DateRange,
    input_dir: str,
    output_dir: str,
    lookup_dir: str | None = None,
    layout: LandingLayout = DEFAULT_LAYOUT,
    ranks_df: DataFrame | None = None,
) -> PublishResult:
    """Build and publish the viewer's datasets and lookups from the raw files in a date range.

    Rail total rows are detected from the whole line, so no prefiltering is needed. Days with no
    extract are reported, and days with no trips are published as empty datasets. A rerun
    overwrites only the days it processes.
    """
    job = TripBuild(
        RawExtractSource(spark, input_dir, layout, ranks=ranks_df),
        Lookups(spark, lookup_dir or input_dir),
        TripStore(spark, new_scratch_path(spark, "store")),
        replace(DEFAULT_RULES, card_total_in_any_field=True),
        keeps_stops=True,
    )
    report = job.backfill(dict.fromkeys(modes, date_range))
    store = job.store
    if bus_days := group_dates_by_mode(report.built).get(BUS):
        publish_daily_stop_lists(store.bus_stops(), bus_days, output_dir)
        _publish_bus_lookups(store.bus_stops(), job.lookups.gtfs_routes, output_dir)
    trip_dfs = store.trips(), store.bus_trips().withColumn("trip_key", F.col("trip_id"))
    records_df = export_trips(
        *trip_dfs, output_dir, layout.feed_names, "trip_key", report.built
    )
    result_df = records_df.select("dataset", "trip_index", "trip_key", "record")
    return PublishResult(report, result_df, job.rejected_lines())
