"""Queries that build the stop and route lookups and publish lookups and trips as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.days import collect_distinct_dates
from straphanger.jobs import publish
from straphanger.operators import cleaning, dimensions
from straphanger.plans import sql_terms as sql
from straphanger.scratch import materialise, new_scratch_path
from straphanger.settings import BUS
from straphanger.sinks.partitioned import PartitionedTable
from straphanger.sinks.published import write_route_list
from straphanger.sources import published
from straphanger.sources.tables import Tables


def daily_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's bus stops with name, suburb and coordinates from the cleaned extracts."""
    tables = Tables(spark, data_dir)
    return dimensions.daily_stops(
        cleaning.clean_public_bus_rows(tables.calls(BUS), tables.gtfs_routes)
    )


def bus_stop_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each day's bus stops as one JSON object per day, and return them."""
    stops = materialise(daily_stops(spark, data_dir))
    file_dates = collect_distinct_dates(Tables(spark, data_dir).calls(BUS), "file_date")
    publish.publish_daily_stop_lists(
        stops, file_dates, output_dir or new_scratch_path(spark, "stop-lists")
    )
    return stops


BUS_STOP_DIMENSION_SQL = f"""
SELECT file_date AS service_date, transit_stop AS stop_id,
    {sql.stop_name_of("transit_stop_description")} AS stop_name, suburb, latitude, longitude
FROM {sql.PUBLIC_BUS_ROWS} WHERE transit_stop IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_date, transit_stop ORDER BY src_pos) = 1
"""


def stop_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the undated bus stop lookup that supplies stop names to boards and profiles."""
    return dimensions.build_stop_directory(Tables(spark, data_dir).calls(BUS))


STOP_DIRECTORY_SQL = f"""
SELECT transit_stop AS stop_id, {sql.stop_name_of("transit_stop_description")} AS stop_name,
    suburb, latitude, longitude
FROM bus_calls WHERE transit_stop IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transit_stop ORDER BY src_pos) = 1
"""


def stop_list_upsert(
    spark: SparkSession,
    data_dir: str,
    days_per_batch: int = 7,
    table_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the daily stops into the viewer's consolidated list in batches, and publish it."""
    stops = materialise(daily_stops(spark, data_dir))
    service_dates = collect_distinct_dates(stops, "service_date")
    stop_list = publish.StopList(
        spark, table_dir or new_scratch_path(spark, "stop-table")
    )
    for start in range(0, len(service_dates), days_per_batch):
        batch_dates = service_dates[start : start + days_per_batch]
        stop_list.merge(stops.filter(F.col("service_date").isin(batch_dates)))
    stop_list.publish(output_dir or new_scratch_path(spark, "stop-list"))
    return stop_list.read()


STOP_LIST_UPSERT_SQL = f"""
SELECT * EXCLUDE (service_date), min(service_date) OVER (PARTITION BY stop_id) AS first_seen,
    service_date AS last_seen
FROM ({BUS_STOP_DIMENSION_SQL})
QUALIFY service_date = max(service_date) OVER (PARTITION BY stop_id)
"""


def stop_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every bus stop to a table, and return it."""
    versions = dimensions.stop_history(Tables(spark, data_dir).calls(BUS))
    table = PartitionedTable(
        spark, f"{output_dir or new_scratch_path(spark, 'stops')}/stop_history"
    )
    table.overwrite(versions)
    return table.read(versions.schema)


STOP_HISTORY_SQL = """
WITH days AS (
    SELECT transit_stop AS stop_id, file_date,
        [transit_stop_description, suburb, latitude, longitude] AS state
    FROM bus_calls WHERE transit_stop IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transit_stop, file_date ORDER BY src_pos) = 1
), changes AS (
    SELECT * FROM days
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY stop_id ORDER BY file_date)
)
SELECT stop_id, (row_number() OVER by_day)::INT AS version_no, state[1] AS description,
    state[2] AS suburb, state[3] AS latitude, state[4] AS longitude, file_date AS valid_from,
    lead(file_date) OVER by_day AS valid_to
FROM changes WINDOW by_day AS (PARTITION BY stop_id ORDER BY file_date)
"""


def route_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the public bus routes and their long names as one JSON object, and return them."""
    routes = dimensions.build_route_dimension(Tables(spark, data_dir).gtfs_routes)
    write_route_list(routes, output_dir or new_scratch_path(spark, "route-list"))
    return routes


ROUTE_DIMENSION_SQL = """
SELECT route_short_name AS route, route_long_name AS long_name FROM gtfs_routes
WHERE route_type = 700 AND route_short_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route_short_name ORDER BY src_pos DESC) = 1
"""


def published_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily stop lists and the route list, then read them back from the export."""
    output_dir = output_dir or new_scratch_path(spark, "lookups")
    bus_stop_dimension(spark, data_dir, output_dir)
    route_dimension(spark, data_dir, output_dir)
    return published.Exports(spark, output_dir).lookups().rows


PUBLISHED_LOOKUPS_SQL = f"""
SELECT service_date || '/stoplist.json' AS file_path, stop_id AS lookup_id, 'stop' AS kind,
    stop_name AS name, suburb, latitude, longitude
FROM ({BUS_STOP_DIMENSION_SQL})
UNION ALL
SELECT 'busroutes.json', route, 'route', long_name, NULL, NULL, NULL FROM ({ROUTE_DIMENSION_SQL})
"""


def export_trips_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored trips as daily JSON datasets with a catalog, and return the records."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "export")
    return publish.export_trips(tables.trips, tables.bus_trips, output_dir).drop(
        "trip_index"
    )


EXPORT_TRIPS_JSON_SQL = f"""
SELECT mode || strftime(service_date, '_%Y%m%d.json') AS dataset, trip_no, json_object(
    'TRIP_NAME', trip_name, 'LINE', line, 'ORIG_STN', origin, 'DEST_STN', destination,
    'TIME', strftime(start_time, '%Y-%m-%d %H:%M:%S'), 'SEAT_CAPACITY', capacity,
    'SEGMENT_DIRECTION', direction, 'STOPS', list_transform(stops, lambda s:
        json_array(s.seq, s.stop, strftime(s.call_time, '%Y-%m-%d %H:%M:%S'), s.load))
)::VARCHAR AS record
FROM stored_trips
UNION ALL
SELECT strftime(service_date, 'bus_%Y%m%d.json.gz'), trip_no, json_object(
    'TRIP_ID', trip_id, 'ROUTE', route, 'TIME', start_time, 'CAPACITY', capacity,
    'DIRECTION', direction, 'DEPOT', depot, 'BUS_TYPE', bus_type, 'PEAK_LOAD', peak_load,
    'STOPS', list_transform(stops, lambda s:
        json_array(s.seq, s.stop, s.sched_time, s.actual_time, s.load))
)::VARCHAR
FROM {sql.BUS_TRIPS}
"""


def published_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored trips, then read them back from the export."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    export_trips_json(spark, data_dir, output_dir)
    return (
        published.Exports(spark, output_dir)
        .trips()
        .rows.drop("file_path", "trip_index")
    )


PUBLISHED_TRIPS_SQL = """
SELECT mode, service_date, trip_name, line, direction, origin, destination,
    strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time, capacity, NULL AS depot,
    NULL AS bus_type, list_transform(stops, lambda s: struct_pack(
        seq := s.seq, stop := s.stop, sched_time := NULL::VARCHAR,
        actual_time := strftime(s.call_time, '%Y-%m-%d %H:%M:%S'), load := s.load)) AS stops
FROM stored_trips
UNION ALL
SELECT 'bus', service_date, trip_id, route, direction, NULL, NULL, start_time, capacity, depot,
    bus_type, stops
FROM stored_bus_trips
"""


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each published catalog's datasets with labels, ranked newest first per mode."""
    return published.parse_catalogs(Tables(spark, data_dir).read("published_files"))


DATASET_CATALOG_SQL = r"""
WITH folders AS (
    SELECT file_path, unnest(map_entries(
        CASE WHEN json_valid(body) THEN try_cast(body::JSON AS MAP(VARCHAR, VARCHAR[])) END
    )) AS folder
    FROM published_files WHERE regexp_matches(file_path, '(^|/)directory\.json$')
), listings AS (
    SELECT *, regexp_extract(dataset_path, '(light_rail|rail|ferry|bus)_(\d{8})\.json',
        ['mode', 'day']) AS found
    FROM (SELECT file_path, folder.key || unnest(folder.value) AS dataset_path FROM folders)
), dated AS (
    SELECT *, try_strptime(found.day, '%Y%m%d')::DATE AS service_date FROM listings
)
SELECT file_path AS catalog_path, found.mode AS mode,
    row_number() OVER (PARTITION BY file_path, found.mode
        ORDER BY service_date DESC, dataset_path)::INT AS date_rank,
    dataset_path, service_date,
    CASE found.mode WHEN 'rail' THEN 'Trains' WHEN 'light_rail' THEN 'Light Rail'
        WHEN 'ferry' THEN 'Ferries' ELSE 'Buses' END AS mode_label,
    strftime(service_date, '%a %d %b %Y') AS date_label
FROM dated WHERE service_date IS NOT NULL
"""


def list_service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each mode's menu of distinct service dates across all catalogs, newest first."""
    return published.service_date_menu(dataset_catalog(spark, data_dir))


LIST_SERVICE_DATES_SQL = f"""
SELECT mode, mode_label, service_date, date_label, count(*) AS listings,
    row_number() OVER (PARTITION BY mode ORDER BY service_date DESC)::INT AS menu_rank
FROM ({DATASET_CATALOG_SQL}) GROUP BY mode, mode_label, service_date, date_label
"""
