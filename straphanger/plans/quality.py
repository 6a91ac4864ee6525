"""Data quality queries for the extracts and the stored trips."""

from pyspark.sql import DataFrame, SparkSession

from straphanger.days import DateRange
from straphanger.jobs.extract_files import quarantine_faulty_rows
from straphanger.operators import quality
from straphanger.plans import sql_terms as sql
from straphanger.scratch import new_scratch_path
from straphanger.settings import FERRY, LIGHT_RAIL, RAIL
from straphanger.sources.tables import Tables


def validate_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows that would corrupt a trip, and return their validation errors."""
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    return quarantine_faulty_rows(Tables(spark, data_dir).extracts, output_dir)


def _faults_sql(
    mode: str, required_columns: tuple[str, str, str, str], *time_columns: str
) -> str:
    parse_time = sql.seconds_of if mode == "bus" else sql.time_of
    has_invalid_time = " OR ".join(
        f"({col} IS NOT NULL AND {parse_time(col)} IS NULL)" for col in time_columns
    )
    trip_key, line, stop, sequence = required_columns
    return rf"""
SELECT '{mode}' AS mode, src_pos, unnest(list_filter([
        if({trip_key} IS NULL, 'no_trip_key', NULL), if({line} IS NULL, 'no_line', NULL),
        if({stop} IS NULL, 'no_stop', NULL), if({sequence} IS NULL, 'no_sequence', NULL),
        if(regexp_full_match(occupancy_range, '\d+-\d+'), NULL, 'bad_band'),
        if({has_invalid_time}, 'bad_time', NULL)
    ], lambda fault: fault IS NOT NULL)) AS fault, file_date
FROM {mode}_calls
"""


VALIDATE_EXTRACTS_SQL = "UNION ALL".join(
    [
        _faults_sql(
            "rail",
            ("trip_name", "trip_zone", "act_stop_stn", "node_seq_order"),
            "act_stn_arrv_time",
            "act_stn_dprt_time",
            "pln_stn_dprt_time",
        ),
        _faults_sql(
            "light_rail",
            ("stop_id_start_time", "route_id", "orig_stn", "stop_seq"),
            "act_stn_dprt_time",
        ),
        _faults_sql(
            "ferry",
            ("run_number", "route_desc", "location", "stop_seq"),
            "deprt_actual",
        ),
        _faults_sql(
            "bus",
            (
                "trip_id",
                "coalesce(route, route_variant)",
                "transit_stop",
                "transit_stop_sequence",
            ),
            "schd_arrive_time",
            "actual_arrive_time",
        ),
    ]
)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped by each cleaning rule and those retained in trips."""
    tables = Tables(spark, data_dir)
    return quality.build_cleaning_funnel(tables.extracts, tables.gtfs_routes)


_DATED_ROWS = """(
    SELECT 'light_rail' AS mode, src_pos, file_date, service_date AS date_text,
        stop_id_start_time AS trip_key, stop_seq FROM light_rail_calls
    UNION ALL SELECT 'ferry', src_pos, file_date, run_date, run_number, stop_seq FROM ferry_calls
)"""

CLEANING_FUNNEL_SQL = f"""
WITH bus AS (
    SELECT *, CASE WHEN route IS NULL AND route_variant IS NULL THEN 'no_route'
        WHEN {sql.IS_IDLE_BUS} THEN 'idle_unknown_depot'
        WHEN {sql.BUS_ROUTE} NOT IN {sql.PUBLIC_ROUTES} THEN 'not_public'
        WHEN trip_id IS NULL THEN 'no_trip_key' END AS dropped
    FROM bus_calls
), outcomes AS (
    SELECT 'rail' AS mode, file_date,
        CASE WHEN card_type IS DISTINCT FROM 'All card types' THEN 'card_type'
            WHEN {sql.IS_REGIONAL} THEN 'regional'
            WHEN trip_name IS NULL THEN 'no_trip_key' ELSE 'kept' END AS outcome
    FROM rail_calls
    UNION ALL
    SELECT mode, file_date,
        CASE WHEN date_text IS DISTINCT FROM file_date::VARCHAR THEN 'other_date'
            WHEN trip_key IS NULL THEN 'no_trip_key' ELSE 'kept' END
    FROM {_DATED_ROWS}
    UNION ALL
    SELECT 'bus', file_date, coalesce(dropped, if(
        row_number() OVER (PARTITION BY dropped, file_date, trip_id, transit_stop_sequence) = 1,
        'kept', 'repeated_sequence'))
    FROM bus
)
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL
"""


def card_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rail calls whose all-card total is missing or below the sum across card types."""
    return quality.reconcile_card_totals(Tables(spark, data_dir).calls(RAIL))


CARD_TOTAL_RECONCILIATION_SQL = r"""
WITH cards AS (
    SELECT *, card_type = 'All card types' AS is_total,
        try_cast(string_split(occupancy_range, '-') AS BIGINT[]) AS ends
    FROM rail_calls
    WHERE trip_name IS NOT NULL AND node_seq_order IS NOT NULL AND card_type IS NOT NULL
        AND regexp_full_match(occupancy_range, '\d+-\d+')
    QUALIFY row_number() OVER (
        PARTITION BY file_date, trip_name, node_seq_order, card_type ORDER BY src_pos) = 1
), calls AS (
    SELECT file_date, trip_name, node_seq_order, count(*) FILTER (NOT is_total) AS card_types,
        (sum(ends[1]) FILTER (NOT is_total))::BIGINT AS cards_low,
        max(ends[2]) FILTER (is_total) AS total_high
    FROM cards GROUP BY ALL
)
SELECT file_date, trip_name, node_seq_order,
    if(total_high IS NULL, 'no_total', 'cards_exceed_total') AS finding,
    card_types, cards_low, total_high
FROM calls WHERE total_high IS NULL OR cards_low > total_high
"""


def off_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify light rail and ferry row/file date mismatches as duplicate, lost or unparseable."""
    tables = Tables(spark, data_dir)
    light_rail = quality.find_date_mismatches(LIGHT_RAIL, tables.calls(LIGHT_RAIL))
    return light_rail.union(quality.find_date_mismatches(FERRY, tables.calls(FERRY)))


OFF_DATE_ROWS_SQL = f"""
WITH calls AS (SELECT *, {sql.date_of("date_text")} AS row_date FROM {_DATED_ROWS})
SELECT mode, src_pos, file_date, trip_key, row_date, (file_date - row_date)::INT AS days_late,
    CASE WHEN row_date IS NULL THEN 'unreadable' WHEN EXISTS (
        FROM calls AS own WHERE own.row_date = own.file_date AND own.mode = late.mode
            AND own.row_date = late.row_date AND own.trip_key = late.trip_key
            AND own.stop_seq = late.stop_seq
    ) THEN 'repeat' ELSE 'lost' END AS status
FROM calls AS late WHERE row_date IS DISTINCT FROM file_date
"""


def trip_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored trips with inconsistent sequence numbers or out-of-order timestamps."""
    return quality.audit_trip_integrity(Tables(spark, data_dir).trips)


TRIP_INTEGRITY_AUDIT_SQL = f"""
SELECT trip_no, mode, service_date, trip_name,
    (count(*) FILTER (seq IS DISTINCT FROM position))::INT AS misplaced,
    (count(seq) - count(DISTINCT seq))::INT AS repeated_seqs,
    (greatest(max(seq), 0) - count(DISTINCT seq) FILTER (seq > 0))::INT AS missing_seqs,
    (count(*) FILTER (call_time < time_before))::INT AS backward_times
FROM (
    SELECT *, lag(call_time IGNORE NULLS) OVER (PARTITION BY trip_no ORDER BY position)
        AS time_before
    FROM {sql.ENTRIES})
GROUP BY ALL HAVING misplaced + repeated_seqs + missing_seqs + backward_times > 0
"""


def missing_days(
    spark: SparkSession, data_dir: str, start: str = "20240427", end: str = "20240504"
) -> DataFrame:
    """Find the dates from ``start`` to ``end`` with no delivered extract, per sender and mode."""
    landed_lines = Tables(spark, data_dir).read("landed_lines")
    return quality.find_missing_days(landed_lines, DateRange.parse(start, end))


MISSING_DAYS_SQL = """
WITH senders AS (
    SELECT DISTINCT split_part(file_path, '/', 1) AS sender FROM landed_lines
    WHERE contains(file_path, '/')
), expected AS (
    SELECT *, DATE '2024-04-27' + unnest(range(8))::INT AS missing_date
    FROM (SELECT sender, unnest(['rail', 'light_rail', 'ferry', 'bus']) AS mode FROM senders)
)
SELECT *, concat_ws('/', sender, mode, strftime(missing_date, '%Y-%m'),
    mode || strftime(missing_date, '_%Y%m%d.txt')) AS expected_path
FROM expected WHERE expected_path NOT IN (SELECT file_path FROM landed_lines)
"""
