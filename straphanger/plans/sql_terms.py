"""SQL fragments shared by the DuckDB reference queries.

They are written from the definitions and share no code or constants with the Spark operators, so
they provide an independent check of the Spark results.
"""


def load_of(occupancy_range: str) -> str:
    """Return SQL that parses an occupancy range into a passenger load."""
    lower_bound = f"split_part({occupancy_range}, '-', 1)"
    return f"""CASE WHEN regexp_full_match({lower_bound}, '[0-9]+') AND try_cast({lower_bound} AS INT) IS NOT NULL
        THEN greatest(try_cast({lower_bound} AS INT) - 1, 0) END"""


def time_of(text: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd HH:mm:ss`` string into a timestamp."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"


def date_of(text: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` string into a date."""
    pattern = r"\d{4}-\d\d-\d\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DATE) END"


def seconds_of(clock: str) -> str:
    """Return SQL that converts an ``HH:mm:ss`` string to seconds since midnight."""
    return rf"""CASE WHEN regexp_full_match({clock}, '\d\d:[0-5]\d:[0-5]\d')
        THEN try_cast({clock}[1:2] AS INT) * 3600 + try_cast({clock}[4:5] AS INT) * 60
            + try_cast({clock}[7:8] AS INT) END"""


def timestamp_of(clock: str, date_expr: str = "service_date") -> str:
    """Return SQL that combines an ``HH:mm:ss`` string and a date into a timestamp."""
    return f"{date_expr}::TIMESTAMP + to_seconds({seconds_of(clock)})"


def band_of(load: str, capacity: str) -> str:
    """Return SQL that maps a passenger load to a crowding band, relative to capacity."""
    return f"""CASE WHEN ({load}) IS NULL THEN NULL WHEN ({load}) < 0 THEN 'green'
        WHEN ({capacity}) = 0 THEN 'maroon' WHEN ({load}) = 0 THEN 'grey'
        WHEN 4 * ({load}) <= ({capacity}) THEN 'green'
        WHEN 2 * ({load}) <= ({capacity}) THEN 'darkorange'
        WHEN 4 * ({load}) <= 3 * ({capacity}) THEN 'red' ELSE 'maroon' END"""


def stop_name_of(description: str) -> str:
    """Return SQL that extracts the stop name from a bus stop description."""
    first_part = f"split_part({description}, ',', 1)"
    return f"CASE WHEN contains({first_part}, ' - ') THEN substr({first_part}, strpos({first_part}, ' - ') + 3) END"


def title_case_of(text: str) -> str:
    """Return SQL that lowercases a string and capitalises each ASCII word."""
    lowercased = f"lower({text})"
    return f"""array_to_string(list_transform(range(1, length({lowercased}) + 1), lambda i:
        CASE WHEN regexp_full_match(substr(' ' || {lowercased}, i, 2), '[^a-z0-9_][a-z]')
            THEN upper(substr({lowercased}, i, 1)) ELSE substr({lowercased}, i, 1) END), '')"""


def entries_of(trips_relation: str, *fields: str) -> str:
    """Return a subquery that unnests ``stops``, with each entry's ``position`` and ``fields``."""
    select_list = ", ".join(f"entry.{field} AS {field}" for field in fields)
    return f"""(SELECT * EXCLUDE (entry), {select_list} FROM (
        SELECT *, unnest(stops) AS entry, generate_subscripts(stops, 1)::INT AS position
        FROM {trips_relation}))"""


def union_modes(columns: str, **relations: str) -> str:
    """Return SQL that unions ``columns`` from each mode's relation, with ``mode`` prepended."""
    return "\nUNION ALL BY NAME ".join(
        f"SELECT '{mode}' AS mode, {columns} FROM ({relation})"
        for mode, relation in relations.items()
    )


PEAK_LOAD = "coalesce(list_max(list_transform(stops, lambda s: s.load)), 0)"
PEAK_PERCENT = "if(peak_load = 0, 0, 100 * peak_load // nullif(capacity, 0))"
GRADED_CAPACITY = (
    "capacity::BIGINT * CASE WHEN line IN ('M1', 'L2', 'L3') THEN 2 ELSE 1 END"
)
LOAD_DELTA = "coalesce(CASE WHEN seq >= 0 THEN stops[seq + 1].load END, 0) - load"
DAY_TYPE = "CASE WHEN isodow(service_date) > 5 THEN 'weekend' ELSE 'weekday' END"
DIRECTION_LABEL = """CASE WHEN direction IN ('Up', 'Inbound') THEN 'Towards City'
    WHEN direction IN ('Down', 'Outbound') THEN 'Away from City' ELSE direction END"""
DELAY = f"""(({seconds_of("actual_time")}) - ({seconds_of("sched_time")}) + 43200 + 5 * 86400)
    % 86400 - 43200"""

TRIPS = f"(SELECT *, {PEAK_LOAD} AS peak_load, {GRADED_CAPACITY} AS graded FROM stored_trips)"
BUS_TRIPS = f"(SELECT *, {PEAK_LOAD} AS peak_load FROM stored_bus_trips)"
ALL_TRIPS = f"""(
    SELECT mode, trip_no, service_date, trip_name, line, direction, graded, peak_load,
        list_transform(stops, lambda s: struct_pack(stop := s.stop, load := s.load)) AS stops
    FROM {TRIPS}
    UNION ALL
    SELECT 'bus', trip_no, service_date, trip_id, route, direction, capacity, peak_load,
        list_transform(stops, lambda s: struct_pack(stop := s.stop, load := s.load))
    FROM {BUS_TRIPS})"""

ENTRIES = entries_of(TRIPS, "seq", "stop", "call_time", "load")
BUS_ENTRIES = entries_of(BUS_TRIPS, "seq", "stop", "sched_time", "actual_time", "load")
ALL_ENTRIES = entries_of(ALL_TRIPS, "stop", "load")

BUS_STOPS = f"""(
    SELECT transit_stop AS stop_id, {stop_name_of("transit_stop_description")} AS stop_name,
        suburb, {title_case_of("suburb")} AS suburb_title
    FROM (SELECT * FROM bus_calls WHERE transit_stop IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY transit_stop ORDER BY src_pos) = 1))"""

METRO_NAME = "if(line = 'M1' AND trip_key LIKE '%:1000', trip_key[10:16], trip_key)"
FERRY_NAME = """if(regexp_full_match(line, 'F[0-9]'),
    split_part(trip_key, '-', 1) || '-' || regexp_extract(trip_key, '[^.-]*$'), trip_key)"""
IS_REGIONAL = """coalesce(reporting_line IN ('Southern NSW', 'Western NSW', 'North West NSW',
    'North Coast NSW', 'NSW TrainLink North Western Train Services',
    'NSW TrainLink Southern Train Services'), false)"""
RAIL_DEPARTURE = "coalesce(act_stn_dprt_time, act_stn_arrv_time, pln_stn_dprt_time)"
IS_IDLE_BUS = "coalesce(depot = 'UNKNOWN' AND occupancy_range = '0-20', false)"
BUS_ROUTE = "split_part(coalesce(route, route_variant), '-', 1)"
PUBLIC_ROUTES = """(SELECT DISTINCT route_short_name AS route FROM gtfs_routes
    WHERE route_type = 700 AND route_short_name NOT IN ('SW1', 'SW2', 'SW3'))"""
PUBLIC_BUS_ROWS = f"""(SELECT * REPLACE ({BUS_ROUTE} AS route) FROM bus_calls
    WHERE {BUS_ROUTE} IN {PUBLIC_ROUTES} AND NOT {IS_IDLE_BUS})"""


def _with_stop_position(calls_sql: str) -> str:
    return f"""(SELECT *, row_number() OVER (
            PARTITION BY service_date, trip_key ORDER BY seq NULLS LAST, src_pos)::INT AS position
        FROM ({calls_sql}) WHERE trip_key IS NOT NULL)"""


RAIL_CALLS = _with_stop_position(f"""
    SELECT file_date AS service_date, trip_name AS trip_key, src_pos,
        coalesce(line_code, trip_zone) AS line, segment_direction AS direction,
        orig_stn AS origin, dest_stn AS destination, coalesce(seat_capacity, 0) AS capacity,
        node_seq_order AS seq, act_stop_stn AS stop, {time_of(RAIL_DEPARTURE)} AS call_time,
        {load_of("occupancy_range")} AS load
    FROM rail_calls LEFT JOIN line_codes ON line_name = trip_zone
    WHERE card_type = 'All card types' AND NOT {IS_REGIONAL}""")

LIGHT_RAIL_CALLS = _with_stop_position(f"""
    SELECT file_date AS service_date, stop_id_start_time AS trip_key, src_pos,
        coalesce(line_code, route_id) AS line, direction, coalesce(seat_capacity, 0) AS capacity,
        stop_seq AS seq, replace(orig_stn, ' Light Rail', '') AS stop,
        {time_of("act_stn_dprt_time")} AS call_time, {load_of("occupancy_range")} AS load
    FROM light_rail_calls AS raw LEFT JOIN line_codes ON line_name = route_id
    WHERE raw.service_date = strftime(file_date, '%Y-%m-%d')""")

FERRY_CALLS = _with_stop_position(f"""
    SELECT file_date AS service_date, run_number AS trip_key, src_pos,
        coalesce(line_code, route_desc) AS line, direction, coalesce(capacity, 0) AS capacity,
        stop_seq AS seq, split_part(location, ' Wharf', 1) AS stop,
        {time_of("deprt_actual")} AS call_time, {load_of("occupancy_range")} AS load
    FROM ferry_calls LEFT JOIN line_codes ON line_name = route_desc
    WHERE run_date = strftime(file_date, '%Y-%m-%d')""")

BUS_CALLS = _with_stop_position(f"""
    SELECT file_date AS service_date, trip_id AS trip_key, src_pos, route, direction,
        total_capacity AS capacity, depot, coalesce(bus_configuration, 'Unknown') AS bus_type,
        transit_stop_sequence AS seq, transit_stop AS stop, schd_arrive_time AS sched_time,
        actual_arrive_time AS actual_time, {load_of("occupancy_range")} AS load
    FROM {PUBLIC_BUS_ROWS}
    QUALIFY row_number() OVER (PARTITION BY file_date, trip_id, transit_stop_sequence
        ORDER BY schd_arrive_time NULLS LAST, src_pos) = 1""")
