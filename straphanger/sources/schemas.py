"""Explicit schemas for extracts and tables. The library never uses schema inference."""

from collections.abc import Mapping

from straphanger.settings import BUS, FERRY, LIGHT_RAIL, RAIL

ColumnTypes = Mapping[str, str]

# Columns read from each mode's daily extract. Files may have extra columns and any column order.
EXTRACT_COLUMNS: dict[str, ColumnTypes] = {
    RAIL: {
        "trip_name": "string",
        "trip_zone": "string",
        "reporting_line": "string",
        "segment_direction": "string",
        "orig_stn": "string",
        "dest_stn": "string",
        "node_seq_order": "int",
        "act_stop_stn": "string",
        "act_stn_arrv_time": "string",
        "act_stn_dprt_time": "string",
        "pln_stn_dprt_time": "string",
        "seat_capacity": "int",
        "card_type": "string",
        "occupancy_range": "string",
    },
    LIGHT_RAIL: {
        "service_date": "string",
        "stop_id_start_time": "string",
        "route_id": "string",
        "direction": "string",
        "stop_seq": "int",
        "orig_stn": "string",
        "act_stn_dprt_time": "string",
        "seat_capacity": "int",
        "occupancy_range": "string",
    },
    FERRY: {
        "run_date": "string",
        "run_number": "string",
        "route_desc": "string",
        "direction": "string",
        "stop_seq": "int",
        "location": "string",
        "deprt_actual": "string",
        "capacity": "int",
        "occupancy_range": "string",
    },
    BUS: {
        "route": "string",
        "route_variant": "string",
        "trip_id": "string",
        "direction": "string",
        "transit_stop_sequence": "int",
        "schd_arrive_time": "string",
        "actual_arrive_time": "string",
        "transit_stop": "string",
        "transit_stop_description": "string",
        "depot": "string",
        "suburb": "string",
        "bus_configuration": "string",
        "total_capacity": "int",
        "occupancy_range": "string",
        "latitude": "string",
        "longitude": "string",
    },
}

# Row provenance: position in the source delivery (lower is earlier) and the source file's date.
PROVENANCE_COLUMNS = {"src_pos": "bigint", "file_date": "date"}

GTFS_ROUTE_COLUMNS = {
    "route_short_name": "string",
    "route_type": "int",
    "route_long_name": "string",
}

TRIP_COLUMNS = {
    "trip_name": "string",
    "line": "string",
    "origin": "string",
    "destination": "string",
    "direction": "string",
    "start_time": "timestamp_ntz",
    "capacity": "int",
}
TRIP_STOPS_TYPE = (
    "array<struct<seq: int, stop: string, call_time: timestamp_ntz, load: int>>"
)

BUS_TRIP_COLUMNS = {
    "trip_id": "string",
    "route": "string",
    "direction": "string",
    "start_time": "string",
    "capacity": "int",
    "depot": "string",
    "bus_type": "string",
}
BUS_TRIP_STOPS_TYPE = "array<struct<seq: int, stop: string, sched_time: string, actual_time: string, load: int>>"

TABLE_COLUMNS: dict[str, ColumnTypes] = {
    **{
        f"{mode}_calls": PROVENANCE_COLUMNS | columns
        for mode, columns in EXTRACT_COLUMNS.items()
    },
    "gtfs_routes": {"src_pos": "bigint", **GTFS_ROUTE_COLUMNS},
    "line_codes": {"line_name": "string", "line_code": "string"},
    "stored_trips": {
        "trip_no": "bigint",
        "mode": "string",
        "service_date": "date",
        **TRIP_COLUMNS,
        "stops": TRIP_STOPS_TYPE,
    },
    "stored_bus_trips": {
        "trip_no": "bigint",
        "service_date": "date",
        **BUS_TRIP_COLUMNS,
        "stops": BUS_TRIP_STOPS_TYPE,
    },
    "bus_stops": dict.fromkeys(
        ("stop_id", "stop_name", "suburb", "latitude", "longitude"), "string"
    ),
    "card_rides": {
        "ride_no": "bigint",
        "card_id": "bigint",
        "mode": "string",
        "line": "string",
        "on_stop": "string",
        "on_time": "timestamp_ntz",
        "off_stop": "string",
        "off_time": "timestamp_ntz",
    },
    "landed_lines": {"src_pos": "bigint", "file_path": "string", "line_text": "string"},
    "published_files": {"file_path": "string", "body": "string"},
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
