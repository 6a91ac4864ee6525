"""Transform raw extract rows into *calls*: cleaned rows with column names shared by all modes.

Each rule is a predicate that is true for rows to keep. String comparisons are exact, and rules
that exclude specific values keep nulls.
"""

from collections.abc import Sequence, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.functions.loads import LOWEST_BAND, occupancy_floor
from straphanger.functions.names import (
    base_route,
    clean_ferry_stop,
    clean_light_rail_stop,
)
from straphanger.functions.times import parse_timestamp
from straphanger.operators.ordering import get_first_row_per_group, nulls_last
from straphanger.settings import (
    BUS,
    TOTAL_CARD_TYPE,
    DEFAULT_RULES,
    FERRY,
    LIGHT_RAIL,
    PUBLIC_BUS_ROUTE_TYPE,
    RAIL,
    REGIONAL_LINES,
    CleaningRules,
)

# The extracts' placeholder for an unknown depot, and the default for a missing bus type.
UNKNOWN_DEPOT = "UNKNOWN"
UNKNOWN_BUS_TYPE = "Unknown"

# Per-mode mapping from canonical column name to source column name.
SOURCE_COLUMNS = {
    RAIL: {
        "trip_key": "trip_name",
        "line_name": "trip_zone",
        "direction": "segment_direction",
        "origin": "orig_stn",
        "destination": "dest_stn",
        "capacity": "seat_capacity",
        "seq": "node_seq_order",
        "stop": "act_stop_stn",
        "departure": "act_stn_dprt_time",
        "arrival": "act_stn_arrv_time",
        "planned_departure": "pln_stn_dprt_time",
    },
    LIGHT_RAIL: {
        "row_date": "service_date",
        "trip_key": "stop_id_start_time",
        "line_name": "route_id",
        "capacity": "seat_capacity",
        "seq": "stop_seq",
        "stop": "orig_stn",
        "departure": "act_stn_dprt_time",
    },
    FERRY: {
        "row_date": "run_date",
        "trip_key": "run_number",
        "line_name": "route_desc",
        "seq": "stop_seq",
        "stop": "location",
        "departure": "deprt_actual",
    },
    BUS: {
        "trip_key": "trip_id",
        "capacity": "total_capacity",
        "bus_type": "bus_configuration",
        "seq": "transit_stop_sequence",
        "stop": "transit_stop",
        "description": "transit_stop_description",
        "sched_time": "schd_arrive_time",
        "actual_time": "actual_arrive_time",
    },
}

_STOP_NAME_CLEANERS = {LIGHT_RAIL: clean_light_rail_stop, FERRY: clean_ferry_stop}


def conform(mode: str, extract: DataFrame) -> DataFrame:
    """Rename source columns to their canonical names without changing values or dropping rows."""
    return extract.withColumnsRenamed(
        {source: target for target, source in SOURCE_COLUMNS[mode].items()}
    )


def is_card_total(total_card_type: str | None = TOTAL_CARD_TYPE) -> Column:
    """Match rail rows that total all fare card types. Other rows would double-count passengers."""
    return (
        F.lit(True)
        if total_card_type is None
        else F.col("card_type") == total_card_type
    )


def is_urban_line(regional_lines: Sequence[str] = REGIONAL_LINES) -> Column:
    """Match rail rows that are not on a regional line."""
    return F.col("reporting_line").isNull() | ~F.col("reporting_line").isin(
        *regional_lines
    )


def matches_file_date() -> Column:
    """Match light rail and ferry rows for the file date. Files also repeat the previous day."""
    return F.col("row_date") == F.col("file_date").cast("string")


def has_trip_key() -> Column:
    """Match rows with a non-null trip key."""
    return F.col("trip_key").isNotNull()


def drops_all_rows(
    mode: str, missing_cols: Set[str], rules: CleaningRules = DEFAULT_RULES
) -> bool:
    """Return whether an extract without ``missing_cols`` would have all its trip rows dropped."""
    required_cols = {
        SOURCE_COLUMNS[mode].get(name) for name in ("trip_key", "row_date")
    }
    if rules.card_total is not None and not rules.card_total_in_any_field:
        required_cols.add("card_type")
    return (
        bool(required_cols & missing_cols) or {"route", "route_variant"} <= missing_cols
    )


def is_non_idle_bus_row() -> Column:
    """Match bus rows unless they have both an unknown depot and the lowest occupancy band."""
    is_unknown_depot = F.col("depot").eqNullSafe(UNKNOWN_DEPOT)
    return ~(is_unknown_depot & F.col("occupancy_range").eqNullSafe(LOWEST_BAND))


def resolved_route_expr() -> Column:
    """Return the bus route number without its suffix, falling back to the route variant."""
    return base_route(F.coalesce("route", "route_variant"))


def departure_time_expr() -> Column:
    """Return a train's departure, falling back to arrival (at a terminus), then planned departure."""
    return F.coalesce("departure", "arrival", "planned_departure")


def filter_route_type(
    gtfs_routes: DataFrame, route_type: int = PUBLIC_BUS_ROUTE_TYPE
) -> DataFrame:
    """Filter GTFS routes to the given route type."""
    return gtfs_routes.filter(F.col("route_type") == route_type)


def get_public_routes(
    gtfs_routes: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct public ``route`` numbers."""
    route = F.col("route_short_name")
    public_routes = filter_route_type(gtfs_routes, rules.public_route_type)
    valid_routes = public_routes.filter(
        route.isNotNull() & ~route.isin(*rules.excluded_routes)
    )
    return valid_routes.select(route.alias("route")).distinct()


def resolve_route(rows: DataFrame) -> DataFrame:
    """Resolve ``route`` for conformed bus rows and drop rows where it is null."""
    resolved = rows.withColumn("route", resolved_route_expr()).drop("route_variant")
    return resolved.filter(F.col("route").isNotNull())


def filter_public_routes(
    rows: DataFrame, gtfs_routes: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep rows with a public ``route``. Spark broadcasts the route set if it is small enough."""
    return rows.join(get_public_routes(gtfs_routes, rules), "route", "left_semi")


def fill_defaults(mode: str, rows: DataFrame) -> DataFrame:
    """Fill nulls in ``bus_type`` for buses, or in ``capacity`` for other modes."""
    return rows.fillna(
        {"bus_type": UNKNOWN_BUS_TYPE} if mode == BUS else {"capacity": 0}
    )


def _to_calls(mode: str, rows: DataFrame) -> DataFrame:
    filled = fill_defaults(mode, rows).withColumnRenamed("file_date", "service_date")
    return filled.withColumn("load", occupancy_floor(F.col("occupancy_range")))


def get_rail_total_rows(
    extract: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the conformed fare card total rows for urban rail lines."""
    # The any-field rule is applied at the source, the only stage that sees every raw field.
    total_card_type = None if rules.card_total_in_any_field else rules.card_total
    is_urban_total = is_card_total(total_card_type) & is_urban_line(
        rules.regional_lines
    )
    return conform(RAIL, extract).filter(is_urban_total)


def clean_rail_family_calls(
    mode: str, extract: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned calls from a rail, light rail or ferry extract. Duplicate rows are kept."""
    if mode == RAIL:
        rows = get_rail_total_rows(extract, rules).withColumn(
            "departure", departure_time_expr()
        )
    else:
        rows = conform(mode, extract).filter(matches_file_date())
        rows = rows.withColumn("stop", _STOP_NAME_CLEANERS[mode](F.col("stop")))
    calls = _to_calls(mode, rows.filter(has_trip_key()))
    return calls.withColumn("call_time", parse_timestamp(F.col("departure")))


def clean_public_bus_rows(
    extract: DataFrame, gtfs_routes: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the cleaned public bus rows used to build both trips and stop lists."""
    rows = resolve_route(conform(BUS, extract)).filter(is_non_idle_bus_row())
    return _to_calls(BUS, filter_public_routes(rows, gtfs_routes, rules))


def dedupe_bus_calls(rows: DataFrame) -> DataFrame:
    """Deduplicate bus calls by service date, trip and sequence number.

    Some stops are reported twice, on arrival and on departure. The earliest scheduled call is
    kept, with ties broken by source position.
    """
    keys = ["service_date", "trip_key", "seq"]
    trip_cols = ("route", "direction", "capacity", "depot", "bus_type")
    call_cols = ("src_pos", "stop", "sched_time", "actual_time", "load")
    order_by = [*nulls_last("sched_time"), "src_pos"]
    return get_first_row_per_group(
        rows.filter(has_trip_key()), keys, order_by, *trip_cols, *call_cols
    )


def bus_calls(
    extract: DataFrame, gtfs_routes: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned, deduplicated calls from a bus extract."""
    return dedupe_bus_calls(clean_public_bus_rows(extract, gtfs_routes, rules))
