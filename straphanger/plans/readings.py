"""Profile parsing and formatting functions: each distinct input, its output, and its row count.

Use these tables to debug an upstream format change or an incorrect label. Inputs are aggregated
first, so each function is evaluated once per distinct input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.functions import loads, names, times
from straphanger.operators.assembly import with_line_codes
from straphanger.operators.cleaning import conform
from straphanger.operators.entries import (
    explode_entries,
    with_graded_capacity,
    with_peak_load,
)
from straphanger.operators.profiles import compute_load_deltas
from straphanger.plans import sql_terms as sql
from straphanger.plans.trips import of_modes
from straphanger.settings import BUS, FERRY, LIGHT_RAIL, MODES, RAIL
from straphanger.sources.tables import Tables

_DELTAS = f"(SELECT load, {sql.LOAD_DELTA} AS delta, graded AS graded_capacity FROM {sql.ENTRIES})"


def _evaluate_distinct_inputs(
    df: DataFrame, *input_cols: str, **output_exprs: Column
) -> DataFrame:
    return (
        df.groupBy(*input_cols)
        .agg(F.count("*").alias("occurrences"))
        .withColumns(output_exprs)
    )


def _evaluate_distinct_inputs_sql(
    relation: str, input_cols: str, **output_exprs: str
) -> str:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in output_exprs.items())
    counts_sql = (
        f"SELECT {input_cols}, count(*) AS occurrences FROM {relation} GROUP BY ALL"
    )
    return f"SELECT *, {select_list} FROM ({counts_sql})"


def _load_rows_with_line_codes(
    spark: SparkSession, data_dir: str, mode: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return with_line_codes(conform(mode, tables.calls(mode)), tables.line_codes)


def _rows_with_line_codes_sql(table: str, trip_key_col: str, line_col: str) -> str:
    return f"""(SELECT {trip_key_col} AS trip_key, coalesce(line_code, {line_col}) AS line
        FROM {table} LEFT JOIN line_codes ON line_name = {line_col})"""


def occupancy_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load parsed from each occupancy range, per mode."""
    load = loads.occupancy_floor(F.col("occupancy_range"))
    calls_df = of_modes(MODES, Tables(spark, data_dir).calls)
    return _evaluate_distinct_inputs(calls_df, "mode", "occupancy_range", load=load)


_BANDS = sql.union_modes(
    "occupancy_range", **{mode: f"FROM {mode}_calls" for mode in MODES}
)

OCCUPANCY_FLOORS_SQL = _evaluate_distinct_inputs_sql(
    f"({_BANDS})", "mode, occupancy_range", load=sql.load_of("occupancy_range")
)


def metro_trip_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name for each rail trip key."""
    trip_name = names.shorten_metro_trip(F.col("line"), F.col("trip_key"))
    return _evaluate_distinct_inputs(
        _load_rows_with_line_codes(spark, data_dir, RAIL),
        "line",
        "trip_key",
        trip_name=trip_name,
    )


METRO_TRIP_NAMES_SQL = _evaluate_distinct_inputs_sql(
    _rows_with_line_codes_sql("rail_calls", "trip_name", "trip_zone"),
    "line, trip_key",
    trip_name=sql.METRO_NAME,
)


def ferry_trip_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name for each ferry run."""
    trip_name = names.shorten_ferry_trip(F.col("line"), F.col("trip_key"))
    return _evaluate_distinct_inputs(
        _load_rows_with_line_codes(spark, data_dir, FERRY),
        "line",
        "trip_key",
        trip_name=trip_name,
    )


FERRY_TRIP_NAMES_SQL = _evaluate_distinct_inputs_sql(
    _rows_with_line_codes_sql("ferry_calls", "run_number", "route_desc"),
    "line, trip_key",
    trip_name=sql.FERRY_NAME,
)


def light_rail_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised stop name for each raw light rail stop."""
    stop = names.clean_light_rail_stop(F.col("orig_stn"))
    return _evaluate_distinct_inputs(
        Tables(spark, data_dir).calls(LIGHT_RAIL), "orig_stn", stop=stop
    )


LIGHT_RAIL_STOP_NAMES_SQL = _evaluate_distinct_inputs_sql(
    "light_rail_calls", "orig_stn", stop="replace(orig_stn, ' Light Rail', '')"
)


def ferry_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised stop name for each ferry wharf."""
    stop = names.clean_ferry_stop(F.col("location"))
    return _evaluate_distinct_inputs(
        Tables(spark, data_dir).calls(FERRY), "location", stop=stop
    )


FERRY_STOP_NAMES_SQL = _evaluate_distinct_inputs_sql(
    "ferry_calls", "location", stop="split_part(location, ' Wharf', 1)"
)


def base_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base route number for each route and route variant in the bus extracts."""
    route_text = F.explode(F.array("route", "route_variant")).alias("route_text")
    route = names.base_route(F.col("route_text"))
    return _evaluate_distinct_inputs(
        Tables(spark, data_dir).calls(BUS).select(route_text), "route_text", route=route
    )


BASE_ROUTES_SQL = _evaluate_distinct_inputs_sql(
    "(SELECT unnest([route, route_variant]) AS route_text FROM bus_calls)",
    "route_text",
    route="split_part(route_text, '-', 1)",
)


def bus_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop name parsed from each bus stop description."""
    stop_name = names.parse_stop_name(F.col("transit_stop_description"))
    return _evaluate_distinct_inputs(
        Tables(spark, data_dir).calls(BUS),
        "transit_stop_description",
        stop_name=stop_name,
    )


BUS_STOP_NAMES_SQL = _evaluate_distinct_inputs_sql(
    "bus_calls",
    "transit_stop_description",
    stop_name=sql.stop_name_of("transit_stop_description"),
)


def suburb_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title-cased name for each suburb."""
    title = names.title_case(F.col("suburb"))
    return _evaluate_distinct_inputs(
        Tables(spark, data_dir).calls(BUS), "suburb", title=title
    )


SUBURB_TITLES_SQL = _evaluate_distinct_inputs_sql(
    "bus_calls", "suburb", title=sql.title_case_of("suburb")
)


def effective_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective capacity used for crowding bands, per line and reported capacity."""
    effective_capacity = loads.effective_capacity(F.col("line"), F.col("capacity"))
    return _evaluate_distinct_inputs(
        Tables(spark, data_dir).trips,
        "line",
        "capacity",
        graded_capacity=effective_capacity,
    )


EFFECTIVE_CAPACITIES_SQL = _evaluate_distinct_inputs_sql(
    "stored_trips", "line, capacity", graded_capacity=sql.GRADED_CAPACITY
)


def load_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crowding band for each load and capacity pair, across all modes."""
    band = loads.load_band(F.col("load"), F.col("graded_capacity"))
    entries_df = explode_entries(Tables(spark, data_dir).all_trips, "load")
    return _evaluate_distinct_inputs(entries_df, "load", "graded_capacity", band=band)


LOAD_BANDS_SQL = _evaluate_distinct_inputs_sql(
    sql.ALL_ENTRIES,
    "load, graded AS graded_capacity",
    band=sql.band_of("load", "graded_capacity"),
)


def delta_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band for each load delta and capacity pair."""
    band = loads.delta_band(F.col("delta"), F.col("graded_capacity"))
    entries_df = compute_load_deltas(
        with_graded_capacity(Tables(spark, data_dir).trips)
    )
    return _evaluate_distinct_inputs(entries_df, "delta", "graded_capacity", band=band)


DELTA_BANDS_SQL = _evaluate_distinct_inputs_sql(
    _DELTAS,
    "delta, graded_capacity",
    band=sql.band_of("delta + graded_capacity / 2", "graded_capacity"),
)


def load_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the displayed percentage for each bus peak load and capacity pair."""
    peak_percent = loads.load_percentage(F.col("peak_load"), F.col("capacity"))
    trips_df = with_peak_load(Tables(spark, data_dir).bus_trips)
    return _evaluate_distinct_inputs(
        trips_df, "peak_load", "capacity", peak_percent=peak_percent
    )


LOAD_PERCENTAGES_SQL = _evaluate_distinct_inputs_sql(
    sql.BUS_TRIPS, "peak_load, capacity", peak_percent=sql.PEAK_PERCENT
)


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display labels for each load and load delta pair."""
    return _evaluate_distinct_inputs(
        compute_load_deltas(Tables(spark, data_dir).trips),
        "load",
        "delta",
        load_label=loads.load_label(F.col("load")),
        delta_label=loads.delta_label(F.col("delta")),
    )


LOAD_LABELS_SQL = _evaluate_distinct_inputs_sql(
    _DELTAS,
    "load, delta",
    load_label="if(load = 0, '0-20', load::VARCHAR)",
    delta_label="if(delta > 0, '+', '') || delta",
)


def service_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label for each stored service date, per mode."""
    label = times.service_date_label(F.col("service_date"))
    return _evaluate_distinct_inputs(
        Tables(spark, data_dir).all_trips, "mode", "service_date", label=label
    )


SERVICE_DATE_LABELS_SQL = _evaluate_distinct_inputs_sql(
    sql.ALL_TRIPS, "mode, service_date", label="strftime(service_date, '%a %d %b %Y')"
)


def anchored_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp built from each bus service date and start time string."""
    start_at = times.anchor_time_of_day(F.col("service_date"), F.col("start_time"))
    trips_df = Tables(spark, data_dir).bus_trips
    return _evaluate_distinct_inputs(
        trips_df, "service_date", "start_time", start_at=start_at
    )


ANCHORED_START_TIMES_SQL = _evaluate_distinct_inputs_sql(
    "stored_bus_trips",
    "service_date, start_time",
    start_at=sql.timestamp_of("start_time"),
)


def clock_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``HH:mm`` label for each rail-family trip start time."""
    label = times.clock_label(F.col("start_time"))
    return _evaluate_distinct_inputs(
        Tables(spark, data_dir).trips, "start_time", label=label
    )


CLOCK_LABELS_SQL = _evaluate_distinct_inputs_sql(
    "stored_trips", "start_time", label="strftime(start_time, '%H:%M')"
)


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label for each direction, per mode."""
    label = names.direction_label(F.col("direction"))
    return _evaluate_distinct_inputs(
        Tables(spark, data_dir).all_trips, "mode", "direction", label=label
    )


DIRECTION_LABELS_SQL = _evaluate_distinct_inputs_sql(
    sql.ALL_TRIPS, "mode, direction", label=sql.DIRECTION_LABEL
)
