"""Build, filter, search and paginate station and bus route trip boards.

Station, route and trip filters are optional throughout, so the same function can return a single
board or every board in the network.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from straphanger.functions.arrays import (
    prevent_inlining,
    first_of,
    first_positions,
    last_of,
)
from straphanger.functions.loads import load_band, load_percentage
from straphanger.functions.names import direction_label, concat_label, title_case
from straphanger.functions.times import (
    anchor_time_of_day,
    clock_label,
    strip_seconds,
    time_text,
)
from straphanger.operators.entries import (
    conform_bus_trips,
    explode_entries,
    get_trip_key_columns,
    with_graded_capacity,
    with_peak_load,
)
from straphanger.operators.ordering import (
    hash_prefixed_keys,
    nulls_last,
    with_row_number,
    directional_sort_keys,
)

STATION_BOARD_KEYS = ("mode", "service_date", "station")
ROUTE_BOARD_KEYS = ("service_date", "route")

FACETS = ("line", "direction", "origin", "destination")
SEARCH_COLUMNS = ("trip_name", *FACETS, "at_label", "peak_load")
CHARTED_DIRECTIONS = ("Inbound", "Outbound")

PAGE_SIZE = 10

# Up to this rank, Spark applies a top-N limit to each board before the shuffle. Later pages use
# the same sort keys but split large boards into slices instead.
_TOP_N_THRESHOLD = 1000


def get_station_visits(trips: DataFrame, station: str | None = None) -> DataFrame:
    """Return one row per station call, with the trip's columns and ``peak_load``.

    A loop service gets a row for each call at the same station. These rows share the first call's
    ``at_time`` and ``at_label``; ``call_time`` distinguishes them.
    """
    if station is not None:
        trips = trips.filter(F.array_contains("stops.stop", station))
    call_arrays = {
        "firsts": first_positions(F.col("stops.stop")),
        "times": F.col("stops.call_time"),
    }
    entries = explode_entries(
        with_peak_load(trips).withColumns(call_arrays), "stop", "call_time"
    )
    first_call_index = F.element_at("firsts", F.col("position")) - 1
    return (
        entries.withColumnRenamed("stop", "station")
        .filter(
            F.col("station").isNotNull()
            if station is None
            else F.col("station") == station
        )
        .withColumn("at_time", F.get("times", first_call_index))
        .withColumn("at_label", clock_label(F.col("at_time")))
        .drop("stops", *call_arrays)
    )


def station_board(trips: DataFrame, station: str | None = None) -> DataFrame:
    """Return the trips for each station and day, ranked by time, with their crowding band."""
    trip_id_col = "trip_no" if "trip_no" in trips.columns else "trip_key"
    return rank_visits(
        get_station_visits(with_graded_capacity(trips), station), trip_id_col
    )


def rank_visits(visits: DataFrame, trip_id_col: str) -> DataFrame:
    """Rank visits by time within each station board.

    ``trip_id_col`` identifies a trip within a day and is used as a tiebreaker.
    """
    order_by = [*nulls_last("at_time"), trip_id_col, "position"]
    return with_row_number(
        visits, STATION_BOARD_KEYS, order_by, "board_rank", sample_by=trip_id_col
    ).select(
        trip_id_col,
        "position",
        *STATION_BOARD_KEYS,
        "trip_name",
        "line",
        "direction",
        direction_label(F.col("direction")).alias("direction_label"),
        "origin",
        "destination",
        "at_time",
        clock_label(F.col("at_time")).alias("at_label"),
        "peak_load",
        load_band(F.col("peak_load"), F.col("graded_capacity")).alias("band"),
        "board_rank",
    )


def get_route_trips(bus_trips: DataFrame, route: str | None = None) -> DataFrame:
    """Return bus trips with ``route`` uppercased, optionally filtered to one route."""
    trips = bus_trips.withColumn("route", F.upper("route"))
    return (
        trips
        if route is None
        else trips.filter(F.col("route") == F.upper(F.lit(route)))
    )


def with_terminal_suburbs(
    bus_trips: DataFrame, stops: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the suburbs of each bus trip's first and last stops as ``origin`` and ``destination``.

    ``extra_join_keys`` selects the stop list for each trip when ``stops`` contains several.
    """
    suburbs = stops.select(
        *extra_join_keys, "stop_id", title_case(F.col("suburb")).alias("suburb")
    )
    for output_col, get_terminal in (("origin", first_of), ("destination", last_of)):
        enriched = bus_trips.withColumn("stop_id", get_terminal(F.col("stops.stop")))
        enriched = enriched.join(suburbs, [*extra_join_keys, "stop_id"], "left")
        bus_trips = enriched.withColumnRenamed("suburb", output_col)
    return bus_trips.drop("stop_id")


def build_route_board(
    bus_trips: DataFrame, stops: DataFrame, route: str | None = None
) -> DataFrame:
    """Return bus trips per route and day, with terminal suburbs, peak load percentage and band."""
    trips = with_terminal_suburbs(
        with_peak_load(get_route_trips(bus_trips, route)), stops
    )
    peak_load = F.col("peak_load")
    capacity = F.col("capacity")
    return trips.select(
        *dict.fromkeys(
            [*get_trip_key_columns(bus_trips), *ROUTE_BOARD_KEYS, "trip_id"]
        ),
        direction_label(F.col("direction")).alias("direction_label"),
        "origin",
        "destination",
        "start_time",
        load_percentage(peak_load, capacity).alias("peak_percent"),
        load_band(peak_load, capacity).alias("band"),
    )


def _get_peak_load_points(
    bus_trips: DataFrame, route: str | None, series_keys: Sequence[str]
) -> DataFrame:
    """Return inbound and outbound trips, numbered by start time within each series."""
    trips = (
        with_peak_load(get_route_trips(bus_trips, route))
        .filter(F.col("direction").isin(*CHARTED_DIRECTIONS))
        .withColumn(
            "start_at", anchor_time_of_day(F.col("service_date"), F.col("start_time"))
        )
    )
    order_by = [*nulls_last("start_at"), "trip_no"]
    return with_row_number(
        trips, series_keys, order_by, "point_no", sample_by="trip_no"
    )


def build_route_peak_series(
    bus_trips: DataFrame, route: str | None = None
) -> DataFrame:
    """Build a time series of trip peak loads for each day, route and direction."""
    series_keys = [*ROUTE_BOARD_KEYS, "direction"]
    points = _get_peak_load_points(bus_trips, route, series_keys)
    return points.select(
        "trip_no", *series_keys, "point_no", "trip_id", "start_at", "peak_load"
    )


def build_peak_load_chart(bus_trips: DataFrame, route: str | None = None) -> DataFrame:
    """Return each route's peak loads as ``inbound`` and ``outbound`` columns on one time axis."""
    traces = [
        F.when(F.col("direction") == direction, F.col("peak_load")).alias(
            direction.lower()
        )
        for direction in CHARTED_DIRECTIONS
    ]
    points = _get_peak_load_points(bus_trips, route, ROUTE_BOARD_KEYS)
    return points.select(*ROUTE_BOARD_KEYS, "point_no", "start_at", *traces)


def build_trip_summary(
    trips: DataFrame,
    bus_trips: DataFrame,
    stops: DataFrame,
    trip_names: Collection[str] | None = None,
) -> DataFrame:
    """Build one summary row per trip across all modes. Capacity is as reported, never doubled."""
    rail_family = trips.withColumn("departed", time_text(F.col("start_time")))
    buses = conform_bus_trips(with_terminal_suburbs(bus_trips, stops))
    buses = buses.withColumn("departed", strip_seconds(F.col("start_time")))
    id_cols = ("mode", "trip_no", "service_date", "trip_name")
    summary_cols = (*id_cols, "line", "origin", "destination", "departed", "capacity")
    summaries = rail_family.select(*summary_cols).unionByName(
        buses.select(*summary_cols, "bus_type", "depot"), allowMissingColumns=True
    )
    return (
        summaries
        if trip_names is None
        else summaries.filter(F.col("trip_name").isin(*trip_names))
    )


def label_routes(bus_trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each day's active routes, labelled with their long name where available."""
    active_routes = (
        bus_trips.select(*ROUTE_BOARD_KEYS).distinct().join(routes, "route", "left")
    )
    return active_routes.select(
        *ROUTE_BOARD_KEYS,
        concat_label(F.col("route"), F.col("long_name")).alias("label"),
    )


def search_routes(labelled_routes: DataFrame, queries: Collection[str]) -> DataFrame:
    """Return the routes whose label contains each ``search_text`` (case-insensitive)."""
    query_array = F.lit(list(dict.fromkeys(queries))).cast("array<string>")
    matches = F.filter(
        query_array, lambda query: F.lower("label").contains(F.lower(query))
    )
    return labelled_routes.select(F.explode(matches).alias("search_text"), "*")


def filter_facets(
    board: DataFrame, selection: Mapping[str, Collection[str]]
) -> DataFrame:
    """Keep rows that match a selected value in every facet, ignoring empty selections."""
    for facet, values in selection.items():
        if values:
            board = board.filter(F.col(facet).isin(*values))
    return board


def search_board(
    board: DataFrame, query: str, columns: Sequence[str] = SEARCH_COLUMNS
) -> DataFrame:
    """Keep rows that contain every term in ``query`` as a literal, case-insensitive substring."""
    # Terms contain no spaces, so a match cannot span two of the concatenated columns.
    rows = board.withColumn(
        "row_text", prevent_inlining(F.lower(F.concat_ws(" ", *columns)))
    )
    for term in filter(None, query.split(" ")):
        rows = rows.filter(F.col("row_text").contains(F.lower(F.lit(term))))
    return rows.drop("row_text")


def count_facet_values(
    board: DataFrame,
    keys: Sequence[str] = STATION_BOARD_KEYS,
    facets: Sequence[str] = FACETS,
) -> DataFrame:
    """Count ``visits`` per board, facet and value, including null values."""
    # Pre-aggregate so the unpivot expands only the distinct combinations, not every row.
    combinations = board.groupBy(*keys, *facets).count()
    unpivoted = combinations.unpivot(
        [*keys, "count"], list(facets), "facet", "facet_value"
    )
    return unpivoted.groupBy(*keys, "facet", "facet_value").agg(
        F.sum("count").alias("visits")
    )


def paginate_board(
    board: DataFrame,
    sort_by: str,
    ascending: bool = True,
    page: int = 1,
    page_size: int = PAGE_SIZE,
    keys: Sequence[str] = STATION_BOARD_KEYS,
    ties: Sequence[str] = ("trip_no", "position"),
) -> DataFrame:
    """Return one page of each board, sorted by ``sort_by``.

    ``row_no`` is the row number within the full board. In either sort direction, nulls come last
    and ties are broken by the ``ties`` columns in ascending order.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size count from 1")
    page_end = page * page_size
    order_by = [*directional_sort_keys(board, sort_by, ascending), *ties]
    if page_end <= _TOP_N_THRESHOLD:
        row_no = F.row_number().over(
            Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order_by)
        )
        numbered = board.withColumn("row_no", row_no)
    else:
        numbered = with_row_number(board, keys, order_by, "row_no")
    return numbered.filter(
        (F.col("row_no") > page_end - page_size) & (F.col("row_no") <= page_end)
    )
