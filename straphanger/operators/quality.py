"""Data quality checks for invalid, missing and inconsistent data in extracts and stored trips."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.days import DateRange
from straphanger.functions.arrays import preceding
from straphanger.functions.loads import is_well_formed_band
from straphanger.functions.times import clock_seconds, parse_date, parse_timestamp
from straphanger.landing_layout import landing_path
from straphanger.operators import cleaning
from straphanger.operators.ordering import get_first_row_per_group, hash_prefixed_keys
from straphanger.settings import BUS, DEFAULT_RULES, MODES, RAIL, CleaningRules

KEPT = "kept"

_TIME_PARSERS = {
    "arrival": parse_timestamp,
    "departure": parse_timestamp,
    "planned_departure": parse_timestamp,
    "sched_time": clock_seconds,
    "actual_time": clock_seconds,
}


def _violates_rule(rule: Column) -> Column:
    """Return true where ``rule`` is false or null, matching the rows a filter would drop."""
    return ~F.coalesce(rule, F.lit(False))


def find_invalid_rows(mode: str, extract: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with the failed checks listed in ``faults``."""
    source_cols = {
        name: F.col(column) for name, column in cleaning.SOURCE_COLUMNS[mode].items()
    }
    time_parse_failures = [
        source_cols[name].isNotNull() & parse(source_cols[name]).isNull()
        for name, parse in _TIME_PARSERS.items()
        if name in source_cols
    ]
    checks = {
        "no_trip_key": source_cols["trip_key"].isNull(),
        "no_line": (
            cleaning.resolved_route_expr() if mode == BUS else source_cols["line_name"]
        ).isNull(),
        "no_stop": source_cols["stop"].isNull(),
        "no_sequence": source_cols["seq"].isNull(),
        "bad_band": _violates_rule(is_well_formed_band(F.col("occupancy_range"))),
        "bad_time": reduce(Column.__or__, time_parse_failures),
    }
    failed_checks = F.array(
        *[F.when(condition, name) for name, condition in checks.items()]
    )
    invalid_df = extract.filter(reduce(Column.__or__, checks.values()))
    return invalid_df.withColumn("faults", F.array_compact(failed_checks))


def _first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row fails, or ``KEPT`` if it passes all of them."""
    return F.coalesce(
        *[F.when(_violates_rule(rule), name) for name, rule in rules.items()],
        F.lit(KEPT)
    )


def _build_rail_family_funnel(
    mode: str, extract: DataFrame, rules: CleaningRules
) -> DataFrame:
    if mode == RAIL:
        filters = {
            "card_type": cleaning.is_card_total(rules.card_total),
            "regional": cleaning.is_urban_line(rules.regional_lines),
        }
    else:
        filters = {"other_date": cleaning.matches_file_date()}
    outcome = _first_failed_rule(filters | {"no_trip_key": cleaning.has_trip_key()})
    df = cleaning.conform(mode, extract)
    return df.select("file_date", outcome.alias("outcome"), F.lit(1).alias("row_count"))


def _build_bus_funnel(
    extract: DataFrame, gtfs_routes: DataFrame, rules: CleaningRules
) -> DataFrame:
    public_routes = cleaning.get_public_routes(gtfs_routes, rules).withColumn(
        "is_public", F.lit(True)
    )
    df = cleaning.conform(BUS, extract).withColumn(
        "route", cleaning.resolved_route_expr()
    )
    filters = {
        "no_route": F.col("route").isNotNull(),
        "idle_unknown_depot": cleaning.is_non_idle_bus_row(),
        "not_public": F.col("is_public"),
        "no_trip_key": cleaning.has_trip_key(),
    }
    is_kept = F.col("outcome") == KEPT
    call_counts = (
        df.join(public_routes, "route", "left")
        .withColumn("outcome", _first_failed_rule(filters))
        .groupBy("file_date", "outcome", F.when(is_kept, F.struct("trip_key", "seq")))
        .count()
    )
    duplicate_count = F.when(is_kept, F.col("count") - 1).otherwise(0)
    outcome_counts = F.create_map(
        "outcome",
        F.col("count") - duplicate_count,
        F.lit("repeated_sequence"),
        duplicate_count,
    )
    return call_counts.select(
        "file_date", F.explode(outcome_counts).alias("outcome", "row_count")
    )


def build_cleaning_funnel(
    extracts: Mapping[str, DataFrame],
    gtfs_routes: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the raw rows dropped by each cleaning rule and the rows kept, per mode and day."""

    def build_mode_funnel(mode: str) -> DataFrame:
        if mode == BUS:
            return _build_bus_funnel(extracts[mode], gtfs_routes, rules)
        return _build_rail_family_funnel(mode, extracts[mode], rules)

    funnels = [
        build_mode_funnel(mode).withColumn("mode", F.lit(mode)) for mode in extracts
    ]
    return (
        reduce(DataFrame.unionByName, funnels)
        .filter(F.col("row_count") > 0)
        .groupBy("mode", "file_date", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
    )


def reconcile_card_totals(rail_extract: DataFrame) -> DataFrame:
    """Find rail calls whose all-card total is missing or less than the sum across card types."""
    call_keys = ["file_date", "trip_name", "node_seq_order"]
    band = F.col("occupancy_range")
    valid_df = rail_extract.dropna(subset=[*call_keys, "card_type"]).filter(
        is_well_formed_band(band)
    )
    low, high = (
        F.substring_index(band, "-", index).try_cast("bigint") for index in (1, -1)
    )
    valid_df = valid_df.withColumns({"low": low, "high": high})
    is_total = cleaning.is_card_total()
    call_totals = (
        get_first_row_per_group(
            valid_df, [*call_keys, "card_type"], ["src_pos"], "low", "high"
        )
        .groupBy(*call_keys)
        .agg(
            F.count_if(~is_total).alias("card_types"),
            F.sum(F.when(~is_total, F.col("low"))).alias("cards_low"),
            F.max(F.when(is_total, F.col("high"))).alias("total_high"),
        )
    )
    finding = F.when(F.col("total_high").isNull(), "no_total").when(
        F.col("cards_low") > F.col("total_high"), "cards_exceed_total"
    )
    findings_df = call_totals.select(
        *call_keys, finding.alias("finding"), "card_types", "cards_low", "total_high"
    )
    return findings_df.filter(F.col("finding").isNotNull())


def find_date_mismatches(mode: str, extract: DataFrame) -> DataFrame:
    """Find and classify light rail or ferry rows whose date differs from their file date.

    The status is ``repeat`` if the call also appears in the file for the row's own date, ``lost``
    if it does not, and ``unreadable`` if the date is missing or cannot be parsed.
    """
    df = cleaning.conform(mode, extract)
    join_keys = ["row_date", "trip_key", "seq"]
    # Grouping by a superset of the join keys forces a separate shuffle of this side for the join.
    # Spark needs that shuffle before it can split a skewed partition on the other side.
    delivered_calls = (
        df.filter(cleaning.matches_file_date())
        .select(F.col("file_date").alias("row_date"), "trip_key", "seq")
        .groupBy(*hash_prefixed_keys(join_keys))
        .agg(F.lit(True).alias("is_delivered"))
    )
    status = (
        F.when(F.col("row_date").isNull(), "unreadable")
        .when(F.col("is_delivered"), "repeat")
        .otherwise("lost")
    )
    return (
        df.filter(_violates_rule(cleaning.matches_file_date()))
        .withColumn("row_date", parse_date(F.col("row_date")))
        .join(delivered_calls, join_keys, "left")
        .select(
            F.lit(mode).alias("mode"),
            "src_pos",
            "file_date",
            "trip_key",
            "row_date",
            F.datediff("file_date", "row_date").alias("days_late"),
            status.alias("status"),
        )
    )


def audit_trip_integrity(trips: DataFrame) -> DataFrame:
    """Find stored trips with inconsistent sequence numbers or times, with a count per defect."""
    seqs = F.col("stops.seq")
    non_null_seqs = F.col("known_seqs")
    times = F.col("known_times")
    positive_seqs = F.filter(F.array_distinct(non_null_seqs), lambda seq: seq > 0)
    out_of_order_flags = F.zip_with(
        times, preceding(times), lambda time, prev_time: time < prev_time
    )
    defect_counts = {
        "misplaced": F.size(
            F.filter(seqs, lambda seq, index: ~seq.eqNullSafe(index + 1))
        ),
        "repeated_seqs": F.size(non_null_seqs)
        - F.size(F.array_distinct(non_null_seqs)),
        "missing_seqs": F.coalesce(
            F.array_max(positive_seqs) - F.size(positive_seqs), F.lit(0)
        ),
        "backward_times": F.size(F.filter(out_of_order_flags, lambda flag: flag)),
    }
    return (
        trips.withColumn("known_seqs", F.array_compact(seqs))
        .withColumn("known_times", F.array_compact("stops.call_time"))
        .withColumns(defect_counts)
        .filter(F.greatest(*defect_counts) > 0)
        .select("trip_no", "mode", "service_date", "trip_name", *defect_counts)
    )


def find_missing_days(
    files: DataFrame, period: DateRange, feeds: Sequence[str] = MODES
) -> DataFrame:
    """Find each sender's missing extracts in ``period``, given every received ``file_path``."""
    received_paths = (
        files.select("file_path").filter(F.col("file_path").contains("/")).distinct()
    )
    expected_paths = (
        received_paths.select(F.substring_index("file_path", "/", 1).alias("sender"))
        .distinct()
        .withColumn("mode", F.explode(F.lit(list(feeds)).cast("array<string>")))
        .withColumn("missing_date", F.explode(F.lit(period.days()).cast("array<date>")))
        .withColumn(
            "expected_path",
            landing_path(*map(F.col, ("sender", "mode", "missing_date"))),
        )
    )
    return expected_paths.join(
        received_paths, F.col("expected_path") == F.col("file_path"), "left_anti"
    )
