"""Tests for report boundary cases and sketch approximation error."""

import pytest

from straphanger.analytics import flows, reliability, sketches
from straphanger.plans import sketches as sketch_plans
from straphanger.plans import sql_terms as sql
from tests.builders import at, collect_column, table, trip
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("leaves", "wait"),
    [("08:01:59", None), ("08:02:00", 120), ("08:30:00", 1800), ("08:30:01", None)],
)
def test_connection_requires_wait_between_two_and_thirty_minutes(spark, leaves, wait):
    rows = [
        trip("AQ", times=[at("07:50"), at("08:00")]),
        trip("QB", times=[at("08:05"), at("08:10")]),
        trip("QC", times=[at(leaves), at("09:00")], mode="ferry"),
    ]
    connections = reliability.find_next_connections(table(spark, "stored_trips", rows))
    assert collect_column(connections, "wait_seconds") == [wait]


def test_alightings_are_allocated_proportionally_to_boarding_stops(spark):
    trips = table(spark, "stored_trips", [trip("ABCDEF", [99, 60, 80, 40, 0, 20])])
    assert_same_rows(
        flows.estimate_origin_destination_flows(trips).drop("mode", "line"),
        [
            ("A", "C", 30.0),
            ("B", "C", 10.0),
            ("A", "D", 30.0),
            ("B", "D", 10.0),
            ("E", "F", 20.0),
        ],
    )


def test_delay_quantiles_are_within_rank_error_tolerance(spark, any_dir):
    query = f"""SELECT route, list(delay ORDER BY delay)
        FROM (SELECT *, {sql.DELAY} AS delay FROM {sql.BUS_ENTRIES})
        WHERE delay IS NOT NULL GROUP BY route"""
    delays = dict(run_sql(query, any_dir)[1])
    rows = sketch_plans.approx_delay_quantiles(spark, any_dir).collect()
    assert {row.route: row.calls for row in rows} == {
        route: len(values) for route, values in delays.items()
    }
    for row in rows:
        for name, quantile in sketches.DELAY_QUANTILES.items():
            ranks = [
                rank
                for rank, delay in enumerate(delays[row.route], 1)
                if delay == row[name]
            ]
            assert (
                min(abs(rank - quantile * row.calls) for rank in ranks)
                <= 0.005 * row.calls + 1
            )


def test_weekly_service_estimates_are_close_to_exact_counts(spark, any_dir):
    query = f"""SELECT mode, stop, date_trunc('week', service_date)::DATE, count(*),
        count(DISTINCT trip_name) FROM {sql.ALL_ENTRIES} WHERE stop IS NOT NULL GROUP BY ALL"""
    exact = sorted(run_sql(query, any_dir)[1])
    estimated = sorted(sketch_plans.approx_distinct_services(spark, any_dir).collect())
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for row, (*_, exact_count) in zip(estimated, exact):
        assert row.services == pytest.approx(exact_count, rel=0.05, abs=2)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    trips = spark.range(400_000).selectExpr(
        "'rail' AS mode",
        "DATE '2024-03-04' + CAST(id % 7 AS INT) AS service_date",
        "CAST(id DIV 2 AS STRING) AS trip_name",
        "array(named_struct('stop', 'Hub')) AS stops",
    )
    daily_sketches = sketches.build_daily_service_sketches(trips)
    register_and_header_bytes = 2**sketches.SKETCH_BITS + 64
    assert (
        max(len(row.sketch) for row in daily_sketches.collect())
        <= register_and_header_bytes
    )
    (weekly_estimate,) = sketches.estimate_weekly_distinct_services(
        daily_sketches
    ).collect()
    assert weekly_estimate.services == pytest.approx(200_000, rel=0.05)
