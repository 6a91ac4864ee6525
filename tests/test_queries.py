"""Check each built-in query against its DuckDB reference SQL on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from straphanger.operators import ordering
from straphanger.plans import publishing, trips
from straphanger.plans.catalog import all_queries
from tests.compare import assert_matches_sql

CASES = {
    name: (query.run, (), query.sql)
    for name, query in all_queries().items()
    if query.sql
} | {
    "rail_trips": (trips.built_trips, ("rail",), trips.RAIL_TRIPS_SQL),
    "light_rail_trips": (
        trips.built_trips,
        ("light_rail",),
        trips.LIGHT_RAIL_TRIPS_SQL,
    ),
    "ferry_trips": (trips.built_trips, ("ferry",), trips.FERRY_TRIPS_SQL),
    "bus_trips": (trips.built_trips, ("bus",), trips.BUS_TRIPS_SQL),
    "daily_stops": (publishing.daily_stops, (), publishing.BUS_STOP_DIMENSION_SQL),
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def outcomes(spark, any_dir, awkward_dir):
    """Yield a future per comparison, run concurrently because one alone leaves most cores idle."""

    def compare_and_get_plan(query, args, reference_sql):
        result_df = query(spark, any_dir, *args)
        assert_matches_sql(result_df, reference_sql, any_dir)
        return result_df._jdf.queryExecution().executedPlan().toString()

    with pytest.MonkeyPatch.context() as patch:
        if any_dir == awkward_dir:
            # Lower the slice size so skewed groups in these small tables are split as they are at scale.
            patch.setattr(ordering, "ROWS_PER_SLICE", 16)
        pool = ThreadPoolExecutor(6)
        yield {
            name: pool.submit(compare_and_get_plan, *case)
            for name, case in CASES.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql_and_has_scalable_plan(outcomes, name):
    plan = outcomes[name].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
