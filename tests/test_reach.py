"""Tests for per-iteration shuffle size and call pruning in reachability searches from a hub."""

from itertools import pairwise

import pytest

from straphanger.network import reach
from straphanger.scratch import ScratchTables
from tests.builders import at, collect_column, table, trip


def shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


@pytest.mark.parametrize("search", [reach.earliest_arrival, reach.fewest_rides])
def test_search_iterations_do_not_shuffle_unreachable_trips(spark, monkeypatch, search):
    session = spark.newSession()
    original_save = ScratchTables.save
    shuffled_row_counts = []
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def save_with_metrics(scratch, df):
        if "is_improved" in df.columns:
            df.collect()
            shuffled_row_counts.append(
                shuffled_rows(df._jdf.queryExecution().executedPlan())
            )
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchTables, "save", save_with_metrics)
    connected_trips = [trip(pair, times=[at("08:00")] * 2) for pair in pairwise("ABC")]
    unreachable_trips = [trip([f"X{i}", f"Y{i}"]) for i in range(200)]
    reached_df = search(
        table(session, "stored_trips", connected_trips + unreachable_trips), "A"
    )
    assert collect_column(reached_df, "station") == [*"ABC"]
    assert len(shuffled_row_counts) > 2 and max(shuffled_row_counts) < 20
    assert not session.catalog.listTables(pattern="scratch_*")


def test_earlier_arrival_enables_previously_missed_connections(spark):
    timetable = {
        "AC": ["08:00", "10:00"],
        "AB": ["08:00", "08:10"],
        "BC": ["08:10", "08:20"],
        "CDE": ["08:20", "08:15", "08:40"],
        "CF": ["10:00", "10:30"],
        "CG": ["08:19", "08:30"],
    }
    rows = [
        trip(stops, times=list(map(at, times))) for stops, times in timetable.items()
    ]
    reached_df = reach.earliest_arrival(table(spark, "stored_trips", rows), "A")
    expected = {"A": "07:00", "B": "08:10", "C": "08:20", "E": "08:40", "F": "10:30"}
    actual = {row.station: row.arrival_time for row in reached_df.collect()}
    assert actual == {
        station: at(arrival_time) for station, arrival_time in expected.items()
    }
