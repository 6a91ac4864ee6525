from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from straphanger.functions import arrays, loads, names, parsing, times
from straphanger.sources.tables import create_dataframe

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 59)

# Maps each function to its argument types and test cases. Each case is (*arguments, expected).
EXAMPLES = {
    parsing.parse_int: (
        ["string"],
        [
            ("007", 7),
            ("-3", -3),
            ("2147483648", None),
            (" 1", None),
            ("1\n", None),
            ("1.0", None),
        ],
    ),
    parsing.parse_decimal: (
        ["string"],
        [("-44.25", -44.25), ("7", 7.0), ("NaN", None), ("1e3", None), ("", None)],
    ),
    loads.occupancy_floor: (
        ["string"],
        [
            ("0-20", 0),
            ("1-20", 0),
            ("21-40", 20),
            ("100+", None),
            ("-", None),
            (None, None),
        ],
    ),
    loads.effective_capacity: (
        ["string", "int"],
        [("M1", 378, 756), ("L3", 9, 18), ("L1", 9, 9)],
    ),
    loads.load_band: (
        ["int", "int"],
        [
            (0, 80, "grey"),
            (20, 80, "green"),
            (40, 80, "darkorange"),
            (60, 80, "red"),
            (61, 80, "maroon"),
            (0, 0, "maroon"),
            (-20, 0, "green"),
            (None, 0, None),
            (20, None, None),
        ],
    ),
    loads.delta_band: (
        ["int", "int"],
        [
            (-60, 80, "green"),
            (-40, 80, "grey"),
            (0, 45, "darkorange"),
            (-22, 45, "green"),
        ],
    ),
    loads.is_crowded: (
        ["int", "int"],
        [(60, 80, False), (80, 80, True), (20, 0, False), (None, 80, False)],
    ),
    loads.load_percentage: (
        ["int", "int"],
        [(120, 100, 120), (20, 30, 66), (0, 0, 0), (20, 0, None)],
    ),
    loads.load_label: (["int"], [(0, "0-20"), (40, "40"), (None, None)]),
    loads.delta_label: (["int"], [(20, "+20"), (0, "0"), (-20, "-20"), (None, None)]),
    names.shorten_metro_trip: (
        ["string", "string"],
        [
            ("M1", "7000-001-204-003:1000", "204-003"),
            ("M1", "7000-001-204-003:2000", "7000-001-204-003:2000"),
            (None, "x:1000", "x:1000"),
        ],
    ),
    names.shorten_ferry_trip: (
        ["string", "string"],
        [
            ("F1", "R7-x-1.2.0830", "R7-0830"),
            ("F10", "R7-1.2", "R7-1.2"),
            ("F1", "A.B", "A.B-B"),
        ],
    ),
    names.clean_light_rail_stop: (
        ["string"],
        [("Ash Light Rail Light Rail ", "Ash "), ("ASH LIGHT RAIL", "ASH LIGHT RAIL")],
    ),
    names.clean_ferry_stop: (
        ["string"],
        [("Bay Wharf 3, Side B", "Bay"), ("A wharf", "A wharf")],
    ),
    names.base_route: (["string"], [("007-1-2", "007"), ("V7", "V7")]),
    names.parse_stop_name: (
        ["string"],
        [
            ("1 - A St - Stand B, X", "A St - Stand B"),
            ("plain, a - b", None),
            ("1 - , X", ""),
        ],
    ),
    names.title_case: (
        ["string"],
        [
            ("O'DALE-BY-SEA", "O'Dale-By-Sea"),
            ("2ND A_B", "2nd A_b"),
            ("ÉBRE", "éBre"),
            ("", ""),
        ],
    ),
    names.direction_label: (
        ["string"],
        [
            ("Up", "Towards City"),
            ("Outbound", "Away from City"),
            ("up", "up"),
            (None, None),
        ],
    ),
    times.parse_timestamp: (
        ["string"],
        [
            ("2024-03-10 02:30:59", DST_GAP_TIMESTAMP),
            ("2024-02-30 08:00:00", None),
            ("2024-03-10 24:00:00", None),
            ("2024-03-10", None),
        ],
    ),
    times.parse_compact_date: (
        ["string"],
        [
            ("20240229", date(2024, 2, 29)),
            ("20240431", None),
            ("202402290", None),
            ("", None),
        ],
    ),
    times.anchor_time_of_day: (
        ["date", "string"],
        [
            (date(2024, 3, 9), "26:30:59", DST_GAP_TIMESTAMP),
            (date(2024, 3, 9), "00:05:00", datetime(2024, 3, 9, 0, 5)),
            (date(2024, 3, 9), "08:60:00", None),
        ],
    ),
    times.clock_difference: (
        ["string", "string"],
        [
            ("23:59:00", "00:01:00", 120),
            ("24:01:00", "00:00:30", -30),
            ("00:00:00", "12:00:00", -43200),
            ("no fix", "08:00:00", None),
        ],
    ),
    times.clock_label: (
        ["timestamp_ntz"],
        [(DST_GAP_TIMESTAMP, "02:30"), (datetime(2024, 1, 1), "00:00")],
    ),
    times.service_date_label: (["date"], [(date(2024, 2, 2), "Fri 02 Feb 2024")]),
    times.week_start: (
        ["date"],
        [(date(2024, 3, 10), date(2024, 3, 4)), (date(2024, 3, 4),) * 2],
    ),
    arrays.following: (["array<int>"], [([1, None, 3], [None, 3, None]), ([], [])]),
    arrays.preceding: (["array<int>"], [([1, None, 3], [None, 1, None]), ([], [])]),
    arrays.running_totals: (["array<int>"], [([1, 2, 3], [1, 3, 6]), ([], [])]),
    arrays.first_positions: (
        ["array<string>"],
        [
            (["b", None, "a", "b", None], [1, 2, 3, 1, 2]),
            (["b", "a"], [1, 2]),
            ([], []),
        ],
    ),
    arrays.mean_of: (["array<int>"], [([20, None, 60], 40.0), ([None], None)]),
    arrays.peak_of: (["array<int>"], [([20, None], 20), ([None], 0), ([], 0)]),
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_returns_expected_results(spark, function):
    arg_types, examples = EXAMPLES[function]
    columns = {
        f"argument_{index}": data_type for index, data_type in enumerate(arg_types)
    }
    inputs = create_dataframe(spark, columns, [example[:-1] for example in examples])
    results = inputs.select(function(*map(F.col, columns))).collect()
    assert [result for (result,) in results] == [example[-1] for example in examples]
