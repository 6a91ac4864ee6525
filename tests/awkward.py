"""Small synthetic test tables with a high proportion of edge cases.

Values are sampled from short lists to produce duplicate keys and tied timestamps. Optional fields
are often null, the data is skewed to one station and one route, and the dates include a daylight
saving time transition.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from straphanger.sources.schemas import (
    BUS_TRIP_STOPS_TYPE,
    EXTRACT_COLUMNS,
    TABLE_COLUMNS,
    TRIP_STOPS_TYPE,
)

HUB_STATION = "Velmora Central"
STATIONS = [HUB_STATION] * 4 + [
    "Tessary Quay",
    "Ash",
    "ash",
    "Ash ",
    "Ébrenne",
    'Q"uo\\te',
    "𝔘p",
    "",
    "NA",
]
BUS_STOPS = ["01"] * 3 + ["1", "02", "03", "04", "05", "06"]
BUS_ROUTES = ["V7"] * 4 + ["v7", "42X", "007", "SW1", "N9"]
DIRECTIONS = ["Up", "Up", "Down", "Inbound", "Inbound", "Outbound", "Loop"]
OCCUPANCY_BANDS = [
    "0-20",
    "0-20",
    "1-20",
    "21-40",
    "41-60",
    "61-80",
    "101-120",
    "100+",
    "-",
    "21-",
    " 1-2",
]
LINE_CODES = {
    "Metro": "M1",
    "T2 Line": "T2",
    "7204_L2": "L2",
    "F1 Bay": "F1",
    "F10 Bay": "F10",
}
TRIP_KEYS = ["7000-001-204-003:1000"] * 3 + [
    "7001-001-204-003:1000",
    "x:1000",
    "R7-x-1.08",
    "A.B",
]

EXTRACT_DAYS = [date(2024, 3, day) for day in (10, 26, 27, 30, 31)] + [date(2024, 4, 1)]
STORED_DAYS = [
    date(2024, 3, day) for day in (4, 5, 6, 8, 9, 10, 11, 12, 17, 18, 19, 26)
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _stops_arrow_type(**time_fields: pa.DataType) -> pa.DataType:
    fields = {"seq": pa.int32(), "stop": pa.string(), **time_fields, "load": pa.int32()}
    return pa.list_(pa.struct(fields))


_ARROW_TYPES[TRIP_STOPS_TYPE] = _stops_arrow_type(call_time=pa.timestamp("us"))
_ARROW_TYPES[BUS_TRIP_STOPS_TYPE] = _stops_arrow_type(
    sched_time=pa.string(), actual_time=pa.string()
)


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's declared schema."""
    schema = pa.schema(
        {col: _ARROW_TYPES[dtype] for col, dtype in TABLE_COLUMNS[name].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


class _RandomDataGenerator(random.Random):
    def maybe(self, *values):
        return None if self.random() < 0.1 else self.choice(values)

    def moment(self, day: date) -> datetime:
        hour = self.choice([2, 7, 7, 7, 23])
        return datetime.combine(day, time(hour)) + timedelta(
            minutes=self.randrange(0, 60, 3)
        )

    def time_text(self, day: date) -> str | None:
        malformed = [
            "not recorded",
            f"{day} 24:00:00",
            "2024-02-30 08:00:00",
            f"{day}T08:00:00",
        ]
        return self.maybe(*[str(self.moment(day))] * 20, *malformed)

    def clock(self) -> str | None:
        typical = f"08:{self.randrange(8):02}:{self.choice([0, 0, 1]):02}"
        return self.maybe(
            *[typical] * 15, "23:59:00", "24:01:00", "00:02:00", "8:00:00", "08:61:00"
        )

    def seq(self) -> int | None:
        return self.maybe(0, 1, 2, 3, 4, 5, 7)

    def row_date(self, day: date) -> str | None:
        return self.maybe(
            *[str(day)] * 8, str(day - timedelta(1)), "27/03/2024", "2024-02-30"
        )

    def rail_call(self, day: date) -> list:
        return [
            self.maybe(*TRIP_KEYS),
            self.maybe(*LINE_CODES, "Unlisted Line"),
            self.maybe(*["Suburban"] * 6, "Southern NSW", "southern nsw"),
            self.maybe(*DIRECTIONS),
            self.maybe(*STATIONS),
            self.maybe(*STATIONS),
            self.seq(),
            self.maybe(*STATIONS),
            *[self.time_text(day) for _ in range(3)],
            self.maybe(0, 45, 80),
            self.maybe(*["All card types"] * 4, "Full fare", "Child", "all card types"),
            self.maybe(*OCCUPANCY_BANDS),
        ]

    def dated_call(self, day: date) -> list:
        suffix = self.choice(
            ["", " Light Rail", " Light Rail Light Rail", " Wharf 2", " wharf"]
        )
        return [
            self.row_date(day),
            self.maybe(*TRIP_KEYS),
            self.maybe(*LINE_CODES, "F2"),
            self.maybe(*DIRECTIONS),
            self.seq(),
            self.maybe(self.choice(STATIONS) + suffix),
            self.time_text(day),
            self.maybe(0, 45, 80),
            self.maybe(*OCCUPANCY_BANDS),
        ]

    def bus_call(self, day: date) -> list:
        return [
            self.maybe(*BUS_ROUTES, "V7-2"),
            self.maybe("V7-1", "007-11", "-"),
            self.maybe("0001", "0001", "1", "0002"),
            self.maybe(*DIRECTIONS),
            self.seq(),
            self.clock(),
            self.clock(),
            self.maybe(*BUS_STOPS[:-1]),
            self.maybe(
                "1 - A St - Stand B, X", "plain, a - b", '2 - "Q" Rd', "3 - , Y"
            ),
            self.maybe("UNKNOWN", "North", "South"),
            self.maybe("O'DALE-BY-SEA", "VALLÉE 2ND", "ÉBRENNE", "A_B"),
            self.maybe("Midi", "Double Deck"),
            self.maybe(0, 25, 45, 80),
            self.maybe(*OCCUPANCY_BANDS),
            self.maybe("-44.25", "-44.3", "0", "-999", "NaN"),
            self.maybe("161.2", "161.35", "170", "unknown", "1e1"),
        ]

    def extract(self, mode: str, days: list[date], count: int) -> list[dict]:
        make_call = {"rail": self.rail_call, "bus": self.bus_call}.get(
            mode, self.dated_call
        )
        rows = [
            {
                "file_date": day,
                **dict(zip(EXTRACT_COLUMNS[mode], make_call(day), strict=True)),
            }
            for day in self.choices(days, k=count)
        ]
        return rows + self.choices(rows, k=count // 5)

    def entries(self, stops: list[str], make_times) -> list[dict]:
        is_zero_load = self.random() < 0.15
        return [
            {
                "seq": self.maybe(*[position] * 8, position + 1, 0, -1),
                "stop": self.maybe(*stops),
                **make_times(position),
                "load": (
                    self.maybe(0)
                    if is_zero_load
                    else self.maybe(0, 20, 40, 60, 80, 120)
                ),
            }
            for position in range(
                1, self.choice([0, 1, 2, 3, 3, 4, 5, 6, 13, 14, 25]) + 1
            )
        ]

    def trip(self, day: date) -> dict:
        start_time = self.moment(day)

        def make_times(position: int) -> dict:
            minutes = position * 3 + self.choice([0, 0, 0, -1, -3, -7, 60])
            return {"call_time": self.maybe(start_time + timedelta(minutes=minutes))}

        is_disconnected = self.random() < 0.2
        return {
            "mode": self.choice(["rail", "rail", "light_rail", "ferry"]),
            "service_date": day,
            "trip_name": self.choice(["1A", "1A", "2B", ""]),
            "line": self.choice(["T2", "T2", "M1", "F1"]),
            "origin": self.maybe(*STATIONS),
            "destination": self.maybe(*STATIONS),
            "direction": self.maybe(*DIRECTIONS),
            "start_time": self.maybe(start_time),
            "capacity": self.choice([0, 45, 80, 80]),
            "stops": self.entries(
                self.sample("uvwxyz", 2) if is_disconnected else STATIONS, make_times
            ),
        }

    def bus_trip(self, day: date) -> dict:
        def make_times(position: int) -> dict:
            return {"sched_time": self.clock(), "actual_time": self.clock()}

        return {
            "service_date": day,
            "trip_id": self.choice(["0001", "1", "0002"]),
            "route": self.choice([*BUS_ROUTES, "M1"]),
            "direction": self.maybe(*DIRECTIONS[3:]),
            "start_time": self.clock(),
            "capacity": self.choice([0, 45, 80, 80]),
            "depot": self.maybe("North", "South"),
            "bus_type": self.choice(["Midi", "Unknown"]),
            "stops": self.entries(BUS_STOPS, make_times),
        }

    def card_ride(self) -> dict:
        on_time = self.moment(self.choice(STORED_DAYS[4:7]))
        return {
            "card_id": self.maybe(*[1] * 8, *range(2, 16)),
            "mode": self.maybe("rail", "ferry"),
            "line": self.maybe("T2", "F1"),
            "on_stop": self.maybe(*STATIONS[:5]),
            "on_time": self.maybe(on_time),
            "off_stop": self.maybe(*STATIONS[:5]),
            "off_time": self.maybe(
                on_time + timedelta(minutes=self.choice([-1, 0, 1, 1, 3, 6]))
            ),
        }

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        row_ids = self.sample(range(10**10), len(rows))
        return [row | {id_column: row_id} for row, row_id in zip(rows, row_ids)]

    def landed_file(self, mode: str, day: date) -> list[str]:
        columns = self.sample(
            [*EXTRACT_COLUMNS[mode], "remark"], len(EXTRACT_COLUMNS[mode])
        )
        header = "|".join(self.choice([name, name.upper()]) for name in columns)
        lines = [header]
        for row in self.extract(mode, [day], 25):
            values = map(row.get, columns)
            fields = [
                self.choice(["", "N/A", "tbc"]) if v is None else v for v in values
            ]
            line = "|".join(map(str, fields))
            lines.append(self.choice([line] * 12 + ["", header, line + "|", line[:20]]))
        return lines


def _generate_landed_lines(rng: _RandomDataGenerator) -> list[dict]:
    files = {
        f"{sender}/{mode}/{day:%Y-%m}/{mode}_{day:%Y%m%d}.txt": rng.landed_file(
            mode, day
        )
        for sender, days in (("zed", [(4, 30), (5, 5)]), ("a b+[c]", [(4, 30), (5, 1)]))
        for mode in EXTRACT_COLUMNS
        for day in (date(2024, *month_day) for month_day in days)
    }
    rail_extract = rng.landed_file("rail", date(2024, 5, 2))
    files |= {
        "zed/rail/2024-04/rail_20240502.txt": rail_extract,
        "zed/rail/2024-04/rail_20240431.txt": rail_extract,
        "_late/rail/2024-05/rail_20240502.txt": rail_extract,
        "zed/.old/rail_20240502.txt": rail_extract,
        "zed/rail/2024-05/rail_20240502.txt_temp": rail_extract,
        "zed/rail/2024-05/rail_20240503.txt": rail_extract[:1],
        "zed/rail/2024-05/rail_20240504.txt": [
            "a|All card types",
            "b|c",
            "a|All card types",
        ],
        "zed/gtfs/routes.txt": [
            '"route_type",route_long_name,route_short_name',
            '700,"A, ""B""", 007',
            "",
            'bus,"",9,surplus',
            "2147483648",
            '"route_type",route_long_name,route_short_name',
        ],
    }
    # Interleave deliveries so that no file's lines all come before those of another.
    line_iters = {path: iter(file_lines) for path, file_lines in files.items()}
    arrival_order = [path for path, file_lines in files.items() for _ in file_lines]
    random.Random(1).shuffle(arrival_order)
    lines = [(path, next(line_iters[path])) for path in arrival_order]
    return [
        {"src_pos": 3 * i, "file_path": path, "line_text": line}
        for i, (path, line) in enumerate(lines)
    ]


def _generate_published_files() -> list[dict]:
    names = ["rail_20240202.json"] * 2 + [
        "x_light_rail_20231231.json.gz",
        "bus_20240231.json",
    ]
    catalog = json.dumps(
        {"./a/": names, "./ferry_20240101.json/": ["bus_20240105.json"], "e": []}
    )
    rail_json = '[{"TRIP_NAME": "NaN", "LINE": NaN, "STOPS": [[1, "\\u00c9 \\"NaN", NaN, 20]]}, {}]'
    bus_json = '[\n {"TRIP_ID": "007", "CAPACITY": 60, "STOPS": [[NaN, "01", "08:00:00", null, 0]]}]'
    calls = [
        [1, "A", "2024-01-31 08:00:00", 60],
        [2, "B", "late", 0],
        [3, "A", None, None],
    ]
    loop_trips = [
        {"LINE": "M1", "SEAT_CAPACITY": 80, "STOPS": calls},
        {"STOPS": calls[::-1]},
    ] * 2
    stops = [[1, "01", None, None, 20], [2, "9", None, None, None]]
    bus_trips = [
        {"ROUTE": route, "CAPACITY": 50, "STOPS": stops} for route in ("v7", "V7", None)
    ]
    listed_files = [
        "rail_20240131.json",
        "rail_20240131.json",
        "bus_20240131.json",
        "bus_20240101.json",
    ]
    shared_files = ["rail_20240202.json", "ferry_20240202.json"]
    files = {
        "_3/directory.json": json.dumps(
            {"./.p/": listed_files, "../one/processed/": shared_files}
        ),
        "_3/.p/rail_20240131.json": json.dumps(loop_trips),
        "_3/.p/bus_20240131.json": json.dumps([*bus_trips, {"ROUTE": "7"}]),
        "_3/.p/ferry_20240131.json": "",
        "_3/stoplist.json": '{"01": ["a", "NORTH END", ["1", "2"]]}',
        "_3/busroutes.json": '{"V7": "To City"}',
        "rail_20240131.json": "[",
        "one/directory.json": catalog,
        "two/directory.json": catalog[:-9],
        "one/processed/rail_20240202.json": rail_json,
        "one/processed/rail_20240230.json": rail_json,
        "one/processed/bus_20240202.json": bus_json,
        "one/processed/ferry_20240202.json": "[]",
        "two/processed/rail_20240202.json": rail_json[:-5],
        "two/processed/bus_20240202.json": bus_json + "]",
        "one/stoplist.json": '{"01": ["a", "B", ["1", "2"]], "1": [NaN, "C", [NaN, "4.50"]],'
        ' "01": ["\\u00e9", NaN, ["-5.0", "6"]]}',
        "two/stoplist.json": "{}",
        "one/busroutes.json": '{"007": "[x]", "7": NaN}',
        "two/busroutes.json": '{"007": "To Ci',
    }
    return [{"file_path": path, "body": body} for path, body in files.items()]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Generate all edge-case tables and write them to ``folder``."""
    rng = _RandomDataGenerator(seed)
    routes = [
        {
            "route_short_name": name,
            "route_type": route_type,
            "route_long_name": rng.maybe(long_name),
        }
        for name in ("V7", "V7", "42X", "007", "SW1", None)
        for route_type, long_name in (
            (700, "To City (Express)"),
            (700, "Écart"),
            (712, "School"),
        )
    ]
    tables = {
        "gtfs_routes": rng.numbered(routes, "src_pos"),
        "line_codes": [
            {"line_name": name, "line_code": code} for name, code in LINE_CODES.items()
        ],
        "landed_lines": _generate_landed_lines(rng),
        "published_files": _generate_published_files(),
    }
    for mode in EXTRACT_COLUMNS:
        tables[f"{mode}_calls"] = rng.numbered(
            rng.extract(mode, EXTRACT_DAYS, 700), "src_pos"
        )
    for name, make_trip in (
        ("stored_trips", rng.trip),
        ("stored_bus_trips", rng.bus_trip),
    ):
        trips = [make_trip(day) for day in rng.choices(STORED_DAYS, k=250)]
        duplicate = next(
            trip for trip in trips if len(trip["stops"]) == 5 and trip["direction"]
        )
        tables[name] = rng.numbered(trips + [duplicate] * 120, "trip_no")
    rides = [rng.card_ride() for _ in range(900)]
    tables["card_rides"] = rng.numbered(rides + rng.choices(rides, k=90), "ride_no")
    for name, rows in tables.items():
        write_table(folder, name, rows)
