"""Generate a small synthetic dataset made up mostly of edge cases.

Values are sampled from short lists so that ties, boundary values and null keys all occur. Some
lines and messages are intentionally malformed.
"""

import json
import random
from datetime import date
from pathlib import Path

from dutyfree.sources.datasets import TABLES
from tests.records import (
    at,
    day,
    make_flight,
    make_flight_line,
    make_message,
    visit,
    write_parquet,
)

SEED = 5

AIRLINES = [
    "AA",
    "AA",
    "AA",
    "BB",
    "BB",
    "aa",
    " AA",
    "",
    "12",
    "null",
    "Zé",
    "Zé",
    "￮",
    "\U0001f600",
]
AIRPORTS = ["HUB", "HUB", "HUB", "ABC", "DEF", "GHI", "JKL", "MNO", "", "a,b", '"q"']
TYPES = ["shoes", "shoes", "bags", "hats", "exit", "cart", "", "Shoes"]

BAD_LINES = [
    "",
    "   ",
    "\t",
    "plain text",
    "null",
    "17",
    "{}",
    f"[{make_flight_line()}]",
    make_flight_line()[:-9],
    make_flight_line() + " trailing",
    make_flight_line() + make_flight_line(),
    make_flight_line() + "," + make_flight_line(),
    make_flight_line() + "]",
    make_flight_line().replace('"', "'"),
    make_flight_line().replace('"id"', '"ID"'),
    make_flight_line(flight_date="2019-02-30"),
    make_flight_line(flight_date="2019-5-20"),
    make_flight_line(flight_date="2019-05-20 10:00:00"),
    make_flight_line(flight_date=20190520),
    make_flight_line(airline_code=12),
    make_flight_line(source_airport=["HUB"], distance=None),
    make_flight_line(distance=500.0),
    make_flight_line(distance="500"),
    make_flight_line(airtime=True),
    make_flight_line(id=2**63),
    make_flight_line(flight_num={"id": 5}),
    make_flight_line(id=901, gate=None),
    make_flight_line(
        id=902,
        Zone="x",
        aircraft={"id": 3},
        seats=[1],
        load=0.5,
        built="2001-01-01",
        charter=False,
    ),
    make_flight_line(id=903, load=1, built="2001-01-02", **{"a.b": 1}),
]

BAD_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"[7, 8]",
    b"words",
    b"\x9c\xf8\xfe",
    b"{}",
    b'{"pid": 5, "state": "\xff"}',
    b'{"pid": 5, "type": "shoes"',
    b'{"pid": 5} and more',
    b'{"PID": 5, "Date_Time": "2021-02-13 12:00:00"}',
]

EDGE_CASE_FIELDS = [
    {"pid": "7"},
    {"pid": 7.0},
    {"pid": 2**31},
    {"pid": -(2**31)},
    {"pid": [7]},
    {"date_time": None},
    {"date_time": "2021-02-30 12:00:00"},
    {"date_time": "2021-02-13T12:00:00"},
    {"date_time": "2021-02-13 12:00:00.5"},
    {"date_time": 1613217600},
    {"date_time": "2001-01-01 00:00:00"},
    {"date_time": "1970-01-01 00:00:00", "pid": 4},
    {"date_time": "1969-12-31 23:59:59", "pid": 4},
    {"date_time": "1601-01-01 00:00:00", "pid": 4},
    {"sub_cat": None, "sub_category": "other"},
    {"device": {"pid": 9, "type": "phone"}},
    {"state": 5, "category": True},
]


def write_edge_case_tables(folder: Path, seed: int = SEED) -> None:
    """Write each of the five tables as a directory of three Parquet part files."""
    for name, records in generate_edge_case_tables(seed).items():
        for part in range(3):
            write_parquet(
                folder / f"{name}.parquet" / f"part-{part}.parquet",
                records[part::3],
                _table_schema(name),
            )


def generate_edge_case_tables(seed: int = SEED) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    flights = _generate_flights(rng)
    return {
        "flights": flights,
        "flight_lines": _generate_flight_lines(rng, flights),
        "visit_archive": _generate_archive(rng),
        "visit_messages": _generate_messages(rng),
        "page_requests": _generate_page_requests(rng),
    }


def _table_schema(name: str) -> dict[str, str]:
    return {"id": "bigint", **TABLES[name]} if name == "flights" else TABLES[name]


def _inject_nulls(rng: random.Random, record: dict, keep: tuple[str, ...] = ()) -> dict:
    return {
        name: None if name not in keep and rng.random() < 0.04 else value
        for name, value in record.items()
    }


def _flight(rng: random.Random, flight_id: int, flight_date: date) -> dict:
    hhmm_times = [
        100 * hour + minute
        for hour in (0, 1, 8, 9, 10, 11, 22, 23)
        for minute in (0, 15, 30, 45, 59)
    ]
    delays = [-31, -15, -1, 0, 0, 1, 14, 15, 15, 16, 30, 59, 60, 1500, 5000]
    return make_flight(
        id=flight_id,
        flight_date=flight_date,
        airline_code=rng.choice(AIRLINES),
        flight_num=rng.randint(1, 2),
        source_airport=rng.choice(AIRPORTS),
        destination_airport=rng.choice([*AIRPORTS, "END"]),
        departure_time=rng.choice([*hhmm_times, 2400, 2401, 960, -5]),
        arrival_time=rng.choice([*hhmm_times, 2400, 2401, 960, -5]),
        departure_delay=rng.choice(delays),
        arrival_delay=rng.choice(delays),
        distance=rng.choice([-1, 0, 9, 500, 501, 1000, 1001, 4500, 5000, 5001]),
    )


def _generate_flights(rng: random.Random) -> list[dict]:
    offsets = sorted(
        rng.choice([-40, -21, -20, -14, -10, -9, -8, -7, -6, -5, 0, 1])
        for _ in range(1200)
    )
    flights = [
        _inject_nulls(
            rng,
            _flight(
                rng, index - (index % 7 == 6), day(offset - rng.choice([0] * 9 + [2]))
            ),
            keep=("id", "flight_date"),
        )
        for index, offset in enumerate(offsets)
    ]
    return flights + rng.choices(flights, k=100) + [make_flight(id=1100)] * 600


def _generate_flight_lines(rng: random.Random, flights: list[dict]) -> list[dict]:
    complete = [record for record in flights[900:1300] if None not in record.values()]
    files = {}
    for offset in range(6):
        existing = rng.choices(complete, k=40)
        corrected = [
            _flight(rng, rng.choice(complete)["id"], day(offset - rng.randint(0, 3)))
            for _ in range(15)
        ]
        new = [_flight(rng, 5000 + rng.randint(0, 30), day(offset)) for _ in range(15)]
        files[day(offset)] = [
            make_flight_line(**record) for record in existing + corrected + new
        ] + ["", "  "]
    files[day(0)] += [
        make_flight_line(id=7000, flight_date=day(-30)),
        " " + make_flight_line(id=-(2**63)) + " ",
    ]
    files[day(2)] += BAD_LINES
    files[day(3)] += [make_flight_line(id=7000, gate="G1")]
    files[day(4)] += [make_flight_line(airtime=None)] * 2
    files[day(7)] = ["", " "]
    lines = [(file_date, text) for file_date, texts in files.items() for text in texts]
    rng.shuffle(lines)
    return [
        {"line_id": 3 * index, "file_date": line[0], "line_text": line[1]}
        for index, line in enumerate(lines)
    ]


def _visit(rng: random.Random, seconds: float) -> dict:
    visitor_id = 1 if rng.random() < 0.35 else rng.randint(2, 40)
    product_ids = [visitor_id % 9 * 3 + rng.randint(1, 4)] * 12 + [0, -1, 2**31 - 1]
    record = visit(
        category=rng.choice(["city", "work", "kids", "", "City"]),
        date_time=at(seconds),
        type=rng.choice(TYPES),
        pid=rng.choice(product_ids) if rng.random() < 0.45 else None,
        state=rng.choice(["North", "North", "South", "São", "São"]),
        ip_address="" if visitor_id == 40 else f"192.0.2.{visitor_id}",
    )
    return _inject_nulls(rng, record)


def _generate_archive(rng: random.Random) -> list[dict]:
    def sample_offset_seconds() -> float:
        days = rng.choice([-7348, -27, -20, -14, -13, -10, -8, -7, -6, -1, -0.5])
        return (
            days * 86400
            + rng.choice([-1800, 0, 1800, 3600])
            + rng.choice([-1, 0, 0, 0, 0.5, 1, 29, 30, 59, 60])
        )

    visits = [_visit(rng, sample_offset_seconds()) for _ in range(2500)]
    return (
        visits
        + rng.choices(visits, k=200)
        + [visit(pid=3)] * 150
        + [visit()] * 150
        + [dict.fromkeys(visit())] * 5
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    payloads = [(value, at(0)) for value in BAD_VALUES]
    for index in range(900):
        seconds = (
            39600
            + 600 * rng.choice([0, 1, 2, 5, 6, 9, 13])
            + rng.choice([-1, 0, 0, 1, 29, 30, 300])
        )
        record = _visit(rng, seconds) | (
            EDGE_CASE_FIELDS[index % len(EDGE_CASE_FIELDS)] if index < 60 else {}
        )
        if index % 25 == 0:
            record["type"] = "novelty"
        lag = rng.choice([-45, 0, 0.25, 3, 120, 120.5, 9000])
        payloads.append((json.dumps(record, default=str).encode(), at(seconds + lag)))
    payloads += rng.choices(payloads, k=120)
    rng.shuffle(payloads)
    messages, offsets = [], [-3, 4090, 2**28 - 5]
    for index, (value, received_at) in enumerate(payloads):
        partition = rng.choice([0, 1, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 5, 4096, 2**29])
        position = {"partition_no": partition, "partition_offset": offsets[partition]}
        messages.append(make_message(index, value, received_at) | position)
    return messages


def _generate_page_requests(rng: random.Random) -> list[dict]:
    cart_path = "/products/men/bags/cart.jsp"
    pids = [
        "42",
        "0042",
        "",
        "-4",
        "x",
        "2147483647",
        "2147483648",
        "9" * 30,
        "7&pid=8",
        "&pid=8",
        "٤",
        "5/more",
    ]
    uris = [
        None,
        "",
        "/",
        "/city/",
        "//city//list//hats//",
        "city/list/hats",
        '/a"b/c\\d/%20é/',
    ]
    uris += [cart_path, f"{cart_path}?rapid=3"]
    uris += [f"{cart_path}?pid={pid}" for pid in pids]
    return [
        {
            "request_id": index,
            **_visit(rng, rng.choice([0, 0.999, -1.7e9 - 0.5, 2471400])),
            "uri": uri,
        }
        for index, uri in enumerate(uris * 3)
    ]
