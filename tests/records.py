"""Factories for test records, and helpers that convert them to DataFrames and files."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dutyfree.schemas import Schema

DAY = date(2019, 5, 20)
NOON = datetime(2021, 2, 13, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def at(seconds: float) -> datetime:
    """Return NOON plus the given number of seconds as a naive UTC datetime."""
    return NOON + timedelta(seconds=seconds)


def make_flight(**overrides: object) -> dict:
    return {
        "flight_date": DAY,
        "airline_code": "AA",
        "flight_num": 7,
        "source_airport": "HUB",
        "destination_airport": "END",
        "departure_time": 900,
        "departure_delay": 5,
        "arrival_time": 1100,
        "arrival_delay": 10,
        "airtime": 100,
        "distance": 700,
        "id": 1,
    } | overrides


def make_flight_line(**overrides: object) -> str:
    return json.dumps(make_flight(**overrides), default=str)


def visit(**overrides: object) -> dict:
    return {
        "category": "city",
        "date_time": NOON,
        "type": "shoes",
        "pid": None,
        "state": "North",
        "sub_cat": "list",
        "ip_address": "192.0.2.1",
    } | overrides


def make_message(
    message_id: int, value: dict | bytes | None, received_at: datetime | None = None
) -> dict:
    """Build a message. ``received_at`` defaults to the event time of a dict payload, or else NOON."""
    if isinstance(value, dict):
        received_at = received_at or value["date_time"]
        value = json.dumps(value, default=str).encode()
    position = {"partition_no": 0, "partition_offset": message_id}
    return {
        "message_id": message_id,
        **position,
        "received_at": received_at or NOON,
        "value": value,
    }


def make_arrow_table(records: Iterable[dict | tuple], schema: Schema) -> pa.Table:
    rows = [
        record if isinstance(record, dict) else dict(zip(schema, record))
        for record in records
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}),
    )


def make_df(
    spark: SparkSession, records: Iterable[dict | tuple], schema: Schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema))


def write_parquet(path: Path, records: Iterable[dict | tuple], schema: Schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path)


def write_daily_file(folder: Path, file_date: date, lines: Iterable[str]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{file_date}.json").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
