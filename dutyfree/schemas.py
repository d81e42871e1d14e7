"""Record schemas shared by the jobs, as ordered mappings from column name to SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# A flight record. All twelve fields are required in the daily files.
FLIGHT = {
    "flight_date": "date",
    "airline_code": "string",
    "flight_num": "bigint",
    "source_airport": "string",
    "destination_airport": "string",
    "departure_time": "bigint",
    "departure_delay": "bigint",
    "arrival_time": "bigint",
    "arrival_delay": "bigint",
    "airtime": "bigint",
    "distance": "bigint",
    "id": "bigint",
}

# A raw line from a daily flight file; line_id gives its order within the file.
FLIGHT_LINE = {"line_id": "bigint", "file_date": "date", "line_text": "string"}

# A shop visit. It is a cart event if it has a pid and a browse event otherwise.
VISIT = {
    "category": "string",
    "date_time": "timestamp",
    "type": "string",
    "pid": "int",
    "state": "string",
    "sub_cat": "string",
    "ip_address": "string",
}

# A message on the visit topic; value should contain one visit encoded as UTF-8 JSON.
MESSAGE = {
    "message_id": "bigint",
    "partition_no": "bigint",
    "partition_offset": "bigint",
    "received_at": "timestamp",
    "value": "binary",
}

# An entry in the shop's request log.
PAGE_REQUEST = {
    "request_id": "bigint",
    "date_time": "timestamp",
    "state": "string",
    "ip_address": "string",
    "uri": "string",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and CREATE TABLE statements."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
