"""Upsert new and corrected flights from the daily files into a flight table, keyed by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.flight_json import valid_flights
from dutyfree.operators.reuse import materialize
from dutyfree.schemas import FLIGHT
from dutyfree.sinks.loads import conform_to_schema
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import PartitionValue, TableSpec, Warehouse

# origin is "kept", "updated" or "inserted". file_date and line_id identify the row's source line.
MERGED_FLIGHTS = TableSpec(
    "merged_flights",
    {**FLIGHT, "origin": "string", "file_date": "date", "line_id": "bigint"},
    ("flight_date",),
)


def flight_corrections_upsert(
    warehouse: Warehouse, lines: DataFrame, initial: DataFrame | None = None
) -> None:
    """Upsert the lines into the merged flights table, seeding it with `initial` on the first run."""
    table = MergeTable(warehouse, MERGED_FLIGHTS)
    if initial is not None:
        table.fill_if_new(
            conform_to_schema(
                initial.withColumn("origin", F.lit("kept")), MERGED_FLIGHTS.schema
            )
        )
    merge_flight_lines(table, lines)


def merge_flight_lines(
    table: MergeTable, lines: DataFrame, change_id: str | None = None
) -> list[PartitionValue]:
    """Replace all rows for each id with its latest valid line, and return the affected flight dates.

    A line is applied only if its (file_date, line_id) is newer than the existing row's, so merges are
    idempotent and files may arrive out of order. Only date partitions that gain or lose a row are
    rewritten; in the others, only the columns needed to look up an id are read.
    """
    latest_line = F.expr(
        f"max(struct(file_date, line_id, {', '.join(FLIGHT)})) AS line"
    )
    incoming = materialize(
        valid_flights(lines).groupBy("id").agg(latest_line).select("line.*")
    )
    existing = (
        table.read()
        .join(incoming.select("id"), "id", "semi")
        .groupBy("id")
        .agg(
            F.expr("collect_set(flight_date) AS stored_dates"),
            F.expr("max(struct(file_date, line_id)) AS stored_line"),
            F.expr("any(origin != 'inserted') AS was_known"),
        )
    )
    upserts = materialize(
        incoming.join(existing, "id", "left")
        .filter("stored_line IS NULL OR struct(file_date, line_id) > stored_line")
        .withColumn("origin", F.expr("if(was_known, 'updated', 'inserted')"))
    )
    affected_dates_expr = "explode(array_append(coalesce(stored_dates, array()), flight_date)) AS flight_date"
    affected_partitions = table.values_of(upserts.selectExpr(affected_dates_expr))
    unchanged = table.rows_in(affected_partitions).join(
        upserts.select("id"), "id", "anti"
    )
    return table.rewrite(
        unchanged.unionByName(upserts.selectExpr(*table.spec.schema)),
        affected_partitions,
        change_id,
    )
