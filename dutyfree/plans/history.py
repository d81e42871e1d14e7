"""Track flight history as a slowly changing dimension (SCD Type 2)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyfree.functions.flight_json import valid_flights
from dutyfree.operators.reuse import materialize
from dutyfree.schemas import FLIGHT
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import TableSpec, Warehouse

# A version is valid for file dates in [valid_from, valid_to). The current version has a null valid_to.
FLIGHT_VERSIONS = TableSpec(
    "flight_versions",
    {**FLIGHT, "version_no": "bigint", "valid_from": "date", "valid_to": "date"},
    ("flight_date",),
)


def update_flight_history(warehouse: Warehouse, lines: DataFrame) -> None:
    """Insert a version for each new or changed flight in the daily files, and expire the version it supersedes.

    Within a file, the last valid line for each id is used. Files must be processed in date order, but can be
    reprocessed: a record is applied only if it is newer than the id's current version and differs from the
    previous record. Only flight_date partitions with an inserted or expired version are rewritten.
    """
    table = MergeTable(warehouse, FLIGHT_VERSIONS)
    last_line = F.max(F.struct("line_id", *FLIGHT)).alias("line")
    updates = (
        valid_flights(lines)
        .groupBy("id", F.col("file_date").alias("valid_from"))
        .agg(last_line)
    )
    updates = materialize(updates.select("line.*", "valid_from").drop("line_id"))
    current_versions = (
        table.read()
        .filter("valid_to IS NULL")
        .drop("valid_to")
        .join(updates.select("id"), "id", "semi")
    )

    id_window = Window.partitionBy("id")
    version_window = id_window.orderBy("valid_from")
    is_existing = F.isnotnull("version_no")
    base_version_no = F.coalesce(F.max("version_no").over(version_window), F.lit(1))
    upserts = materialize(
        current_versions.unionByName(updates, allowMissingColumns=True)
        .withColumn(
            "since", F.max(F.when(is_existing, F.col("valid_from"))).over(id_window)
        )
        .filter(is_existing | F.expr("since IS NULL OR valid_from > since"))
        .withColumn(
            "is_repeat",
            F.lag(F.struct(*FLIGHT)).over(version_window).eqNullSafe(F.struct(*FLIGHT)),
        )
        .filter("NOT is_repeat")
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .withColumn("number", base_version_no + F.row_number().over(version_window) - 1)
        .filter(~is_existing | F.isnotnull("valid_to"))
        .selectExpr(*FLIGHT, "number AS version_no", "valid_from", "valid_to")
    )
    dates = table.values_of(upserts)
    table.rewrite(
        table.rows_in(dates)
        .join(upserts, ["id", "version_no"], "anti")
        .unionByName(upserts),
        dates,
    )


def flights_as_of(warehouse: Warehouse, as_of_date: date) -> DataFrame:
    """Return a point-in-time view of the flights after the file for `as_of_date` was applied."""
    is_effective = (F.col("valid_from") <= as_of_date) & F.coalesce(
        F.col("valid_to") > as_of_date, F.lit(True)
    )
    return warehouse.table(FLIGHT_VERSIONS).read().filter(is_effective).select(*FLIGHT)
