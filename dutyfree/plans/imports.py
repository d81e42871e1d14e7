"""Full imports, incremental imports and text exports of tables in the operational database."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyfree import storage
from dutyfree.schemas import Schema, to_ddl
from dutyfree.sinks.appending import AppendTable
from dutyfree.sinks.files import appearing_whole, export_avro, new_run_id, export_text
from dutyfree.sinks.loads import load_idempotent, log_row_count, require_equal_counts
from dutyfree.sinks.tables import Table, TableSpec, Warehouse
from dutyfree.sources.database import DEFAULT_RANGES, Database, read_in_ranges
from dutyfree.sources.files import avro_scan

log = logging.getLogger(__name__)


def import_table_spec(table: str, schema: Schema) -> TableSpec:
    """Return the spec of the unpartitioned warehouse table that mirrors a source table."""
    return TableSpec(f"{table.replace('.', '_').lower()}_import", schema)


def extract_table(
    source: Database,
    table: str,
    extract_folder: str,
    split_by: str = "id",
    ranges: int = DEFAULT_RANGES,
) -> str:
    """Extract a full table as Avro to a new folder, `<extract_folder>/<table>/<epoch ms>`, and return its path."""
    df = source.table(table)
    parent_dir = f"{extract_folder}/{table}"
    run_id = str(new_run_id())
    with appearing_whole(df.sparkSession, parent_dir, run_id) as staging_dir:
        export_avro(read_in_ranges(df, split_by, ranges), staging_dir)
    return f"{parent_dir}/{run_id}"


def database_import_job(
    source: Database,
    table: str,
    extract_folder: str,
    warehouse: Warehouse,
    split_by: str = "id",
    ranges: int = DEFAULT_RANGES,
) -> Table:
    """Extract a full table as Avro and overwrite the warehouse table `<table>_import` with it.

    A corrupt extract or an interrupted run leaves the warehouse table unchanged.
    """
    schema = dict(source.table(table).dtypes)
    extract_df = avro_scan(
        warehouse.spark,
        extract_table(source, table, extract_folder, split_by, ranges),
        schema,
    )
    target = warehouse.table(import_table_spec(table, schema))
    target.replace_all(extract_df)
    require_equal_counts(
        f"import of {table}", extract_df.count(), log_row_count(target)
    )
    return target


def database_text_export(
    source: Database,
    table: str,
    folder: str,
    split_by: str = "id",
    ranges: int = DEFAULT_RANGES,
    columns: Sequence[str] = ("*",),
) -> None:
    """Export the selected columns of a full table to a new folder of comma-separated text files."""
    export_text(
        read_in_ranges(source.table(table), split_by, ranges).select(*columns), folder
    )


@dataclass(frozen=True)
class IncrementStore:
    """Incremental Avro extracts of a table, stored in numbered folders under `<folder>/<table>`.

    Each increment contains its rows and the resulting high-water mark, committed by a single atomic
    rename. An interrupted import therefore saves either both or neither.
    """

    spark: SparkSession
    folder: str
    table: str

    def mark(self) -> str | None:
        """Return the high-water mark (the maximum imported value of the check column) as a string."""
        state = self._saved_mark()
        return state and state["last_value"]

    def read(self, schema: Schema) -> DataFrame:
        """Read all increments into one DataFrame."""
        if not self._names():
            return self.spark.createDataFrame([], to_ddl(schema))
        return avro_scan(
            self.spark, [f"{self._root}/{name}" for name in self._names()], schema
        )

    def import_new_rows(
        self,
        source: Database,
        check_column: str,
        last_value: object,
        split_by: str = "id",
        ranges: int = DEFAULT_RANGES,
    ) -> str:
        """Import rows strictly above the saved high-water mark (initially `last_value`) and return the new mark.

        A date check column misses late-arriving rows for dates already imported; a monotonically increasing
        id does not. Rows that arrive above the new high-water mark during the import are left for the next run.
        """
        state = self._saved_mark() or {
            "check_column": check_column,
            "last_value": str(last_value),
        }
        if state["check_column"] != check_column:
            raise ValueError(
                f"{self._root} is imported by {state['check_column']}, not by {check_column}"
            )
        df = source.table(self.table)
        column = F.col(check_column)
        dtype = df.select(column).schema[0].dataType
        new_df = df.filter(column > F.lit(state["last_value"]).cast(dtype))
        (watermark,) = new_df.agg(F.max(column).cast("string")).first()
        if watermark is None:
            return state["last_value"]
        with appearing_whole(
            self.spark, self._root, f"increment-{len(self._names()):08d}"
        ) as staging_dir:
            export_avro(
                read_in_ranges(
                    new_df.filter(column <= F.lit(watermark).cast(dtype)),
                    split_by,
                    ranges,
                ),
                staging_dir,
            )
            storage.write_json(
                self.spark,
                f"{staging_dir}/_mark.json",
                {**state, "last_value": watermark},
            )
        log.info("imported %s up to %s = %s", self.table, check_column, watermark)
        return watermark

    def load_into(
        self, warehouse: Warehouse, spec: TableSpec | None = None
    ) -> dict[str, int]:
        """Append all pending increments to a table in a single load. A bad record fails the entire load.

        The table defaults to `<table>_import`, with the schema of the first increment. If it has an
        `extract_mark` column, that is set to the high-water mark of each row's increment. Returns a mapping
        from each increment's high-water mark to the table's row count after the load that included it.
        """
        watermarks = {name: self._mark_of(name)["last_value"] for name in self._names()}
        if not watermarks:
            return {}
        spec = spec or import_table_spec(
            self.table, dict(self._rows_of(min(watermarks)).dtypes)
        )
        table = AppendTable(warehouse, spec, counted=True)

        def read_increment(name: str) -> DataFrame:
            watermark = F.lit(watermarks[name]).cast(
                spec.schema.get("extract_mark", "string")
            )
            return self._rows_of(name, spec.schema).withColumn(
                "extract_mark", watermark
            )

        if pending := [name for name in watermarks if not table.receipt(name)]:
            table.recount()
            load_idempotent(
                reduce(DataFrame.union, map(read_increment, pending)), table, *pending
            )
        return {
            watermark: table.receipt(name)["table_rows"]
            for name, watermark in watermarks.items()
        }

    @property
    def _root(self) -> str:
        return f"{self.folder}/{self.table}"

    def _names(self) -> list[str]:
        return [
            name
            for name in storage.list_names(self.spark, self._root)
            if name.startswith("increment-")
        ]

    def _saved_mark(self) -> dict | None:
        names = self._names()
        return self._mark_of(names[-1]) if names else None

    def _mark_of(self, name: str) -> dict:
        return storage.read_json(self.spark, f"{self._root}/{name}/_mark.json")

    def _rows_of(self, name: str, schema: Schema | None = None) -> DataFrame:
        return avro_scan(self.spark, f"{self._root}/{name}", schema)
