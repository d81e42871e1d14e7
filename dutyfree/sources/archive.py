"""The Parquet archive of parsed visits and its external tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dutyfree import storage
from dutyfree.functions.clock import event_date
from dutyfree.schemas import VISIT, Schema, to_ddl
from dutyfree.sinks.appending import AppendTable, load_log_folder
from dutyfree.sinks.tables import TableSpec, Warehouse, declare_table, forget_files


def declare_external_table(
    spark: SparkSession, name: str, schema: Schema, path: str
) -> None:
    """Register a table over all Parquet files under `path` if needed, and invalidate its cached file listing."""
    declare_table(spark, name, schema, path, "OPTIONS (recursiveFileLookup 'true')")
    forget_files(spark, name)


@dataclass(frozen=True)
class VisitArchive:
    """The visits stored under `folder`, exposed to SQL as the warehouse table `visit_log`.

    Batches are partitioned by event_date. The table `visit_log_by_day` covers only those partitions
    and exposes that column for partition pruning.

    `history` optionally points to older, read-only visits stored elsewhere. `visit_log` is then a view
    over both locations, so a large archive can be extended without copying it.
    """

    warehouse: Warehouse
    folder: str
    history: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def name(self) -> str:
        return f"{self.warehouse.database}.visit_log"

    def read(self) -> DataFrame:
        """Read all visits, including files added since the last call."""
        self._declare()
        return self.spark.table(self.name)

    @cached_property
    def by_day(self) -> AppendTable:
        self._declare()
        return AppendTable(self.warehouse, self._days)

    def append_once(self, visits: DataFrame, batch_name: str) -> DataFrame:
        """Idempotently append a named batch of visits and return the batch's stored rows."""
        commit = self.by_day.load(
            visits.select(*VISIT, event_date().alias("event_date")), batch_name
        )
        forget_files(self.spark, self._own_name)
        return self.spark.read.schema(to_ddl(VISIT)).parquet(
            *(f"{self.folder}/{file}" for file in commit["files"])
        )

    def last_batch(self) -> str | None:
        """Return the name of the latest batch, first completing its load if it was interrupted."""
        if not storage.exists(self.spark, load_log_folder(self.warehouse, self._days)):
            return None
        return self.by_day.latest().get("names", [None])[-1]

    @property
    def _days(self) -> TableSpec:
        return TableSpec(
            "visit_log_by_day",
            {**VISIT, "event_date": "date"},
            ("event_date",),
            self.folder,
        )

    @property
    def _own_name(self) -> str:
        return f"{self.name}_recent" if self.history else self.name

    def _declare(self) -> None:
        storage.make_folder(self.spark, self.folder)
        declare_external_table(self.spark, self._own_name, VISIT, self.folder)
        if self.history:
            declare_external_table(
                self.spark, f"{self.name}_history", VISIT, self.history
            )
            union_query = f"TABLE {self.name}_history UNION ALL TABLE {self._own_name}"
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {union_query}")
