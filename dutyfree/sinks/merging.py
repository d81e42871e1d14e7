"""Tables with exactly-once merges into existing rows, even if a run is interrupted."""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree import storage
from dutyfree.operators.reuse import cached
from dutyfree.schemas import to_ddl
from dutyfree.sinks.tables import PartitionValue, Table, TableSpec, Warehouse


class MergeTable(Table):
    """A table with a single partition column, updated by rewriting only the affected partitions.

    Parquet tables have no transactions, so a small write-ahead log records the latest change and its
    progress. Existing partitions are only overwritten from a complete staged copy. After a crash,
    the next writer completes the change from that copy, and a replay of the change is skipped.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(warehouse, spec)
        (self.partition_column,) = spec.partition_by
        self._work = f"{warehouse.folder}/_changes/{spec.name}"
        self._note = f"{self._work}/latest.json"
        self._recover()

    def partition_values(self) -> set[PartitionValue]:
        return {value for (value,) in self.partitions()}

    def values_of(self, df: DataFrame) -> set[PartitionValue]:
        """Return the distinct partition values in `df`."""
        return {value for (value,) in self.partitions_of(df)}

    def rows_in(self, values: Collection[PartitionValue]) -> DataFrame:
        return self.read_where(
            self.partition_column, self.partition_values().intersection(values)
        )

    def fill_if_new(self, df: DataFrame) -> None:
        """Run the initial load, unless the table has already been modified or populated."""
        log_entry = self._latest()
        if log_entry["change"] is None and (
            not self.partitions() or self.read().isEmpty()
        ):
            storage.write_json(
                self.spark, self._note, {**log_entry, "half_written": "all"}
            )
            self.replace_partitions(df)
            storage.write_json(
                self.spark, self._note, {**log_entry, "change": "first content"}
            )

    def rewrite(
        self,
        df: DataFrame,
        values: Collection[PartitionValue],
        change_id: str | None = None,
    ) -> list[PartitionValue]:
        """Overwrite the given partitions with `df`, unless `change_id` matches the last applied change.

        `df` may be derived from the table itself. Returns the affected partitions, even on
        replay, so that downstream tables can be refreshed.
        """
        log_entry = self._latest()
        change_id = change_id or uuid.uuid4().hex
        if log_entry["change"] == change_id:
            return log_entry["partitions"]
        commit = {"change": change_id, "partitions": list(values)}
        if self.partition_values().isdisjoint(values):
            storage.write_json(
                self.spark, self._note, {**log_entry, "half_written": list(values)}
            )
            self.replace_partitions(df)
            storage.write_json(self.spark, self._note, commit)
        else:
            with storage.staging_folder(self.spark, self._work) as staging_dir:
                df.write.parquet(staging_dir)
                storage.write_json(
                    self.spark, self._note, {**commit, "staged": staging_dir}
                )
                self._recover()
        return commit["partitions"]

    def adopt(self, folder: str, change_id: str | None) -> None:
        """Overwrite partitions from a Parquet folder whose data already includes the change `change_id`."""
        log_entry = {
            "change": change_id or uuid.uuid4().hex,
            "partitions": [],
            "staged": folder,
        }
        storage.write_json(self.spark, self._note, log_entry)
        self._recover()

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str,
    ) -> list[PartitionValue]:
        """Rewrite the partitions affected by `changes` with `combine(existing_rows, changes)`."""
        with cached(changes):
            affected_partitions = self.values_of(changes)
            return self.rewrite(
                combine(self.rows_in(affected_partitions), changes),
                affected_partitions,
                change_id,
            )

    def add_counts(
        self, counts: DataFrame, count_column: str, change_id: str
    ) -> list[PartitionValue]:
        """Upsert `counts`, summing `count_column` and using all other columns as a null-safe key."""
        keys = [name for name in self.spec.schema if name != count_column]

        def sum_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return (
                existing.unionByName(incoming)
                .groupBy(*keys)
                .agg(F.sum(count_column).alias(count_column))
            )

        return self.merge(counts, sum_counts, change_id)

    def _latest(self) -> dict:
        return storage.read_json(self.spark, self._note) or {
            "change": None,
            "partitions": [],
        }

    def _recover(self) -> None:
        """Finish a change that was staged, or undo one that had begun to add new partitions."""
        log_entry = self._latest()
        if "staged" in log_entry:
            staged_df = self.spark.read.schema(to_ddl(self.spec.schema)).parquet(
                log_entry.pop("staged")
            )
            self.replace_where(
                staged_df, self.partition_column, log_entry["partitions"]
            )
        elif "half_written" in log_entry:
            incomplete_partitions = log_entry.pop("half_written")
            self.spark.catalog.recoverPartitions(self.name)
            for value in (
                self.partition_values()
                if incomplete_partitions == "all"
                else incomplete_partitions
            ):
                self._empty((value,))
        else:
            return
        storage.write_json(self.spark, self._note, log_entry)
