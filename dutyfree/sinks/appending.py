"""Tables with exactly-once appends of named loads, at a cost independent of the load history."""

from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree import storage
from dutyfree.functions.clock import HOUR_SECONDS
from dutyfree.operators.keys import join_null_safe
from dutyfree.schemas import to_ddl
from dutyfree.sinks.tables import (
    Partition,
    Table,
    TableSpec,
    Warehouse,
    parse_partition,
)

# Sentinel larger than any timestamp in epoch seconds.
NEVER_EXPIRES = 10**15
# Partition column of an ExpiringKeyedTable: NEVER_EXPIRES while a row is active, then its expiry's epoch hour.
SETTLED_HOUR = "settled_hour"


def load_log_folder(warehouse: Warehouse, spec: TableSpec) -> str:
    return (
        f"{spec.location}/_loads"
        if spec.location
        else f"{warehouse.folder}/_loads/{spec.name}"
    )


class AppendTable(Table):
    """A table whose loads are staged once, recorded in a write-ahead log, and committed by renaming each file.

    After a crash, the next writer completes the pending load. Each load writes a commit record under its name,
    which makes retries idempotent. With `counted`, commit records also track the table's row count.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec, counted: bool = False):
        super().__init__(warehouse, spec)
        self._counted = counted
        self._log = load_log_folder(warehouse, spec)
        self._note = f"{self._log}/latest.json"
        self.latest()

    def latest(self) -> dict:
        """Complete any interrupted load and return the latest commit record, or an empty dict if there is none."""
        log_entry = storage.read_json(self.spark, self._note) or {}
        if "staged" in log_entry:
            self._finish(log_entry)
        return log_entry

    def receipt(self, name: str) -> dict | None:
        """Return the named load's commit record: `names`, `files`, metadata and, if `counted`, `table_rows`."""
        return storage.read_json(self.spark, self._receipt_path(name))

    def recount(self) -> int:
        """Refresh and return the stored row count. Only needed after an external write to the table."""
        row_count = self.row_count()
        storage.write_json(
            self.spark, self._note, {**self.latest(), "table_rows": row_count}
        )
        return row_count

    def load(
        self,
        rows: DataFrame,
        *names: str,
        replacing: Collection[Partition] = (),
        **metadata: object,
    ) -> dict:
        """Idempotently append `rows` under one or more load names and return the commit record.

        Partitions in `replacing` are overwritten; `rows` may be derived from their current contents.
        """
        previous_count = self.latest().get("table_rows")
        if commit := self.receipt(names[-1]):
            # Stateful streams require every batch to be evaluated, even on replay.
            rows.write.save(format="noop", mode="overwrite")
            return commit
        with storage.staging_folder(self.spark, self._log) as staging_dir:
            self._arranged(rows).write.parquet(
                staging_dir, partitionBy=self.spec.partition_by
            )
            files = [
                file
                for file in storage.list_files(self.spark, staging_dir)
                if file.endswith(".parquet")
            ]
            commit = {"names": list(names), "files": files, **metadata}
            if self._counted:
                added_count = (
                    self.spark.read.schema(to_ddl(self.spec.schema))
                    .parquet(staging_dir)
                    .count()
                )
                commit["table_rows"] = added_count + (
                    self.row_count() if previous_count is None else previous_count
                )
            log_entry = {**commit, "staged": staging_dir, "replacing": list(replacing)}
            storage.write_json(self.spark, self._note, log_entry)
            self._finish(log_entry)
        return commit

    def _finish(self, log_entry: dict) -> None:
        if replacing := log_entry.pop("replacing", None):
            for partition in replacing:
                self._empty(partition)
            storage.write_json(self.spark, self._note, log_entry)
        staging_dir = log_entry.pop("staged")
        table_dir = self.folder
        subfolders = {file.rpartition("/")[0] for file in log_entry["files"]} - {""}
        if subfolders:
            clauses = " ".join(
                self._partition_clause(parse_partition(subfolder))
                for subfolder in subfolders
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
        for subfolder in subfolders:
            storage.make_folder(self.spark, f"{table_dir}/{subfolder}")
        for file in log_entry["files"]:
            if storage.exists(self.spark, f"{staging_dir}/{file}"):
                storage.move(self.spark, f"{staging_dir}/{file}", f"{table_dir}/{file}")
        self.forget_files()
        for name in log_entry["names"]:
            storage.write_json(self.spark, self._receipt_path(name), log_entry)
        storage.write_json(self.spark, self._note, log_entry)

    def _receipt_path(self, name: str) -> str:
        return f"{self._log}/receipts/{quote(name, safe='')}.json"


class ExpiringKeyedTable(AppendTable):
    """A table of keyed rows that events can update until they expire, partitioned by SETTLED_HOUR.

    `expiry` is the latest event time, in epoch seconds, that can affect a row. An update recomputes the
    rows for the changed keys, rewrites the active partition and appends newly expired rows. Expired
    partitions are only rewritten when an unexpectedly late event affects one of their rows.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, keys: Sequence[str], expiry: Column
    ):
        super().__init__(warehouse, spec)
        self._keys, self._expiry = keys, expiry

    def update(
        self,
        changes: DataFrame,
        recompute: Callable[[DataFrame], DataFrame],
        expiry_range: tuple[int, int],
        watermark: int,
        name: str,
        **metadata: object,
    ) -> None:
        """Apply `recompute` to the rows with a key in `changes` and an expiry in `expiry_range`, replacing them.

        Later updates are not expected to affect rows that expire before `watermark`.
        """
        keys = changes.select(*self._keys).distinct()
        in_range = self._expiry.between(*expiry_range)
        last_commit = self.latest()
        previous_watermark = last_commit.get("settled_before", -NEVER_EXPIRES)
        to_rewrite: set[Partition] = {(str(NEVER_EXPIRES),)} if last_commit else set()
        if expiry_range[0] < previous_watermark:
            hour_filter = F.col(SETTLED_HOUR).between(
                *(seconds // HOUR_SECONDS for seconds in expiry_range)
            )
            expired_matches = join_null_safe(
                self.read().filter(hour_filter & in_range), keys, self._keys, "semi"
            )
            to_rewrite |= self.partitions_of(expired_matches)
        existing = self.read_where(SETTLED_HOUR, [hour for (hour,) in to_rewrite]).drop(
            SETTLED_HOUR
        )
        flagged = join_null_safe(
            existing, keys.withColumn("_changed", F.lit(True)), self._keys, "left"
        )
        is_affected = F.isnotnull("_changed") & in_range
        affected, unaffected = (
            flagged.filter(condition).drop("_changed")
            for condition in (is_affected, ~is_affected)
        )
        hour = F.when(
            self._expiry < watermark, F.floor(self._expiry / HOUR_SECONDS)
        ).otherwise(NEVER_EXPIRES)
        updated = unaffected.unionByName(recompute(affected)).withColumn(
            SETTLED_HOUR, hour
        )
        self.load(
            updated,
            name,
            replacing=to_rewrite,
            settled_before=max(watermark, previous_watermark),
            **metadata,
        )
