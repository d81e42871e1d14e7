"""Warehouse tables: Parquet tables in the session catalog, with append and overwrite operations."""

import json
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dutyfree import storage
from dutyfree.formats import sql_name, sql_text
from dutyfree.schemas import Schema, to_ddl
from dutyfree.sinks.files import isolate_task_output

# Partition values use Spark's string representation, with None for null.
PartitionValue = str | None
Partition = tuple[PartitionValue, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Overwrites of an unpartitioned table alternate between its base folder and one with this suffix.
_SPARE_SUFFIX = ".spare"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, partition columns and optional location outside the warehouse."""

    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    location: str | None = None


def declare_table(
    spark: SparkSession, name: str, schema: Schema, folder: str, clauses: str
) -> None:
    """Register a Parquet table at `folder` if it is not already registered. Data files are left untouched."""
    folder = storage.qualify_path(spark, folder)
    if not spark.catalog.tableExists(name):
        definition = (
            f"({to_ddl(schema)}) USING parquet LOCATION {sql_text(folder)} {clauses}"
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
        return
    (description,) = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0]
    current_location = json.loads(description).get("location")
    if str(current_location).removesuffix(_SPARE_SUFFIX) != folder.removesuffix(
        _SPARE_SUFFIX
    ):
        raise ValueError(
            f"{name} is already declared over {current_location}, not {folder}"
        )
    if current_location != folder:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(folder)}")


def forget_files(spark: SparkSession, name: str) -> None:
    """Invalidate the table's cached file listing. Spark's refreshTable would eagerly relist all files."""
    state = spark._jsparkSession.sessionState()
    state.catalog().invalidateCachedTable(state.sqlParser().parseTableIdentifier(name))


class Warehouse:
    """A catalog database whose tables are stored in subfolders of `folder`.

    The files are the source of truth: on first use in a run, each table is re-registered if needed
    and its partitions are recovered from its folder.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark = spark
        self.database = sql_name(database)
        self.folder = storage.qualify_path(spark, folder)
        self._declared: set[tuple[str, str | None]] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_text(self.folder)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        folder = storage.new_scratch_path(spark)
        return cls(spark, folder.rpartition("/")[2].replace("-", "_"), folder)

    def table(self, spec: TableSpec) -> "Table":
        """Return the table, creating an empty one if it does not exist."""
        return Table(self, spec)

    def describe(self, name: str) -> TableSpec:
        """Build a TableSpec from the columns of an existing catalog table."""
        columns = self.spark.catalog.listColumns(f"{self.database}.{sql_name(name)}")
        partition_by = tuple(column.name for column in columns if column.isPartition)
        return TableSpec(
            name, {column.name: column.dataType for column in columns}, partition_by
        )

    def declare(self, spec: TableSpec) -> str:
        """Register the table in the catalog if needed, and return its qualified name."""
        name = f"{self.database}.{sql_name(spec.name)}"
        if (name, spec.location) not in self._declared:
            folder = self.folder_of(spec)
            columns = ", ".join(map(sql_name, spec.partition_by))
            has_partitions = columns and storage.list_names(self.spark, folder)
            storage.make_folder(self.spark, folder)
            clauses = (
                f"PARTITIONED BY ({columns}) OPTIONS (partitionOverwriteMode 'dynamic')"
                if columns
                else ""
            )
            declare_table(self.spark, name, spec.schema, folder, clauses)
            if has_partitions:
                self.spark.catalog.recoverPartitions(name)
            self._declared.add((name, spec.location))
        return name

    def folder_of(self, spec: TableSpec) -> str:
        """Return the table's current data location."""
        is_spare = not spec.partition_by and storage.read_json(
            self.spark, self._pointer(spec)
        )
        return (spec.location or f"{self.folder}/{spec.name}") + (
            _SPARE_SUFFIX if is_spare else ""
        )

    def swap_in(self, spec: TableSpec, df: DataFrame) -> None:
        """Write `df` to an unpartitioned table's standby folder, then switch the table's location to it."""
        active = self.folder_of(spec)
        standby = (
            active.removesuffix(_SPARE_SUFFIX)
            if active.endswith(_SPARE_SUFFIX)
            else active + _SPARE_SUFFIX
        )
        df.write.parquet(standby, mode="overwrite")
        storage.write_json(
            self.spark, self._pointer(spec), standby.endswith(_SPARE_SUFFIX)
        )
        self.spark.sql(
            f"ALTER TABLE {self.declare(spec)} SET LOCATION {sql_text(standby)}"
        )

    def _pointer(self, spec: TableSpec) -> str:
        return f"{self.folder}/_uses_spare/{spec.name}.json"


class Table:
    """A warehouse table. Writes resolve columns by name. Concurrent writers are not supported."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spark = warehouse.spark
        self.spec = spec
        self.name = warehouse.declare(spec)
        self._warehouse = warehouse

    @property
    def folder(self) -> str:
        return self._warehouse.folder_of(self.spec)

    def forget_files(self) -> None:
        forget_files(self.spark, self.name)

    def read(self) -> DataFrame:
        """Read the table's current contents, with columns in schema order."""
        self.forget_files()
        return self.spark.table(self.name).selectExpr(*map(sql_name, self.spec.schema))

    def read_where(self, column: str, values: Collection[PartitionValue]) -> DataFrame:
        """Read the rows whose partition column is in `values`. Other partitions are pruned."""
        sql_type = self.spec.schema[column]
        in_list = ", ".join(
            f"CAST({sql_text(value)} AS {sql_type})" for value in {*values, None}
        )
        null_clause = f" OR {column} IS NULL" if None in values else ""
        return self.read().filter(f"{column} IN ({in_list}){null_clause}")

    def row_count(self) -> int:
        return self.read().count()

    def partitions(self) -> set[Partition]:
        """Return every partition ever written. An unpartitioned table has the single partition ()."""
        if not self.spec.partition_by:
            return {()}
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {parse_partition(row.partition) for row in partition_rows}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct table partitions present in `df`."""
        string_casts = [f"string({column})" for column in self.spec.partition_by]
        return {tuple(row) for row in df.selectExpr(*string_casts).distinct().collect()}

    def append(self, df: DataFrame) -> None:
        """Append `df`. No rows become visible unless all of them are computed successfully."""
        with isolate_task_output(df.sparkSession):
            self._insert(df, overwrite=False)

    def replace_partitions(
        self, df: DataFrame, to_clear: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `to_clear`."""
        stale = (
            self.partitions().intersection(to_clear)
            if to_clear and self.spec.partition_by
            else set()
        )
        to_truncate = stale - self.partitions_of(df) if stale else set()
        self._insert(df, overwrite=True)
        for partition in to_truncate:
            self._empty(partition)

    def replace_where(
        self, df: DataFrame, column: str, values: Collection[PartitionValue]
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any others where `column` is in `values`."""
        index = self.spec.partition_by.index(column)
        existing = self.partitions() if values else ()
        self.replace_partitions(
            df, [partition for partition in existing if partition[index] in values]
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing data is preserved if computing or writing `df` fails."""
        self.replace_partitions(df, self.partitions())

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        if overwrite and not self.spec.partition_by:
            self._warehouse.swap_in(self.spec, self._arranged(df))
        else:
            self._arranged(df).write.insertInto(self.name, overwrite=overwrite)

    def _arranged(self, df: DataFrame) -> DataFrame:
        spec = self.spec
        if set(df.columns) != set(spec.schema):
            raise ValueError(
                f"{spec.name} has the columns {list(spec.schema)}, not {df.columns}"
            )
        # insertInto resolves columns by position, and the catalog stores partition columns last.
        write_schema = {
            name: spec.schema[name]
            for name in [*self._data_columns(), *spec.partition_by]
        }
        df = df.to(StructType.fromDDL(to_ddl(write_schema)))
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        return df.hint("rebalance", *spec.partition_by) if spec.partition_by else df

    def _empty(self, partition: Partition) -> None:
        nulls = ", ".join("NULL" for _ in self._data_columns())
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {self._partition_clause(partition)} SELECT {nulls} WHERE false"
        )

    def _partition_clause(self, partition: Partition) -> str:
        values = (
            f"{sql_name(name)} = {sql_text(value)}"
            for name, value in zip(self.spec.partition_by, partition)
        )
        return f"PARTITION ({', '.join(values)})"

    def _data_columns(self) -> list[str]:
        return [name for name in self.spec.schema if name not in self.spec.partition_by]


def parse_partition(path: str) -> Partition:
    """Parse the values from a partition path such as day=2021-02-13/hour=5."""
    values = (segment.partition("=")[2] for segment in path.split("/"))
    return tuple(
        None if value in (_NULL_PARTITION, "null") else unquote(value)
        for value in values
    )
