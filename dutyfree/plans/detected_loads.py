"""Load files without a declared schema, inferring the table schema from the first usable file."""

import logging
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Protocol
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyfree import storage
from dutyfree.formats import AVRO
from dutyfree.functions.flight_json import is_blank
from dutyfree.functions.json_kinds import (
    resolve_column_names,
    infer_types,
    parse_json_objects,
    count_value_types,
)
from dutyfree.operators.reuse import materialize
from dutyfree.sinks.appending import AppendTable
from dutyfree.sinks.loads import conform_to_schema, load_idempotent
from dutyfree.sinks.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)

FORMATS = ("json", "avro", "parquet")


@dataclass(frozen=True)
class InferredLoadResult:
    """The target table of a load and the new files that were loaded or rejected.

    `table` is None if no schema could be inferred. `kinds` maps each source key to its data type.
    """

    table: AppendTable | None
    kinds: dict[str, str]
    loaded: list[str]
    rejected: list[str]


@dataclass(frozen=True)
class _TableDefinition:
    """Persisted table metadata. `too_early` lists files with no keys that precede the file used for inference."""

    kinds: dict[str, str]
    schema: dict[str, str]
    partition_by: list[str]
    too_early: list[str]

    def table(self, warehouse: Warehouse, table_name: str) -> AppendTable:
        return AppendTable(
            warehouse,
            TableSpec(table_name, self.schema, tuple(self.partition_by)),
            counted=True,
        )


class _SourceFiles(Protocol):
    """A set of source files in the same format, identified by name."""

    def first_usable(self) -> tuple[str, dict[str, str]] | None:
        """Return the name and column types of the first file from which a schema can be inferred."""

    def misfits(self, field_types: dict[str, str]) -> set[str]:
        """Return the names of files that are malformed or incompatible with `field_types`."""

    def read(self, names: list[str], field_types: dict[str, str]) -> DataFrame: ...


class _JsonLinesFiles:
    """JSON Lines files, profiled in a single pass that counts value types per file and key."""

    def __init__(self, spark: SparkSession, folder: str, names: list[str]):
        self._spark, self._folder = spark, folder
        depth = len([part for part in folder.split("/") if part])
        file_name = F.array_remove(F.split("_metadata.file_path", "/"), "")[depth]
        self._counts = materialize(
            count_value_types(self._lines(names).withColumn("file", file_name), "file")
        )
        self._is_junk = F.expr("key IS NULL AND kind IS NULL")

    def first_usable(self) -> tuple[str, dict[str, str]] | None:
        files = self._counts.groupBy("file").agg(
            (~F.max(self._is_junk) & (F.count("key") > 0)).alias("is_usable")
        )
        first_file = min(
            (row.file for row in files.filter("is_usable").collect()),
            key=unquote,
            default=None,
        )
        return first_file and (
            unquote(first_file),
            infer_types(self._counts.filter(F.col("file") == first_file)),
        )

    def misfits(self, field_types: dict[str, str]) -> set[str]:
        target_type = F.map_from_arrays(
            F.lit(list(field_types)), F.lit(list(field_types.values()))
        )[F.col("key")]
        is_valid = target_type.isin(F.col("kind"), "string") | (
            target_type == "double"
        ) & (F.col("kind") == "bigint")
        invalid_files = (
            self._counts.filter(self._is_junk | ~is_valid).select("file").distinct()
        )
        return {unquote(row.file) for row in invalid_files.collect()}

    def read(self, names: list[str], field_types: dict[str, str]) -> DataFrame:
        return parse_json_objects(self._lines(names), field_types)

    def _lines(self, names: list[str]) -> DataFrame:
        text_df = self._spark.read.text(
            [f"{self._folder}/{name}" for name in names], lineSep="\n"
        )
        return text_df.select(F.rtrim("value", F.lit("\r")).alias("line_text")).filter(
            ~is_blank()
        )


class _SelfDescribingFiles:
    """Avro or Parquet files. A file is valid if it is fully readable and its known columns match the table's types."""

    def __init__(
        self, spark: SparkSession, folder: str, names: list[str], file_format: str
    ):
        self._files: dict[str, DataFrame] = {}
        self._damaged: set[str] = set()
        for name in names:
            try:
                df = spark.read.load(
                    f"{folder}/{name}", file_format, ignoreCorruptFiles=False
                )
                df.write.save(format="noop", mode="overwrite")
                self._files[name] = df
            except (Py4JJavaError, PySparkException) as exc:
                log.warning("cannot read %s: %.500s", name, exc)
                self._damaged.add(name)

    def first_usable(self) -> tuple[str, dict[str, str]] | None:
        return next(
            ((name, dict(df.dtypes)) for name, df in self._files.items() if df.columns),
            None,
        )

    def misfits(self, field_types: dict[str, str]) -> set[str]:
        columns = (
            (name, *column) for name, df in self._files.items() for column in df.dtypes
        )
        return self._damaged | {
            name for name, key, dtype in columns if field_types.get(key, dtype) != dtype
        }

    def read(self, names: list[str], field_types: dict[str, str]) -> DataFrame:
        df = reduce(
            DataFrame.union,
            (conform_to_schema(self._files[name], field_types) for name in names),
        )
        return df.toDF(*map(resolve_column_names(field_types).get, field_types))


def load_with_inferred_schema(
    warehouse: Warehouse,
    folder: str,
    file_format: str,
    table_name: str,
    partition_by: str | None = None,
) -> InferredLoadResult:
    """Append the new files in `folder` to `table_name`, creating the table from the first usable file if needed.

    Files are considered in name order, and each may be a folder of part files. The table is partitioned
    by `partition_by` if that column is inferred as a date, and its schema never evolves. An entire file is
    rejected if a line is not a JSON object or a value is incompatible with its column type. Rejected files
    are retried on the next run, so they can be fixed. Unknown keys are ignored and missing keys become null.
    Each file is loaded at most once.
    """
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}")
    spark = warehouse.spark
    definition = _get_existing_definition(warehouse, table_name)
    names = {
        file
        for file in storage.list_names(spark, folder)
        if not file.startswith((".", "_"))
    }
    if definition:
        names -= set(filter(definition.table(warehouse, table_name).receipt, names))
    files = _open_source_files(
        spark, storage.qualify_path(spark, folder), sorted(names), file_format
    )
    if not definition and (definition := _infer_definition(files, names, partition_by)):
        storage.write_json(
            spark, _definition_path(warehouse, table_name), asdict(definition)
        )

    rejected = (
        names & files.misfits(definition.kinds).union(definition.too_early)
        if definition
        else names
    )
    for file in sorted(rejected):
        log.warning("rejected %s/%s", folder, file)
    if not definition:
        return InferredLoadResult(None, {}, [], sorted(rejected))
    table = definition.table(warehouse, table_name)
    accepted = sorted(names - rejected)
    if accepted:
        load_idempotent(files.read(accepted, definition.kinds), table, *accepted)
    return InferredLoadResult(table, definition.kinds, accepted, sorted(rejected))


def _open_source_files(
    spark: SparkSession, folder: str, names: list[str], file_format: str
) -> _SourceFiles:
    if file_format == "json":
        return _JsonLinesFiles(spark, folder, names)
    return _SelfDescribingFiles(
        spark, folder, names, AVRO if file_format == "avro" else file_format
    )


def _infer_definition(
    files: _SourceFiles, names: set[str], partition_by: str | None
) -> _TableDefinition | None:
    if not (inferred := files.first_usable()):
        return None
    first_file, field_types = inferred
    # Spark requires at least one non-partition column.
    is_partitioned = field_types.get(partition_by) == "date" and len(field_types) > 1
    return _TableDefinition(
        field_types,
        dict(files.read([first_file], field_types).dtypes),
        [resolve_column_names(field_types)[partition_by]] if is_partitioned else [],
        sorted(
            {name for name in names if name < first_file} - files.misfits(field_types)
        ),
    )


def _definition_path(warehouse: Warehouse, table_name: str) -> str:
    return f"{warehouse.folder}/_schemas/{table_name}.json"


def _get_existing_definition(
    warehouse: Warehouse, table_name: str
) -> _TableDefinition | None:
    """Return the definition saved by an earlier run, or derive one from an existing table created elsewhere."""
    if saved := storage.read_json(
        warehouse.spark, _definition_path(warehouse, table_name)
    ):
        return _TableDefinition(**saved)
    if not storage.exists(warehouse.spark, f"{warehouse.folder}/{table_name}"):
        return None
    spec = warehouse.describe(table_name)
    return _TableDefinition(
        dict(spec.schema), dict(spec.schema), list(spec.partition_by), []
    )
