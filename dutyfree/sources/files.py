"""Readers for intermediate files passed between jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from dutyfree.formats import AVRO
from dutyfree.schemas import Schema, to_ddl

Paths = str | Sequence[str]

# File stream options. By default, Spark skips new files that are over a week older than the newest file.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def _build_reader(
    spark: SparkSession, extension: str, schema: Schema | None
) -> DataFrameReader:
    reader = spark.read.options(
        pathGlobFilter=f"*.{extension}", recursiveFileLookup=True
    )
    return reader.schema(to_ddl(schema)) if schema else reader


def _as_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def json_glob_scan(spark: SparkSession, folders: Paths, schema: Schema) -> DataFrame:
    """Read *.json files recursively, failing on any record that does not match the schema."""
    return _build_reader(spark, "json", schema).json(
        _as_path_list(folders), mode="FAILFAST"
    )


def avro_scan(
    spark: SparkSession, folders: Paths, schema: Schema | None = None
) -> DataFrame:
    """Read *.avro files recursively, failing on any corrupt file."""
    return (
        _build_reader(spark, "avro", schema)
        .option("ignoreCorruptFiles", False)
        .load(_as_path_list(folders), AVRO)
    )


def parquet_glob_scan(
    spark: SparkSession, folders: Paths, schema: Schema | None = None
) -> DataFrame:
    """Read *.parquet files recursively. If a schema is given, only its columns are read."""
    return _build_reader(spark, "parquet", schema).load(
        _as_path_list(folders), "parquet"
    )


def extract_from_path(pattern: str) -> Column:
    """Extract the first capture group of `pattern` from each row's source file path."""
    return F.regexp_extract("_metadata.file_path", pattern, 1)
