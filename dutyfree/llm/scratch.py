"""Intermediate tables written to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dutyfree.session import scoped_settings
from dutyfree.storage import new_scratch_path, shared_root, staging_folder

Materializer = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a scratch table and read it back. The table is retained for the caller to use."""
    return _write_and_read(df, new_scratch_path(df.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits without an error."""
    with staging_folder(spark, shared_root(spark)) as staging_dir:
        yield lambda df: _write_and_read(df, f"{staging_dir}/{uuid.uuid4().hex}")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # The upstream shuffle files are no longer needed once the table is written.
    with scoped_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
