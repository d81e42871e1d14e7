"""File writers for reports, extracts and snapshots."""

import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from dutyfree import storage
from dutyfree.formats import AVRO, sql_name
from dutyfree.session import scoped_settings


@contextmanager
def appearing_whole(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path and atomically rename it to `<parent>/<name>` on success."""
    staging_dir = f"{parent}/_unfinished-{uuid.uuid4().hex}"
    yield staging_dir
    storage.move(spark, staging_dir, f"{parent}/{name}")


def isolate_task_output(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which appends stage task output in a unique folder until the job commits.

    By default all jobs share one folder, so the next job would also commit a killed job's leftover output.
    """
    return scoped_settings(
        spark, {"mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)}
    )


def write_once(
    df: DataFrame, parent: str, name: str, file_format: str = "parquet"
) -> str:
    """Atomically write `<parent>/<name>` if it does not exist, and return its path."""
    folder = f"{parent}/{name}"
    if not storage.exists(df.sparkSession, folder):
        with appearing_whole(df.sparkSession, parent, name) as staging_dir:
            df.write.save(staging_dir, file_format)
    return folder


def write_json_reports(
    df: DataFrame, root: str, names: Iterable[str], order_by: Sequence[str] = ()
) -> None:
    """Split `df` by its `name` column and write each report in `names` as JSON Lines to `<root>/<name>`.

    Each report is sorted ascending by `order_by`, within and across part files, regardless of size.
    All new reports are written in a single job. Existing reports are overwritten.
    """
    spark, names = df.sparkSession, set(names)
    new_names = names.difference(storage.list_names(spark, root))
    with storage.staging_folder(spark, root) as staging_dir:
        df.orderBy("name", *order_by).write.partitionBy("name").json(staging_dir)
        for name in names:
            partition_dir = f"{staging_dir}/name={name}"
            storage.make_folder(spark, partition_dir)
            if name in new_names:
                storage.move(spark, partition_dir, f"{root}/{name}")
            else:
                report = spark.read.json(partition_dir, df.drop("name").schema)
                (report.orderBy(*order_by) if order_by else report).write.json(
                    f"{root}/{name}", mode="overwrite"
                )


def export_text(df: DataFrame, folder: str) -> None:
    """Write comma-separated records to a new folder: no header, no quoting, `null` for nulls."""
    fields = ", ".join(
        f"coalesce(string({sql_name(column)}), 'null')" for column in df.columns
    )
    df.selectExpr(f"concat_ws(',', {fields})").write.text(folder)


def export_avro(df: DataFrame, folder: str, mode: str = "error") -> None:
    """Write Avro files with an embedded schema."""
    df.write.save(folder, AVRO, mode)


def new_run_id() -> int:
    """Return the current time in epoch milliseconds as a run ID."""
    return time.time_ns() // 1_000_000


def write_parquet_snapshot(df: DataFrame, root: str, snapshot_id: int) -> str:
    """Create `<root>/<snapshot_id>` atomically, so loaders never see partial output, and return its path."""
    with appearing_whole(df.sparkSession, root, str(snapshot_id)) as staging_dir:
        df.write.parquet(staging_dir)
    return f"{root}/{snapshot_id}"


def restore_daily_files(lines: DataFrame, folder: str, in_order: bool = False) -> None:
    """Rebuild the daily files from a table of flight lines in a new folder. Shuffles only if `in_order` is set.

    Each day is a folder of part files, so large days can be written in parallel.
    """
    output_df = lines.orderBy("file_date", "line_id") if in_order else lines
    output_df.select("file_date", "line_text").write.partitionBy("file_date").text(
        folder
    )
    for name in storage.list_names(lines.sparkSession, folder):
        if name.startswith("file_date="):
            storage.move(
                lines.sparkSession,
                f"{folder}/{name}",
                f"{folder}/{name.partition('=')[2]}.json",
            )
