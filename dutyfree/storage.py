"""Helpers for folders and small metadata files on any file system Spark is configured to use."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files under a folder as sorted relative paths."""
    fs, hadoop_path = _resolve_path(spark, folder)
    paths = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        paths += (
            [name]
            if status.isFile()
            else [f"{name}/{file}" for file in list_files(spark, f"{folder}/{name}")]
        )
    return sorted(paths)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    return json.loads(read_text(spark, path)) if exists(spark, path) else None


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file atomically, so readers never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: spark.checkpoint.dir.

    Only a single-machine session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="dutyfree-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared root."""
    return f"{shared_root(spark)}/dutyfree-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path that is deleted on success and kept for recovery on failure."""
    folder = f"{parent}/staged-{uuid.uuid4().hex}"
    yield folder
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)
