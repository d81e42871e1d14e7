"""Readers for the operational database, over JDBC or from a Parquet dump of its tables."""

import uuid
from collections.abc import Mapping
from functools import reduce
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyfree.formats import sql_name
from dutyfree.sources.datasets import table_path

DEFAULT_RANGES = 4
# Number of histogram buckets counted per query when refining an interval.
_PARTS_PER_QUERY = 32
# Allowed split point error, as a fraction of the target rows per range.
_SPLIT_TOLERANCE = 0.25

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


class Database(Protocol):
    """A source that provides tables by name."""

    def table(self, name: str) -> DataFrame: ...


class JdbcDatabase:
    """A live database accessed over JDBC. Filters, counts and min/max aggregates are pushed down.

    `options` are Spark's JDBC options, such as user and password.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._options = {"url": url, "fetchsize": "10000", **(options or {})}
        self._catalog = f"source_{uuid.uuid4().hex}"
        spark.conf.set(f"spark.sql.catalog.{self._catalog}", _JDBC_CATALOG)
        for key, value in self._options.items():
            spark.conf.set(f"spark.sql.catalog.{self._catalog}.{key}", value)

    def table(self, name: str) -> DataFrame:
        """Read the table `name` or `schema.name`, spelled exactly as the database stores it."""
        return self._spark.table(
            ".".join([self._catalog, *map(sql_name, name.split("."))])
        )

    def query(self, statement: str) -> DataFrame:
        """Read the result of a query written in the database's native SQL dialect."""
        return (
            self._spark.read.format("jdbc")
            .options(**self._options, query=statement)
            .load()
        )


class DumpedDatabase:
    """A database dump that stores each table as `<name>.parquet` in a folder.

    The optional `row_filter` applies to every table, e.g. to simulate an earlier point in time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, row_filter: Column | str = "true"
    ):
        self._spark = spark
        self._folder = folder
        self._visible = row_filter

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(table_path(self._folder, name)).filter(
            self._visible
        )


def read_in_ranges(
    df: DataFrame, split_by: str = "id", num_ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Read a source table in parallel, splitting an integer column into ranges with similar row counts.

    Each range predicate is pushed down and read over its own connection. Every row belongs to
    exactly one range: equal values share a range, and nulls go to the first.
    """
    if num_ranges < 1:
        raise ValueError("ranges must be at least 1")
    column = F.col(split_by)
    split_points = compute_split_points(df, column, num_ranges)
    if not split_points:
        return df
    inner_conditions = [
        (column >= start) & (column < end) for start, end in pairwise(split_points)
    ]
    conditions = [
        (column < split_points[0]) | column.isNull(),
        *inner_conditions,
        column >= split_points[-1],
    ]
    return reduce(DataFrame.union, map(df.where, conditions))


def compute_split_points(df: DataFrame, column: Column, num_ranges: int) -> list[int]:
    """Return the lower bound of each range after the first, balancing row counts even for skewed data.

    The interval containing each split point is refined with count queries pushed down to the database.
    Uniformly distributed values need one such query; only dense intervals are refined further.
    """
    low, high, total = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if not total:
        return []
    rank = {int(low): 0, int(high) + 1: total}
    targets = [total * step // num_ranges for step in range(1, num_ranges)]
    while True:
        intervals = [
            (a, b)
            for a, b in pairwise(sorted(rank))
            if any(rank[a] <= n < rank[b] for n in targets)
        ]
        dense = [
            (a, b)
            for a, b in intervals
            if b - a > 1 and rank[b] - rank[a] > _SPLIT_TOLERANCE * total / num_ranges
        ]
        if not dense:
            return [start for start, _ in intervals if start > low]
        for start, end in dense:
            bounds = list(
                {
                    start + (end - start) * i // _PARTS_PER_QUERY
                    for i in range(1, _PARTS_PER_QUERY)
                }
            )
            counts = count_below(
                df.filter(column.between(start, end - 1)), column, bounds
            ).first()
            rank |= {bound: rank[start] + count for bound, count in zip(bounds, counts)}


def count_below(df: DataFrame, column: Column, bounds: list[int]) -> DataFrame:
    """Return a single row with the number of values below each bound."""
    return df.agg(*(F.count(F.when(column < bound, column)) for bound in bounds))
