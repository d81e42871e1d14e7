"""Assign 1-based row numbers per key without moving all of a key's rows into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyfree.operators.keys import join_null_safe
from dutyfree.operators.reuse import prepare_join_lookup, materialize


def with_row_number(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Number each key's rows in the given order, using range partitioning to distribute the sort."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return with_chunked_row_number(
        sorted_df.withColumn("_chunk", F.spark_partition_id()),
        output_col,
        keys,
        "_chunk",
    ).drop("_chunk")


def with_chunked_row_number(
    df: DataFrame, output_col: str, keys: Sequence[str], chunk_col: str
) -> DataFrame:
    """Number presorted rows per key in `chunk_col` order. Each chunk must be contiguous within one partition.

    A row's number is its position in its chunk plus the total size of the preceding chunks.
    """
    indexed = materialize(df.withColumn(output_col, F.monotonically_increasing_id()))
    cumulative_size = F.sum("_size").over(Window.partitionBy(*keys).orderBy(chunk_col))
    offsets = (
        indexed.groupBy(*keys, chunk_col)
        .agg(F.count("*").alias("_size"), F.max(output_col).alias("_last"))
        .select(*keys, chunk_col, (cumulative_size - F.col("_last")).alias("_shift"))
    )
    joined = join_null_safe(indexed, prepare_join_lookup(offsets), [*keys, chunk_col])
    return joined.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_shift"
    )
