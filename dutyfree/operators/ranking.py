"""Top-k ranking and date range windows over aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top k rows of each group, with a 1-based rank in `rank_col`.

    Spark plans this as a group limit on both sides of the shuffle, so each task emits at most k
    rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def day_range(
    key: str, date_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a per-key window from `start_offset` to `end_offset` calendar days after the row's date.

    Negative offsets refer to earlier days. Intended for one row per key and day, which keeps partitions small.
    """
    return (
        Window.partitionBy(key)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )
