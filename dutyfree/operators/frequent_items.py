"""The Misra-Gries summary of frequent items, merged batch by batch (Agarwal et al., 2012)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shrink_summary(counts: DataFrame, item_col: str, counters: int) -> DataFrame:
    """Prune exact or summarised counts (one row per item) to at most `counters` items.

    The (counters + 1)-th largest count is subtracted from every item. The decrements accumulate in the
    row with a null item, so the summary's counts still sum to the number of events. `counts` is
    read twice.
    """
    top_items = (
        counts.filter(F.isnotnull(item_col))
        .orderBy(F.desc("count"))
        .limit(counters + 1)
    )
    num_top_items, min_count = top_items.agg(F.count("*"), F.min("count")).first()
    threshold = min_count if num_top_items > counters else 0
    remaining_expr = f"greatest(`count` - {threshold}, 0)"
    decrement_expr = f"least(`count`, {threshold})"
    return (
        counts.selectExpr(
            f"stack(2, {item_col}, {remaining_expr}, NULL, {decrement_expr}) AS ({item_col}, `count`)"
        )
        .filter("`count` > 0")
        .groupBy(item_col)
        .agg(F.sum("count").alias("count"))
    )


def frequent_items(
    summary: DataFrame, item_col: str, counters: int, one_in: int
) -> DataFrame:
    """Return items whose frequency may be at least 1 / `one_in`, with estimated_count and total_count.

    Estimates never exceed the true count, and undercount by at most the total decrement divided by
    (counters + 1). There are no false negatives.
    """
    total, total_decrement = summary.agg(
        F.sum("count"), F.sum(F.when(F.isnull(item_col), F.col("count")))
    ).first()
    total = total or 0
    max_error = (total_decrement or 0) // (counters + 1)
    return summary.filter(
        f"{item_col} IS NOT NULL AND (`count` + {max_error}) * {one_in} >= {total}"
    ).selectExpr(
        item_col, "`count` AS estimated_count", f"bigint({total}) AS total_count"
    )
