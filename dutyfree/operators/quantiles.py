"""Exact quantiles per group, computed from value counts instead of sorted rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyfree.operators.keys import join_null_safe


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_width: int,
) -> DataFrame:
    """Return, per group, the smallest value with at least the given percentage of values at or below it.

    `histogram` must have one row per group and non-null value, with its `count`. The result contains the
    keys, the group's total `count` and one column per entry in `percentiles`.

    Counts are first aggregated into buckets of `bucket_width`, and only buckets that contain a quantile
    are sorted. No window partition holds more than one group's buckets or one bucket's values.
    """
    bucketed = histogram.withColumn("_bucket", F.floor(F.col(value_col) / bucket_width))
    group_window = Window.partitionBy(*keys)
    buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum("count").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_bucket")) - F.col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(group_window))
    )
    preceding_count = F.col("_before")
    cumulative_count = F.col("_before") + F.col("_size")
    contains_quantile = reduce(
        or_,
        (
            ~_reaches_percentile(preceding_count, p)
            & _reaches_percentile(cumulative_count, p)
            for p in percentiles.values()
        ),
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    quantiles = (
        F.min(F.when(_reaches_percentile(F.col("_rank"), p), F.col(value_col))).alias(
            name
        )
        for name, p in percentiles.items()
    )
    return (
        join_null_safe(bucketed, buckets.filter(contains_quantile), [*keys, "_bucket"])
        .withColumn("_rank", preceding_count + F.sum("count").over(bucket_window))
        .groupBy(*keys)
        .agg(F.max("_total").alias("count"), *quantiles)
    )


def _reaches_percentile(rank: Column, percentile: int) -> Column:
    return rank * 100 >= F.col("_total") * percentile
