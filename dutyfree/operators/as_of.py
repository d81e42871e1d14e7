"""As-of joins that find each row's nearest match in time without a many-to-many join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.clock import MICROS_PER_SECOND
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.sequences import with_last_non_null


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    tolerance_seconds: int,
    *,
    forward: bool = False,
) -> DataFrame:
    """Add `match_time` and `match` from the key's latest right row at or before each left row's timestamp.

    With `forward`, use the earliest right row at or after that timestamp. Both columns are null if there
    is no match within `tolerance_seconds` (inclusive) or if a join key is null. `match` is `value`
    evaluated on `right`; timestamp ties resolve to the smallest value.

    Matching runs on one row per key and timestamp, and the result is then joined back to `left`.
    """
    left_events = left.select(*keys, time_col, F.lit(True).alias("_asked"))
    right_events = right.select(*keys, time_col, value.alias("_value"))
    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    return _join_nearest(left, timeline, keys, time_col, tolerance_seconds, forward)


def as_of_self_join(
    events: DataFrame,
    is_left: Column,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    tolerance_seconds: int,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join events where `is_left` is true to those where it is false, with `as_of_join` semantics.

    Matching reads both sides in a single scan.
    """
    timeline = events.select(
        *keys,
        time_col,
        is_left.alias("_asked"),
        F.when(~is_left, value).alias("_value"),
    )
    return _join_nearest(
        events.filter(is_left), timeline, keys, time_col, tolerance_seconds, forward
    )


def _join_nearest(
    left: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance_seconds: int,
    forward: bool,
) -> DataFrame:
    """Find the nearest `_value` for each timeline row flagged `_asked`, and join the matches to `left`."""
    position = F.unix_micros(time_col) * (-1 if forward else 1)
    per_timestamp = (
        filter_not_null(timeline, *keys, time_col)
        .groupBy(*keys, time_col)
        .agg(F.max("_asked").alias("_asked"), F.min("_value").alias("_value"))
        .withColumn("_position", position)
    )
    candidate = F.when(F.isnotnull("_value"), F.struct(time_col, "_value"))
    matches = (
        with_last_non_null(
            per_timestamp,
            "_offer",
            keys,
            "_position",
            tolerance_seconds * MICROS_PER_SECOND,
            candidate,
        )
        .filter("_asked AND _offer IS NOT NULL")
        .selectExpr(
            *keys,
            time_col,
            f"_offer.{time_col} AS match_time",
            "_offer._value AS match",
        )
    )
    return left.join(matches, [*keys, time_col], "left")
