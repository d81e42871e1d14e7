"""Ordered per-key window operations, split into blocks so that no task holds all rows of a hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Block width in lookback ranges. About 1 / _RANGES_PER_BLOCK of the rows are replicated to the next block.
_RANGES_PER_BLOCK = 4


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_ids: Sequence[Column],
) -> DataFrame:
    """Add `next`, a struct of the `order_by` columns from the key's next row, or null for its last row.

    `block_ids` define nested ranges of the sort order, from finest to coarsest. Most rows have their
    successor in the same block. Only the first and last row of each block are passed to the next
    level, and any rows remaining after the coarsest level are ordered per key.
    """
    return _link_next_rows(
        df.withColumn("_open", F.lit(True)), keys, order_by, block_ids
    ).select(*df.columns, "next")


def _link_next_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_ids: Sequence[Column],
) -> DataFrame:
    window = Window.partitionBy(*keys, *block_ids[:1]).orderBy(*order_by)
    linked = df.withColumns(
        {
            "next": F.lead(F.struct(*order_by)).over(window),
            "_first": F.row_number().over(window) == 1,
        }
    )
    needs_next = F.col("_open")
    is_last = F.isnull("next")
    if not block_ids:
        return linked.filter(needs_next)
    boundary_rows = linked.filter(F.col("_first") | is_last).withColumn(
        "_open", needs_next & is_last
    )
    linked_across_blocks = _link_next_rows(
        boundary_rows.select(*df.columns), keys, order_by, block_ids[1:]
    )
    return linked.filter(needs_next & ~is_last).unionByName(linked_across_blocks)


def with_trailing_sum(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    position_col: str,
    lookback: int,
    value_col: str,
) -> DataFrame:
    """Add the per-key rolling sum of `value_col` over [position - lookback, position].

    Expects one row per key and position. The sum is the difference of two running totals, so its cost
    does not depend on the number of rows in the range.
    """
    total = F.sum(value_col)
    window = _block_window(keys, position_col)
    total_before_range = total.over(
        window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
    )
    return _apply_window_in_blocks(
        df,
        position_col,
        lookback,
        output_col,
        total.over(window) - F.coalesce(total_before_range, F.lit(0)),
    )


def with_last_non_null(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    position_col: str,
    lookback: int,
    value: Column,
) -> DataFrame:
    """Add the key's latest non-null `value` in [position - lookback, position], or null if there is none.

    Expects one row per key and position.
    """
    value_with_position = F.when(
        value.isNotNull(),
        F.struct(F.col(position_col).alias("at"), value.alias("value")),
    )
    latest = F.last(value_with_position, ignorenulls=True).over(
        _block_window(keys, position_col)
    )
    value_in_range = F.expr(
        f"if({position_col} - {output_col}.at <= {lookback}, {output_col}.value, NULL)"
    )
    return _apply_window_in_blocks(
        df, position_col, lookback, output_col, latest
    ).withColumn(output_col, value_in_range)


def with_next_value(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    position_col: str,
    lookahead: int,
    value_col: str,
) -> DataFrame:
    """Add `value_col` from the key's next row, ordered by position then value, if it is within `lookahead`.

    Expects one row per key, position and value.
    """
    reverse_window = _block_window(keys, "_back", F.desc(value_col))
    next_value = F.when(
        F.col("_back") - F.lag("_back").over(reverse_window) <= lookahead,
        F.lag(value_col).over(reverse_window),
    )
    return _apply_window_in_blocks(
        df.withColumn("_back", -F.col(position_col)),
        "_back",
        lookahead,
        output_col,
        next_value,
    ).drop("_back")


def _block_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy(*order_by)


def _apply_window_in_blocks(
    df: DataFrame,
    position_col: str,
    lookback: int,
    output_col: str,
    window_expr: Column,
) -> DataFrame:
    """Evaluate a window expression over blocks of positions, each overlapping the previous block by `lookback`."""
    block_width = (lookback + 1) * _RANGES_PER_BLOCK
    primary_block, last_block = (
        f"({pos} - pmod({pos}, {block_width})) div {block_width}"
        for pos in (position_col, f"{position_col} + {lookback}")
    )
    return (
        df.withColumn(
            "_block", F.expr(f"explode(sequence({primary_block}, {last_block}))")
        )
        .withColumn(output_col, window_expr)
        .filter(f"_block = {primary_block}")
        .drop("_block")
    )
