"""Count the points in many ranges at once without a range join."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def count_in_ranges(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str], range_length: int
) -> DataFrame:
    """For each range, count the key's points with x in the range, and the subset with y > y_limit.

    `points` contains the keys and the integers x, y and weight. `ranges` contains the keys, x_from, y_limit
    and any extra columns; each range covers [x_from, x_from + range_length). The result has multiple rows
    per range, with its extra columns. Sum `inside` and `above` over them to get the two weighted counts.

    Uses square root decomposition: the x axis is split into short cells of about sqrt(range_length) values,
    and long cells of that many short cells. A point belongs to one cell per level, and a range overlaps at
    most four. Within a cell, one running total per slot, ordered by descending y, answers all range queries.
    """
    num_slots = math.isqrt(range_length - 1) + 1
    cell_keys = [*keys, "is_long", "cell"]
    bucketed_points = (
        points.selectExpr(
            *keys,
            f"stack(2, false, x, true, {_floor_div('x', num_slots)}) AS (is_long, at)",
            "y",
            "weight",
        )
        .groupBy(*keys, "is_long", "at", "y")
        .agg(F.sum("weight").alias("weight"))
        .selectExpr(
            *keys,
            "is_long",
            f"{_floor_div('at', num_slots)} AS cell",
            f"pmod(at, {num_slots}) AS slot",
            "y",
            "weight",
        )
    )
    # Range rows have a null weight and sort before points with equal y, which keeps y_limit exclusive.
    y_desc_window = Window.partitionBy(*cell_keys).orderBy(F.desc("y"), "weight")
    full_cell_window = y_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {
        "inside": _slot_prefix_sums(num_slots, full_cell_window),
        "above": _slot_prefix_sums(
            num_slots,
            y_desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        ),
    }
    return (
        _split_ranges(ranges, range_length, num_slots)
        .unionByName(bucketed_points, allowMissingColumns=True)
        .withColumns(prefix_sums)
        .filter("weight IS NULL")
        .withColumns(
            {
                name: F.expr(f"{name}[end_slot] - {name}[first_slot]")
                for name in prefix_sums
            }
        )
        .filter("inside > 0")
        .selectExpr(
            *(
                column
                for column in ranges.columns
                if column not in ("x_from", "y_limit")
            ),
            *prefix_sums,
        )
    )


def _split_ranges(ranges: DataFrame, range_length: int, num_slots: int) -> DataFrame:
    """Split each range into two unaligned ends and the whole short cells between them, then at cell boundaries."""
    start_cell = _floor_div(f"x_from + {num_slots - 1}", num_slots)
    end_cell = _floor_div(f"x_from + {range_length}", num_slots)
    segments_expr = f"""stack(3,
        false, x_from, {start_cell} * {num_slots},
        true, {start_cell}, {end_cell},
        false, {end_cell} * {num_slots}, x_from + {range_length}
    ) AS (is_long, begin, end)"""
    return (
        ranges.selectExpr("*", segments_expr)
        .filter("begin < end")
        .selectExpr(
            "*",
            f"explode(sequence({_floor_div('begin', num_slots)}, {_floor_div('end - 1', num_slots)})) AS cell",
        )
        .selectExpr(
            "* EXCEPT (x_from, y_limit, begin, end)",
            "y_limit AS y",
            f"int(greatest(begin - cell * {num_slots}, 0)) AS first_slot",
            f"int(least(end - cell * {num_slots}, {num_slots})) AS end_slot",
        )
    )


def _slot_prefix_sums(num_slots: int, window: WindowSpec) -> Column:
    return F.array(
        F.lit(0),
        *(
            F.expr(f"sum(if(slot < {end}, weight, 0))").over(window)
            for end in range(1, num_slots + 1)
        ),
    )


def _floor_div(value: str, divisor: int) -> str:
    return f"(({value} - pmod({value}, {divisor})) div {divisor})"
