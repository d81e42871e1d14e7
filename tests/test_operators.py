"""Tests that compare the generic operators with brute-force reference implementations."""

import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dutyfree.operators import random_walks
from dutyfree.operators.as_of import as_of_join, as_of_self_join
from dutyfree.operators.components import connected_components
from dutyfree.operators.cooccurrence import _make_tile_counter, count_cooccurrences
from dutyfree.operators.frequent_items import frequent_items, shrink_summary
from dutyfree.operators.keys import join_null_safe
from dutyfree.operators.numbering import with_row_number
from dutyfree.operators.quantiles import exact_quantiles
from dutyfree.operators.range_counts import count_in_ranges
from dutyfree.operators.sequences import (
    with_next_value,
    with_next_row,
    with_trailing_sum,
)
from dutyfree.operators.sessions import with_session_start
from dutyfree.session import scoped_settings
from tests.compare import assert_same_rows, collect_rows
from tests.records import at, make_df


def integers(spark, rows, *columns):
    return make_df(spark, rows, dict.fromkeys(columns, "bigint"))


@pytest.fixture
def rng():
    return random.Random(3)


def test_null_safe_full_join_matches_nulls_and_keeps_keys_from_both_sides(spark):
    left = integers(spark, [(None, 1), (1, 2)], "key", "a")
    right = integers(spark, [(None, 3), (2, 4)], "key", "b")
    assert_same_rows(
        join_null_safe(left, right, ["key"], "full"),
        [(None, 1, 3), (1, 2, None), (2, None, 4)],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, rng):
    values = {
        key: rng.sample(range(1000), size)
        for key, size in [(None, 500), (1, 1), (2, 90)]
    }
    df = integers(
        spark, [(key, x) for key, xs in values.items() for x in xs], "key", "x"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = with_row_number(df, "number", ["key"], [F.desc("x")])
    expected = [
        (key, x, row_number)
        for key, xs in values.items()
        for row_number, x in enumerate(sorted(xs)[::-1], 1)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("bucket_width", [1, 7, 1000])
def test_exact_quantiles(spark, rng, bucket_width):
    sizes = {None: 100, 1: 1, 2: 2, 3: 333}
    groups = {
        key: sorted(rng.randint(-40, 40) for _ in range(size))
        for key, size in sizes.items()
    }
    histogram = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "top": 100}
    actual = exact_quantiles(
        integers(spark, histogram, "key", "x", "count"),
        ["key"],
        "x",
        percentiles,
        bucket_width,
    )
    expected = [
        (
            key,
            len(values),
            *(
                values[-(-len(values) * percentile // 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("block_bits", [[], [2], [1, 3, 6]])
def test_next_row_crosses_block_boundaries(spark, rng, block_bits):
    positions = {
        key: sorted(rng.sample(range(-300, 300), size))
        for key, size in [(1, 1), (2, 9), (3, 400)]
    }
    df = integers(
        spark, [(key, x) for key, xs in positions.items() for x in xs], "key", "x"
    )
    actual = with_next_row(
        df, ["key"], ["x"], [F.shiftright("x", bits) for bits in block_bits]
    )
    expected = [
        (key, *pair)
        for key, xs in positions.items()
        for pair in zip(xs, [*xs[1:], None])
    ]
    assert_same_rows(actual.select("key", "x", "next.x"), expected)


@pytest.mark.parametrize("reach", [0, 5])
def test_trailing_sum_includes_rows_from_previous_block(spark, rng, reach):
    rows = [
        (key, x, rng.randint(1, 9))
        for key in (1, 2)
        for x in rng.sample(range(-100, 100), 90)
    ]
    actual = with_trailing_sum(
        integers(spark, rows, "key", "x", "n"), "total", ["key"], "x", reach, "n"
    )
    expected = [
        (key, x, n, sum(m for k, y, m in rows if k == key and 0 <= x - y <= reach))
        for key, x, n in rows
    ]
    assert_same_rows(actual, expected)


def test_next_value_is_null_beyond_max_gap(spark, rng):
    rows = sorted(
        {
            (rng.randint(1, 2), rng.randint(-150, 150), rng.randint(0, 2))
            for _ in range(250)
        }
    )
    actual = with_next_value(
        integers(spark, rows, "key", "x", "tag"), "next", ["key"], "x", 3, "tag"
    )
    pairs = zip(rows, [*rows[1:], (None,)])
    assert_same_rows(
        actual,
        [(*a, b[2] if a[0] == b[0] and b[1] - a[1] <= 3 else None) for a, b in pairs],
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, rng, forward):
    schema = {"key": "bigint", "time": "timestamp", "tag": "bigint"}
    left_rows, right_rows = (
        [
            (
                rng.choice([1, 1, 2, None]),
                at(rng.randint(-200, 200) / 2),
                rng.randint(0, 5),
            )
            for _ in range(size)
        ]
        for size in (400, 120)
    )

    def find_nearest_match(key, time):
        sign = 1 if forward else -1
        candidates = (
            (sign * (right_time - time).total_seconds(), right_time, tag)
            for k, right_time, tag in right_rows
            if k == key
        )
        return min(
            (candidate for candidate in candidates if key and 0 <= candidate[0] <= 3),
            default=(None,) * 3,
        )[1:]

    input_dfs = make_df(spark, left_rows, schema), make_df(spark, right_rows, schema)
    expected = [(*row, *find_nearest_match(*row[:2])) for row in left_rows]
    assert_same_rows(
        as_of_join(*input_dfs, ["key"], "time", F.col("tag"), 3, forward=forward),
        expected,
    )

    rows_by_role = {"asks": left_rows, "offers": right_rows, None: left_rows}
    events = make_df(
        spark,
        [(*row, role) for role, rows in rows_by_role.items() for row in rows],
        {**schema, "role": "string"},
    )
    actual = as_of_self_join(
        events,
        F.col("role") == "asks",
        ["key"],
        "time",
        F.col("tag"),
        3,
        forward=forward,
    )
    assert_same_rows(actual.drop("role"), expected)


def test_session_gap_is_measured_from_latest_end_of_nested_spans(spark):
    spans = [(0, 100), (10, 20), (110, 115), (125.000001, 130)]
    schema = {"key": "bigint", "span_start": "timestamp", "span_end": "timestamp"}
    actual = with_session_start(
        make_df(spark, [(1, at(start), at(end)) for start, end in spans], schema),
        "key",
        10,
    )
    assert_same_rows(
        actual.select("session_start"), [(at(0),)] * 3 + [(at(125.000001),)]
    )


@pytest.mark.parametrize("length", [1, 7, 8, 136])
def test_range_counts(spark, rng, length):
    points = [
        (
            rng.randint(1, 2),
            rng.randint(-200, 200),
            rng.randint(0, 9),
            rng.randint(1, 3),
        )
        for _ in range(500)
    ]
    ranges = [
        (rng.randint(1, 3), rng.randint(-350, 220), rng.randint(-1, 9), range_id)
        for range_id in range(300)
    ]
    partial_counts = count_in_ranges(
        integers(spark, points, "key", "x", "y", "weight"),
        integers(spark, ranges, "key", "x_from", "y_limit", "name"),
        ["key"],
        length,
    )
    expected = []
    for key, start, limit, range_id in ranges:
        points_in_range = [
            (y, weight)
            for k, x, y, weight in points
            if k == key and start <= x < start + length
        ]
        if points_in_range:
            weight_above_limit = sum(
                weight for y, weight in points_in_range if y > limit
            )
            expected.append(
                (
                    range_id,
                    sum(weight for _, weight in points_in_range),
                    weight_above_limit,
                )
            )
    assert_same_rows(partial_counts.groupBy("name").sum("inside", "above"), expected)


@pytest.mark.parametrize("block_items", [3000, 30, 7])
def test_cooccurrence_counts(spark, rng, block_items):
    baskets = [rng.sample(range(-5, 55), rng.randint(1, 6)) for _ in range(150)] + [
        list(range(-5, 400))
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items = integers(spark, rows, "basket", "item")
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    actual = count_cooccurrences(basket_items, ["basket"], "item", 2, block_items)
    item_counts = Counter(item for _, item in rows)
    assert_same_rows(
        actual,
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= 2
        ],
    )


@pytest.mark.parametrize("block_items", [3000, 150])
def test_cooccurrence_counts_accumulate_across_batches_with_new_items(
    spark, rng, block_items
):
    catalogue = [-(2**63), 2**63 - 1, *range(-5, 400)]
    baskets = [rng.sample(catalogue, rng.choice([1, 2, 5, 40])) for _ in range(300)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for _, item in rows)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_rows(
            count_cooccurrences(
                integers(spark, rows, "basket", "item"),
                ["basket"],
                "item",
                2,
                block_items,
            )
        )
    assert_same_rows(
        actual,
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= 2
        ],
    )


@pytest.mark.parametrize("small_batches", [1, 100])
def test_tile_counter_peak_memory_stays_near_count_matrix_size(small_batches):
    def make_batch(baskets):
        blocks = [0] * len(baskets)
        return pa.record_batch(
            {
                "block_a": blocks,
                "block_b": blocks,
                "items_a": baskets,
                "items_b": baskets,
            }
        )

    num_items = 1500
    all_items_batch = make_batch([list(range(num_items))])
    small_batch = make_batch([[item, item + 1, item + 2] for item in range(1000)])
    tracemalloc.start()
    try:
        output_batches = _make_tile_counter(1)(
            iter([all_items_batch, *[small_batch] * small_batches])
        )
        total_cooccurrences = sum(
            batch["shared"].to_numpy().sum() for batch in output_batches
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        total_cooccurrences == num_items * (num_items - 1) // 2 + 3000 * small_batches
    )
    assert peak_bytes < 1.5 * 8 * num_items**2


def test_connected_components_of_long_chain_star_and_cycles(spark, rng):
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
        (800, 801),
        (801, 800),
    ]
    expected = [(node, 0) for node in chain] + [
        (node, 200) for node in [*range(200, 260), 500]
    ]
    actual = connected_components(integers(spark, edges, "a", "b"))
    assert_same_rows(actual, [*expected, (900, 900), (800, 800), (801, 800)])


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(1).random((12, 12))
        * (np.random.default_rng(2).random((12, 12)) < 0.3)
        / 12,
        np.random.default_rng(3).dirichlet(np.ones(12), 12) * 0.999,
        np.eye(12, k=1),
    ],
    ids=["sparse", "hardly leaking", "chain"],
)
def test_random_walk_matches_direct_solve_within_ten_checkpoints(spark, matrix):
    base = np.random.default_rng(2).random(12) * (np.arange(12) % 3 > 0)
    nodes = make_df(spark, enumerate(base), {"node": "bigint", "base": "double"})
    edges = [
        (row, column, weight)
        for (row, column), weight in np.ndenumerate(matrix)
        if weight
    ]
    weights = make_df(
        spark, edges, {"node": "bigint", "other": "bigint", "weight": "double"}
    )
    with patch.object(
        random_walks, "materialize", wraps=random_walks.materialize
    ) as materialize_spy:
        actual = random_walks.solve_random_walk(nodes, weights).select("node", "value")
    assert materialize_spy.call_count <= 10
    assert_same_rows(
        actual, enumerate(np.linalg.solve(np.eye(12) - matrix, base).tolist())
    )


def test_summary_size_is_bounded_and_retains_all_frequent_items(spark, rng):
    num_counters = 20
    summary = []
    exact_counts = Counter()
    for batch in range(5):
        batch_counts = Counter(
            rng.choice([1, 2, 10 + batch, *(rng.randint(20, 500) for _ in range(6))])
            for _ in range(900)
        )
        exact_counts.update(batch_counts)
        merged = defaultdict(int, summary)
        for item, count in batch_counts.items():
            merged[item] += count
        summary = collect_rows(
            shrink_summary(
                integers(spark, merged.items(), "item", "count"), "item", num_counters
            )
        )
        assert len(summary) <= num_counters + 1
    actual = collect_rows(
        frequent_items(
            integers(spark, summary, "item", "count"), "item", num_counters, one_in=10
        )
    )
    assert (
        {item for item, _, _ in actual}
        == {item for item, count in exact_counts.items() if count >= 450}
        == {1, 2}
    )
    assert all(
        total == 4500 and 0 <= exact_counts[item] - estimate <= total / 21
        for item, estimate, total in actual
    )
