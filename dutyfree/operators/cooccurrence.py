"""Item co-occurrence counts, computed as a blocked product of the basket-item matrix with itself."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.operators.reuse import prepare_join_lookup

# Each tile (a pair of item blocks) is counted in one dense array, about 70 MB at this block size.
BLOCK_ITEMS = 3000
BASKETS_PER_TASK = 1_000_000
CELLS_PER_BATCH = 1 << 16


def count_cooccurrences(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    min_count: int,
    block_size: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return pairs item_a < item_b with at least `min_count` `shared` baskets, and each item's basket count.

    `basket_items` must have one row per basket and integer item. It is read twice, so materialize it first.

    Baskets are never exploded into pairs. Items in fewer than `min_count` baskets are pruned, and the
    rest are hashed into blocks. Each task counts one tile (a pair of blocks) for one shard of the
    baskets and emits only the tile's totals. Regardless of basket size, a task receives at most two
    blocks of about `block_size` items from it. A small catalogue fits in a single block.
    """
    frequent_items = prepare_join_lookup(
        basket_items.groupBy(item_col).count().filter(F.col("count") >= min_count)
    )
    num_items, num_occurrences = frequent_items.agg(
        F.count("*"), F.sum("count")
    ).first()
    num_blocks = max(1, math.ceil(num_items / block_size))
    num_tiles = num_blocks * (num_blocks + 1) // 2
    parallelism = basket_items.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(parallelism / num_tiles),
        math.ceil((num_occurrences or 0) / BASKETS_PER_TASK),
    )

    basket_blocks = (
        basket_items.join(frequent_items, item_col, "semi")
        .groupBy(
            *basket_keys,
            F.pmod(F.xxhash64(item_col), F.lit(num_blocks)).alias("block_a"),
        )
        .agg(F.collect_list(F.col(item_col).cast("bigint")).alias("items_a"))
    )
    block_pairs = basket_blocks.filter("size(items_a) > 1").selectExpr(
        "*", "block_a AS block_b", "items_a AS items_b"
    )
    if num_blocks > 1:
        right_blocks = basket_blocks.withColumnsRenamed(
            {"block_a": "block_b", "items_a": "items_b"}
        )
        block_pairs = block_pairs.unionByName(
            basket_blocks.join(right_blocks, list(basket_keys)).filter(
                "block_a < block_b"
            )
        )
    shard = F.pmod(F.xxhash64(*basket_keys), F.lit(num_shards)).alias("share")
    item_type = basket_items.schema[item_col].dataType.simpleString()
    return (
        block_pairs.select("block_a", "block_b", shard, "items_a", "items_b")
        .groupBy("block_a", "block_b", "share")
        .applyInArrow(
            _make_tile_counter(min_count if num_shards == 1 else 1),
            "a bigint, b bigint, shared bigint",
        )
        .selectExpr(
            f"{item_type}(least(a, b)) AS item_a",
            f"{item_type}(greatest(a, b)) AS item_b",
            "shared",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_count)
        .join(frequent_items.toDF("item_a", "baskets_a"), "item_a")
        .join(frequent_items.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    )


def _make_tile_counter(
    min_count: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `applyInArrow` function as a closure, so executors do not need this package installed.

    Input and output are streamed in batches, so only the tile's count matrix stays in memory.
    """

    def index_items(
        vocabulary: np.ndarray, baskets: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary with unseen items appended, and each basket entry's index in it."""
        items, inverse = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
        vocabulary = np.concatenate(
            [vocabulary, np.setdiff1d(items, vocabulary, assume_unique=True)]
        )
        order = np.argsort(vocabulary)
        return (
            vocabulary,
            order[np.searchsorted(vocabulary, items, sorter=order)][inverse],
        )

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_items = col_items = np.empty(0, np.int64)
        counts = np.zeros((0, 0), np.int64)
        for batch in batches:
            left, right = batch["items_a"], batch["items_b"]
            on_diagonal = batch["block_a"][0] == batch["block_b"][0]
            row_items, row_indices = index_items(row_items, left)
            col_items, col_indices = index_items(col_items, right)
            height, width = len(row_items), len(col_items)
            if counts.shape != (height, width):
                counts = np.pad(
                    counts,
                    [(0, height - counts.shape[0]), (0, width - counts.shape[1])],
                )
            lengths = left.value_lengths().to_numpy()
            basket_indices = np.repeat(
                np.arange(len(right)), right.value_lengths().to_numpy()
            )
            stop = np.cumsum(lengths)[basket_indices]
            cursor = stop - lengths[basket_indices]
            # Each vectorized iteration pairs every right item with the next left item in the same basket.
            while len(col_indices):
                np.add.at(counts.ravel(), row_indices[cursor] * width + col_indices, 1)
                has_next = cursor + 1 < stop
                col_indices = col_indices[has_next]
                cursor = cursor[has_next] + 1
                stop = stop[has_next]

        flat_counts = counts.ravel()
        for start in range(0, len(flat_counts), CELLS_PER_BATCH):
            flat_indices = start + np.flatnonzero(
                flat_counts[start : start + CELLS_PER_BATCH] >= min_count
            )
            a = row_items[flat_indices // width]
            b = col_items[flat_indices % width]
            pair_filter = a < b if on_diagonal else slice(None)
            yield pa.record_batch(
                {
                    "a": a[pair_filter],
                    "b": b[pair_filter],
                    "shared": flat_counts[flat_indices][pair_filter],
                }
            )

    return count_tile
