"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

A small tree built on a sample partitions the space into cells, each stored as one or more shards.
A query searches its own cell first, then only the cells that the triangle inequality cannot prune.

Both inputs have the columns `vec_id` and `embedding`. Rows are ignored if the id is null or the vector
is null, empty, all zeros or contains a null or non-finite component. Identical rows are deduplicated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyfree.llm.arrays import segment_offsets, to_list_array
from dutyfree.llm.scratch import materialize, temporary_tables
from dutyfree.llm.vantage_tree import LEAF_SIZE, CellPartitioner, TreeSearch, build_tree

SHARD_VECTORS = 8_192
BLOCK_QUERIES = 2_048
# Maximum total components across sampled vectors. Also bounds the cell count and the size of per-cell broadcasts.
SAMPLE_VALUES = 1 << 22
_ROW_BATCH_SIZE = 128
_CELL_KEYS = ["width", "cell"]
_TREE_ARRAYS_SCHEMA = (
    "ids array<long>, vectors array<double>, vantages array<long>, radii array<double>"
)


@dataclass(frozen=True)
class VectorIndex:
    """A `CellPartitioner` for each sampled vector dimension, and a materialized table with one row per shard tree."""

    cells: Broadcast
    trees: DataFrame


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return valid rows as (vec_id, vector, width). Floats are upcast only inside tasks, to keep shuffles small."""
    element_type = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    vector = F.col("embedding").cast(f"array<{element_type}>").alias("vector")
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    rows = vectors.select(F.col("vec_id").cast("long"), vector)
    rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return rows.withColumn("width", F.size("vector"))


def _hash_bucket(n_buckets: Column | str) -> Column:
    """Return a bucket in [0, n_buckets). The hash includes the id to spread duplicate vectors across buckets."""
    return F.pmod(F.xxhash64("vec_id", "vector"), n_buckets)


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _count_partitions_per_cell(
    rows: DataFrame, rows_per_partition: int, output_col: str
) -> DataFrame:
    return rows.groupBy(_CELL_KEYS).agg(
        F.ceil(F.count("*") / rows_per_partition).alias(output_col)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _batch_by_dimension(
    vectors: pa.ListArray, batch_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, matrix) for batches of up to `batch_size` vectors of the same dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        indices = np.flatnonzero(dims == dim)
        for batch_indices in np.split(
            indices, range(batch_size, len(indices), batch_size)
        ):
            yield dim, batch_indices, _to_matrix(vectors.take(batch_indices))


def _fit_cells(
    rows: DataFrame, shard_vectors: int, sample_values: int
) -> dict[int, CellPartitioner]:
    """Fit a partitioner per dimension. Cells hold up to about one shard, or more if the sample size is capped."""
    row_count, max_dim = rows.agg(F.count("*"), F.max("width")).first()
    if not row_count:
        return {}
    sample_size = max(
        min(3 * LEAF_SIZE * row_count // shard_vectors, sample_values // max_dim), 1
    )
    sampled_rows = (
        rows.withColumn("lot", _hash_bucket(F.lit(row_count)))
        .filter(F.col("lot") < sample_size)
        .distinct()
    )
    sample = (
        sampled_rows.orderBy("lot", "vec_id", "vector")
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    return {
        dim: CellPartitioner(matrix)
        for dim, _, matrix in _batch_by_dimension(sample, sample_size)
    }


def _assign_cells(rows: DataFrame, partitioners: Broadcast) -> DataFrame:
    """Deduplicate rows and add their `cell`. Vectors whose dimension was not sampled all go to cell 1."""

    def assign_cell(vectors: pa.Array) -> pa.Array:
        cell_ids = np.ones(len(vectors), np.int64)
        for dim, batch_indices, matrix in _batch_by_dimension(vectors, _ROW_BATCH_SIZE):
            if dim in partitioners.value:
                cell_ids[batch_indices] = partitioners.value[dim].home(matrix)
        return pa.array(cell_ids)

    return rows.distinct().withColumn(
        "cell", F.arrow_udf(assign_cell, "long")("vector")
    )


def _candidate_cells(partitioners: Broadcast, factor: float) -> Column:
    """Return the cells that may hold a point `factor` times closer to `vector` than one at cosine similarity `floor`."""

    def find_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        pairs = [np.zeros((2, 0), np.int64)]
        for dim, batch_indices, matrix in _batch_by_dimension(vectors, _ROW_BATCH_SIZE):
            if dim in partitioners.value:
                rows, cell_ids = partitioners.value[dim].promising(
                    matrix, min_scores.to_numpy()[batch_indices], factor
                )
                pairs.append(np.stack([batch_indices[rows], cell_ids]))
        rows, cell_ids = np.hstack(pairs)
        return to_list_array(
            segment_offsets(np.bincount(rows, minlength=len(vectors))),
            cell_ids[np.argsort(rows, kind="stable")],
        )

    return F.arrow_udf(find_cells, "array<long>")("vector", "floor")


def _build_shard_tree(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows["vector"].combine_chunks())
    order, vantage_points, radii = build_tree(vectors)
    arrays = {
        "ids": rows["vec_id"].to_numpy()[order],
        "vectors": vectors[order].ravel(),
    }
    arrays |= {"vantages": vantage_points, "radii": radii}
    keys = {name: rows[name][:1] for name in (*_CELL_KEYS, "shard")}
    return pa.table(keys | {name: [values] for name, values in arrays.items()})


def build_index(
    vectors: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    sample_values: int = SAMPLE_VALUES,
) -> VectorIndex:
    """Index every valid row in exactly one tree of up to about `shard_vectors` vectors.

    The cells are fitted on a hash-based sample of at most `sample_values` vector components.
    All rows are then counted by cell, and oversized cells are hash-partitioned into as many shards as needed.
    """
    rows = _filter_valid_vectors(vectors)
    partitioners = vectors.sparkSession.sparkContext.broadcast(
        _fit_cells(rows, shard_vectors, sample_values)
    )
    with temporary_tables(vectors.sparkSession) as keep:
        assigned_rows = keep(_assign_cells(rows, partitioners))
        with_shard_counts = assigned_rows.join(
            F.broadcast(
                _count_partitions_per_cell(assigned_rows, shard_vectors, "shards")
            ),
            _CELL_KEYS,
        )
        shards = with_shard_counts.withColumn("shard", _hash_bucket("shards")).groupBy(
            *_CELL_KEYS, "shard"
        )
        trees = shards.applyInArrow(
            _build_shard_tree,
            f"width int, cell long, shard long, {_TREE_ARRAYS_SCHEMA}",
        )
        return VectorIndex(partitioners, materialize(trees))


def _search_block(
    k: int, factor: float, queries: pa.Table, trees: pa.Table
) -> pa.Table:
    """Return the top k matches in one tree for each query in a block. Hash partitioning can leave either side empty."""
    if not len(queries) or not len(trees):
        return pa.table(
            {
                "query_id": np.zeros(0, np.int64),
                "vec_id": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    tree = {
        name: trees[name][0].values.to_numpy()
        for name in ("ids", "vectors", "vantages", "radii")
    }
    query_ids = queries["vec_id"].to_numpy()
    vectors = _to_matrix(queries["vector"].combine_chunks())
    search = TreeSearch(tree, query_ids, vectors, k, queries["floor"].to_numpy())
    search.run(factor)
    query_idx, neighbour_idx = np.nonzero(search.best_scores > -np.inf)
    top_k = {
        "vec_id": search.best_ids[query_idx, neighbour_idx],
        "score": search.best_scores[query_idx, neighbour_idx],
    }
    return pa.table({"query_id": query_ids[query_idx]} | top_k)


def _search_cells(
    trees: DataFrame, probes: DataFrame, k: int, factor: float, block_queries: int
) -> DataFrame:
    """Split the queries routed to each cell into blocks, and search every shard of the cell with each block."""
    shard_counts = trees.groupBy(_CELL_KEYS).agg((F.max("shard") + 1).alias("shards"))
    partition_counts = F.broadcast(
        _count_partitions_per_cell(probes, block_queries, "blocks").join(
            shard_counts, _CELL_KEYS
        )
    )
    query_side = probes.join(partition_counts, _CELL_KEYS).withColumns(
        {"block": _hash_bucket("blocks"), "shard": _explode_range("shards")}
    )
    tree_side = trees.join(partition_counts, _CELL_KEYS).withColumn(
        "block", _explode_range("blocks")
    )
    query_side, tree_side = (
        side.drop("blocks", "shards").groupBy(*_CELL_KEYS, "shard", "block")
        for side in (query_side, tree_side)
    )
    return query_side.cogroup(tree_side).applyInArrow(
        lambda queries, tree: _search_block(k, factor, queries, tree),
        "query_id long, vec_id long, score double",
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    factor: float = 1.0,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's k nearest neighbours, or all if there are fewer, as (query_id, rank, vec_id, score).

    A cell or subtree is pruned if the triangle inequality shows that nothing in it is `factor` times
    closer than the current k-th neighbour. A factor of 1 gives exact results. With a larger factor, the
    distance at each rank is at most `factor` times the true distance.

    The score is the cosine similarity in double precision, with ties broken by the smaller id. A query
    only matches vectors of the same dimension, excluding those with its own id. Queries that share an id
    are ranked together. The result is empty if there are no queries or the index is empty.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and the factor must be at least 1")

    def search(probes: DataFrame) -> DataFrame:
        return _search_cells(
            index.trees,
            probes.select("vec_id", "vector", "floor", *_CELL_KEYS),
            k,
            factor,
            block_queries,
        )

    with temporary_tables(queries.sparkSession) as keep:
        assigned_queries = keep(
            _assign_cells(_filter_valid_vectors(queries), index.cells)
        )
        initial_matches = keep(
            _select_top_k(
                search(assigned_queries.withColumn("floor", F.lit(-math.inf))), k
            )
        )
        min_scores = initial_matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        bounded_queries = assigned_queries.join(min_scores, "vec_id", "left").fillna(
            -math.inf, "floor"
        )
        routed_queries = keep(
            bounded_queries.withColumn(
                "cells",
                F.array_remove(_candidate_cells(index.cells, factor), F.col("cell")),
            )
        )
        other_cell_matches = search(
            routed_queries.withColumn("cell", F.explode("cells"))
        )
        return materialize(
            _select_top_k(
                initial_matches.drop("rank").unionByName(other_cell_matches), k
            )
        )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact (factor 1) neighbours found by an approximate search, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    return 1 - exact.join(approximate, join_keys, "anti").count() / max(
        exact.count(), 1
    )
