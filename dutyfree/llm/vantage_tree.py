"""Vantage-point trees (Yianilos, 1993): one partitions the space into cells, and one indexes each shard of a cell.

The metric is the chord distance between unit vectors, which decreases as cosine similarity increases. The tree is
implicit in the row order: node n splits its range at the midpoint into children 2n and 2n + 1.
"""

import numpy as np

LEAF_SIZE = 64
# These tolerances exceed floating-point error, so rounding never drops a neighbour or breaks a tie.
_CHORD_MARGIN = 1e-6
_COSINE_MARGIN = 1e-12


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to prevent overflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / _l2_norms(scaled)[:, None]


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tree and return its row order, plus each node's vantage point (an index into that order) and radius.

    The first half of a node's rows lies within its radius of the vantage point, and the second half lies outside.
    """
    unit_vectors = _normalize(vectors)
    order = np.arange(len(unit_vectors))
    n_nodes = 2 * len(unit_vectors) // LEAF_SIZE + 2
    vantages = np.zeros(n_nodes, np.int64)
    radii = np.zeros(n_nodes)

    def split_node(node: int, low: int, high: int) -> None:
        if high - low <= LEAF_SIZE:
            return
        # Use the last row: it is farthest from the parent's vantage point, so it lies on this node's boundary.
        vantages[node], middle = order[high - 1], (low + high) // 2
        distances = _chord_distance(
            unit_vectors[order[low:high]] @ unit_vectors[vantages[node]]
        )
        sort_idx = np.argsort(distances, kind="stable")
        order[low:high], radii[node] = (
            order[low:high][sort_idx],
            distances[sort_idx[middle - low]],
        )
        split_node(2 * node, low, middle)
        split_node(2 * node + 1, middle, high)

    split_node(1, 0, len(unit_vectors))
    return order, np.argsort(order)[vantages], radii


class CellPartitioner:
    """A complete tree built from a sample. Its leaves are the cells, and every vector belongs to exactly one."""

    def __init__(self, sample: np.ndarray) -> None:
        self._depth = max(len(sample) // LEAF_SIZE, 1).bit_length() - 1
        sample = sample[: LEAF_SIZE << self._depth]
        order, vantages, radii = build_tree(sample)
        # Pad the radii so that duplicates of a sampled vector do not fall exactly on a cell boundary.
        self._vantages = _normalize(sample[order[vantages]])
        self._radii = radii + _CHORD_MARGIN

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell that contains each vector."""
        return self._within(vectors, np.zeros(len(vectors)))[1]

    def promising(
        self, vectors: np.ndarray, min_scores: np.ndarray, factor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) pairs, sorted by row, where the cell may be `factor` times closer than cosine `min_scores[row]`."""
        return self._within(
            vectors, _chord_distance(min_scores) / factor + _CHORD_MARGIN
        )

    def _within(
        self, vectors: np.ndarray, search_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unit_vectors = _normalize(vectors)
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(self._depth):
            signed_dist = (
                _chord_distance(
                    (unit_vectors[rows] * self._vantages[nodes]).sum(axis=1)
                )
                - self._radii[nodes]
            )
            pair_idx, child = np.nonzero(
                np.column_stack(
                    [
                        signed_dist < search_radii[rows],
                        -signed_dist <= search_radii[rows],
                    ]
                )
            )
            rows = rows[pair_idx]
            nodes = 2 * nodes[pair_idx] + child
        return rows, nodes


class TreeSearch:
    """Batched k-nearest-neighbour search over one shard's tree.

    `best_ids` and `best_scores` hold the current top k for each query; a score of -inf marks an empty slot.
    `min_scores` are the k-th best cosine similarities already found elsewhere, so lower scores can be pruned.
    """

    def __init__(
        self,
        tree: dict[str, np.ndarray],
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | float = -np.inf,
    ) -> None:
        self.floors = np.broadcast_to(min_scores, len(query_ids))
        self.ids = tree["ids"]
        self.vantages = tree["vantages"]
        self.radii = tree["radii"]
        self.rows = _rescale(tree["vectors"].reshape(len(self.ids), -1))
        self.query_ids = query_ids
        self.queries = _rescale(queries.reshape(len(query_ids), -1))
        self.row_lengths, self.query_lengths = _l2_norms(self.rows), _l2_norms(
            self.queries
        )
        self.best_ids = np.zeros((len(query_ids), k), np.int64)
        self.best_scores = np.full((len(query_ids), k), -np.inf)
        self.compared = 0

    def run(self, factor: float) -> None:
        """Scan each query's own leaf, then every leaf that may be `factor` times closer than its k-th best match."""
        all_queries = np.arange(len(self.queries))
        for own_leaf_only in (True, False):
            self._visit(
                1,
                0,
                len(self.rows),
                all_queries,
                np.full(len(all_queries), -1.0),
                factor,
                own_leaf_only,
            )

    def _visit(
        self,
        node: int,
        low: int,
        high: int,
        active: np.ndarray,
        lower_bounds: np.ndarray,
        factor: float,
        own_leaf_only: bool,
    ) -> None:
        """Search a subtree. `lower_bounds` bounds each active query's distance to it, and is negative on the query's own path."""
        search_radii = _chord_distance(self._to_beat(active))
        should_visit = (
            lower_bounds < 0
            if own_leaf_only
            else factor * (lower_bounds - _CHORD_MARGIN) <= search_radii
        )
        active = active[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if not len(active):
            return
        if high - low <= LEAF_SIZE:
            self._scan(
                np.arange(low, high),
                active if own_leaf_only else active[lower_bounds >= 0],
            )
            return
        signed_dist = (
            _chord_distance(self._cosines(active, self.vantages[node : node + 1])[:, 0])
            - self.radii[node]
        )
        middle = (low + high) // 2
        inner_bounds = np.maximum(lower_bounds, signed_dist)
        outer_bounds = np.where(
            signed_dist < 0, np.maximum(lower_bounds, -signed_dist), lower_bounds
        )
        self._visit(2 * node, low, middle, active, inner_bounds, factor, own_leaf_only)
        self._visit(
            2 * node + 1, middle, high, active, outer_bounds, factor, own_leaf_only
        )

    def _to_beat(self, active: np.ndarray) -> np.ndarray:
        return np.maximum(self.best_scores[active, -1], self.floors[active])

    def _cosines(self, active: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (
            self.queries[active]
            @ self.rows[rows].T
            / np.outer(self.query_lengths[active], self.row_lengths[rows])
        )

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        self.compared += len(rows) * len(active)
        is_candidate = (
            self._cosines(active, rows)
            >= self._to_beat(active)[:, None] - _COSINE_MARGIN
        )
        is_candidate &= self.query_ids[active, None] != self.ids[rows]
        has_candidates = is_candidate.any(axis=1)
        active, is_candidate = active[has_candidates], is_candidate[has_candidates]
        # Rescore each pair: matrix product rounding varies by position, so identical vectors would not tie.
        query_idx, row_idx = (
            side[index] for side, index in zip((active, rows), np.nonzero(is_candidate))
        )
        dot_products = (self.queries[query_idx] * self.rows[row_idx]).sum(axis=1)
        scores = np.full(is_candidate.shape, -np.inf)
        scores[is_candidate] = dot_products / (
            self.query_lengths[query_idx] * self.row_lengths[row_idx]
        )
        scores = np.hstack([self.best_scores[active], scores])
        ids = np.hstack(
            [self.best_ids[active], np.broadcast_to(self.ids[rows], is_candidate.shape)]
        )
        top_k = np.lexsort((ids, -scores))[:, : self.best_ids.shape[1]]
        self.best_ids[active] = np.take_along_axis(ids, top_k, axis=1)
        self.best_scores[active] = np.take_along_axis(scores, top_k, axis=1)
