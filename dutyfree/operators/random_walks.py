"""Iterative solver for random-walk linear systems, such as PageRank and absorption probabilities."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.operators.reuse import materialize
from dutyfree.session import scoped_settings

ITERATIONS_PER_BLOCK = 8
LINKS_PER_TASK = 1_000_000
TOLERANCE = 1e-12


def solve_random_walk(
    nodes: DataFrame,
    weights: DataFrame,
    iterations_per_block: int = ITERATIONS_PER_BLOCK,
) -> DataFrame:
    """Solve value(node) = base(node) + sum of weight * value(other), and add `value` to `nodes`.

    `nodes` contains node, base and any extra columns. `weights` has at most one row per (node, other)
    pair, with both in `nodes` and a non-negative weight. The walk must lose probability mass, for example
    through damping or absorption, for the series to converge.

    The series is summed in blocks of iterations, with one join per iteration and one checkpoint per block,
    until the last term is within tolerance at every node. Between blocks, reduced rank extrapolation
    reweights the terms to minimize the residual. This saves most iterations and needs only the terms'
    inner products.
    """
    nodes = materialize(nodes)
    # Self-loops carry each node's existing columns forward, so an iteration reads its input only once.
    self_loops = nodes.selectExpr(
        "node", "node AS other", "0D AS weight", "true AS is_loop"
    )
    edges = materialize(
        self_loops.union(weights.selectExpr("node", "other", "double(weight)", "false"))
    )
    # All iterations have the same shape, so set the partition count once and skip adaptive replanning.
    num_partitions = math.ceil(edges.count() / LINKS_PER_TASK) + 1
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    state = nodes.selectExpr("node", "double(base) AS base", "double(base) AS value")
    best_residual = math.inf
    terms = [f"term_{i}" for i in range(iterations_per_block)]
    total_expr = " + ".join(["value", *terms])
    not_converged_expr = f"any(abs({terms[-1]}) > abs({total_expr}) * {TOLERANCE})"
    differences = [
        f"({term} - {next_term})" for term, next_term in zip(terms, [*terms[1:], 0])
    ]
    inner_products = ", ".join(
        f"sum({left} * {right})" for left in differences for right in differences
    )
    while True:
        block = _propagate(edges, state, "value", "term_0").withColumn(
            "term_0", F.expr("base + term_0 - value")
        )
        for term, next_term in zip(terms, terms[1:]):
            block = _propagate(edges, block, term, next_term)
        with scoped_settings(nodes.sparkSession, static_plan_conf):
            block = materialize(block)
        not_converged, gram = block.selectExpr(
            not_converged_expr, f"array({inner_products})"
        ).first()
        if not not_converged:
            return nodes.join(
                block.selectExpr("node", f"{total_expr} AS value"), "node"
            )
        coefficients, best_residual = _extrapolation_coefficients(
            np.reshape(gram, (iterations_per_block, -1)), best_residual
        )
        value = sum(
            (
                F.col(term) * coefficient
                for term, coefficient in zip(terms, coefficients)
            ),
            F.col("value"),
        )
        state = block.select("node", "base", value.alias("value"))


def _propagate(
    edges: DataFrame, state: DataFrame, source: str, target: str
) -> DataFrame:
    """Add a `target` column with the weighted sum of `source` over each node's neighbours."""
    passthrough_aggs = [
        F.expr(f"max(if(is_loop, {name}, NULL)) AS {name}")
        for name in state.columns
        if name != "node"
    ]
    joined = edges.join(
        state.withColumnRenamed("node", "other").hint("shuffle_hash"), "other"
    )
    return joined.groupBy("node").agg(
        *passthrough_aggs, F.expr(f"sum(weight * {source}) AS {target}")
    )


def _extrapolation_coefficients(
    gram: np.ndarray, best_residual: float
) -> tuple[list[float], float]:
    """Return the coefficients for a block's terms and the smallest squared residual so far.

    Unlike plain summation, extrapolation can stall, so it is used only if it clearly improves on that residual.
    """
    scale = np.sqrt(np.diag(gram)[:-1]) + np.finfo(float).tiny
    corrections = (
        np.linalg.lstsq(
            gram[:-1, :-1] / scale / scale[:, None], gram[:-1, -1] / scale, rcond=1e-13
        )[0]
        / scale
    )
    residual = max(gram[-1, -1] - corrections @ gram[:-1, -1], gram[-1, -1] * 1e-13)
    if residual < min(best_residual, gram[-1, -1]) / 4:
        return [*(1 + corrections).tolist(), 0.0], residual
    return [1.0] * len(gram), min(best_residual, gram[-1, -1])
