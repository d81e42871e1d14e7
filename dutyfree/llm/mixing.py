"""Resample sources to target word counts using entropy balancing (Hainmueller, 2012).

Per-document sampling rates minimize relative entropy to a common base rate, subject to the targets.
The optimum is `min(max_copies, common_rate * exp(tilt * size))`, where each source's tilt is the dual
variable of its constraint. Documents are only ever aggregated, so a large source causes no task skew.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyfree.llm.scratch import temporary_tables
from dutyfree.llm.words import WORD_PATTERN, text_string

# Limits the size of the broadcast plan, which holds a few numbers per source.
MAX_SOURCES = 1_000_000
_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-7
_DIGIT_BITS, _DIGITS = 12, 3


def allocate_budget(budget: float, weights: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Allocate a budget by weight, redistributing any excess over a cap to the uncapped entries by weight."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        scale = (
            (budget - caps[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        allocations = np.where(is_capped, caps, scale * weights)
        if not (allocations > caps).any():
            return allocations
        is_capped |= allocations > caps


@dataclass(frozen=True)
class MixPlan:
    """Sampling parameters that determine each document's copy count. The arrays are aligned with `sources`."""

    sources: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    tilts: np.ndarray
    cutoffs: np.ndarray
    common_rate: float
    max_copies: int
    seed: int

    def attach(self, df: DataFrame, **extra_columns: np.ndarray) -> DataFrame:
        """Join (source, size) rows to the per-source parameters and add the sampling `rate`."""
        columns = {
            "name": pa.array(self.sources, pa.string()),
            "source_no": np.arange(len(self.sources)),
            "source_size": self.sizes,
            "target": self.targets,
            "tilt": self.tilts,
            "cutoff": self.cutoffs,
        }
        plan_df = F.broadcast(
            df.sparkSession.createDataFrame(pa.table(columns | extra_columns))
        )
        tilted_rate = F.least(
            self.common_rate * F.exp(F.col("tilt") * F.col("size")),
            F.lit(float(self.max_copies)),
        )
        rate = F.when(
            (F.col("size") > 0) & (F.col("target") > 0), tilted_rate
        ).otherwise(0.0)
        return df.join(plan_df, F.col("source").eqNullSafe(F.col("name"))).withColumn(
            "rate", rate
        )


def _sampling_columns(seed: int) -> list[Column]:
    """Return the columns `source`, `size` (word count) and `lot` (a uniform value in (0, 1) from a content hash)."""
    uniform = (
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5
    ) / (1 << 52)
    word_count = F.regexp_count(text_string(), F.lit(WORD_PATTERN)).cast("long")
    return [
        F.col("source").cast("string").alias("source"),
        word_count.alias("size"),
        uniform.alias("lot"),
    ]


def _sampling_priority() -> Column:
    """Return a row's Pareto sampling priority for an extra copy (Rosen, 1997).

    Lower values are selected first, and a larger fractional part of `rate` gives a lower value.
    """
    fraction = F.col("rate") % 1
    uniform = F.col("lot")
    numerator = uniform * (1 - fraction)
    return F.floor(
        numerator
        / (numerator + fraction * (1 - uniform))
        * ((1 << _DIGIT_BITS * _DIGITS) - 1)
    )


def _aggregate_by_source(
    df: DataFrame, num_sources: int, *aggregates: Column
) -> np.ndarray:
    """Collect one array per aggregate, indexed by source, with zeros for sources that have no rows."""
    values = np.zeros((len(aggregates), num_sources))
    for source_no, *source_values in df.groupBy("source_no").agg(*aggregates).collect():
        values[:, source_no] = source_values
    return values


def _solve_tilts(plan: MixPlan, histogram: DataFrame) -> np.ndarray:
    """Solve the dual by Newton's method, computing the gradient and diagonal Hessian in one aggregation per step.

    The rate cap flattens the dual in places, so steps that leave the current bracket fall back to bisection.
    """
    words = F.col("count") * F.col("size") * F.col("rate")
    curvature = F.when(
        F.col("rate") < plan.max_copies, words * F.col("size")
    ).otherwise(0.0)
    # Outside this bracket, even a one-word document is either sampled at the cap or almost never sampled.
    high = np.full(
        len(plan.sources), math.log(max(plan.max_copies / plan.common_rate, 1)) + 1
    )
    low = (
        np.log(
            np.minimum(
                np.maximum(plan.targets, 0.5)
                / np.maximum(plan.common_rate * plan.sizes, 1),
                1,
            )
        )
        - 1
    )
    tilts = np.where(plan.targets >= plan.max_copies * plan.sizes, high, 0.0)
    for _ in range(_MAX_NEWTON_STEPS):
        rates_df = replace(plan, tilts=tilts).attach(histogram)
        expected_words, hessian = _aggregate_by_source(
            rates_df, len(tilts), F.sum(words), F.sum(curvature)
        )
        gradient = expected_words - plan.targets
        converged = np.abs(gradient) <= np.maximum(_TOLERANCE * plan.targets, 0.5)
        if converged.all():
            return tilts
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        proposed = tilts - np.divide(
            gradient, hessian, out=np.full_like(tilts, np.inf), where=hessian > 0
        )
        tilts = np.where(
            converged,
            tilts,
            np.where((low < proposed) & (proposed < high), proposed, (low + high) / 2),
        )
    raise ArithmeticError(
        f"the rates did not meet their targets in {_MAX_NEWTON_STEPS} steps"
    )


def _solve_cutoffs(plan: MixPlan, doc_sizes: DataFrame) -> np.ndarray:
    """Find the priority cutoff that brings each source closest to its target, using radix selection to avoid a sort."""
    num_sources = len(plan.sources)
    (base_words,) = _aggregate_by_source(
        plan.attach(doc_sizes), num_sources, F.sum(F.floor("rate") * F.col("size"))
    )
    remaining = plan.targets - base_words
    prefix = np.zeros(num_sources, np.int64)
    bin_words = np.zeros(num_sources)
    for digit_idx in reversed(range(_DIGITS)):
        candidates = plan.attach(doc_sizes, missing=remaining, prefix=prefix).filter(
            F.col("rate") % 1 > 0
        )
        candidates = candidates.withColumn(
            "longer", F.shiftright(_sampling_priority(), _DIGIT_BITS * digit_idx)
        )
        bins = candidates.filter(F.shiftright("longer", _DIGIT_BITS) == F.col("prefix"))
        bins = bins.groupBy("source_no", "missing", "longer").agg(
            F.sum("size").alias("words")
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source_no").orderBy("longer")
        ) - F.col("words")
        eligible_bins = bins.withColumn("before", preceding_words).filter(
            "before <= missing"
        )
        last_bin_aggs = (
            F.max_by(name, "longer") for name in ("longer", "before", "words")
        )
        next_prefix, selected_words, bin_words = _aggregate_by_source(
            eligible_bins, num_sources, *last_bin_aggs
        )
        remaining = remaining - selected_words
        prefix = next_prefix.astype(np.int64)
    return prefix + (2 * remaining > bin_words)


def plan_mix(
    docs: DataFrame,
    weight_fn: Callable[[list[str | None]], Sequence[float]],
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `scale` times the corpus word count, with at most `max_copies` copies per document.

    `weight_fn` receives the sources in code point order, nulls last, and returns their weights. Each
    target is capped at `max_copies` times the source size, and the excess is redistributed by weight.
    Downsampled sources drop long documents first, and upsampled sources repeat them first. After
    rounding, each source is within half a document of its target (identical rows are sampled together
    and count as one document).
    """
    if scale <= 0 or max_copies < 1:
        raise ValueError("the volume and the number of copies must be positive")
    with temporary_tables(docs.sparkSession) as materialize:
        doc_sizes = materialize(docs.select(*_sampling_columns(seed)))
        histogram = materialize(doc_sizes.groupBy("source", "size").count())
        totals = (
            histogram.groupBy("source")
            .agg(F.sum(F.col("size") * F.col("count")))
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(f"more than {MAX_SOURCES} sources")
        totals.sort(key=lambda row: (row.source is None, row.source))
        sources = [name for name, _ in totals]
        sizes = np.array([size for _, size in totals], np.int64)
        targets = allocate_budget(
            scale * sizes.sum(),
            np.array(weight_fn(sources), float),
            float(max_copies) * sizes,
        )
        plan = MixPlan(
            sources,
            sizes,
            targets,
            np.zeros_like(targets),
            np.zeros_like(sizes),
            scale,
            max_copies,
            seed,
        )
        plan = replace(plan, tilts=_solve_tilts(plan, histogram))
        return replace(plan, cutoffs=_solve_cutoffs(plan, doc_sizes))


def _with_copies(docs: DataFrame, plan: MixPlan) -> DataFrame:
    df = plan.attach(
        docs.select(F.struct("*").alias("row"), *_sampling_columns(plan.seed))
    )
    has_extra_copy = (F.col("rate") % 1 > 0) & (_sampling_priority() < F.col("cutoff"))
    return df.withColumn("copies", F.floor("rate") + has_extra_copy.cast("long"))


def compute_copy_counts(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return doc_id, source, size, source_size, target, rate and copies for each input row.

    Null is treated as its own source. Null texts and texts with no words get size 0 and no copies. The
    result depends only on row content, so reruns are deterministic. Empty input gives an empty result.
    """
    return _with_copies(docs, plan).select(
        "row.doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Emit each input row, unchanged, the number of times given by `compute_copy_counts`."""
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return _with_copies(docs, plan).select("row", repeats).select("row.*")
