"""Co-locate identical windows of a corpus in small shards without emitting a row per window.

A window's anchor is its minimizer: the smallest hash of its k-grams (Schleimer et al., 2003), so
identical windows have the same anchor. Adjacent windows usually share an anchor and are shuffled as
one fragment. Anchors are counted first, and only fragments with a repeated anchor are shuffled.

All fragments with the same anchor go to one shard, unless the anchor is a hot key. Those are `salted`
across several shards, and the caller must resolve cross-shard matches in a second pass.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.llm.arrays import mix64, segment_ids, spread
from dutyfree.llm.corpus import Corpus, lookup_global_counts, build_lookup
from dutyfree.llm.scratch import Materializer, temporary_tables
from dutyfree.llm.words import text_slices

FRAGMENT_WINDOWS = 64


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizes and the salting threshold. These settings do not affect results."""

    block_bytes: int = 8 << 20
    shard_bytes: int = 96 << 10
    crowded_count: int = 256


class Fragments:
    """Runs of consecutive windows sharing an anchor, as [start, end) ranges of the flattened token sequence.

    `gram_hashes` holds the hash of the `gram_size` tokens at each position, and text t starts at `offsets[t]`.
    `get_bytes(starts, ends)` returns the bytes of the given token ranges.
    """

    def __init__(
        self,
        gram_hashes: np.ndarray,
        offsets: np.ndarray,
        gram_size: int,
        window: int,
        get_bytes: Callable,
    ) -> None:
        anchors = _sliding_minimum(gram_hashes, window - gram_size + 1)
        limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[offsets] = is_boundary[limits] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        fragment_counts = np.where(
            boundaries[:-1] < limits[text_idx],
            -(-np.diff(boundaries) // FRAGMENT_WINDOWS),
            0,
        )
        run_idx = segment_ids(fragment_counts)
        self.text = text_idx[run_idx]
        self.start = boundaries[run_idx] + FRAGMENT_WINDOWS * spread(0, fragment_counts)
        self._last = (
            np.minimum(self.start + FRAGMENT_WINDOWS, boundaries[run_idx + 1]) - 1
        )
        self.end = self._last + window
        self.offset = self.start - offsets[self.text]
        self.anchor = mix64(anchors[self.start]).view(np.int64)
        self.spell = get_bytes
        self._gram_hashes = gram_hashes
        self._anchors = anchors

    def may_repeat_within(self) -> np.ndarray:
        """Flag fragments that may contain duplicate windows.

        A duplicate is only possible if the anchor stays the same after its k-gram leaves the window.
        """
        exit_positions = np.flatnonzero(
            self._gram_hashes[: len(self._anchors)] == self._anchors
        )
        return np.searchsorted(exit_positions, self.start) < np.searchsorted(
            exit_positions, self._last
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_candidate_fragments(
    corpus: Corpus,
    build_fragments: Callable[[list[bytes]], Fragments],
    count_anchors: Callable[[Fragments, pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    metric_col: str,
    materialize: Materializer,
    config: PartitionConfig,
) -> DataFrame:
    """Return (shard, salted, content, text_no, offset, `metric_col`) for each potentially duplicated fragment.

    `metric_col` is copied from the fragment's source text. `count_anchors` returns anchors and their
    weights. An anchor counts as repeated if its weights sum to at least 2 across the corpus.
    """

    def extract_candidates(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        lookup_count = build_lookup(global_counts)
        tables = []
        for rows, texts in text_slices(block["text"]):
            fragments = build_fragments(texts)
            num_salts = -(
                -lookup_count(fragments.anchor).astype(np.int64) // config.crowded_count
            )
            idx = np.flatnonzero(num_salts)
            content = pa.array(
                fragments.spell(fragments.start[idx], fragments.end[idx]), pa.binary()
            )
            columns = {
                name: block[name][rows].take(fragments.text[idx])
                for name in ("text_no", metric_col)
            }
            columns |= {
                "offset": fragments.offset[idx],
                "anchor": fragments.anchor[idx],
                "salts": num_salts[idx],
            }
            tables.append(pa.table(columns | {"content": content}))
        return pa.concat_tables(tables)

    with temporary_tables(corpus.texts.sparkSession) as materialize_temp:
        block_counts = corpus.tally(
            lambda texts, batch: count_anchors(build_fragments(texts), batch)
        )
        repeated = materialize_temp(lookup_global_counts(block_counts, at_least=2))
        schema = f"text_no long, {metric_col} long, offset long, anchor long, salts long, content binary"
        df = materialize(
            corpus.map_blocks(repeated, extract_candidates, schema).withColumn(
                "n_bytes", F.length("content")
            )
        )
    (total_bytes,) = df.agg(F.sum("n_bytes")).first()
    salt = F.pmod(F.xxhash64("text_no", "offset"), "salts")
    shard = F.pmod(
        F.xxhash64("anchor", salt),
        F.lit(math.ceil((total_bytes or 1) / config.shard_bytes)),
    )
    is_salted = F.col("salts") > 1
    return df.select(
        shard.alias("shard"),
        is_salted.alias("salted"),
        "content",
        "text_no",
        "offset",
        metric_col,
    )
