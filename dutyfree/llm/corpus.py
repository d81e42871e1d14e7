"""Split a corpus into blocks of deduplicated texts and look up global key frequencies for each block.

Operators derive keys, such as word hashes, at almost every position of a text. One row per key would
shuffle many times the corpus size. Instead, each block pre-aggregates its key counts and shuffles them
as arrays, one per key bucket, and receives lookup results in the same form. A block emits each key
only once, even a hot key.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.llm.arrays import (
    LookupTable,
    segment_offsets,
    distinct_values,
    to_list_array,
    sum_by_key,
)
from dutyfree.llm.hot_keys import salted_join
from dutyfree.llm.scratch import Materializer
from dutyfree.llm.words import text_bytes, text_slices

BLOCK_BYTES = 8 << 20
# monotonically_increasing_id stores the row index within a partition in its lower bits.
_ROW_INDEX_BITS = 33
_LOOKUP_SCHEMA = "block int, keys array<long>, values array<double>"

KeyCounter = Callable[[list[bytes], pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
BlockFunction = Callable[[pa.Table, pa.Table], pa.Table]


def text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 of `text` for use as a join key. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(text_bytes(), 256), 1, 32)).alias("digest")


def distinct_texts(docs: DataFrame, **aggregations: Column) -> DataFrame:
    """Deduplicate by `text`, returning it as bytes with its `digest`, unique `text_no`, `copies` count and aggregations.

    `text_no` is nondeterministic, so materialize the result before using it.
    """
    agg_cols = [expr.alias(name) for name, expr in aggregations.items()]
    texts = docs.groupBy(text_digest()).agg(
        F.first(text_bytes()).alias("text"), F.count("*").alias("copies"), *agg_cols
    )
    return texts.withColumns(
        {"text_no": F.monotonically_increasing_id(), "n_bytes": F.length("text")}
    )


def join_by_text(df: DataFrame, results: DataFrame) -> DataFrame:
    """Left join rows that have a doc_id and a digest to the materialized per-text results.

    The results must include `digest` and `copies` so that heavily duplicated texts can be salted across tasks.
    """
    return salted_join(
        df, results.drop("copies"), results.select("digest", "copies"), "doc_id", "left"
    )


@dataclass(frozen=True)
class Corpus:
    """Materialized `distinct_texts` with a `block` column, and a bucket count that scales with their size."""

    texts: DataFrame
    buckets: int
    tasks: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        materialize: Materializer,
        block_bytes: int = BLOCK_BYTES,
        **aggregations: Column
    ) -> "Corpus":
        texts = materialize(distinct_texts(docs, **aggregations))
        partition_id = F.shiftright("text_no", _ROW_INDEX_BITS)
        row_index = F.col("text_no") % (1 << _ROW_INDEX_BITS)
        num_texts, total_bytes, num_partitions = (
            texts.agg(F.count("*"), F.sum("n_bytes"), F.max(partition_id) + 1)
            .fillna(1)
            .first()
        )
        rows_per_block = max(
            block_bytes * num_texts // (total_bytes + 16 * num_texts), 1
        )
        block_id = (
            F.floor(row_index / rows_per_block) * num_partitions + partition_id
        ).cast("int")
        num_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            texts.withColumn("block", block_id),
            max(2 * total_bytes // block_bytes, num_tasks) | 1,
            num_tasks,
        )

    def tally(self, count_keys: KeyCounter) -> DataFrame:
        """Pre-aggregate `count_keys(texts, rows)` per block into rows of (bucket, block, keys, counts)."""
        num_buckets = self.buckets

        def aggregate_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block_batches in groupby(
                _split_batches_by_block(batches),
                lambda batch: batch["block"][0].as_py(),
            ):
                slices = (
                    (texts, batch[row_slice])
                    for batch in block_batches
                    for row_slice, texts in text_slices(batch["text"])
                )
                slice_counts = [
                    sum_by_key(*count_keys(texts, rows)) for texts, rows in slices
                ]
                keys, counts = sum_by_key(*map(np.concatenate, zip(*slice_counts)))
                packed = _pack_by_target(
                    "bucket", keys % num_buckets, keys=keys, counts=counts
                )
                yield packed.append_column(
                    "block", pa.array(np.full(len(packed), block_id, np.int32))
                )

        return self.texts.mapInArrow(
            aggregate_blocks,
            "bucket long, keys array<long>, counts array<long>, block int",
        )

    def answer_from(self, block_counts: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Look up each block's keys in a (key, value) table."""

        def lookup_bucket(requests: pa.Table, entries: pa.Table) -> pa.Table:
            keys = _flatten_column(requests, "keys")
            return _build_lookup_results(
                _request_block_ids(requests),
                keys,
                LookupTable(entries["key"].to_numpy(), entries["value"].to_numpy())(
                    keys
                ),
            )

        bucketed = lookup_df.withColumn(
            "bucket", F.pmod("key", F.lit(self.buckets))
        ).groupBy("bucket")
        return (
            block_counts.drop("counts")
            .groupBy("bucket")
            .cogroup(bucketed)
            .applyInArrow(lookup_bucket, _LOOKUP_SCHEMA)
        )

    def map_blocks(
        self, lookup_results: DataFrame, func: BlockFunction, schema: str
    ) -> DataFrame:
        """Apply `func(texts, lookup_results)` to each block. Blocks are assigned round-robin to avoid hash partitioning skew."""
        texts, lookup_results = (
            df.repartitionById(self.tasks, "block").groupBy("block")
            for df in (self.texts, lookup_results)
        )
        return texts.cogroup(lookup_results).applyInArrow(func, schema)


def key_totals(block_counts: DataFrame) -> DataFrame:
    """Return each `key` with its corpus-wide `count`."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(
            sum_by_key(
                _flatten_column(bucket, "keys"), _flatten_column(bucket, "counts")
            ),
            ["key", "count"],
        )

    return block_counts.groupBy("bucket").applyInArrow(
        aggregate_bucket, "key long, count long"
    )


def lookup_global_counts(block_counts: DataFrame, at_least: int) -> DataFrame:
    """Look up corpus-wide counts for each block's keys, omitting counts below `at_least`."""

    def lookup_bucket(requests: pa.Table) -> pa.Table:
        keys = _flatten_column(requests, "keys")
        _, inverse = distinct_values(keys)
        totals = np.bincount(inverse, _flatten_column(requests, "counts"))[inverse]
        is_frequent = totals >= at_least
        return _build_lookup_results(
            _request_block_ids(requests)[is_frequent],
            keys[is_frequent],
            totals[is_frequent],
        )

    return block_counts.groupBy("bucket").applyInArrow(lookup_bucket, _LOOKUP_SCHEMA)


def build_lookup(lookup_results: pa.Table) -> LookupTable:
    return LookupTable(
        _flatten_column(lookup_results, "keys"),
        _flatten_column(lookup_results, "values"),
    )


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_starts = np.flatnonzero(np.diff(batch["block"].to_numpy(), prepend=-1))
        yield from (
            batch[start:end]
            for start, end in pairwise([*block_starts.tolist(), len(batch)])
        )


def _flatten_column(table: pa.Table, col_name: str) -> np.ndarray:
    return table[col_name].combine_chunks().flatten().to_numpy()


def _request_block_ids(requests: pa.Table) -> np.ndarray:
    return np.repeat(
        requests["block"].to_numpy(),
        requests["keys"].combine_chunks().value_lengths().to_numpy(),
    )


def _build_lookup_results(
    block_ids: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    return pa.Table.from_batches(
        [_pack_by_target("block", block_ids, keys=keys, values=values)]
    )


def _pack_by_target(
    target_col: str, targets: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per target, collecting its values from each column into an array."""
    distinct_targets, inverse = distinct_values(targets)
    order = np.argsort(
        inverse.astype(np.min_scalar_type(len(distinct_targets))), kind="stable"
    )
    offsets = segment_offsets(np.bincount(inverse))
    return pa.record_batch(
        {target_col: distinct_targets}
        | {
            name: to_list_array(offsets, values[order])
            for name, values in columns.items()
        }
    )
