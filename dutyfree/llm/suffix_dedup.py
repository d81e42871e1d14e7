"""Exact substring deduplication against earlier documents, using sharded suffix arrays.

Fragments that may share a substring go to the same shard. There, interval expansion on the Burrows-Wheeler
transform groups suffixes with a common prefix of the minimum length, giving each substring's earliest document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    distinct_values,
    sliding_uint64,
    to_list_array,
    merge_ranges,
    mix64,
    segment_ids,
    spread,
    find_true_runs,
)
from dutyfree.llm.burrows_wheeler import window_equivalence_classes
from dutyfree.llm.corpus import Corpus, join_by_text, text_digest
from dutyfree.llm.fragments import Fragments, PartitionConfig, find_candidate_fragments
from dutyfree.llm.scratch import materialize, temporary_tables
from dutyfree.llm.words import remove_byte_ranges, sliced_udf, text_bytes

MIN_LENGTH = 50
_MAX_DOC_ID = np.iinfo(np.int64).max
# A text adds one to an anchor's count per this many fragments (rounded up), which bounds each shard's input size.
_REPEATS_PER_COUNT = 64
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_SHARD_RESULT_SCHEMA = (
    "text_no long, first_id long, start long, end long, window binary"
)


def _doc_sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))


def _build_fragments(min_length: int, texts: list[bytes]) -> Fragments:
    data = b"".join(texts)
    ngram_size = min_length // 16 * 8 or min(min_length, 8)
    ngram_count = max(len(data) - ngram_size + 1, 0)
    chunk_hashes = mix64(
        sliding_uint64(np.frombuffer(data, np.uint8)) << 8 * max(8 - ngram_size, 0)
    )
    hashes = chunk_hashes[:ngram_count]
    for offset in range(8, ngram_size, 8):
        hashes = hashes * GOLDEN_GAMMA + chunk_hashes[offset : offset + ngram_count]

    def extract_substrings(starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    return Fragments(
        hashes,
        segment_offsets([len(text) for text in texts]),
        ngram_size,
        min_length,
        extract_substrings,
    )


def _count_texts(
    fragments: Fragments, _: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    pairs, inverse = distinct_values(fragments.anchor + fragments.text)
    anchors = np.empty(len(pairs), np.int64)
    anchors[inverse] = fragments.anchor
    return anchors, -(-np.bincount(inverse) // _REPEATS_PER_COUNT)


def _find_shard_duplicates(min_length: int, shard: pa.Table) -> pa.Table:
    """Return spans that occur in an earlier document in this shard, plus each `window` needing a cross-shard check."""
    encoded = shard["content"].combine_chunks().dictionary_encode()
    strings = encoded.dictionary.to_pylist()
    string_ids = encoded.indices.to_numpy()
    window_counts = np.array([len(string) - min_length + 1 for string in strings])
    row_ids = segment_ids(window_counts[string_ids])
    window_starts = spread(0, window_counts[string_ids])
    classes = window_equivalence_classes(strings, min_length)[
        segment_offsets(window_counts)[string_ids[row_ids]] + window_starts
    ]
    doc_ids = shard["first_id"].to_numpy()[row_ids]
    min_doc_ids = np.full(classes.max() + 1, _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, classes, doc_ids)
    is_duplicate = min_doc_ids[classes] < doc_ids

    first_idx, last_idx = find_true_runs(is_duplicate, row_ids)
    unresolved = np.flatnonzero(~is_duplicate & shard["salted"].to_numpy()[row_ids])
    positions = zip(
        string_ids[row_ids[unresolved]].tolist(), window_starts[unresolved].tolist()
    )
    windows = [None] * len(first_idx) + [
        strings[string_id][start : start + min_length] for string_id, start in positions
    ]
    first_idx, last_idx = np.append(first_idx, unresolved), np.append(
        last_idx, unresolved
    )
    offsets = shard["offset"].to_numpy()[row_ids[first_idx]]
    spans = {
        "start": offsets + window_starts[first_idx],
        "end": offsets + window_starts[last_idx] + min_length,
    }
    id_columns = {
        name: shard[name].take(row_ids[first_idx]) for name in ("text_no", "first_id")
    }
    return pa.table(id_columns | spans | {"window": pa.array(windows, pa.binary())})


def _repeats_by_text(
    docs: DataFrame, min_length: int, layout: PartitionConfig
) -> DataFrame:
    """Return each text's `digest`, `copies`, `first_id` and the possibly overlapping `spans` to remove from its first copy."""
    with temporary_tables(docs.sparkSession) as materialize_temp:
        corpus = Corpus.of(
            docs, materialize_temp, layout.block_bytes, first_id=F.min(_doc_sort_key())
        )
        fragments = find_candidate_fragments(
            corpus,
            partial(_build_fragments, min_length),
            _count_texts,
            "first_id",
            materialize_temp,
            layout,
        )
        shard_results = materialize_temp(
            fragments.groupBy("shard").applyInArrow(
                lambda shard: _find_shard_duplicates(min_length, shard),
                _SHARD_RESULT_SCHEMA,
            )
        )
        unresolved = shard_results.filter("window IS NOT NULL")
        id_range_aggs = F.min("first_id").alias("earliest"), F.max("first_id").alias(
            "latest"
        )
        id_ranges = unresolved.groupBy("window").agg(*id_range_aggs)
        cross_shard_duplicates = unresolved.join(
            materialize_temp(id_ranges.filter("earliest < latest")), "window"
        ).filter("earliest < first_id")
        duplicates = shard_results.filter("window IS NULL").unionByName(
            cross_shard_duplicates.select(shard_results.columns)
        )
        spans = duplicates.groupBy("text_no").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        return materialize(
            corpus.texts.join(spans, "text_no", "left").select(
                "digest", "copies", "first_id", "spans"
            )
        )


def _remove_spans(texts: list[bytes], spans: pa.ListArray) -> pa.StructArray:
    text_offsets = segment_offsets([len(text) + 1 for text in texts])
    shifts = np.repeat(text_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = merge_ranges(
        *(field.to_numpy() + shifts for field in spans.flatten().flatten())
    )
    bounds = np.searchsorted(starts, text_offsets)
    shifts = np.repeat(text_offsets[:-1], np.diff(bounds))
    starts, ends = starts - shifts, ends - shifts
    cleaned_texts = [
        remove_byte_ranges(text, starts[low:high], ends[low:high])
        for text, low, high in zip(texts, bounds, bounds[1:])
    ]
    removed_spans = to_list_array(
        bounds, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return pa.StructArray.from_arrays(
        [removed_spans, pa.array(cleaned_texts, pa.binary())], ["removed", "kept"]
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: doc_id, n_bytes, `removed` (the maximal byte ranges, in order)
    and `kept` (the remaining bytes; a removal may split a multibyte character). Matches use the original input
    and never cross document boundaries. Repeats within a document or between rows with the same id are
    preserved. Null text is treated as empty, null ids sort last, and empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("the minimum length must be positive")
    df = docs.select("doc_id", text_bytes().alias("bytes"), text_digest())
    df = join_by_text(df, _repeats_by_text(docs, min_length, layout))
    n_bytes = F.length("bytes").cast("long")
    is_later_copy = (_doc_sort_key() > F.col("first_id")) & (n_bytes >= min_length)
    spans = F.when(
        is_later_copy, F.array(F.struct(F.lit(0), n_bytes)).cast(_SPANS_SCHEMA)
    ).otherwise(F.col("spans"))
    result = sliced_udf(
        _remove_spans, f"struct<removed: {_SPANS_SCHEMA}, kept: binary>"
    )("bytes", spans)
    return df.select("doc_id", n_bytes.alias("n_bytes"), result.alias("cut")).select(
        "doc_id", "n_bytes", "cut.*"
    )
