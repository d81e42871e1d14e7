"""Benchmark decontamination: match training documents against a broadcast index of benchmark n-grams."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.llm.arrays import (
    to_list_array,
    merge_ranges,
    segment_ids,
    spread,
    window_hashes,
)
from dutyfree.llm.scratch import materialize
from dutyfree.llm.words import (
    LOWER_ALPHANUMERIC,
    TokenizedTexts,
    remove_byte_ranges,
    sliced_udf,
    text_bytes,
)

NGRAM_WORDS = 10
# Bytes of benchmark text per broadcast. The n-gram index is about 15 times larger.
PART_BYTES = 4 << 20
_FILTER_BITS = 22
_MATCHES_SCHEMA = "struct<n_words: long, hit_words: array<struct<start: long, end: long>>, item_ids: array<string>>"


def _build_ngram_index(items: pa.Table, ngram_words: int) -> dict:
    """Build an index of distinct n-grams, sorted by hash, with the IDs of the items containing each."""
    words = TokenizedTexts(items["text"].to_pylist(), LOWER_ALPHANUMERIC)
    lengths = np.minimum(words.counts, ngram_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    item_idx = segment_ids(counts)
    starts = spread(words.firsts[:-1], counts)
    word_hashes = words.hashes()
    hashes = np.zeros(len(starts), np.uint64)
    distinct_lengths = np.unique(lengths[lengths > 0]).tolist()
    for length in distinct_lengths:
        mask = lengths[item_idx] == length
        hashes[mask] = window_hashes(word_hashes, length)[starts[mask]]
    ngrams = pa.array(words.phrases(starts, starts + lengths[item_idx]), pa.binary())
    table = pa.table(
        {"hash": hashes, "ngram": ngrams, "item_id": items["item_id"].take(item_idx)}
    )
    table = (
        table.group_by(["hash", "ngram"])
        .aggregate([("item_id", "distinct")])
        .sort_by("hash")
    )
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[hashes >> (64 - _FILTER_BITS)] = True
    return {
        "lengths": distinct_lengths,
        "occupied": prefix_filter,
        "hashes": table["hash"].to_numpy(),
        "ngrams": table["ngram"].combine_chunks(),
        "item_ids": table["item_id_distinct"].combine_chunks(),
    }


def _find_ngram_matches(
    words: TokenizedTexts, word_hashes: np.ndarray, length: int, index: dict
) -> np.ndarray:
    """Return (start word, end word, n-gram position) for each window of `length` words found in the index."""
    hashes = window_hashes(word_hashes, length)
    starts = np.flatnonzero(index["occupied"][hashes >> (64 - _FILTER_BITS)])
    starts = starts[starts + length <= words.firsts[words.text_of(starts) + 1]]
    low, high = (
        np.searchsorted(index["hashes"], hashes[starts], side)
        for side in ("left", "right")
    )
    starts, ngram_idx = np.repeat(starts, high - low), spread(low, high - low)
    candidates = pa.array(words.phrases(starts, starts + length), pa.binary())
    is_match = pc.equal(candidates, index["ngrams"].take(ngram_idx)).to_numpy(
        zero_copy_only=False
    )
    return np.column_stack([starts, starts + length, ngram_idx])[is_match]


def _scan(ngram_set: Broadcast, texts: list[bytes]) -> pa.StructArray:
    index = ngram_set.value
    words = TokenizedTexts(texts, LOWER_ALPHANUMERIC)
    word_hashes = words.hashes()
    matches = [
        _find_ngram_matches(words, word_hashes, length, index)
        for length in index["lengths"]
    ]
    starts, ends, ngram_idx = np.concatenate([np.empty((0, 3), np.int64), *matches]).T

    item_ids: list[set[str]] = [set() for _ in texts]
    text_idx, ngram_idx = np.unique(
        np.stack([words.text_of(starts), ngram_idx]), axis=1
    )
    for row, ids in zip(text_idx, index["item_ids"].take(ngram_idx).to_pylist()):
        item_ids[row].update(ids)

    starts, ends = merge_ranges(starts, ends)
    hit_idx = spread(starts, ends - starts)
    byte_ranges = pa.StructArray.from_arrays(
        words.source_ranges(hit_idx, hit_idx + 1), ["start", "end"]
    )
    hit_words = to_list_array(np.searchsorted(hit_idx, words.firsts), byte_ranges)
    sorted_ids = pa.array(map(sorted, item_ids), pa.list_(pa.string()))
    return pa.StructArray.from_arrays(
        [words.counts, hit_words, sorted_ids], ["n_words", "hit_words", "item_ids"]
    )


def _merge_matches(matches: Column) -> Column:
    """Merge an array of match structs, taking the union of their matched words and item IDs."""
    merged = [
        F.sort_array(F.array_distinct(F.flatten(matches[key]))).alias(key)
        for key in ("hit_words", "item_ids")
    ]
    return F.struct(matches[0]["n_words"].alias("n_words"), *merged)


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_words: int, part_bytes: int
) -> DataFrame:
    """Return each document as `row` with its matches as `found`, scanning once per benchmark part."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_bytes().alias("text")
    )
    (total_bytes,) = items.agg(
        F.sum(F.length("text") + F.coalesce(F.length("item_id"), F.lit(1)))
    ).first()
    num_parts = max(math.ceil((total_bytes or 0) / part_bytes), 1)
    df = docs.select(F.struct("*").alias("row"))
    for part in range(num_parts):
        part_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part
        ).distinct()
        ngram_set = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(part_items.toArrow(), ngram_words)
        )
        matches = sliced_udf(partial(_scan, ngram_set), _MATCHES_SCHEMA)(text_bytes())
        if part:
            df = materialize(df)
            matches = _merge_matches(F.array("found", matches))
        df = df.withColumn("text", F.col("row.text")).select(
            "row", matches.alias("found")
        )
    return df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_words: int = NGRAM_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Report where benchmark items (item_id, text) occur in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item
    contributes all its n-grams of `ngram_words` words, or a single n-gram if it is shorter. A document
    word matches if it lies within one of these n-grams. Candidates are found by hash and verified
    byte for byte. A benchmark larger than `part_bytes` is broadcast in parts, at one scan per part.

    Returns one row per input row: doc_id, n_words, hit_words (byte ranges of the matched words) and
    item_ids (distinct sorted strings). Null and empty texts have no words in either input. An item
    with a null ID still matches but is omitted from item_ids. An empty benchmark matches nothing.
    """
    return _with_matches(docs, benchmark, ngram_words, part_bytes).select(
        "row.doc_id", "found.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_words: int = NGRAM_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop documents in which `find_contamination` finds a match, leaving the other rows unchanged."""
    df = _with_matches(docs, benchmark, ngram_words, part_bytes)
    return df.filter(F.size("found.hit_words") == 0).select("row.*")


def _remove_words(texts: list[bytes], hit_words: pa.ListArray) -> pa.Array:
    byte_ranges = (
        [field.to_numpy() for field in hits.values.flatten()] for hits in hit_words
    )
    return pa.array(
        [remove_byte_ranges(text, *ranges) for text, ranges in zip(texts, byte_ranges)],
        pa.binary(),
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_words: int = NGRAM_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the words matched by `find_contamination` from `text`, preserving all rows and null texts."""
    df = _with_matches(docs, benchmark, ngram_words, part_bytes).withColumn(
        "text", F.col("row.text")
    )
    cleaned_text = sliced_udf(_remove_words, "binary")(
        text_bytes(), F.col("found.hit_words")
    ).cast("string")
    cleaned_row = F.col("row").withField(
        "text", F.when(F.col("text").isNotNull(), cleaned_text)
    )
    return df.select(cleaned_row.alias("row")).select("row.*")
