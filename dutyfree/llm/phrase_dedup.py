"""Remove every occurrence of repeated passages from a corpus using Aho-Corasick automata.

Fragments that may share a window are shuffled to the same shard, where repeats are verified word for word.
An automaton of all repeated passages would not fit in one task, so each passage is joined back to the
documents it came from, and each batch of documents is scanned with automata built from only its own passages.
"""

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.llm.arrays import (
    segment_offsets,
    merge_ranges,
    segment_ids,
    batch_slices,
    spread,
    segment_sums,
    find_true_runs,
    window_hashes,
)
from dutyfree.llm.corpus import Corpus, join_by_text, text_digest
from dutyfree.llm.fragments import Fragments, PartitionConfig, find_candidate_fragments
from dutyfree.llm.scratch import materialize, temporary_tables
from dutyfree.llm.words import (
    PRESERVE_CASE,
    TokenizedTexts,
    remove_byte_ranges,
    sliced_udf,
    text_bytes,
)

WINDOW_WORDS = 35
# An automaton uses roughly 50 times as much memory as its passages.
AUTOMATON_BYTES = 1 << 20
_CLEANED_SCHEMA = "struct<n_words: long, n_removed: long, kept: binary>"


def _build_fragments(window_words: int, texts: list[bytes]) -> Fragments:
    tokens = TokenizedTexts(texts, PRESERVE_CASE)
    ngram_size = max(window_words // 4, 1)
    return Fragments(
        window_hashes(tokens.hashes(), ngram_size),
        tokens.firsts,
        ngram_size,
        window_words,
        tokens.phrases,
    )


def _count_occurrences(
    fragments: Fragments, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    may_repeat = fragments.may_repeat_within() | (
        rows["copies"].to_numpy()[fragments.text] > 1
    )
    return fragments.anchor, 1 + may_repeat


def _verify_passages(window_words: int, shard: pa.Table) -> pa.Table:
    """Return the passages of each text in which every window is repeated within the shard.

    Each distinct window of a salted fragment is also emitted once with `confirmed` false, for matching across
    shards. It carries its `text_no` if it is unique in this shard. Otherwise `text_no` is null and the row
    only contributes to the cross-shard count.
    """
    encoded = shard["content"].combine_chunks().dictionary_encode()
    tokens = TokenizedTexts(encoded.dictionary.to_pylist(), PRESERVE_CASE)
    content_idx = encoded.indices.to_numpy()
    window_counts = tokens.counts - window_words + 1
    starts = spread(tokens.firsts[:-1], window_counts)
    windows = pa.array(
        tokens.phrases(starts, starts + window_words), pa.binary()
    ).dictionary_encode()
    row_idx = segment_ids(window_counts[content_idx])
    window_idx = spread(
        segment_offsets(window_counts)[content_idx], window_counts[content_idx]
    )
    window_codes = windows.indices.to_numpy()[window_idx]
    text_no = shard["text_no"].to_numpy()[row_idx]
    is_repeated = (
        np.bincount(window_codes, shard["copies"].to_numpy()[row_idx])[window_codes] > 1
    )

    first_idx, last_idx = find_true_runs(is_repeated, row_idx)
    passages = pa.array(
        tokens.phrases(
            starts[window_idx[first_idx]], starts[window_idx[last_idx]] + window_words
        ),
        pa.binary(),
    )
    salted_idx = np.flatnonzero(shard["salted"].to_numpy()[row_idx])
    unconfirmed_idx = salted_idx[
        np.unique(window_codes[salted_idx], return_index=True)[1]
    ]
    return pa.table(
        {
            "text_no": pa.concat_arrays(
                [
                    pa.array(text_no[first_idx]),
                    pa.array(
                        text_no[unconfirmed_idx], mask=is_repeated[unconfirmed_idx]
                    ),
                ]
            ),
            "passage": pa.concat_arrays(
                [passages, windows.dictionary.take(window_codes[unconfirmed_idx])]
            ),
            "confirmed": np.arange(len(first_idx) + len(unconfirmed_idx))
            < len(first_idx),
        }
    )


def _passages_by_text(
    docs: DataFrame, window_words: int, partition_config: PartitionConfig
) -> DataFrame:
    """Return `digest`, `copies` and `passages` for each text that has a repeated passage or multiple copies."""
    with temporary_tables(docs.sparkSession) as keep:
        corpus = Corpus.of(docs, keep, partition_config.block_bytes)
        fragments = find_candidate_fragments(
            corpus,
            partial(_build_fragments, window_words),
            _count_occurrences,
            "copies",
            keep,
            partition_config,
        )
        schema = "text_no long, passage binary, confirmed boolean"
        shard_results = keep(
            fragments.groupBy("shard").applyInArrow(
                lambda shard: _verify_passages(window_words, shard), schema
            )
        )
        cross_shard_windows = keep(
            shard_results.filter("NOT confirmed")
            .groupBy("passage")
            .count()
            .filter("count > 1")
        )
        cross_shard_matches = shard_results.filter(
            "NOT confirmed AND text_no IS NOT NULL"
        ).join(cross_shard_windows, "passage", "semi")
        passages = shard_results.filter("confirmed").unionByName(cross_shard_matches)
        passages = passages.groupBy("text_no").agg(
            F.collect_set("passage").alias("passages")
        )
        texts = corpus.texts.join(passages, "text_no", "left").filter(
            "passages IS NOT NULL OR copies > 1"
        )
        return materialize(texts.select("digest", "copies", "passages"))


def _build_automata(passages: list[bytes]) -> Iterator[ahocorasick.Automaton]:
    """Yield byte-level automata that map passages to their lengths. Surrounding spaces enforce whole-word matches."""
    for batch_slice in batch_slices(
        [len(passage) for passage in passages], AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage in passages[batch_slice]:
            automaton.add_word(" " + passage.decode("latin-1"), len(passage))
        automaton.make_automaton()
        yield automaton


def _locate_passages(
    tokens: TokenizedTexts, passages: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal word ranges covered by passage matches. Ranges never cross text boundaries."""
    normalized_texts = [" " + text.decode("latin-1") for text in tokens.respelled()]
    is_covered = np.zeros(tokens.firsts[-1], bool)
    for automaton in _build_automata(passages):
        matches_by_text = [
            np.fromiter(automaton.iter(text), (np.int64, 2))
            for text in normalized_texts
        ]
        ends, lengths = np.concatenate(matches_by_text).T
        ends = ends + np.repeat(
            tokens.offsets[tokens.firsts[:-1]],
            [len(matches) for matches in matches_by_text],
        )
        starts, ends = np.searchsorted(
            tokens.offsets, merge_ranges(ends - lengths, ends)
        )
        is_covered[spread(starts, ends - starts)] = True
    first_idx, last_idx = find_true_runs(is_covered, segment_ids(tokens.counts))
    return first_idx, last_idx + 1


def _remove_passages(texts: list[bytes], passages: pa.ListArray) -> pa.StructArray:
    tokens = TokenizedTexts(texts, PRESERVE_CASE)
    starts, ends = _locate_passages(tokens, passages.flatten().unique().to_pylist())
    offsets = np.searchsorted(starts, tokens.firsts)
    byte_starts, byte_ends = tokens.source_ranges(starts, ends)
    cleaned_texts = [
        remove_byte_ranges(text, byte_starts[low:high], byte_ends[low:high])
        for text, low, high in zip(texts, offsets, offsets[1:])
    ]
    fields = [
        tokens.counts,
        segment_sums(ends - starts, offsets),
        pa.array(cleaned_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "kept"])


def remove_recurring_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    partition_config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every sequence of `window_words` words that occurs more than once, within or across documents.

    Texts are tokenized on ASCII whitespace and words are compared exactly. Returns one row per input
    row: doc_id, n_words, n_removed, and `text` with those words removed and other whitespace preserved.
    Repeats are detected on the original input, and all occurrences are removed. Each row is a separate
    document regardless of its id, so duplicate rows count as repeats of each other. Null text is
    treated as empty. Empty input gives an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    rows = docs.select("doc_id", text_bytes().alias("bytes"), text_digest())
    rows = join_by_text(rows, _passages_by_text(docs, window_words, partition_config))
    cleaned = rows.select(
        "doc_id",
        sliced_udf(_remove_passages, _CLEANED_SCHEMA)("bytes", "passages").alias("cut"),
    )
    return cleaned.select(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        F.col("cut.kept").cast("string").alias("text"),
    )
