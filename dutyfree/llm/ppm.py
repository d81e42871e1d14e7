"""Document scoring with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

The model is a trie of byte contexts, indexed from the most recent byte backwards, with counts from all training
texts. It is sharded by its first two levels and never collected. Each trie edge (a context and the next
byte) is packed into one integer, with the most recent context byte highest and the predicted byte lowest.
Each block of documents looks up the code lengths of its own edges and sums them.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.llm.arrays import (
    LookupTable,
    segment_offsets,
    sliding_uint64,
    spread,
    sum_by_key,
    segment_sums,
)
from dutyfree.llm.corpus import (
    Corpus,
    lookup_global_counts,
    join_by_text,
    key_totals,
    build_lookup,
    text_digest,
)
from dutyfree.llm.scratch import Materializer, materialize, temporary_tables
from dutyfree.llm.words import LOWER_CASE, TokenizedTexts, text_slices

ORDER = 4
SMOOTHING = 0.1
BLOCK_BYTES = 16 << 20
# Normalized texts contain no newlines, so one serves as both the end-of-text marker and the initial context padding.
END = b"\n"
_SCORES_SCHEMA = "digest binary, copies long, n_tokens long, n_known long, base_score double, score double"

Edges = tuple[np.ndarray, np.ndarray]


def text_edges(words: TokenizedTexts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges for every byte and end marker of the normalized texts, and the edge count per text."""
    texts, padding = words.respelled(), END * order
    sizes = np.array([len(text) + 1 for text in texts])
    data = np.frombuffer(padding.join([b"", *texts, b""]), np.uint8)
    edges = (
        sliding_uint64(data)[:-order].view(np.int64) & (256**order - 1)
    ) << 8 | data[order:]
    padding_indices = spread(
        segment_offsets(sizes + order - 1)[1:] - order + 1,
        np.full(len(texts), order - 1),
    )
    return np.delete(edges, padding_indices), sizes


def shorten_context(edges: np.ndarray) -> np.ndarray:
    """Drop the oldest context byte from each edge."""
    return (edges >> 16) << 8 | edges & 255


def edge_log_probabilities(
    edges: np.ndarray, counts: np.ndarray, byte_pairs: Edges, order: int
) -> np.ndarray:
    """Compute the log10 probability of each edge in a set of complete subtrees, given global byte-pair counts.

    A byte is predicted from the longest context in which it was observed. Each longer context emits an escape
    whose count is the number of distinct bytes seen there (method C); those bytes are excluded at lower orders.
    """
    level: Edges = edges[counts > 0], counts[counts > 0]
    longer_edges = edges[:0]
    longer_contexts = edges
    n_excluded_symbols = 0
    log_probs = np.zeros(len(edges))
    pending = np.ones(len(edges), bool)
    for length in range(order, -1, -1):
        known_edges, known_counts = byte_pairs if length == 1 else level
        count_lookup = LookupTable(known_edges, known_counts)
        contexts = edges >> 8
        n_symbols = LookupTable(
            *sum_by_key(known_edges >> 8, np.ones(len(known_edges)))
        )(contexts)
        excluded_counts = LookupTable(
            *sum_by_key(longer_edges >> 8, count_lookup(shorten_context(longer_edges)))
        )(longer_contexts)
        total = (
            LookupTable(*sum_by_key(known_edges >> 8, known_counts))(contexts)
            - excluded_counts
        )
        edge_counts = count_lookup(edges)
        escapes = n_symbols - n_excluded_symbols
        coded = pending & (escapes > 0)
        log_probs[coded] += np.log10(
            np.where(edge_counts > 0, edge_counts, escapes)[coded]
            / (total + escapes)[coded]
        )
        pending &= edge_counts == 0
        longer_edges = known_edges
        longer_contexts = contexts
        n_excluded_symbols = n_symbols
        edges = shorten_context(edges)
        level = sum_by_key(shorten_context(known_edges), known_counts)
    return log_probs - pending * np.log10(256 - n_excluded_symbols)


def _count_edges(order: int, texts: list[bytes], rows: pa.RecordBatch) -> Edges:
    edges, sizes = text_edges(TokenizedTexts(texts, LOWER_CASE), order)
    return edges, np.repeat(rows["trained"].to_numpy().astype(float), sizes)


def _count_words(
    texts: list[bytes], rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, LOWER_CASE)
    return words.hashes().view(np.int64), np.repeat(
        rows["trained"].to_numpy(), words.counts
    )


def _lookup_edge_log_probs(
    corpus: Corpus, order: int, materialize_result: Materializer
) -> DataFrame:
    """Look up the log probabilities of each block's edges."""
    spark = corpus.texts.sparkSession
    with temporary_tables(spark) as materialize_temp:
        block_counts = materialize_temp(corpus.tally(partial(_count_edges, order)))
        trie = materialize_temp(key_totals(block_counts))
        pair_key = F.shiftleft(F.shiftright("key", 8 * order), 8) + F.col("key") % 256
        pair_counts = trie.filter("count > 0").groupBy(pair_key).sum("count").toArrow()
        # Safe to broadcast: there are at most 65,536 byte pairs.
        byte_pairs = spark.sparkContext.broadcast(
            tuple(column.to_numpy() for column in pair_counts.columns)
        )

        def estimate_log_probs(shard: pa.Table) -> pa.Table:
            edges = shard["key"].to_numpy()
            counts = shard["count"].to_numpy()
            return pa.table(
                {
                    "key": edges,
                    "value": edge_log_probabilities(
                        edges, counts, byte_pairs.value, order
                    ),
                }
            )

        shard_id = F.pmod(
            F.xxhash64(F.shiftright("key", 8 * (order - 1))), F.lit(corpus.buckets)
        )
        model = (
            trie.withColumn("shard", shard_id)
            .groupBy("shard")
            .applyInArrow(estimate_log_probs, "key long, value double")
        )
        return materialize_result(corpus.answer_from(block_counts, model))


def _lookup_word_counts(
    corpus: Corpus, materialize_result: Materializer
) -> tuple[DataFrame, int, int]:
    """Return the training counts of each block's words, the total training word count and the vocabulary size."""
    with temporary_tables(corpus.texts.sparkSession) as materialize_temp:
        block_counts = materialize_temp(corpus.tally(_count_words))
        total, vocab_size = (
            key_totals(block_counts)
            .filter("count > 0")
            .agg(F.sum("count"), F.count("*"))
            .first()
        )
        return (
            materialize_result(lookup_global_counts(block_counts, at_least=1)),
            total or 0,
            vocab_size,
        )


def _score_block(
    order: int, ends: int, smoothed_total: float, block: pa.Table, answers: pa.Table
) -> pa.Table:
    count_lookup, log_prob_lookup = (
        build_lookup(answers.filter(pc.field("of_words") == is_word))
        for is_word in (True, False)
    )
    tables = []
    for rows, texts in text_slices(block["text"]):
        words = TokenizedTexts(texts, LOWER_CASE)
        counts = count_lookup(words.hashes().view(np.int64))
        unigram_scores = segment_sums(
            np.log10((counts + SMOOTHING) / smoothed_total), words.firsts
        )
        edges, sizes = text_edges(words, order)
        scores = {
            "digest": block["digest"][rows],
            "copies": block["copies"][rows],
            "n_tokens": words.counts + 1,
            "n_known": segment_sums((counts > 0).astype(np.int64), words.firsts)
            + (ends > 0),
            "base_score": unigram_scores
            + math.log10((ends + SMOOTHING) / smoothed_total),
            "score": segment_sums(log_prob_lookup(edges), segment_offsets(sizes)),
        }
        tables.append(pa.table(scores))
    return pa.concat_tables(tables)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row with a PPM model of contexts up to `order` bytes, trained on rows matching `is_training`.

    Each text is modelled as its ASCII-lowercased words, each followed by a space, and then an end marker.
    Returns one row per input row: doc_id, held_out, `score` (the log10 probability; multiply by -3.32
    for the code length in bits), and baseline metrics over the tokens (the words plus the end marker):
    n_tokens, n_known (seen in training), train_tokens and `base_score`, from a smoothed unigram model.
    The baseline identifies words by their 64-bit hashes.

    Duplicate rows are each counted. Null text is treated as empty, and a row is held out if `is_training` is null.
    Without training rows, all bytes are equally likely. Empty input produces empty output.
    """
    if not 2 <= order <= 6:
        raise ValueError("the order must be from 2 to 6")
    flagged_docs = docs.select(
        "doc_id", "text", (~is_training.eqNullSafe(True)).alias("held_out")
    )
    with temporary_tables(docs.sparkSession) as materialize_temp:
        corpus = Corpus.of(
            flagged_docs,
            materialize_temp,
            block_bytes,
            trained=F.count_if(~F.col("held_out")),
        )
        n_train_docs = corpus.texts.agg(F.sum("trained")).first()[0] or 0
        word_counts, n_train_words, vocab_size = _lookup_word_counts(
            corpus, materialize_temp
        )
        smoothed_total = (
            n_train_words
            + n_train_docs
            + SMOOTHING * (vocab_size + (n_train_docs > 0) + 1)
        )
        lookups = _lookup_edge_log_probs(corpus, order, materialize_temp).withColumn(
            "of_words", F.lit(False)
        )
        lookups = lookups.unionByName(word_counts.withColumn("of_words", F.lit(True)))
        scores = materialize(
            corpus.map_blocks(
                lookups,
                partial(_score_block, order, n_train_docs, smoothed_total),
                _SCORES_SCHEMA,
            )
        )
    scored = join_by_text(
        flagged_docs.select("doc_id", "held_out", text_digest()), scores
    )
    train_tokens = (
        F.lit(n_train_words + n_train_docs).cast("long").alias("train_tokens")
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
