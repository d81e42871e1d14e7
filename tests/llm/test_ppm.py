"""Test PPM scores against a dictionary-based reference model that scores one byte at a time."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from dutyfree.llm import queries
from dutyfree.llm.arrays import sum_by_key
from dutyfree.llm.ppm import (
    edge_log_probabilities,
    score_documents,
    shorten_context,
    text_edges,
)
from dutyfree.llm.words import LOWER_CASE, TokenizedTexts
from tests.llm.corpora import (
    make_docs_df,
    lower,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)


def events(text, order):
    data = (
        "\n" * order + "".join(f"{word} " for word in split_words(lower(text))) + "\n"
    ).encode()
    return [(data[end - order : end], data[end]) for end in range(order, len(data))]


def reference_model(training_texts, order):
    counts_by_context = defaultdict(Counter)
    for (context, symbol), count in Counter(
        event for text in training_texts for event in events(text, order)
    ).items():
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][symbol] += count

    @cache
    def compute_probability(context, symbol):
        escape_probability, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                candidate: count
                for candidate, count in counts_by_context[context[backoff:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_probability
                    * counts[symbol]
                    / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_probability *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= set(counts)
        return escape_probability / (256 - len(excluded))

    return lambda text: sum(
        math.log10(compute_probability(*event)) for event in events(text, order)
    )


def reference_baseline(training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(lower(text)), None]
    )
    total = counts.total()

    def compute_unigram_stats(text):
        token_counts = [counts[token] for token in [*split_words(lower(text)), None]]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            total,
            pytest.approx(score),
        )

    return compute_unigram_stats


@pytest.mark.parametrize("order, block_bytes", [(4, 30_000), (2, 1 << 20)])
def test_edge_cases_match_reference(spark, order, block_bytes):
    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 3 != 0

    rows = edge_case_rows() + [(900, generate_text(1, 30, "ru"))]
    training_texts = [text for doc_id, text in rows if is_training_doc(doc_id)]
    score = reference_model(training_texts, order)
    baseline = reference_baseline(training_texts)
    actual = score_documents(
        make_docs_df(spark, rows), F.col("doc_id") % 3 != 0, order, block_bytes
    ).collect()
    expected = [
        (
            doc_id,
            not is_training_doc(doc_id),
            *baseline(text),
            pytest.approx(score(text)),
        )
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=lambda row: str(row[:3])) == sorted(
        expected, key=lambda row: str(row[:3])
    )


@pytest.mark.parametrize("context", [b"the", b"xhe", b"xxe", b"xxx", b"\n\n\n"])
def test_probabilities_sum_to_one(context):
    training_edges, _ = text_edges(
        TokenizedTexts([generate_text(1, 300).encode()], LOWER_CASE), 3
    )
    query_edges = int.from_bytes(context, "little") << 8 | np.arange(256)
    edges, counts = sum_by_key(
        np.append(query_edges, training_edges),
        np.append(np.zeros(256), np.ones(len(training_edges))),
    )
    bigram_counts = sum_by_key(
        shorten_context(shorten_context(training_edges)), np.ones(len(training_edges))
    )
    assert (
        10
        ** edge_log_probabilities(edges, counts, bigram_counts, 3)[
            np.isin(edges, query_edges)
        ]
    ).sum() == pytest.approx(1)


def test_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(make_docs_df(spark, [(1, "ab")]), F.lit(False)).collect()
    assert tuple(row) == (1, True, 2, 0, 0, 0.0, pytest.approx(-4 * math.log10(256)))
    assert score_documents(make_docs_df(spark, []), F.lit(True)).isEmpty()


def test_report_matches_reference(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    score = reference_model(training_texts, 4)
    baseline = reference_baseline(training_texts)
    assert sorted(map(tuple, queries.model_scores(spark, sample_dir).collect())) == [
        (doc_id, doc_id in held_out_ids, *baseline(text), pytest.approx(score(text)))
        for doc_id, text in sorted(texts.items())
    ]
