"""Test passage deduplication against brute-force n-gram counts."""

import hashlib
from collections import Counter

import pytest

from dutyfree.llm import queries
from dutyfree.llm.fragments import PartitionConfig
from dutyfree.llm.phrase_dedup import remove_recurring_passages
from tests.llm.corpora import (
    collect_row_counts,
    make_docs_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)


def reference_dedup(rows, length):
    docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    ngram_counts = Counter(
        words[start : start + length]
        for _, words in docs
        for start in range(len(words) - length + 1)
    )
    for doc_id, words in docs:
        starts = [
            start
            for start in range(len(words) - length + 1)
            if ngram_counts[words[start : start + length]] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(length)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for n, word in enumerate(words) if n not in removed_indices
        )


def run_dedup(spark, rows, *dedup_args):
    deduped_rows = remove_recurring_passages(
        make_docs_df(spark, rows), *dedup_args
    ).collect()
    return Counter((*row[:3], " ".join(split_words(row.text))) for row in deduped_rows)


@pytest.mark.parametrize(
    "length, layout",
    [
        (35, PartitionConfig()),
        (35, PartitionConfig(20_000, 5_000, 3)),
        (3, PartitionConfig(90_000, 50_000, 1)),
    ],
)
def test_edge_cases_match_reference_across_partition_configs(spark, length, layout):
    assert run_dedup(spark, edge_case_rows(), length, layout) == Counter(
        reference_dedup(edge_case_rows(), length)
    )


def test_deduplicates_text_too_long_for_one_automaton(spark):
    long_text = generate_text(9, 80_000)
    assert set(
        run_dedup(spark, [(1, f"first {long_text}"), (2, f"{long_text} last")])
    ) == {
        (1, 80_001, 80_000, "first"),
        (2, 80_001, 80_000, "last"),
    }


def test_matches_whole_words_only_and_preserves_surrounding_whitespace(spark):
    docs_df = make_docs_df(
        spark, enumerate(["x\ny a  b\tz", "a b", "xa b", "a bx", "A b", "a", "b"])
    )
    texts = dict(
        remove_recurring_passages(docs_df, 2).select("doc_id", "text").collect()
    )
    assert texts == {
        0: "x\ny \tz",
        1: "",
        2: "xa b",
        3: "a bx",
        4: "A b",
        5: "a",
        6: "b",
    }


def test_empty_input(spark):
    assert not run_dedup(spark, [])


def test_report_matches_reference(spark, sample_dir):
    assert collect_row_counts(queries.recurring_passages(spark, sample_dir)) == Counter(
        (*doc_stats, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *doc_stats, deduped_text in reference_dedup(
            read_sample_rows(sample_dir), 35
        )
    )
