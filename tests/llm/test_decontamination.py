"""Test benchmark decontamination against a brute-force n-gram lookup."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from dutyfree.llm import queries
from dutyfree.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_docs_df,
    lower,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)

BENCHMARK_ITEMS = [
    (10, generate_text(2, 20, "es")),
    (9, generate_text(2, 12, "es")),
    (9, "ONE"),
    (3, "b, c; d"),
    (4, "ha " * 11),
    (5, "?!"),
]
BENCHMARK_ITEMS += [
    (6, None),
    (None, generate_text(6, 10)),
    (7, generate_text(3, 59_000)[-200:]),
    (8, "e one"),
    (3, "b, c; d"),
]


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_hits(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            (start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ]
        spans = [
            (start, end)
            for start, end in spans
            if words[start:end] in item_ids_by_ngram
        ]
        item_ids = {
            str(item_id)
            for start, end in spans
            for item_id in item_ids_by_ngram[words[start:end]]
            if item_id is not None
        }
        yield doc_id, len(words), len(
            {n for span in spans for n in range(*span)}
        ), tuple(sorted(item_ids))


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    "items, part_bytes",
    [(BENCHMARK_ITEMS, 1 << 20), (BENCHMARK_ITEMS, 250), ([], 1 << 20)],
)
def test_edge_cases_match_reference_with_whole_split_or_empty_benchmark(
    spark, items, part_bytes
):
    actual = find_contamination(
        make_docs_df(spark, edge_case_rows()),
        make_benchmark_df(spark, items),
        part_bytes=part_bytes,
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, len(row.hit_words), tuple(row.item_ids))
        for row in actual
    ) == Counter(reference_hits(edge_case_rows(), items))


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = make_docs_df(spark, enumerate(["é a B-c  d!", "b c", "d", None]))
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        0: "é a -  !",
        1: "b c",
        2: "d",
        3: None,
    }
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs_df.filter("doc_id > 0")
    )


def test_empty_input(spark):
    assert find_contamination(
        make_docs_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()


def test_report_matches_reference(spark, sample_dir):
    expected = reference_hits(
        read_sample_rows(sample_dir),
        read_sample_rows(sample_dir, "benchmark", ("item_id", "text")),
    )
    assert collect_row_counts(queries.benchmark_overlap(spark, sample_dir)) == Counter(
        (
            doc_id,
            n_words,
            n_hit_words,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit_words > 0,
        )
        for doc_id, n_words, n_hit_words, item_ids in expected
    )
