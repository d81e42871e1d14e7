"""Test per-source targets, exponentially tilted sampling rates and rounding to copy counts."""

import math
from collections import Counter

import numpy as np
import pytest

from dutyfree.llm import queries
from dutyfree.llm.mixing import (
    compute_copy_counts,
    mix_sources,
    plan_mix,
    allocate_budget,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_docs_df,
    generate_text,
    read_sample_rows,
    split_words,
)

SOURCES = ["B", "a", "a", "a", "b", "\uffff", "\U0001f600", None]
ROWS = [(n, generate_text(n, 1 + n * n % 97), None, SOURCES[n % 8]) for n in range(800)]
EDGE_CASE_ROWS = [
    (None, "a b", None, "a"),
    (900, None, None, "b"),
    (901, " ", None, "void"),
    (902, generate_text(0, 30_000), None, "one"),
]


def test_excess_budget_is_redistributed_until_no_cap_is_exceeded():
    weights = np.array([3.0, 1.0, 2.0])
    assert allocate_budget(60, weights, np.array([99.0, 99.0, 99.0])).tolist() == [
        30,
        10,
        20,
    ]
    assert allocate_budget(60, weights, np.array([6.0, 99.0, 30.0])).tolist() == [
        6,
        24,
        30,
    ]
    assert allocate_budget(60, weights, np.array([1.0, 0.0, 2.0])).tolist() == [1, 0, 2]


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(spark):
    docs_df = make_docs_df(spark, ROWS + EDGE_CASE_ROWS)
    plan = queries.plan_standard_mix(docs_df)
    assert plan.sources == ["B", "a", "b", "one", "void", "\uffff", "\U0001f600", None]
    assert plan.targets.sum() == pytest.approx(
        1.5 * sum(len(split_words(row[1])) for row in ROWS + EDGE_CASE_ROWS)
    )
    rows = compute_copy_counts(docs_df, plan).collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in ROWS + EDGE_CASE_ROWS
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in rows
    )
    for source, target, tilt in zip(plan.sources, plan.targets, plan.tilts):
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            math.log(row.rate / 1.5) == pytest.approx(tilt * row.size)
            for row in source_rows
            if 0 < row.rate < 2
        )


def test_mixing_copies_rows_unchanged_and_is_deterministic(spark):
    rows = ROWS + EDGE_CASE_ROWS + ROWS[:40]
    docs_df = make_docs_df(spark, rows)
    reordered_df = make_docs_df(spark, rows[::-1]).repartition(3)
    first_df, second_df = (
        mix_sources(
            df,
            plan_mix(df, lambda sources: [source != "b" for source in sources], 1.2, 3),
        )
        for df in (docs_df, reordered_df)
    )
    input_counts = collect_row_counts(docs_df)
    mixed_counts = collect_row_counts(first_df)
    assert mixed_counts == collect_row_counts(second_df)
    assert {mixed_counts[row] / input_counts[row] for row in input_counts} == {
        0,
        1,
        2,
        3,
    }
    # Source "b" has zero weight, and the target for "one" is less than half the size of its only document.
    assert {row[3] for row in mixed_counts} == {"B", "a", "\uffff", "\U0001f600", None}


@pytest.mark.parametrize("volume", [0.02, 9.0])
def test_meets_targets_far_from_base_rate(spark, volume):
    docs_df = make_docs_df(spark, ROWS)
    plan = plan_mix(
        docs_df,
        lambda sources: [50 if source == "b" else 1 for source in sources],
        volume,
    )
    weighted_sizes = dict(
        compute_copy_counts(docs_df, plan)
        .selectExpr("source", "rate * size AS n")
        .groupBy("source")
        .sum()
        .collect()
    )
    assert [weighted_sizes[source] for source in plan.sources] == pytest.approx(
        plan.targets, abs=0.5
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_yields_no_copies(spark, rows):
    docs_df = make_docs_df(spark, rows)
    assert [
        row.copies
        for row in compute_copy_counts(
            docs_df, queries.plan_standard_mix(docs_df)
        ).collect()
    ] == [0] * len(rows)


def test_report_matches_word_counts_and_meets_targets(spark, sample_dir):
    report_pdf = queries.source_mix(spark, sample_dir).toPandas()
    assert dict(zip(report_pdf["doc_id"], report_pdf["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in read_sample_rows(sample_dir)
    }
    assert (report_pdf["taken"] <= 2 * report_pdf["size"]).all()
    for _, source_pdf in report_pdf.groupby("source"):
        assert set(source_pdf["source_size"]) == {source_pdf["size"].sum()}
        assert (
            abs(source_pdf["taken"].sum() - source_pdf["target"].max())
            <= source_pdf["size"].max() / 2
        )
