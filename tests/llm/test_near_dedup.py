"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from dutyfree.llm import hyperminhash, near_dedup, queries
from dutyfree.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    collect_row_counts,
    make_docs_df,
    apply_random_edits,
    lower,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)


def reference_groups(rows):
    """Return each row's distinct shingle count and the row indices in its near-duplicate group."""
    tokenized_texts = [tuple(split_words(lower(text))) for _, text in rows]
    shingle_sets = [
        {words[start : start + 5] for start in range(max(len(words) - 4, 1)) if words}
        for words in tokenized_texts
    ]
    groups = [frozenset([n]) for n in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)):
            if 7 * len(left & right) >= 3 * (len(left) + len(right)):
                merged = groups[i] | groups[j]
                groups = [
                    merged if n in merged else group for n, group in enumerate(groups)
                ]
    return list(zip(map(len, shingle_sets), groups))


def reference_report(rows):
    report = Counter()
    for (doc_id, _), (n_shingles, group) in zip(rows, reference_groups(rows)):
        component = min(
            (rows[n][0] for n in group),
            key=lambda member_id: math.inf if member_id is None else member_id,
        )
        report[doc_id, n_shingles, component, doc_id == component] += 1
    return report


def make_sketch_pairs(n_pairs, n_shared, n_unique):
    hashes = np.random.default_rng(n_shared).integers(
        2**64, size=(n_pairs, n_shared + 2 * n_unique), dtype=np.uint64
    )
    sketches = [
        hyperminhash.sketch(list(np.sort(side)))
        for side in (hashes[:, n_unique:], hashes[:, : n_shared + n_unique])
    ]
    return (
        *sketches,
        np.full(n_pairs, n_shared + n_unique),
        np.full(n_pairs, n_shared + n_unique),
    )


@pytest.mark.parametrize("own", [1, 10, 300])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(own):
    pairs = make_sketch_pairs(2_000, 6 * own, own)
    left, right = (
        hyperminhash.band_keys(sketches, hyperminhash.band_width(0.75))
        for sketches in pairs[:2]
    )
    assert (left == right).any(axis=1).all()
    assert hyperminhash.may_reach_threshold(0.75, *pairs).all()
    assert hyperminhash.estimate_jaccard(*pairs)[0].mean() == pytest.approx(
        0.75, abs=0.003
    )


def test_jaccard_estimate_is_corrected_for_collisions():
    left, right, *sizes = make_sketch_pairs(4_000, 0, 1_500)
    assert (left == right).mean() > 1.2e-4
    assert abs(hyperminhash.estimate_jaccard(left, right, *sizes)[0].mean()) < 4e-5
    assert not hyperminhash.may_reach_threshold(0.75, left, right, *sizes).any()


@pytest.mark.parametrize("tile_size", [1 << 20, 1_400])
def test_handles_edge_cases_transitive_matches_and_pairs_missed_by_pivots(
    spark, tile_size
):
    words = generate_text(10, 400).split()
    base_text = generate_text(11, 100)
    texts = [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        apply_random_edits(apply_random_edits(base_text, n // 2, 2), 1_000 + n, 1)
        for n in range(200)
    ]
    texts += ["p q r s t u v", "p q r s t u v w", "k l m n o p", "k l m n o p q"]
    rows = edge_case_rows() + [
        (1_000 + n * 37 % 251, text) for n, text in enumerate(texts)
    ]
    assert collect_row_counts(
        find_near_duplicates(make_docs_df(spark, rows), tile_size=tile_size)
    ) == reference_report(rows)


def test_documents_sharing_only_boilerplate_skip_pairwise_comparison(spark):
    rows = [
        (
            n,
            f"{generate_text(12, 124)} "
            + " ".join(f"own{n}-{k}" for k in range(10 + n % 50)),
        )
        for n in range(300)
    ]
    original_tile_entries = near_dedup._tile_entries
    entry_counts = []

    def spy_tile_entries(*args):
        entries_df = original_tile_entries(*args)
        entry_counts.append(entries_df.count())
        return entries_df

    with patch.object(near_dedup, "_tile_entries", spy_tile_entries):
        assert collect_row_counts(
            find_near_duplicates(make_docs_df(spark, rows))
        ) == reference_report(rows)
    assert entry_counts == [0]


def test_keeps_one_unchanged_row_per_group(spark):
    rows = edge_case_rows()
    docs_df = make_docs_df(spark, edge_case_rows())
    deduped_df = drop_near_duplicates(docs_df)
    groups = [group for _, group in reference_groups(rows)]
    deduped_rows = [(row.doc_id, row.text) for row in deduped_df.collect()]
    assert deduped_df.columns == docs_df.columns
    assert Counter(groups[rows.index(row)] for row in deduped_rows) == Counter(
        set(groups)
    )
    assert {doc_id for doc_id, _ in deduped_rows} == {
        component for _, _, component, _ in reference_report(rows)
    }


def test_empty_input(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_report_matches_reference(spark, sample_dir):
    assert collect_row_counts(
        queries.near_duplicates(spark, sample_dir)
    ) == reference_report(read_sample_rows(sample_dir))
