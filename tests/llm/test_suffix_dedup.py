"""Test exact substring deduplication against a brute-force index of all byte windows."""

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from dutyfree.llm import queries
from dutyfree.llm.burrows_wheeler import (
    bounded_lcp,
    suffix_array,
    window_equivalence_classes,
)
from dutyfree.llm.fragments import PartitionConfig
from dutyfree.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    collect_row_counts,
    make_docs_df,
    edge_case_rows,
    read_sample_rows,
)


def reference_dedup(rows, length):
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for doc_id, rank, data in sorted(docs, key=lambda doc: doc[1]):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if min_rank_by_window.setdefault(data[start : start + length], rank) < rank:
                removed_mask[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), tuple(map(tuple, spans)), bytes(
            itertools.compress(data, ~removed_mask)
        )


def run_dedup(spark, rows, *dedup_args):
    deduped_rows = remove_repeated_bytes(
        make_docs_df(spark, rows), *dedup_args
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_rows
    )


@pytest.mark.parametrize("seed", range(20))
def test_bounded_lcp_returns_common_prefix_lengths_up_to_limit(seed):
    rng = random.Random(seed)
    pattern = bytes(
        rng.choices(range(rng.choice([1, 2, 4, 256])), k=rng.randint(1, 90))
    )
    data = (pattern * 4)[: rng.randint(1, 300)]
    limit = rng.randint(1, 70)
    symbols = np.frombuffer(data, np.uint8)
    suffix_order = suffix_array(symbols, limit)
    rotations = [(data * (limit + 1))[start : start + limit] for start in suffix_order]
    assert rotations == sorted(rotations)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise(rotations)
    ]
    assert bounded_lcp(symbols[suffix_order - 1], limit).tolist() == [0, *expected_lcp]


def test_windows_do_not_cross_string_boundaries():
    abc, bcd, cda, bcd_duplicate, abc_duplicate = window_equivalence_classes(
        [b"abcd", b"cda", b"bcd", b"abc"], 3
    )
    assert (abc, bcd) == (abc_duplicate, bcd_duplicate) and len({abc, bcd, cda}) == 3


@pytest.mark.parametrize(
    "length, layout",
    [
        (50, PartitionConfig()),
        (50, PartitionConfig(20_000, 5_000, 3)),
        (31, PartitionConfig(9_000, 9_000, 1)),
    ],
)
def test_edge_cases_match_reference_across_partition_configs(spark, length, layout):
    assert run_dedup(spark, edge_case_rows(), length, layout) == Counter(
        reference_dedup(edge_case_rows(), length)
    )


def test_minimum_match_length_boundary(spark):
    rows = [
        (1, "abcdé"),
        (2, "xabcx"),
        (3, "xabcdx"),
        (4, "bcdè"),
        (5, "ab"),
        (6, "cd"),
    ]
    deduped_by_id = {doc_id: data for doc_id, _, _, data in run_dedup(spark, rows, 4)}
    assert deduped_by_id == {
        1: "abcdé".encode(),
        2: b"xabcx",
        3: b"x",
        4: b"\xa8",
        5: b"ab",
        6: b"cd",
    }


def test_empty_input(spark):
    assert not run_dedup(spark, [])


def test_report_matches_reference(spark, sample_dir):
    assert collect_row_counts(queries.repeated_bytes(spark, sample_dir)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in reference_dedup(
            read_sample_rows(sample_dir), 50
        )
    )
