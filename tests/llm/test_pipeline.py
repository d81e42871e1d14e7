"""Test the pipeline end to end on a corpus with a synthetic test case for each stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dutyfree.llm.scratch import materialize
from tests.llm.corpora import (
    make_docs_df,
    apply_random_edits,
    generate_text,
    make_arrow_table,
    split_words,
)

QUESTION = generate_text(999, 15)
CLEAN = [
    (n, generate_text(n, 60 + n, lang), lang, [None, "a", "b"][n % 3])
    for n, lang in enumerate(["en", "de"] * 30)
]
CLEAN += [
    (None, generate_text(70, 80), None, None),
    (71, generate_text(71, 3_000), "en", "a"),
]
REJECTED = [(100, None, "en", "a"), (101, "", None, None), (102, "12 34", "de", "b")]
DUPLICATES = [
    CLEAN[0],
    (200, *CLEAN[1][1:]),
    (201, apply_random_edits(CLEAN[2][1], 0, 1), "en", "a"),
]
CONTAMINATED = [(300, f"{generate_text(300, 50)} {QUESTION.upper()}", "en", "a")]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_rows(spark, folder):
    stage_dfs = [make_docs_df(spark, CLEAN + REJECTED + DUPLICATES + CONTAMINATED)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    language_filtered, deduped, decontaminated, mixed, sharded = (
        Counter(row[:4] for row in df.collect()) for df in stage_dfs[1:]
    )
    assert language_filtered == Counter(CLEAN + DUPLICATES + CONTAMINATED)
    assert deduped == Counter(CLEAN + CONTAMINATED)
    assert decontaminated == Counter(CLEAN)
    assert set(mixed) == set(decontaminated) and set(mixed.values()) == {1, 2}
    n_words_before, n_words_after = (
        sum(len(split_words(row[1])) for row in row_counts.elements())
        for row_counts in (decontaminated, mixed)
    )
    assert abs(n_words_after - 1.5 * n_words_before) <= 1_620
    assert (
        sharded == mixed
        and stage_dfs[-1].filter("shard BETWEEN 0 AND 63").count() == mixed.total()
    )


def test_returns_empty_result_when_first_stage_drops_all_rows(spark, folder):
    pq.write_table(make_arrow_table(REJECTED), f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "slot",
        "shard",
    ]
