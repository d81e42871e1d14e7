"""Test tokenization, range merging, temporary tables and the CLI."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dutyfree.llm import __main__ as command_line
from dutyfree.llm.arrays import merge_ranges
from dutyfree.llm.scratch import materialize, temporary_tables
from dutyfree.llm.words import LOWER_CASE, TokenizedTexts
from tests.llm.corpora import lower, split_words


@settings(database=None, deadline=None)
@given(st.lists(st.text("aaaaAbé\x00\x1c \t\x0b\n", max_size=60), max_size=6))
def test_tokenizer_returns_words_hashes_and_offsets(texts):
    encoded = [text.encode() for text in texts]
    tokenized = TokenizedTexts(encoded, LOWER_CASE)
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in split_words(text)
    ]
    word_indices = np.arange(len(expected))
    normalized = [f"{lower(word)} ".encode() for _, word in expected]
    spans = zip(
        tokenized.text_of(word_indices),
        *tokenized.source_ranges(word_indices, word_indices + 1),
    )
    assert [
        (text_index, encoded[text_index][start:end].decode())
        for text_index, start, end in spans
    ] == expected
    assert tokenized.phrases(word_indices, word_indices + 1) == normalized
    assert (
        len(set(zip(normalized, tokenized.hashes())))
        == len(set(normalized))
        == len(set(tokenized.hashes()))
    )


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merged_ranges_preserve_coverage_and_are_not_adjacent(ranges):
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_ranges(starts, starts + lengths)
    covered = {start + offset for start, length in ranges for offset in range(length)}
    assert [
        position
        for start, end in zip(merged_starts, merged_ends)
        for position in range(start, end)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_temporary_tables_are_deleted_and_materialized_result_persists(spark):
    with temporary_tables(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        files = temp_df.inputFiles()
        result_df = materialize(temp_df)
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert result_df.count() == 3


def test_cli_writes_report(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(
        [
            "benchmark_overlap",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "report")).filter("contaminated").count() > 0
    )
