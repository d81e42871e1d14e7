"""Test the Maglev lookup table's balance and stability, and its use in shard assignment."""

import re
from collections import Counter

import pytest

from dutyfree.llm import queries
from dutyfree.llm.sharding import assign_shards, build_maglev_table, write_shards
from tests.llm.corpora import (
    collect_row_counts,
    make_docs_df,
    edge_case_rows,
    get_executed_plan,
    read_sample_rows,
)


def test_slots_are_balanced_across_shards():
    assert set(Counter(build_maglev_table(range(64))).values()) == {1_024, 1_025}
    assert build_maglev_table([7, 3, 7], 11) == build_maglev_table([3, 7], 11)


def test_removing_shard_reassigns_few_other_slots():
    before = build_maglev_table(range(64))
    after = build_maglev_table(set(range(64)) - {20})
    assert sum(old not in (new, 20) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [([], 7), ([1], 9), ([1], 1), (range(8), 7), ([1], 2_000_003)]
)
def test_rejects_invalid_table_parameters(shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(shards, size)


def test_edge_cases_are_sharded_by_lookup_table_and_round_trip(spark, tmp_path):
    sharded_df = assign_shards(make_docs_df(spark, edge_case_rows()), range(5), 101)
    lookup_table = build_maglev_table(range(5), 101)
    rows = sharded_df.select("doc_id", "text", "slot", "shard").collect()
    assert Counter(row[:2] for row in rows) == Counter(edge_case_rows())
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert len({row.slot for row in rows if row.doc_id == 501}) == 1
    assert len({row.slot for row in rows if row.doc_id is None}) > 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_row_counts(sharded_df)


def test_empty_input(spark):
    assert assign_shards(make_docs_df(spark, [])).isEmpty()


def test_report_uses_broadcast_without_python_udfs_or_shuffle(spark, sample_dir):
    report_df = queries.shard_placement(spark, sample_dir)
    assert re.findall(
        r"\w*(?:Exchange|Python|Arrow|RDD)\w*", get_executed_plan(report_df)
    ) == ["BroadcastExchange"]
    assert collect_row_counts(report_df.select("doc_id", "text")) == Counter(
        read_sample_rows(sample_dir)
    )
    assert len(collect_row_counts(report_df.select("shard"))) == 64
