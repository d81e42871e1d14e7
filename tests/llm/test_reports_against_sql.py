"""Test that reports with a single correct result match their reference SQL queries."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dutyfree.llm.queries import REPORTS
from dutyfree.sql_files import has_sql, load_sql
from tests.llm.corpora import (
    collect_row_counts,
    edge_case_rows,
    generate_text,
    make_arrow_table,
)


@pytest.mark.parametrize(
    "report", [report for report in REPORTS if has_sql(report.__name__)]
)
def test_report_matches_reference_sql_on_edge_cases(spark, tmp_path, report):
    tables = {
        "documents": make_arrow_table(
            enumerate(text for _, text in edge_case_rows() if len(text or "") < 10_000)
        ),
        "benchmark": pa.table(
            {
                "item_id": [9, 10, 11, 12],
                "text": [generate_text(2, 12, "es"), "B c", "c, d", None],
            }
        ),
    }
    with duckdb.connect() as connection:
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
            connection.register(name, table)
        expected = connection.sql(load_sql(report.__name__))
        actual_df = report(spark, str(tmp_path))
        assert actual_df.columns == expected.columns
        assert collect_row_counts(actual_df) == Counter(expected.fetchall())
