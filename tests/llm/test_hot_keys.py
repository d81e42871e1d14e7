"""Test salted joins against unsalted joins."""

import pytest
from pyspark.sql import functions as F

from dutyfree.llm.hot_keys import salted_join
from dutyfree.session import scoped_settings
from tests.llm.corpora import collect_row_counts

UNOPTIMIZED_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "30",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have join key 0 and a few have a null key."""
    return spark.range(3_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key", "id"
    )


@pytest.fixture
def table(spark):
    return spark.range(400, numPartitions=1).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_matches_unsalted_join_regardless_of_key_counts(rows, table, how):
    key_counts_df = rows.groupBy("key").count()
    expected = collect_row_counts(rows.join(table, "key", how))
    assert (
        collect_row_counts(salted_join(rows, table, key_counts_df, "id", how))
        == expected
    )
    assert (
        collect_row_counts(salted_join(rows, table, key_counts_df.limit(0), "id", how))
        == expected
    )


def test_splits_hot_key_without_adaptive_execution(spark, rows, table):
    def get_max_partition_rows(joined_df):
        return max(
            collect_row_counts(joined_df.select(F.spark_partition_id())).values()
        )

    with scoped_settings(spark, UNOPTIMIZED_SHUFFLE_SETTINGS):
        assert get_max_partition_rows(rows.join(table, "key")) >= 1_000
        assert (
            get_max_partition_rows(
                salted_join(rows, table, rows.groupBy("key").count(), "id")
            )
            < 250
        )
