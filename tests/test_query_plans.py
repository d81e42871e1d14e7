"""Regression tests for the query plan properties needed to scale to large inputs."""

import pytest

from dutyfree.flights import queries as flights
from dutyfree.functions.flight_json import parse_flight_lines
from dutyfree.operators.reuse import prepare_join_lookup
from dutyfree.session import scoped_settings
from dutyfree.sources import queries as sources
from dutyfree.sources.datasets import read_table
from dutyfree.visits import queries as visits
from tests.compare import explain_plan


def test_delay_report_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, odd_dir
):
    plan = explain_plan(flights.delay_by_airline(spark, odd_dir))
    assert (
        "struct<flight_date:date,airline_code:string,departure_delay:bigint,arrival_delay:bigint>"
        in plan
    )
    assert plan.count("hashpartitioning") == 1 and "partial_avg" in plan


def test_lookup_uses_broadcast_join_when_small_and_skew_join_otherwise(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id)"
    )
    key_counts = skewed_df.groupBy("key").count()
    assert "BroadcastHashJoin" in explain_plan(
        skewed_df.join(prepare_join_lookup(key_counts), "key")
    )

    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with scoped_settings(spark, skew_join_settings):
        joined = skewed_df.join(
            prepare_join_lookup(key_counts, broadcast_bytes=1000), "key"
        )
        assert len(joined.collect()) == 60_000
    assert "SortMergeJoin(skew=true)" in explain_plan(joined)


def test_browse_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "PushedFilters: [IsNull(pid)]" in explain_plan(
        visits.daily_browse_visits(spark, odd_dir)
    )


def test_attribution_scans_archive_once_for_lookup_and_once_for_cart_events(
    spark, odd_dir
):
    assert (
        explain_plan(visits.cart_attribution(spark, odd_dir)).count("ReadSchema") == 2
    )


def test_offset_gaps_query_prunes_payload_column(spark, odd_dir):
    assert "value" not in explain_plan(visits.topic_offset_gaps(spark, odd_dir))


def test_filter_on_parsed_fields_does_not_reparse_json(spark, odd_dir):
    parsed = sources.parse_visit_json(spark, odd_dir)
    visit_parse_count = explain_plan(parsed).count("from_json")
    assert (
        visit_parse_count == 2
    ), "the parse itself, and the full check of unusual texts"
    assert (
        explain_plan(parsed.filter("pid IS NOT NULL AND date_time IS NOT NULL")).count(
            "from_json"
        )
        == visit_parse_count
    )
    flight_parse_count = explain_plan(
        parse_flight_lines(read_table(spark, odd_dir, "flight_lines"))
    ).count("from_json")
    assert (
        flight_parse_count == visit_parse_count + 1
    ), "the same, and a second look at lines with an ill-typed number"
    assert (
        explain_plan(flights.flight_source_reconciliation(spark, odd_dir)).count(
            "from_json"
        )
        == flight_parse_count
    )


@pytest.mark.parametrize(
    "query",
    [flights.worst_routes_per_day, visits.top_cart_products, visits.trending_products],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, odd_dir, query):
    assert "row_number(), 10, Partial" in explain_plan(query(spark, odd_dir))


@pytest.mark.parametrize(
    "query",
    [
        flights.missed_connections,
        flights.airline_delay_against_peers,
        visits.burst_visitors,
        visits.page_transitions,
    ],
)
def test_pairwise_reports_avoid_joins_and_python_udfs(spark, odd_dir, query):
    plan = explain_plan(query(spark, odd_dir))
    assert not any(
        node in plan
        for node in ("Join", "CartesianProduct", "Python", "SinglePartition")
    )
