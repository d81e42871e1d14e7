"""User journey analysis: sessions, page transitions, funnels and attribution.

A gateway or crawler can heavily skew the data toward one IP address, so these transformations never sort
a visitor's full event history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyfree.functions.clock import MICROS_PER_SECOND
from dutyfree.operators.as_of import as_of_self_join
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.random_walks import solve_random_walk
from dutyfree.operators.reuse import materialize
from dutyfree.operators.sequences import with_next_value
from dutyfree.operators.sessions import slot, aggregate_slot_spans, with_session_start
from dutyfree.visits.counts import (
    cart_events,
    event_count_aggs,
    summed_event_count_aggs,
    with_event_date,
)

SESSION_GAP_SECONDS = 1800

_BROWSE, _CART, _EXIT = "browse:", "cart:", "exit"


def visitor_sessions(
    visits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each visitor's events and count browse events, cart events and distinct products per session."""
    events = filter_not_null(visits, "ip_address", "date_time")
    session_keys = ["ip_address", "session_start"]
    spans = aggregate_slot_spans(
        events, "ip_address", "date_time", gap_seconds, *event_count_aggs()
    )
    spans = materialize(with_session_start(spans, "ip_address", gap_seconds))
    session_products = (
        cart_events(events)
        .select("ip_address", slot("date_time", gap_seconds), "pid")
        .distinct()
        .join(spans, ["ip_address", "slot"])
        .select(*session_keys, "pid")
        .distinct()
    )
    return (
        spans.unionByName(session_products, allowMissingColumns=True)
        .groupBy(*session_keys)
        .agg(
            F.max("span_end").alias("session_end"),
            *summed_event_count_aggs(),
            F.count("pid").alias("distinct_products"),
        )
    )


def browse_to_cart_funnel(visits: DataFrame) -> DataFrame:
    """Count visitors per day and type who browsed, added to cart, and converted (added at or after their first browse)."""
    return (
        with_event_date(filter_not_null(visits, "ip_address", "date_time", "type"))
        .groupBy("event_date", "type", "ip_address")
        .agg(
            F.expr("min(date_time) FILTER (WHERE pid IS NULL) AS first_browse"),
            F.expr("max(date_time) FILTER (WHERE pid IS NOT NULL) AS last_cart"),
        )
        .groupBy("event_date", "type")
        .agg(
            F.expr("count(first_browse) AS browsers"),
            F.expr("count(last_cart) AS carters"),
            F.expr("count_if(last_cart >= first_browse) AS converted"),
        )
        .withColumn("conversion_rate", F.try_divide("converted", "browsers"))
    )


def cart_attribution(
    visits: DataFrame, lookback_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Attribute each cart event to the visitor's last listing page view in the lookback window, if any.

    Timestamp ties are broken by category and then type, in ascending order with nulls last.
    """
    events = filter_not_null(visits, "ip_address", "date_time")
    page = F.expr(
        "struct(category IS NULL AS no_category, category, type IS NULL AS no_type, type)"
    )
    return as_of_self_join(
        events, F.isnotnull("pid"), ["ip_address"], "date_time", page, lookback_seconds
    ).selectExpr(
        "ip_address",
        "date_time AS cart_time",
        "pid",
        "match_time AS browse_time",
        "match.category AS browse_category",
        "match.type AS browse_type",
    )


def count_page_transitions(
    visits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count transitions per from_page and to_page. An event with no successor within `gap_seconds` is an exit.

    A page is a type prefixed with `browse:` or `cart:`. Events with the same timestamp are ordered by page.
    """
    page = F.expr(f"concat(if(pid IS NULL, '{_BROWSE}', '{_CART}'), type) AS page")
    micros = F.unix_micros("date_time").alias("micros")
    page_counts = (
        filter_not_null(visits, "ip_address", "date_time", "type")
        .groupBy("ip_address", micros, page)
        .count()
    )
    transitions = with_next_value(
        page_counts,
        "next_page",
        ["ip_address"],
        "micros",
        gap_seconds * MICROS_PER_SECOND,
        "page",
    )
    next_page_sql = f"coalesce(next_page, '{_EXIT}')"
    # A group of n identical events yields n - 1 self-transitions and one transition to the next page.
    return (
        transitions.selectExpr(
            "page AS from_page",
            f"stack(2, page, `count` - 1, {next_page_sql}, 1L) AS (to_page, moves)",
        )
        .filter("moves > 0")
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("move_count"))
    )


def page_transitions(
    visits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each page transition's count and its share of all transitions from the same page."""
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_page"))
    return count_page_transitions(visits, gap_seconds).withColumn(
        "move_share", F.col("move_count") / outgoing_total
    )


def page_cart_probability(
    visits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute the probability that a random walk from each listing page reaches a cart before an exit.

    The walk follows the observed transitions. Self-loops are excluded because they do not affect where it ends.
    """
    transitions = materialize(
        count_page_transitions(visits, gap_seconds).filter(
            f"startswith(from_page, '{_BROWSE}')"
        )
    )
    nodes = (
        transitions.groupBy(F.col("from_page").alias("node"))
        .agg(
            F.expr("sum(move_count) AS browse_count"),
            F.expr("sum(if(to_page != from_page, move_count, 0)) AS leaving"),
            F.expr(
                f"sum(if(startswith(to_page, '{_CART}'), move_count, 0)) AS carting"
            ),
        )
        .withColumn("base", F.expr("carting / leaving"))
    )
    edges = (
        transitions.filter(f"startswith(to_page, '{_BROWSE}') AND to_page != from_page")
        .join(nodes, F.expr("from_page = node"))
        .selectExpr("node", "to_page AS other", "move_count / leaving AS weight")
    )
    return solve_random_walk(nodes, edges).selectExpr(
        f"substring(node, {len(_BROWSE) + 1}) AS type",
        "browse_count",
        "value AS cart_probability",
    )
