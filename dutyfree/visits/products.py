"""Product analytics on cart events: top products, trends and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.clock import HOUR_SECONDS, period_number
from dutyfree.operators.components import connected_components
from dutyfree.operators.cooccurrence import count_cooccurrences
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.ranking import day_range, top_k
from dutyfree.operators.reuse import prepare_join_lookup, materialize
from dutyfree.visits.counts import with_event_date

# A basket is the set of products that one visitor adds to the cart within one clock hour.
_BASKET_KEYS = ("ip_address", "hour")


def top_cart_products(visits: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by cart events per day and state, with distinct visitor counts."""
    group_keys = ["event_date", "state"]
    product_counts = (
        with_event_date(filter_not_null(visits, "pid", "date_time"))
        .groupBy(*group_keys, "pid")
        .agg(
            F.count("*").alias("cart_count"),
            F.count_distinct("ip_address").alias("visitor_count"),
        )
    )
    top_products = top_k(
        product_counts, group_keys, [F.desc("cart_count"), "pid"], k, "product_rank"
    )
    return top_products.select(
        *group_keys, "product_rank", "pid", "cart_count", "visitor_count"
    )


def trending_products(visits: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` products by increase in cart events over their prior seven-day average."""
    previous_week_count = F.sum("cart_count").over(
        day_range("pid", "event_date", -7, -1)
    )
    trending_df = (
        with_event_date(filter_not_null(visits, "pid", "date_time"))
        .groupBy("event_date", "pid")
        .agg(F.count("*").alias("cart_count"))
        .withColumn("previous_week_count", F.coalesce(previous_week_count, F.lit(0)))
        .withColumn("sevenths", F.expr("7 * cart_count - previous_week_count"))
        .filter("sevenths > 0")
    )
    return top_k(
        trending_df, ["event_date"], [F.desc("sevenths"), "pid"], k, "trend_rank"
    ).selectExpr(
        "event_date",
        "trend_rank",
        "pid",
        "cart_count",
        "previous_week_count",
        "sevenths / 7 AS rise",
    )


def products_carted_together(visits: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their lift."""
    items = _basket_items(visits)
    basket_count = items.select(*_BASKET_KEYS).distinct().count()
    lift = F.expr(
        f"double(pair_baskets) * {basket_count} / (double(baskets_a) * baskets_b)"
    )
    return _product_pairs(items, min_baskets).withColumn("lift", lift)


def product_affinity_groups(
    visits: DataFrame, min_baskets: int = 2, inverse_min_jaccard: int = 10
) -> DataFrame:
    """Group all carted products by connected component of the co-occurrence graph.

    Two products share an edge if they co-occur in at least `min_baskets` baskets and their basket sets have a
    Jaccard similarity of at least 1 / `inverse_min_jaccard`. The group ID is the smallest pid in the group.
    """
    items = _basket_items(visits)
    edges = _product_pairs(items, min_baskets).filter(
        f"pair_baskets * {inverse_min_jaccard} >= baskets_a + baskets_b - pair_baskets"
    )
    components = connected_components(
        edges.selectExpr("pid_a AS a", "pid_b AS b")
    ).withColumnRenamed("node", "pid")
    components_with_size = components.join(
        prepare_join_lookup(components.groupBy("component").count()), "component"
    )
    return (
        items.select("pid")
        .distinct()
        .join(components_with_size, "pid", "left")
        .selectExpr(
            "pid",
            "coalesce(component, pid) AS group_id",
            "coalesce(`count`, 1) AS group_size",
        )
    )


def _basket_items(visits: DataFrame) -> DataFrame:
    cart_df = filter_not_null(visits, "pid", "ip_address", "date_time")
    hour = period_number("date_time", HOUR_SECONDS).alias("hour")
    return materialize(cart_df.select("ip_address", hour, "pid").distinct())


def _product_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    pairs = count_cooccurrences(items, _BASKET_KEYS, "pid", min_baskets)
    return pairs.toDF("pid_a", "pid_b", "pair_baskets", "baskets_a", "baskets_b")
