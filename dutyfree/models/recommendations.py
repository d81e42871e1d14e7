"""Popularity-based product recommendations, learned from all visitors' cart events.

Each product belongs to two groups (the `shelf` column): its most frequent type and the global group of
all products. The model weights a type by how many of its products the visitor has carted, and the global
group by a fixed prior. Within a group, a product's probability is proportional to its popularity
(the `fans` column), the number of visitors who have carted it.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.operators.keys import filter_not_null, join_null_safe
from dutyfree.operators.numbering import with_row_number
from dutyfree.operators.ranking import top_k
from dutyfree.operators.reuse import prepare_join_lookup, materialize
from dutyfree.visits.counts import with_event_date

# The global group has the same weight as a type from which the visitor has carted this many products.
GLOBAL_PRIOR_WEIGHT = 5


def product_recommendations(
    visits: DataFrame, cutoff_date: date, k: int = 10
) -> DataFrame:
    """Return the top k products not yet carted for each visitor with a cart event before `cutoff_date`."""
    cart_events = with_event_date(
        filter_not_null(visits, "pid", "ip_address", "date_time")
    ).filter(F.col("event_date") < cutoff_date)
    interactions = materialize(
        cart_events.groupBy("ip_address", "pid").agg(F.max("type").alias("type"))
    )
    already_carted = interactions.select(
        "ip_address", "pid", F.lit(True).alias("is_owned")
    )
    new_products = (
        _score_candidates(interactions, k)
        .unionByName(already_carted, allowMissingColumns=True)
        .groupBy("ip_address", "pid")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter("is_owned IS NULL")
    )
    top_products = top_k(
        new_products, ["ip_address"], [F.desc("score"), "pid"], k, "product_rank"
    )
    return top_products.select("ip_address", "product_rank", "pid", "score")


def _score_candidates(interactions: DataFrame, k: int) -> DataFrame:
    """Score enough top-ranked products in each of a visitor's groups to include k they have not carted.

    Lower-ranked products cannot outscore these, so the top k is exact without scoring every product.
    """
    products = prepare_join_lookup(
        interactions.groupBy("pid", "type")
        .count()
        .groupBy("pid")
        .agg(
            F.expr("coalesce(max_by(type, (`count`, type)), '') AS type"),
            F.sum("count").alias("fans"),
        )
    )
    candidate_ranks = (
        _expand_with_global_group(interactions.drop("type").join(products, "pid"))
        .groupBy("ip_address", "shelf")
        .agg(F.count("*").alias("own"))
        .withColumn("place", F.expr(f"explode(sequence(1, own + {k}))"))
    )
    score_expr = (
        f"{GLOBAL_PRIOR_WEIGHT} * shop_share + if(shelf IS NULL, 0, own * shelf_share)"
    )
    candidates = join_null_safe(
        candidate_ranks,
        prepare_join_lookup(_rank_by_popularity(products)),
        ["shelf", "place"],
    )
    return candidates.selectExpr("ip_address", "pid", f"{score_expr} AS score")


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Rank products by descending popularity in both their groups, with their group and global popularity shares."""
    expanded = _expand_with_global_group(products)
    group_totals = prepare_join_lookup(
        expanded.groupBy("shelf").agg(F.sum("fans").alias("shelf_fans"))
    )
    global_total = group_totals.agg(F.max("shelf_fans")).scalar()
    ranked = with_row_number(expanded, "place", ["shelf"], [F.desc("fans"), "pid"])
    return join_null_safe(ranked, group_totals, ["shelf"]).select(
        "shelf",
        "place",
        "pid",
        F.expr("fans / shelf_fans AS shelf_share"),
        (F.col("fans") / global_total).alias("shop_share"),
    )


def _expand_with_global_group(products: DataFrame) -> DataFrame:
    """Emit each row once for its type and once for the global group, where `shelf` is null."""
    return products.withColumn("shelf", F.expr("explode(array(type, NULL))"))
