"""K-means clustering of routes by delay distribution and of visitors by category distribution."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dutyfree.functions.flight_fields import LATE_MINUTES, ROUTE_KEYS
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.numbering import with_row_number
from dutyfree.operators.reuse import prepare_join_lookup, materialize
from dutyfree.session import run_concurrently
from dutyfree.visits.counts import browse_events

_DELAY_SHARES = {
    "early_share": "arrival_delay < 0",
    "on_time_share": f"arrival_delay >= 0 AND arrival_delay < {LATE_MINUTES}",
    "late_share": f"arrival_delay >= {LATE_MINUTES} AND arrival_delay < 60",
    "very_late_share": "arrival_delay >= 60",
}


def with_cluster(
    df: DataFrame,
    features: Column,
    output_col: str,
    k: int,
    seeds: Sequence[int] = (1, 2, 3, 4),
) -> DataFrame:
    """Replace the `profile` column with a cluster id in `output_col`. `features` converts the profile to a vector.

    Identical profiles are deduplicated into one weighted point, so the iterations run on far fewer rows.
    A single run can converge to a poor local optimum, so one model is fitted per seed and the lowest-cost one is used.
    """
    df = materialize(df)
    points = materialize(
        df.groupBy("profile")
        .agg(F.count("*").alias("weight"))
        .withColumn("features", features)
    )
    if points.count() <= k:
        assignments = points.select(
            "profile",
            (F.row_number().over(Window.orderBy("profile")) - 1).alias(output_col),
        )
        return df.join(F.broadcast(assignments), "profile").drop("profile")

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            weightCol="weight",
            predictionCol=output_col,
            seed=seed,
            maxIter=100,
            tol=1e-3,
        ).fit(points)

    best_model = min(
        run_concurrently(df.sparkSession, fit, seeds),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(df.withColumn("features", features)).drop(
        "profile", "features"
    )


def route_delay_clusters(flights: DataFrame, k: int = 5) -> DataFrame:
    """Return each route's shares of early, on-time, late and very late arrivals, and its cluster id."""
    shares = (
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in _DELAY_SHARES.items()
    )
    routes = (
        filter_not_null(flights, *ROUTE_KEYS, "arrival_delay")
        .groupBy(*ROUTE_KEYS)
        .agg(*shares)
    )
    route_profiles = routes.withColumn("profile", F.array(*_DELAY_SHARES))
    return with_cluster(
        route_profiles, array_to_vector(F.col("profile")), "cluster_id", k
    )


def visitor_segments(visits: DataFrame, k: int = 8) -> DataFrame:
    """Segment visitors by the distribution of their browse events across categories.

    Each category is a feature. Profiles are sparse, so rare categories add cost only for visitors who browse them.
    """
    counts = materialize(
        filter_not_null(browse_events(visits), "ip_address", "category")
        .groupBy("ip_address", "category")
        .count()
    )
    numbered_categories = with_row_number(
        counts.select("category").distinct(), "number", [], ["category"]
    )
    category_index = prepare_join_lookup(
        numbered_categories.selectExpr("category", "number - 1 AS axis")
    )
    visitors = (
        counts.join(category_index, "category")
        .groupBy("ip_address")
        .agg(
            F.expr("sum(`count`) AS browse_count"),
            F.expr("sort_array(collect_list((axis, `count`))) AS parts"),
        )
        .withColumn(
            "profile",
            F.expr(
                "struct(parts.axis, transform(parts.`count`, n -> n / browse_count) AS share)"
            ),
        )
        .drop("parts")
    )
    return with_cluster(
        visitors,
        _sparse_vector(category_index.count(), "profile.axis", "profile.share"),
        "segment_id",
        k,
    )


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build a sparse vector column by parsing its JSON form, since Spark SQL has no function to construct one."""
    vector_json = F.expr(
        f"to_json(struct(struct(0 AS type, {size} AS size, {indices} AS indices, {values} AS values) v))"
    )
    return F.from_json(vector_json, StructType().add("v", VectorUDT()))["v"]
