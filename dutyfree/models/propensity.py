"""Predict the probability that a visitor who browses a product type adds it to their cart the same day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyfree.models.linear import fit_logistic
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.reuse import materialize
from dutyfree.visits.counts import event_count_aggs, with_event_date

# Pseudocount added to each visitor's carted and uncarted counts, so new visitors start at even odds.
PRIOR_CASES = 4

_VISITOR_DAY_KEYS = ["ip_address", "event_date"]


def cart_propensity_model(visits: DataFrame, score_from: date) -> DataFrame:
    """Train on the days before `score_from`, then score each visitor, day and browsed type from that date on.

    The features are the product type and the visitor's add-to-cart log-odds over strictly earlier days.
    """
    examples = materialize(
        with_event_date(filter_not_null(visits, "ip_address", "date_time", "type"))
        .groupBy(*_VISITOR_DAY_KEYS, "type")
        .agg(*event_count_aggs())
        .filter("browse_count > 0")
        .selectExpr(*_VISITOR_DAY_KEYS, "type", "cart_count > 0 AS carted")
    )
    features_df = examples.join(_prior_cart_log_odds(examples), _VISITOR_DAY_KEYS)
    is_training = F.col("event_date") < score_from
    predict = fit_logistic(
        features_df.filter(is_training), ["type", "habit"], "carted", penalty=3
    )
    scored = predict(features_df.filter(~is_training))
    return scored.selectExpr(
        *_VISITOR_DAY_KEYS, "type", "carted", "prediction AS cart_probability"
    )


def _prior_cart_log_odds(examples: DataFrame) -> DataFrame:
    """Compute add-to-cart log-odds over earlier days per visitor and day, rounded so examples can be grouped."""
    history_window = Window.partitionBy("ip_address").orderBy("event_date")
    positives, negatives = (
        F.sum(count_col).over(history_window) - F.col(count_col) + PRIOR_CASES
        for count_col in ("hits", "misses")
    )
    return (
        examples.groupBy(*_VISITOR_DAY_KEYS)
        .agg(
            F.expr("count_if(carted) AS hits"), F.expr("count_if(NOT carted) AS misses")
        )
        .select(
            *_VISITOR_DAY_KEYS, F.round(F.log(positives / negatives), 1).alias("habit")
        )
    )
