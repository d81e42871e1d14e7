"""Browse and cart event aggregations shared by the batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.clock import event_date

CART_GROUP = ("category", "type", "state")
WINDOW_BOUNDS = ("window_start_time", "window_end_time")
CART_WINDOW_SECONDS = 30
CART_WINDOW = f"{CART_WINDOW_SECONDS} seconds"


def browse_events(visits: DataFrame) -> DataFrame:
    """Return listing page views, which are visits with a null product ID."""
    return visits.filter("pid IS NULL")


def cart_events(visits: DataFrame) -> DataFrame:
    """Return add-to-cart events, which are visits with a product ID."""
    return visits.filter("pid IS NOT NULL")


def event_count_aggs() -> list[Column]:
    """Return the aggregate expressions for browse_count and cart_count."""
    return [
        F.expr("count_if(pid IS NULL) AS browse_count"),
        F.expr("count(pid) AS cart_count"),
    ]


def summed_event_count_aggs() -> list[Column]:
    """Return aggregate expressions that sum the partial counts from event_count_aggs."""
    return [
        F.expr("sum(browse_count) AS browse_count"),
        F.expr("sum(cart_count) AS cart_count"),
    ]


def with_event_date(visits: DataFrame) -> DataFrame:
    return visits.withColumn("event_date", event_date())


def raw_log_count(visits: DataFrame) -> DataFrame:
    """Return the visit count as a single-row DataFrame."""
    return visits.agg(F.count("*").alias("row_count"))


def daily_browse_visits(visits: DataFrame) -> DataFrame:
    """Count browse events per day, type, state and category. Events without a timestamp get a null event_date."""
    grouped = with_event_date(browse_events(visits)).groupBy(
        "event_date", "type", "state", "category"
    )
    return grouped.agg(F.count("*").alias("visit_count"))


def cart_counts(visits: DataFrame) -> DataFrame:
    """Count cart events per category, type and state."""
    return cart_events(visits).groupBy(*CART_GROUP).count()


def flatten_window(df: DataFrame) -> DataFrame:
    """Flatten the `window` struct into leading window_start_time and window_end_time columns."""
    other_columns = (f"`{column}`" for column in df.columns if column != "window")
    return df.selectExpr(
        "window.start AS window_start_time",
        "window.end AS window_end_time",
        *other_columns,
    )


def cart_window_counts(
    visits: DataFrame, duration: str = CART_WINDOW, *extra_keys: str
) -> DataFrame:
    """Count cart events per epoch-aligned window, group and product. Events without a timestamp are dropped.

    Pre-aggregating by product keeps shuffles and streaming state small regardless of a window's event volume.
    """
    grouped = cart_events(visits).groupBy(
        F.window("date_time", duration), *CART_GROUP, "pid", *extra_keys
    )
    return flatten_window(grouped.count())


def collect_window_products(counts: DataFrame) -> DataFrame:
    """Roll up cart_window_counts to one row per window and group, with a sorted pid array that keeps duplicates."""
    sorted_counts_sql = "sort_array(collect_list(struct(pid, `count`)))"
    return counts.groupBy(*WINDOW_BOUNDS, *CART_GROUP).agg(
        F.expr(
            f"flatten(transform({sorted_counts_sql}, run -> array_repeat(run.pid, int(run.`count`)))) AS pids_incart"
        ),
        F.sum("count").alias("product_count"),
    )


def cart_window_summary(visits: DataFrame, duration: str = CART_WINDOW) -> DataFrame:
    """Return the products added to carts and their count per window, category, type and state."""
    return collect_window_products(cart_window_counts(visits, duration))


def with_pids_as_text(summary_df: DataFrame) -> DataFrame:
    """Convert pids_incart to a comma-separated string for consumers that do not support arrays."""
    return summary_df.withColumn(
        "pids_incart", F.expr("array_join(CAST(pids_incart AS array<string>), ',')")
    )
