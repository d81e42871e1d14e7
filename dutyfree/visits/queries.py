"""Entry points that run each visit report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dutyfree.sources.datasets import read_table
from dutyfree.visits import audience, counts, journeys, products, topic_health


def browse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived listing page views."""
    return counts.browse_events(read_table(spark, data_dir, "visit_archive"))


def cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived add-to-cart events."""
    return counts.cart_events(read_table(spark, data_dir, "visit_archive"))


def daily_browse_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived browse events per day, type, state and category."""
    return counts.daily_browse_visits(read_table(spark, data_dir, "visit_archive"))


def cart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived cart events per category, type and state."""
    return counts.cart_counts(read_table(spark, data_dir, "visit_archive"))


def cart_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-second cart windows over the full archive, with pids as a comma-separated string."""
    return counts.with_pids_as_text(
        counts.cart_window_summary(read_table(spark, data_dir, "visit_archive"))
    )


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's events, starting a new session after more than 30 minutes of inactivity."""
    return journeys.visitor_sessions(read_table(spark, data_dir, "visit_archive"))


def browse_to_cart_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute browse-to-cart conversion per day and type."""
    return journeys.browse_to_cart_funnel(read_table(spark, data_dir, "visit_archive"))


def cart_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each cart event to the last listing page viewed before it (last-touch attribution)."""
    return journeys.cart_attribution(read_table(spark, data_dir, "visit_archive"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and shares between page types, including exits."""
    return journeys.page_transitions(read_table(spark, data_dir, "visit_archive"))


def page_cart_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visit to each listing page leads to a cart event."""
    return journeys.page_cart_probability(read_table(spark, data_dir, "visit_archive"))


def visitor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each day's cohort of new visitors."""
    return audience.visitor_retention_cohorts(
        read_table(spark, data_dir, "visit_archive")
    )


def burst_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with 20 or more events within a minute."""
    return audience.burst_visitors(read_table(spark, data_dir, "visit_archive"))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per day and state."""
    return audience.approx_daily_visitors(read_table(spark, data_dir, "visit_archive"))


def top_cart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by cart events per day and state."""
    return products.top_cart_products(read_table(spark, data_dir, "visit_archive"))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products by increase in cart events over their prior seven-day average."""
    return products.trending_products(read_table(spark, data_dir, "visit_archive"))


def products_carted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in baskets, with their lift."""
    return products.products_carted_together(
        read_table(spark, data_dir, "visit_archive")
    )


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are connected by frequent co-occurrence in baskets."""
    return products.product_affinity_groups(
        read_table(spark, data_dir, "visit_archive")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic."""
    return topic_health.topic_offset_gaps(read_table(spark, data_dir, "visit_messages"))


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between event time and arrival time per hour."""
    return topic_health.message_lateness_profile(
        read_table(spark, data_dir, "visit_messages")
    )
