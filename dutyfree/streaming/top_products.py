"""Top products by cart events per sliding window. Late events are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutyfree.functions.clock import event_date
from dutyfree.functions.visit_json import parse_visits
from dutyfree.operators.ranking import top_k
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.streaming.runner import DEFAULT_TRIGGER, MicroBatchId, stream_batch_sink
from dutyfree.visits.counts import cart_events, flatten_window

PRODUCT_WINDOWS = TableSpec(
    "product_windows",
    {
        "window_start_time": "timestamp",
        "window_end_time": "timestamp",
        "pid": "int",
        "cart_count": "bigint",
        "window_date": "date",
    },
    ("window_date",),
)
TOP_PRODUCTS = TableSpec(
    "top_products",
    {
        "window_start_time": "timestamp",
        "window_end_time": "timestamp",
        "product_rank": "int",
        "pid": "int",
        "cart_count": "bigint",
        "window_date": "date",
    },
    ("window_date",),
)


def start_sliding_top_products(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    k: int = 5,
) -> StreamingQuery:
    """Maintain the top `k` products by cart events in ten-minute windows that slide every five minutes.

    Counts are stored for all products because a late event can move any of them into the top `k`.
    """
    counts_table = MergeTable(warehouse, PRODUCT_WINDOWS)
    rankings_table = warehouse.table(TOP_PRODUCTS)

    def update_rankings(cart_df: DataFrame, batch_id: MicroBatchId) -> None:
        affected_dates = counts_table.add_counts(
            product_window_counts(cart_df), "cart_count", batch_id.name
        )
        top_products = top_k(
            counts_table.rows_in(affected_dates),
            ["window_start_time"],
            [F.desc("cart_count"), "pid"],
            k,
            "product_rank",
        )
        rankings_table.replace_partitions(top_products)

    return stream_batch_sink(
        cart_events(parse_visits(messages)), update_rankings, checkpoint, trigger
    )


def product_window_counts(cart_df: DataFrame) -> DataFrame:
    """Count cart events per product and sliding window. Each event with a timestamp falls in two windows."""
    grouped = cart_df.groupBy(F.window("date_time", "10 minutes", "5 minutes"), "pid")
    counts = flatten_window(grouped.agg(F.count("*").alias("cart_count")))
    return counts.withColumn("window_date", event_date("window_start_time"))
