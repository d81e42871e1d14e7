"""Track the topic's heavy hitters (most frequent IP addresses) in a fixed-size summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutyfree.functions.visit_json import parse_visits
from dutyfree.operators.frequent_items import frequent_items, shrink_summary
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.reuse import cached
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.streaming.runner import DEFAULT_TRIGGER, MicroBatchId, stream_batch_sink

# With 4,000 counters, the estimation error is below 0.025% of the total message count.
NUM_COUNTERS = 4000

# A summary's error bound depends on its number of counters, so the table is partitioned by that number.
HEAVY_VISITORS = TableSpec(
    "heavy_visitors",
    {"ip_address": "string", "count": "bigint", "counters": "int"},
    ("counters",),
)


def start_heavy_visitors(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    counters: int = NUM_COUNTERS,
) -> StreamingQuery:
    """Merge each micro-batch's exact counts into the summary, then prune it to `counters` IP addresses."""
    table = MergeTable(warehouse, HEAVY_VISITORS)
    partitions = [str(counters)]

    def update_summary(visits: DataFrame, batch: MicroBatchId) -> None:
        increments = visits.select("ip_address", F.lit(1).alias("count"))
        combined = table.rows_in(partitions).drop("counters").unionByName(increments)
        with cached(
            combined.groupBy("ip_address").agg(F.sum("count").alias("count"))
        ) as counts:
            summary = shrink_summary(counts, "ip_address", counters)
            table.rewrite(
                summary.withColumn("counters", F.lit(counters)), partitions, batch.name
            )

    return stream_batch_sink(
        filter_not_null(parse_visits(messages), "ip_address"),
        update_summary,
        checkpoint,
        trigger,
    )


def heavy_visitors(
    warehouse: Warehouse, one_in: int = 1000, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return every IP address that sent at least 1/`one_in` of all messages.

    The result may include false positives just below the threshold.
    """
    summary = warehouse.table(HEAVY_VISITORS).read_where("counters", [str(counters)])
    return frequent_items(summary, "ip_address", counters, one_in)
