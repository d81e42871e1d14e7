"""Streaming as-of join of browse events to cart events of the same type that follow shortly after."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutyfree.functions.clock import HOUR_SECONDS, period_number
from dutyfree.operators.as_of import as_of_join
from dutyfree.operators.reuse import cached
from dutyfree.sinks.appending import SETTLED_HOUR, AppendTable, ExpiringKeyedTable
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.streaming.runner import DEFAULT_TRIGGER, MicroBatchId, stream_batch_sink
from dutyfree.visits.counts import browse_events, cart_events
from dutyfree.visits.topic_health import time_bounds, on_time_events

# Maximum time between a browse event and its matching cart event.
MATCH_WINDOW_SECONDS = 600

_JOIN_KEYS = ["ip_address", "type"]
_EVENT = {"ip_address": "string", "type": "string", "date_time": "timestamp"}
_BROWSE = {"message_id": "bigint", **_EVENT}

MATCH_CARTS = TableSpec(
    "match_carts", {**_EVENT, "pid": "int", "epoch_hour": "bigint"}, ("epoch_hour",)
)
MATCHES = TableSpec(
    "browse_cart_matches",
    {**_BROWSE, "cart_time": "timestamp", "pid": "int", SETTLED_HOUR: "bigint"},
    (SETTLED_HOUR,),
)


def start_browse_cart_match(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Match each browse event to the visitor's first cart event of the same type within ten minutes.

    A browse event is written immediately, even if unmatched, and is re-evaluated only when a cart event
    arrives with the same join keys. It is finalized once no earlier match can arrive. A stream-stream join
    would instead pair every browse event of a high-traffic IP address with each of its cart events.
    """
    expiry = F.coalesce(
        F.unix_seconds("cart_time"), F.unix_seconds("date_time") + MATCH_WINDOW_SECONDS
    )
    matches = ExpiringKeyedTable(warehouse, MATCHES, _JOIN_KEYS, expiry)
    carts = AppendTable(warehouse, MATCH_CARTS)

    def match_batch(events: DataFrame, batch: MicroBatchId) -> None:
        with cached(events):
            min_time, max_time, watermark = time_bounds(events)
            if min_time is None:
                return
            new_carts = cart_events(events).withColumn(
                "epoch_hour", period_number("date_time", HOUR_SECONDS)
            )
            carts.load(new_carts.select(*MATCH_CARTS.schema), batch.name)
            # Any match for a new browse event, or for a stored row this batch can affect, falls in this range.
            time_range = min_time, max_time + MATCH_WINDOW_SECONDS
            partition_filter = F.col("epoch_hour").between(
                *(seconds // HOUR_SECONDS for seconds in time_range)
            )
            candidates = carts.read().filter(
                partition_filter & F.unix_seconds("date_time").between(*time_range)
            )

            def rematch(pending: DataFrame) -> DataFrame:
                return match_browses(
                    pending.select(*_BROWSE).union(
                        browse_events(events).select(*_BROWSE)
                    ),
                    candidates,
                )

            matches.update(new_carts, rematch, time_range, watermark, batch.name)

    return stream_batch_sink(
        on_time_events(messages, "message_id", "type", "pid"),
        match_batch,
        checkpoint,
        trigger,
    )


def match_browses(browses: DataFrame, carts: DataFrame) -> DataFrame:
    """Add the cart_time and pid of each browse event's match, breaking timestamp ties by smallest pid."""
    matched = as_of_join(
        browses,
        carts,
        _JOIN_KEYS,
        "date_time",
        F.col("pid"),
        MATCH_WINDOW_SECONDS,
        forward=True,
    )
    return matched.withColumnsRenamed({"match_time": "cart_time", "match": "pid"})
