"""Streaming sessionization of visitor events that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutyfree.operators.reuse import cached
from dutyfree.operators.sessions import aggregate_slot_spans, with_session_start
from dutyfree.sinks.appending import NEVER_EXPIRES, SETTLED_HOUR, ExpiringKeyedTable
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.streaming.runner import DEFAULT_TRIGGER, MicroBatchId, stream_batch_sink
from dutyfree.visits.counts import event_count_aggs, summed_event_count_aggs
from dutyfree.visits.journeys import SESSION_GAP_SECONDS
from dutyfree.visits.topic_health import time_bounds, on_time_events

SESSIONS = TableSpec(
    "visitor_sessions",
    {
        "ip_address": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "browse_count": "bigint",
        "cart_count": "bigint",
        SETTLED_HOUR: "bigint",
    },
    (SETTLED_HOUR,),
)


def start_visitor_sessions(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain a table of open and closed sessions. An event that falls between two sessions may merge them.

    Each batch recomputes only the open sessions of the visitors it contains. Closed sessions are written once.
    """
    table = ExpiringKeyedTable(
        warehouse,
        SESSIONS,
        ["ip_address"],
        F.unix_seconds("session_end") + SESSION_GAP_SECONDS,
    )

    def update_sessions(events: DataFrame, batch_id: MicroBatchId) -> None:
        with cached(events):
            min_event_time, _, watermark = time_bounds(events)
            if min_event_time is not None:
                spans = aggregate_slot_spans(
                    events,
                    "ip_address",
                    "date_time",
                    SESSION_GAP_SECONDS,
                    *event_count_aggs()
                )
                table.update(
                    events,
                    partial(_merge_sessions, spans),
                    (min_event_time, NEVER_EXPIRES),
                    watermark,
                    batch_id.name,
                )

    return stream_batch_sink(
        on_time_events(messages, "pid"), update_sessions, checkpoint, trigger
    )


def _merge_sessions(spans: DataFrame, sessions: DataFrame) -> DataFrame:
    session_spans = sessions.withColumnsRenamed(
        {"session_start": "span_start", "session_end": "span_end"}
    )
    return (
        with_session_start(
            spans.drop("slot").unionByName(session_spans),
            "ip_address",
            SESSION_GAP_SECONDS,
        )
        .groupBy("ip_address", "session_start")
        .agg(F.max("span_end").alias("session_end"), *summed_event_count_aggs())
    )
