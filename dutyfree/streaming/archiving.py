"""Streaming jobs that persist the topic's visits: raw, validated or deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dutyfree.functions.clock import event_date
from dutyfree.functions.visit_json import (
    flatten_payload,
    parse_visit_json,
    parse_visits,
    rejection_reason,
)
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.reuse import cached
from dutyfree.schemas import MESSAGE, VISIT
from dutyfree.sinks.appending import AppendTable
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.sources.archive import VisitArchive
from dutyfree.streaming.runner import (
    DEFAULT_TRIGGER,
    MicroBatchId,
    preview,
    use_rocksdb_state_store,
    stream_batch_sink,
)
from dutyfree.visits.counts import with_event_date

DEAD_LETTERS = TableSpec(
    "dead_letters",
    {**MESSAGE, "reason": "string", "received_date": "date"},
    ("received_date",),
)
DISTINCT_VISITS = TableSpec(
    "distinct_visits", {**VISIT, "event_date": "date"}, ("event_date",)
)


def start_raw_archive(
    messages: DataFrame,
    archive: VisitArchive,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Archive one visit per message and preview each micro-batch. Malformed messages become all-null rows."""

    def append_batch(visits: DataFrame, batch: MicroBatchId) -> None:
        preview(archive.append_once(visits, batch.name))

    return stream_batch_sink(parse_visits(messages), append_batch, checkpoint, trigger)


def start_dead_letters(
    messages: DataFrame,
    archive: VisitArchive,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Archive valid messages as visits and dead-letter the rest unchanged, with their rejection reason."""
    dead_letters = AppendTable(warehouse, DEAD_LETTERS)

    def route_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
        with cached(batch_df):
            archive.append_once(
                flatten_payload(batch_df.filter("reason IS NULL")), batch.name
            )
            rejected = batch_df.filter("reason IS NOT NULL").withColumn(
                "received_date", event_date("received_at")
            )
            dead_letters.load(rejected.select(*DEAD_LETTERS.schema), batch.name)

    parsed_messages = parse_visit_json(messages).withColumn(
        "reason", rejection_reason()
    )
    return stream_batch_sink(parsed_messages, route_batch, checkpoint, trigger)


def start_visit_dedup(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate visits with a non-null timestamp into a table, no matter how late a duplicate arrives.

    Each visit is looked up by key in the state store, so the table is never read. The state is part
    of the checkpoint and grows with the table.
    """
    table = AppendTable(warehouse, DISTINCT_VISITS)

    def append_batch(visits: DataFrame, batch: MicroBatchId) -> None:
        table.load(with_event_date(visits), batch.name)

    distinct_visits = filter_not_null(
        parse_visits(messages), "date_time"
    ).dropDuplicates()
    with use_rocksdb_state_store(warehouse.spark):
        return stream_batch_sink(
            distinct_visits,
            append_batch,
            checkpoint,
            trigger,
            "append",
            state_partitions,
        )
