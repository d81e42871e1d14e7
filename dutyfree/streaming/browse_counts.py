"""Streaming daily browse counts. Events are counted by event date, no matter how late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dutyfree.functions.visit_json import parse_visits
from dutyfree.plans.rollups import BROWSE_COUNT, BROWSE_VISITS
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.sources.archive import VisitArchive
from dutyfree.streaming.runner import DEFAULT_TRIGGER, MicroBatchId, stream_batch_sink
from dutyfree.visits.counts import daily_browse_visits

LIVE_BROWSE_VISITS = TableSpec("live_browse_visits", BROWSE_COUNT, ("event_date",))


def start_daily_browse_counts(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain daily browse counts directly from the topic, without an intermediate archive."""
    table = MergeTable(warehouse, LIVE_BROWSE_VISITS)

    def update_counts(visits: DataFrame, batch: MicroBatchId) -> None:
        table.add_counts(daily_browse_visits(visits), "visit_count", batch.name)

    return stream_batch_sink(parse_visits(messages), update_counts, checkpoint, trigger)


def start_topic_to_rollup(
    messages: DataFrame,
    archive: VisitArchive,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Archive the topic and keep the warehouse's daily browse counts consistent with the archive.

    An empty table is backfilled once from the archive. After that, only the files of each new
    micro-batch are read, and their counts are added to the daily totals. While running, this job must be
    the only writer to the archive and the table; `visit_rollup_job` may recompute the counts while it is stopped.
    """
    table = MergeTable(warehouse, BROWSE_VISITS)
    table.fill_if_new(daily_browse_visits(archive.read()))

    def archive_and_count(visits: DataFrame, batch: MicroBatchId) -> None:
        archived = archive.append_once(visits, batch.name)
        table.add_counts(daily_browse_visits(archived), "visit_count", batch.name)

    return stream_batch_sink(
        parse_visits(messages), archive_and_count, checkpoint, trigger
    )
