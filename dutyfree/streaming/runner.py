"""Helpers for starting streaming queries: triggers, checkpoints and foreachBatch handlers."""

from collections.abc import Callable
from concurrent.futures import Future
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dutyfree.session import scoped_settings

# A trigger is either an interval such as "30 seconds" or AVAILABLE_NOW, which processes all available data and stops.
AVAILABLE_NOW = "available-now"
DEFAULT_TRIGGER = "60 seconds"

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class MicroBatchId(NamedTuple):
    """Micro-batch identifier that is stable across replays and unique across checkpoints."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"batch-{self.stream_id}-{self.number:08d}"


def stream_batch_sink(
    stream: DataFrame,
    handler: Callable[[DataFrame, MicroBatchId], object],
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch. The last batch may be replayed after a restart.

    `state_partitions` sets the number of state store partitions and defaults to the session's shuffle partitions.
    It is fixed for the lifetime of the checkpoint. Shuffles in the handler always use the session's setting.
    """
    stream_id: Future[str] = Future()
    # Spark disables AQE for stateful streams, but the handler runs batch queries, which can still use it.
    batch_settings = {
        key: stream.sparkSession.conf.get(key)
        for key in (_AQE_ENABLED_KEY, _SHUFFLE_PARTITIONS_KEY)
    }

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with scoped_settings(batch_df.sparkSession, batch_settings):
            handler(batch_df, MicroBatchId(stream_id.result(), batch_number))

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(mode)
    query = _start_query(
        stream.sparkSession, writer, checkpoint, trigger, state_partitions
    )
    stream_id.set_result(query.id)
    return query


def stream_console_sink(
    stream: DataFrame,
    checkpoint: str,
    trigger: str = "0 seconds",
    mode: str = "complete",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that prints its output to the console on every trigger, for manual inspection."""
    writer = (
        stream.writeStream.format("console").option("truncate", False).outputMode(mode)
    )
    return _start_query(
        stream.sparkSession, writer, checkpoint, trigger, state_partitions
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store with changelog checkpointing for queries started in this context."""
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    settings = {
        "providerClass": provider,
        "rocksdb.changelogCheckpointing.enabled": "true",
    }
    return scoped_settings(
        spark,
        {
            f"spark.sql.streaming.stateStore.{key}": value
            for key, value in settings.items()
        },
    )


def preview(df: DataFrame, n: int = 10) -> None:
    """Print up to `n` rows without truncation."""
    df.show(n, truncate=False)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str,
    state_partitions: int | None,
) -> StreamingQuery:
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    with scoped_settings(
        spark,
        {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {},
    ):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs)
            .start()
        )
