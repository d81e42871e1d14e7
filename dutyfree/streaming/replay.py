"""Replay captured messages in micro-batches based on their original arrival times."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from dutyfree import storage
from dutyfree.functions.clock import period_number
from dutyfree.sources.topic import FolderTopic


def replay_by_arrival_time(
    messages: DataFrame, topic: FolderTopic, period_seconds: int
) -> Iterator[int]:
    """Publish messages to the topic one received_at period at a time, yielding each period number.

    The rows a watermark drops depend on batch boundaries, so run the job after each yield for an accurate replay.
    """
    spark = messages.sparkSession
    staging_dir = f"{topic.path}/_waiting"
    bucketed_df = messages.withColumn(
        "period", period_number("received_at", period_seconds)
    )
    bucketed_df.write.partitionBy("period").parquet(staging_dir)
    partition_dirs = [
        name
        for name in storage.list_names(spark, staging_dir)
        if name.startswith("period=")
    ]
    for period in sorted(int(name.partition("=")[2]) for name in partition_dirs):
        storage.move(
            spark, f"{staging_dir}/period={period}", f"{topic.path}/period-{period}"
        )
        yield period
