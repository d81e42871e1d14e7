"""The visit topic, backed by Kafka or by a folder of Parquet files with the same message schema."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from dutyfree import storage
from dutyfree.schemas import MESSAGE, to_ddl
from dutyfree.sinks.files import write_once
from dutyfree.sources.files import WATCH_OPTIONS


class Topic(Protocol):
    """A message log that jobs read as a stream and append to."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with the MESSAGE schema."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's `value` column as a message without a key."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the session's classpath.

    `options` are passed to the connector, e.g. credentials or maxOffsetsPerTrigger.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, min_partitions: int) -> dict[str, str]:
        """Build the source options. The defaults skip missing offsets and split large partitions across tasks."""
        defaults = {
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(min_partitions),
        }
        return {
            **defaults,
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        options = {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        messages.select("value").write.format("kafka").options(**options).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the MESSAGE schema, deriving message_id from the partition and offset."""
    return records.selectExpr(
        "shiftleft(bigint(`partition`), 48) + `offset` AS message_id",
        "bigint(`partition`) AS partition_no",
        "`offset` AS partition_offset",
        "`timestamp` AS received_at",
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a single Parquet file or a folder tree, such as a dump of a real topic.

    Published messages have no ID, partition or offset, as there is no broker to assign them.
    `options` are passed to Spark's file source, e.g. maxFilesPerTrigger.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        storage.make_folder(spark, self.path)
        # Pass the path as a glob, because the file source otherwise rejects a path to a single file.
        parent, _, name = storage.qualify_path(spark, self.path).rpartition("/")
        reader = spark.readStream.schema(to_ddl(MESSAGE)).options(
            **{**WATCH_OPTIONS, **self.options}
        )
        return reader.parquet(f"{parent}/{{{name}}}")

    def publish(self, messages: DataFrame) -> None:
        timestamped = messages.selectExpr(
            "current_timestamp() AS received_at", "binary(value) AS value"
        )
        write_once(timestamped, self.path, f"published-{uuid.uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch DataFrame."""
        return spark.read.schema(to_ddl(MESSAGE)).parquet(
            self.path, recursiveFileLookup=True
        )
