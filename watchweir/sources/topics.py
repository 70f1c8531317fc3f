"""Backends for publishing and consuming messages: Kafka or a folder of Parquet files.

Both return the columns of ``schemas.MESSAGE_SCHEMA``, so every job runs on either backend.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from watchweir.schemas import MESSAGE_SCHEMA, TOPIC_NAMES
from watchweir.sources import filesystem
from watchweir.sources.folders import row_index_in_partition
from watchweir.sources.tables import stream_parquet

# Partition IDs reserved per publish; assumes no write uses more tasks than this.
_PARTITIONS_PER_PUBLISH = 10_000_000
# Micro-batches read whole files and tasks read whole row groups, so keep both small regardless of producer volume.
_SEGMENT_OPTIONS = {"maxRecordsPerFile": 100_000, "parquet.block.size": 4 * 1024 * 1024}


class TopicStore(ABC):
    """A set of append-only topics."""

    @property
    def is_observable(self) -> bool:
        """Whether :meth:`publish` is guaranteed to complete an ``Observation`` covering all of its messages.

        Connectors that evaluate rows outside the write's query plan do not, so ``Observation.get`` would block forever.
        """
        return False

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` to its ``topic``, without a message key."""

    @abstractmethod
    def read(
        self, spark: SparkSession, topics: Sequence[str] = TOPIC_NAMES
    ) -> DataFrame:
        """Read all messages published so far as a batch."""

    @abstractmethod
    def subscribe(
        self, spark: SparkSession, topics: Sequence[str] = TOPIC_NAMES
    ) -> DataFrame:
        """Read the topics as a single stream, starting from the earliest offsets."""

    def stream_publisher(
        self, messages: DataFrame, checkpoint: str
    ) -> DataStreamWriter:
        """Return an unstarted stream writer that publishes messages with at-least-once delivery."""
        writer = messages.writeStream.foreachBatch(lambda batch, _: self.publish(batch))
        return writer.option("checkpointLocation", checkpoint)


@dataclass(frozen=True)
class KafkaTopics(TopicStore):
    """A topic store backed by Kafka ``brokers`` (``host:port,...``). Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, for example ``kafka.security.protocol`` or ``maxOffsetsPerTrigger``.
    """

    brokers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        messages.select("topic", "value").write.format("kafka").options(
            **self.producer_options()
        ).save()

    def read(
        self, spark: SparkSession, topics: Sequence[str] = TOPIC_NAMES
    ) -> DataFrame:
        return from_kafka_rows(
            spark.read.format("kafka")
            .options(**self.consumer_options(spark, topics))
            .load()
        )

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str] = TOPIC_NAMES
    ) -> DataFrame:
        return from_kafka_rows(
            spark.readStream.format("kafka")
            .options(**self.consumer_options(spark, topics))
            .load()
        )

    def producer_options(self) -> dict[str, str]:
        """Return the connector's write options."""
        return {"kafka.bootstrap.servers": self.brokers, **self.options}

    def consumer_options(
        self, spark: SparkSession, topics: Sequence[str]
    ) -> dict[str, str]:
        """Return the connector's read options, which cap micro-batch size and split large partitions across cores."""
        num_cores = spark.sparkContext.defaultParallelism
        return {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "minPartitions": str(num_cores),
            "maxOffsetsPerTrigger": str(num_cores * 250_000),
            **self.producer_options(),
        }


@dataclass(frozen=True)
class FolderTopics(TopicStore):
    """A topic store backed by a folder of Parquet files. Supports only one producer at a time."""

    folder: str

    @property
    def is_observable(self) -> bool:
        # A subclass that overrides publish() may evaluate only some of the messages, or none.
        return type(self).publish is FolderTopics.publish

    def publish(self, messages: DataFrame) -> None:
        first_partition_id = self._reserve_partitions(messages.sparkSession)
        # Each write task gets a new partition ID, so (partition, offset) pairs are unique without a shuffle.
        messages.select(
            "topic",
            (spark_partition_id().cast("long") + first_partition_id).alias(
                "partition_id"
            ),
            row_index_in_partition().alias("msg_offset"),
            current_timestamp().alias("broker_time"),
            col("value").cast("binary"),
        ).write.options(**_SEGMENT_OPTIONS).mode("append").parquet(self.folder)

    def read(
        self, spark: SparkSession, topics: Sequence[str] = TOPIC_NAMES
    ) -> DataFrame:
        return filter_by_topics(
            spark.read.schema(MESSAGE_SCHEMA).parquet(self.folder), topics
        )

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str] = TOPIC_NAMES
    ) -> DataFrame:
        filesystem.make_folder(spark, self.folder)
        return filter_by_topics(
            stream_parquet(spark, self.folder, MESSAGE_SCHEMA), topics
        )

    def _reserve_partitions(self, spark: SparkSession) -> int:
        """Reserve partition IDs and return the first. A folder with no counter (e.g. a copied log) is scanned once."""
        counter_path = f"{self.folder}/_next_partition"
        first_id = filesystem.read_small_file(spark, counter_path)
        if not first_id and filesystem.exists(spark, self.folder):
            first_id = (
                spark.read.schema(MESSAGE_SCHEMA)
                .parquet(self.folder)
                .agg(F.max("partition_id") + 1)
                .first()[0]
            )
        first_id = int(first_id or 0)
        filesystem.write_small_file(
            spark, counter_path, str(first_id + _PARTITIONS_PER_PUBLISH)
        )
        return first_id


def filter_by_topics(
    messages: DataFrame, topics: Sequence[str] = TOPIC_NAMES
) -> DataFrame:
    """Return the messages that belong to the given topics."""
    return messages.filter(col("topic").isin(*topics))


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return kafka_df.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_time"),
        "value",
    )
