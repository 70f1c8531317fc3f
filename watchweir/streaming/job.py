"""Base classes for streaming jobs: a shared output and checkpoint directory, and the query lifecycle.

No job sets a watermark. Rows can arrive days late and must still be counted, so state is never
evicted and is kept in RocksDB, off the executor heap.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from watchweir.operators.rows import union_all
from watchweir.sources import filesystem
from watchweir.sources.versioned import KeyedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On local disk, Spark's default checkpoint file manager spawns several processes per file rename, and
# Hadoop already writes a checksum next to each file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class StreamJob(ABC):
    """Base class for a streaming job that owns the output directory ``folder``.

    The checkpoint is stored in the same directory, so batch IDs and outputs stay in sync. Spark may
    replay a micro-batch after a failure, so :meth:`write_batch` must be idempotent and overwrite its
    previous attempt.
    """

    output_mode = "append"
    # Spark config defaults for this job's query; values set on the session take precedence.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the DataFrame whose micro-batches go to :meth:`write_batch`."""
        return union_all(streams)

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"30 seconds"``, or ``availableNow`` if omitted.

        The query can be stopped at any time: an uncommitted batch stays invisible and is replayed.
        """
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _apply_state_defaults(self.spark, self.folder, self.settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/_checkpoint"
            ).start()

    def drain(self, *streams: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()
        return self

    def run_until(
        self,
        stop_requested: threading.Event,
        *streams: DataFrame,
        every: str | None = None,
    ) -> None:
        """Like :meth:`start`, but block until the query terminates or ``stop_requested`` is set."""
        query = self.start(*streams, every=every)
        while not query.awaitTermination(timeout=1):
            if stop_requested.is_set():
                query.stop()


class UpsertJob(StreamJob):
    """A streaming job that upserts into a table with one row per key.

    By default the streaming query is an aggregation, and the groups that a batch updated are upserted.
    """

    output_mode = "update"
    schema: StructType
    keys: Sequence[str]
    # Hash partitions. If the table is much larger than a batch, use several times the keys per batch; set before the first run.
    parts = 64

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/table", self.schema, self.keys, parts=self.parts
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self.table.read()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, however late its duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds the key's state. Each
    Arrow batch is therefore deduplicated first, so that a heavily duplicated key does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


@contextmanager
def _apply_state_defaults(
    spark: SparkSession, folder: str, job_settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply state store and job defaults to unset session configs, so a starting query copies them."""
    defaults = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    defaults |= job_settings
    if filesystem.is_local(spark, folder):
        defaults |= _LOCAL_DISK_SETTINGS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
