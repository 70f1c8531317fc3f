"""Working directories and intermediate tables in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet, so they survive executor loss, and Spark plans the
next step from their actual size instead of an estimate.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from watchweir.sources.filesystem import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_open_scope: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = f"file://{tempfile.mkdtemp(prefix='watchweir-')}"
    filesystem, path = hadoop_path(spark, temp_dir)
    filesystem.deleteOnExit(path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a temporary Parquet table and read it back to truncate the lineage.

    The table is deleted when the enclosing :func:`scratch_scope` exits, or at application exit if there is none.
    """
    table = _TempTable(rows)
    if scope := _open_scope.get():
        scope.callback(table.remove)
    return table.rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the ``with`` block on exit. Long-running jobs need this cleanup."""
    with ExitStack() as scope:
        scope.callback(_open_scope.reset, _open_scope.set(scope))
        yield


class IterationState:
    """Checkpointed state of an iterative job. Only the latest checkpoint is kept on disk."""

    def __init__(self) -> None:
        self._step: _TempTable | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` and return the reloaded DataFrame; the previous checkpoint becomes unreadable."""
        previous, self._step = self._step, _TempTable(rows)
        if previous:
            previous.remove()
        return self._step.rows

    def save_and_count(
        self, rows: DataFrame, *conditions: Column
    ) -> tuple[DataFrame, list[int]]:
        """Call :meth:`save` and count the rows matching each condition during the write, avoiding an extra job."""
        observation = Observation()
        count_exprs = [
            count_if(condition).alias(f"count_{i}")
            for i, condition in enumerate(conditions)
        ]
        return self.save(rows.observe(observation, *count_exprs)), list(
            observation.get.values()
        )


class _TempTable:
    """A temporary Parquet table that creates its own directory and is solely responsible for deleting it."""

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        table_dir = new_folder(spark, "intermediate")
        rows.write.parquet(table_dir)
        self._filesystem, self._path = hadoop_path(spark, table_dir)
        self._filesystem.deleteOnExit(self._path)
        self.rows = spark.read.schema(rows.schema).parquet(table_dir)

    def remove(self) -> None:
        self._filesystem.cancelDeleteOnExit(self._path)
        self._filesystem.delete(self._path, True)
