"""Versioned Parquet tables with idempotent writes.

Each version is one directory and is visible only once Spark has written its ``_SUCCESS`` marker. A
restarted job or a replayed micro-batch overwrites the same version instead of appending to it.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from watchweir.operators.joins import lookup_join
from watchweir.operators.rows import empty_dataframe
from watchweir.schemas import BOOLEAN, LONG, extend_schema
from watchweir.sources import filesystem

DELETED_COLUMN = "_deleted"


class AppendTable:
    """An append-only table that is the union of its committed versions."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def path(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.folder}/version={version}"

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return filesystem.exists(self.spark, f"{self.path(version)}/_SUCCESS")

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        markers = filesystem.glob(self.spark, f"{self.folder}/version=*/_SUCCESS")
        return sorted(
            int(marker.path.split("/")[-2].removeprefix("version="))
            for marker in markers
        )

    def next_version(self, start: int) -> int:
        """Return the version after the consecutive ones from ``start``, using binary search instead of a listing."""
        bound = 1
        while self.has(start + bound - 1):
            bound *= 2
        return start + bisect_left(
            range(bound),
            True,
            bound // 2,
            bound - 1,
            key=lambda i: not self.has(start + i),
        )

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a version, overwriting any previous attempt."""
        writer = df.select(*self.schema.names).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self.path(version))

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        paths = [
            self.path(version)
            for version in (self.versions() if versions is None else versions)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each version holds only changed rows, which reads merge with the latest snapshot. Snapshots are
    hash-partitioned by key into ``parts`` partitions. Every ``snapshot_every`` versions, the changed
    partitions are rewritten, and a small index maps each partition to the snapshot that holds it. A
    table must always be opened with the same number of partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 50,
        parts: int = 64,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.parts = parts
        self._changes = AppendTable(
            spark,
            f"{folder}/changes",
            extend_schema(schema, _version=LONG, **{DELETED_COLUMN: BOOLEAN}),
        )
        self._snapshots = f"{folder}/snapshots"
        self._written: set[str] = set()

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return self._changes.has(version)

    def last_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if the table was never written."""
        return max(self._changes.versions(), default=None)

    def seed(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the initial snapshot; a no-op if the table already exists."""
        if self.last_version() is None:
            self._write_snapshot(df, version, {})
            self.upsert(empty_dataframe(self.spark, self.schema), version)

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert one changed row per key; a row whose optional ``_deleted`` column is true deletes its key.

        ``version`` must follow or replay the latest version. Each new snapshot triggers deletion of
        the :meth:`obsolete_folders` that this instance wrote.
        """
        if not self.has(version - 1) and (latest := self.last_version()) not in (
            None,
            version,
        ):
            raise ValueError(
                f"Version {version} does not follow version {latest} in {self._changes.folder}"
            )
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes_df.columns else lit(False)
        )
        self._changes.write(
            changes_df.withColumns(
                {"_version": lit(version).cast("long"), DELETED_COLUMN: is_deleted}
            ),
            version,
        )
        self._written.add(self._changes.path(version))
        index, versions = self._layers(version + 1)
        if len(versions) >= self.snapshot_every:
            changed_parts = self.parts_of(self._changes.read(versions))
            unchanged_index = {
                part: snapshot
                for part, snapshot in (index or {}).items()
                if part not in changed_parts
            }
            self._write_snapshot(
                self.read(version + 1, changed_parts), version, unchanged_index
            )
            for path in self._written.intersection(self.obsolete_folders()):
                fs, hadoop_path = filesystem.hadoop_path(self.spark, path)
                fs.delete(hadoop_path, True)
                self._written.remove(path)

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the keys in ``df`` hash to."""
        return {part for (part,) in df.select(self._part()).distinct().collect()}

    def read(
        self, before: int | None = None, parts: set[int] | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to version ``before``, optionally pruned to ``parts``."""
        index, versions = self._layers(before)
        partition_filter = lit(True) if parts is None else self._part().isin(parts)
        if index is None:
            base_df = self._present(
                self._changes.read(versions[:1]).filter(partition_filter)
            )
            versions = versions[1:]
        elif paths := [
            self._part_path(snapshot, part)
            for part, snapshot in index.items()
            if parts is None or part in parts
        ]:
            base_df = self.spark.read.schema(self.schema).parquet(*paths)
        else:
            base_df = empty_dataframe(self.spark, self.schema)
        if not versions:
            return base_df
        changes_df = self._changes.read(versions).filter(partition_filter)
        unchanged_df = lookup_join(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        if len(versions) > 1:
            changes_df = (
                changes_df.groupBy(*self.keys)
                .agg(max_by(struct("*"), "_version").alias("row"))
                .select("row.*")
            )
        return unchanged_df.unionByName(self._present(changes_df))

    def obsolete_folders(self) -> list[str]:
        """List directories a retention job can expire: those not needed to read or replay the latest version."""
        latest = self.last_version()
        index, delta_versions = self._layers(latest)
        if index is None:
            return []
        snapshot = latest - len(delta_versions) - 1
        change_paths = [
            self._changes.path(version)
            for version in self._changes.versions()
            if version < snapshot
        ]
        old_parts = [
            (version, part)
            for version, part in self._stored_parts("*")
            if version < snapshot
        ]
        return change_paths + [
            self._part_path(version, part)
            for version, part in old_parts
            if index.get(part) != version
        ]

    def _layers(self, before: int | None) -> tuple[dict[int, int] | None, list[int]]:
        """Return the latest snapshot's index and the versions after it, without listing the full history."""
        version = (self.last_version() or 0) if before is None else before - 1
        delta_versions: list[int] = []
        while self.has(version):
            if index_json := filesystem.read_small_file(
                self.spark, self._index_path(version)
            ):
                return dict(json.loads(index_json)), delta_versions
            delta_versions.insert(0, version)
            version -= 1
        return None, delta_versions

    def _write_snapshot(
        self, df: DataFrame, version: int, unchanged_index: dict[int, int]
    ) -> None:
        partitioned_df = df.select(
            *self.schema.names, self._part().alias("_part")
        ).hint("rebalance", "_part")
        partitioned_df.write.mode("overwrite").partitionBy("_part").parquet(
            f"{self._snapshots}/version={version}"
        )
        written_parts = self._stored_parts(str(version))
        self._written.update(self._part_path(*entry) for entry in written_parts)
        index = unchanged_index | {part: version for _, part in written_parts}
        filesystem.write_small_file(
            self.spark, self._index_path(version), json.dumps(sorted(index.items()))
        )

    def _stored_parts(self, version_glob: str) -> list[tuple[int, ...]]:
        """Return ``(version, part)`` for each partition of the snapshots matching ``version_glob``."""
        folders = filesystem.glob(
            self.spark, f"{self._snapshots}/version={version_glob}/_part=*"
        )
        return [
            tuple(int(name.partition("=")[2]) for name in folder.path.split("/")[-2:])
            for folder in folders
        ]

    def _part(self) -> Column:
        typed_keys = [col(key).cast(self.schema[key].dataType) for key in self.keys]
        return pmod(xxhash64(*typed_keys), lit(self.parts))

    def _part_path(self, version: int, part: int) -> str:
        return f"{self._snapshots}/version={version}/_part={part}"

    def _index_path(self, version: int) -> str:
        return f"{self._snapshots}/version={version}/_index.json"

    def _present(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~col(DELETED_COLUMN)).select(*self.schema.names)
