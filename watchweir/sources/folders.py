"""Distributed file listing, manifest generation and writing for export folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_count,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from watchweir.operators.rows import union_all
from watchweir.sources import filesystem, task_files
from watchweir.sources.pieces import cut_at_line_ends
from watchweir.sources.tables import file_stream_options
from watchweir.sources.task_files import Framing, OutputSpec
from watchweir.workspace import materialize

ROWS_PER_FILE = 100_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_MIB = 1024 * 1024
_IN_PROGRESS_MARKER = "_watchweir_unfinished"
# Metadata and temporary paths written by Spark, Hadoop and this library. All other files are treated as data.
_METADATA_PATH_PATTERN = (
    r"(?:\A|/)(?:_watchweir_|_temporary/|_SUCCESS\z|\.[^/]+\.crc\z)"
)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files, including empty ones, as ``(path, file_name, modified_at, size_bytes)``.

    ``file_name`` is relative to ``folder``. Evaluation fails if the folder contains an incomplete export.
    """
    root = filesystem.qualify_path(spark, folder)
    schema = from_arrow_schema(task_files.LISTING_SCHEMA)
    root_df = (
        spark.range(1, numPartitions=1)
        .select(lit(root).alias("path"), lit(True).alias("is_folder"))
        .to(schema)
    )
    entries = root_df.mapInArrow(
        partial(task_files.list_folders, recursive=False), schema
    )
    files = entries.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        partial(task_files.list_folders, recursive=True), schema
    )
    name = _relative_path(col("path"), root)
    export_error = raise_error(
        concat(lit("An export is being written or was stopped, as shown by "), "path")
    )
    is_data = when(
        name.endswith(_IN_PROGRESS_MARKER) & ~name.contains("_watchweir_replaced/"),
        export_error,
    ).otherwise(~col("is_folder") & ~name.rlike(_METADATA_PATH_PATTERN))
    return files.where(is_data).select(
        "path", name.alias("file_name"), "modified_at", "size_bytes"
    )


def stream_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream incoming files with the same columns as :func:`list_folder`.

    Spark's file source skips empty files and names that start with ``_`` or ``.``. Writers rely on
    this to keep a file from being picked up before it is complete.
    """
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).options(
        **file_stream_options(spark)
    )
    return reader.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "path",
        _relative_path(col("path"), filesystem.qualify_path(spark, folder)).alias(
            "file_name"
        ),
        col("modificationTime").alias("modified_at"),
        col("length").alias("size_bytes"),
    )


def filter_by_format(files: DataFrame, file_format: str) -> DataFrame:
    """Return the files with the extension ``.<file_format>``."""
    return files.where(col("file_name").endswith(f".{file_format}"))


def file_manifest(files: DataFrame) -> DataFrame:
    """Compute each file's size and line count from whole files or chunks. LF, CRLF and a lone CR each end a line."""
    content = col("content")
    has_unterminated_line = (
        (content != "") & ~content.endswith("\n") & ~content.endswith("\r")
    )
    line_count = F.sum(
        regexp_count(content, lit(r"\r\n?|\n")) + has_unterminated_line.cast("long")
    )
    size = F.sum(octet_length(content))
    metrics = [
        size.alias("size_bytes"),
        (size / _MIB).alias("size_mib"),
        line_count.alias("line_count"),
    ]
    return files.groupBy("file_name").agg(*metrics).orderBy("file_name")


def folder_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute :func:`file_manifest` for a folder, reading in chunks to support files of any size."""
    return file_manifest(cut_at_line_ends(list_folder(spark, folder)))


def row_index_in_partition() -> Column:
    """Return a row's zero-based index in its partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


@contextmanager
def unfinished_export(spark: SparkSession, folder: str) -> Iterator[None]:
    """Write an in-progress marker to ``folder`` and remove it only if the ``with`` block succeeds."""
    filesystem.write_small_file(spark, f"{folder}/{_IN_PROGRESS_MARKER}", "")
    yield
    fs, marker_path = filesystem.hadoop_path(spark, f"{folder}/{_IN_PROGRESS_MARKER}")
    fs.delete(marker_path, False)


class MultiFormatWriter:
    """A writer that exports ``rows`` in multiple formats in a single pass."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._formats: list[tuple[OutputSpec, Column, int, dict[str, str]]] = []

    def add(
        self,
        output: OutputSpec,
        text: Column,
        rows_per_file: int,
        static_files: dict[str, str],
    ) -> None:
        """Register ``output`` as the target for each row's ``text``. All formats use the lowest ``rows_per_file``."""
        self._formats.append((output, text, rows_per_file, static_files))

    def run(self) -> DataFrame:
        """Write the files and return their ``(path, size_bytes)``."""
        spark = self.rows.sparkSession
        observation = Observation()
        outputs, text_columns, row_limits, static_files_per_output = zip(
            *sorted(self._formats, key=itemgetter(0))
        )
        write_partition = partial(
            task_files.write_files, outputs=outputs, rows_per_file=min(row_limits)
        )
        columns = [
            text.alias(output.extension) for output, text in zip(outputs, text_columns)
        ]
        files = self.rows.select(columns).mapInArrow(
            write_partition, "path string, size_bytes long"
        )
        with ExitStack() as stack:
            for output in outputs:
                stack.enter_context(unfinished_export(spark, output.folder))
            manifests = [
                materialize(files.observe(observation, count("*").alias("files")))
            ]
            for output, static_files in zip(outputs, static_files_per_output):
                if not static_files and not observation.get["files"]:
                    static_files = {
                        f"empty.{output.extension}": output.framing.when_empty
                    }
                for name, text in static_files.items():
                    file_info = filesystem.write_small_file(
                        spark, f"{output.folder}/{name}", text
                    )
                    manifests.append(
                        spark.range(1, numPartitions=1)
                        .select(*map(lit, file_info))
                        .toDF(*files.columns)
                    )
        return union_all(manifests)


def write_text_files(
    rows: DataFrame,
    folder: str,
    file_format: str,
    rows_per_file: int,
    framing: Framing,
    static_files: dict[str, str] | None = None,
    text: Column | None = None,
    shared_writer: MultiFormatWriter | None = None,
) -> DataFrame | None:
    """Write each row's ``text`` to ``<folder>/<file_format>/*.<file_format>`` and return ``(path, size_bytes)``.

    ``text`` defaults to the first column. Each task streams its rows into files and assigns their final
    names, so no sort or shuffle is needed. ``static_files`` maps extra file names to short contents;
    without any, an empty input produces one file containing ``framing.when_empty``. A previous export
    in the same format is first moved to ``<folder>/_watchweir_replaced/``.

    With ``shared_writer``, return ``None``: the files are written and listed when that writer runs.
    """
    if shared_writer and shared_writer.rows is not rows:
        raise ValueError("Only writers of the same table can share a pass")
    spark = rows.sparkSession
    path = filesystem.qualify_path(
        spark, filesystem.reserve_output_path(spark, folder, file_format)
    )
    if filesystem.exists(spark, path):
        filesystem.make_folder(spark, f"{folder}/_watchweir_replaced")
        filesystem.rename(
            spark,
            path,
            f"{folder}/_watchweir_replaced/{file_format}-{uuid.uuid4().hex}",
        )
    writer = shared_writer or MultiFormatWriter(rows)
    writer.add(
        OutputSpec(path, file_format, framing),
        rows[0] if text is None else text,
        rows_per_file,
        static_files or {},
    )
    return None if shared_writer else writer.run()


def _relative_path(path: Column, root: str) -> Column:
    return substr(path, lit(len(root.rstrip("/")) + 2))
