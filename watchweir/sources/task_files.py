"""Executor-side file listing, reading and writing using Arrow file systems.

Spark's text formats skip names that start with ``_`` or ``.``, strip a leading BOM (U+FEFF) and generate
their own output file names. Exports and archives must preserve names and contents exactly, so their
tasks open the files directly.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
# Maximum length of a boundary pattern match.
BOUNDARY_BYTES = 1024

_SEARCH_BYTES = 65_536
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Framing(NamedTuple):
    """A file's header, row separator and footer, plus its content when there are no rows."""

    opening: str
    separator: str
    closing: str
    when_empty: str = ""


class OutputSpec(NamedTuple):
    """The output folder, file extension and framing for one text column."""

    folder: str
    extension: str
    framing: Framing


def list_folders(
    batches: Iterable[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each folder row in ``LISTING_SCHEMA`` batches into its entries, passing file rows through."""
    fs_cache = _FileSystemCache()
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(LISTING_SCHEMA)
        for folder in batch["path"].filter(batch["is_folder"]).to_pylist():
            filesystem, fs_path = fs_cache.locate(folder)
            root = folder.removesuffix(fs_path)
            # A running job may remove its temporary sub-folders at any moment.
            selector = fs.FileSelector(
                fs_path, recursive=recursive, allow_not_found=recursive
            )
            for infos in batched(filesystem.get_file_info(selector), 10_000):
                rows = [
                    (
                        root + info.path,
                        info.type == fs.FileType.Directory,
                        info.size,
                        info.mtime,
                    )
                    for info in infos
                ]
                yield pa.record_batch(list(map(list, zip(*rows))), LISTING_SCHEMA)


def read_ranges(
    batches: Iterable[pa.RecordBatch], boundary: bytes | None, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read each ``path`` from ``offset`` to ``end`` into a ``content`` column, in batches of about ``batch_bytes``.

    With a ``boundary`` pattern, ``end`` and any nonzero ``offset`` first advance to the end of the next
    match. If no match starts within a range, its bytes are read as part of the preceding range.
    """
    fs_cache = _FileSystemCache()
    pattern = boundary and re.compile(boundary)
    for batch in batches:
        chunks, buffered_bytes = [], 0
        for index, (path, start, end) in enumerate(
            zip(*batch.select(["path", "offset", "end"]).to_pydict().values())
        ):
            filesystem, fs_path = fs_cache.locate(path)
            with filesystem.open_input_file(fs_path) as file:
                if pattern and start:
                    start = _find_boundary_end(file, pattern, start, end)
                if start is not None:
                    if pattern:
                        end = (
                            _find_boundary_end(file, pattern, end, file.size())
                            or file.size()
                        )
                    chunks.append(
                        (index, start, file.read_at(max(end - start, 0), start))
                    )
                    buffered_bytes += end - start
            if chunks and (buffered_bytes >= batch_bytes or index == len(batch) - 1):
                indices, offsets, contents = map(list, zip(*chunks))
                aligned = batch.take(indices).set_column(
                    batch.schema.names.index("offset"), "offset", pa.array(offsets)
                )
                yield aligned.append_column("content", pa.array(contents, pa.binary()))
                chunks, buffered_bytes = [], 0


def write_files(
    batches: Iterable[pa.RecordBatch], outputs: Sequence[OutputSpec], rows_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Write each text column of a partition to its output, yielding each file's ``path`` and ``size_bytes``.

    File names (``part-<partition>-<n>.<extension>``) are deterministic per partition, so a retried task
    overwrites the files from its previous attempt.
    """
    partition_id = TaskContext.get().partitionId()
    framings = [output.framing for output in outputs]
    for file_index, file_batches in groupby(
        _split_batches_by_file(batches, rows_per_file), itemgetter(0)
    ):
        paths = [
            f"{output.folder}/part-{partition_id:07d}-{file_index:04d}.{output.extension}"
            for output in outputs
        ]
        sizes = _write_columns(
            paths, (batch.columns for _, batch in file_batches), framings
        )
        yield pa.record_batch({"path": paths, "size_bytes": sizes})


def write_file(path: str, chunks: Iterable[pa.Array], framing: Framing) -> int:
    """Stream non-empty string arrays into one file, commit it atomically and return its size."""
    [size] = _write_columns([path], ([texts] for texts in chunks), [framing])
    return size


def _write_columns(
    paths: Sequence[str],
    chunks: Iterable[Sequence[pa.Array]],
    framings: Sequence[Framing],
) -> list[int]:
    """Stream each column of the chunks into a separate file and return the file sizes."""
    with ExitStack() as stack:
        files = [stack.enter_context(_open_atomic_output(path)) for path in paths]
        for chunk_index, columns in enumerate(chunks):
            for file, texts, framing in zip(files, columns, framings, strict=True):
                list_array = pa.LargeListArray.from_arrays([0, len(texts)], texts)
                file.write(
                    (framing.separator if chunk_index else framing.opening).encode()
                )
                file.write(
                    pc.binary_join(
                        list_array, pa.scalar(framing.separator, texts.type)
                    )[0].as_buffer()
                )
        for file, framing in zip(files, framings):
            file.write(framing.closing.encode())
        return [file.tell() for file in files]


@contextmanager
def _open_atomic_output(path: str) -> Iterator[pa.NativeFile]:
    filesystem, fs_path = _FileSystemCache().locate(path)
    # Object store uploads are visible only once complete; elsewhere, write to a temporary file and rename it.
    needs_rename = filesystem.type_name in ("local", "hdfs")
    write_path = (
        f"{fs_path.rpartition('/')[0]}/_watchweir_{uuid.uuid4().hex}"
        if needs_rename
        else fs_path
    )
    with filesystem.open_output_stream(write_path, compression=None) as file:
        yield file
    if needs_rename:
        filesystem.move(write_path, fs_path)


class _FileSystemCache(dict):
    """A cache of the file systems opened by a task, keyed by root URI."""

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
        scheme, authority, uri_path = re.fullmatch(
            r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", path
        ).groups("")
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self:
            self[root] = fs.FileSystem.from_uri(root)
        filesystem, prefix = self[root]
        return filesystem, prefix.rstrip("/") + uri_path


def _find_boundary_end(
    file: pa.NativeFile, pattern: re.Pattern, start: int, end: int
) -> int | None:
    """Return the end offset of the first match that starts in ``[start, end)``, or ``None`` if there is none."""
    for offset in range(start, min(end, file.size()), _SEARCH_BYTES):
        match = pattern.search(file.read_at(_SEARCH_BYTES + BOUNDARY_BYTES, offset))
        if match and match.start() < min(_SEARCH_BYTES, end - offset):
            return offset + match.end()
    return None


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], rows_per_file: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    total_rows = 0
    for batch in batches:
        while len(batch):
            file_index, rows_in_file = divmod(total_rows, rows_per_file)
            chunk = batch[: rows_per_file - rows_in_file]
            batch = batch[rows_per_file - rows_in_file :]
            yield file_index, chunk
            total_rows += len(chunk)
