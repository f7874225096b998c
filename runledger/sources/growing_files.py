"""A streaming source that tails text files. Spark's file source reads each file only once and misses appends.

The stream offset records the end of the last complete line in each file. Each trigger lists the folder and
inspects only the ends of changed files; the executors read the appended bytes in splits.
"""

from __future__ import annotations

import hashlib
import io
import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SPLIT_BYTES = 32 * 2**20

_FINGERPRINT_BYTES = 64 * 2**10
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst", ".zip")

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stream_appended_lines(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Stream each complete ``line`` in the folder once, with its ``log_file`` and the start byte of its ``split``.

    A file that was truncated, or modified in the first or last 64 KiB already read, is reread from split 0; an empty
    file yields a null line. Hidden and compressed files are skipped. The folder is accessed through ``pyarrow.fs``.
    """
    spark.dataSource.register(_FileTailDataSource)
    # Without this, an availableNow run stops after replaying an interrupted batch. Spark reads it after the query starts.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    location = folder if ":/" in folder else os.path.abspath(folder)
    return (
        spark.readStream.format(_FileTailDataSource.name())
        .options(folder=location, split_bytes=split_bytes)
        .load()
    )


@dataclass
class _FileSplit(InputPartition):
    """An input partition covering the lines that start in the byte range ``[start, end)``."""

    path: str
    start: int
    end: int


class _FileTailDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "runledger_growing_files"

    def schema(self) -> str:
        return "log_file string, split long, line binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _FileTailStreamReader(
            self.options["folder"], int(self.options["split_bytes"])
        )


class _FileTailStreamReader(DataSourceStreamReader):
    def __init__(self, folder: str, split_bytes: int) -> None:
        self._system, self._root = fs.FileSystem.from_uri(folder)
        self._split_bytes = split_bytes
        self._marks: dict[tuple, list] = {}
        # Format file paths the same way as Spark's built-in sources.
        uri = urlsplit(folder)
        self._prefix = f"{uri.scheme}://{uri.netloc}" if uri.netloc else "file:"
        self._bucket = "" if self._root.startswith("/") else uri.netloc

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Return, per file, the end of its last complete line and the fingerprint of the content up to that point."""
        entries = self._system.get_file_info(
            fs.FileSelector(self._root, recursive=True)
        )
        versions = sorted(
            (entry.path, entry.size, entry.mtime_ns)
            for entry in entries
            if self._is_log(entry)
        )
        self._marks = {
            version: self._marks.get(version) or self._mark(version[0])
            for version in versions
        }
        return {path: offset for (path, *_), offset in self._marks.items()}

    def partitions(self, start: dict, end: dict) -> list[_FileSplit]:
        splits = []
        for path, offset in end.items():
            prev_offset = start.get(path)
            # Defer a file to the next trigger if it was rewritten after its offset was recorded.
            if offset != prev_offset and self._mark(path, offset[0]) == offset:
                start_byte = (
                    prev_offset[0]
                    if prev_offset
                    and prev_offset[0] <= offset[0]
                    and self._mark(path, prev_offset[0]) == prev_offset
                    else 0
                )
                split_starts = range(start_byte, max(offset[0], 1), self._split_bytes)
                splits += (
                    _FileSplit(path, pos, min(pos + self._split_bytes, offset[0]))
                    for pos in split_starts
                )
        return splits

    def read(self, split: _FileSplit | None) -> Iterator[pa.RecordBatch]:
        if split is None:
            return
        with io.BufferedReader(self._system.open_input_file(split.path)) as file:
            if split.start:
                file.seek(split.start - 1)
                file.readline()
            content = file.read(max(split.end - file.tell(), 0))
            if content and not content.endswith(b"\n"):
                content += file.readline()
        lines = [line.removesuffix(b"\r") for line in content.split(b"\n")[:-1]] or [
            None
        ]
        yield pa.record_batch(
            {
                "log_file": pa.repeat(
                    self._prefix + split.path.removeprefix(self._bucket), len(lines)
                ),
                "split": pa.repeat(split.start, len(lines)),
                "line": pa.array(lines, pa.binary()),
            }
        )

    def commit(self, end: dict) -> None:
        """Do nothing: the log writer owns the files, so there is nothing to clean up."""

    def _is_log(self, entry: fs.FileInfo) -> bool:
        is_hidden = any(
            name.startswith((".", "_"))
            for name in entry.path.removeprefix(self._root).split("/")
        )
        return (
            entry.is_file
            and not is_hidden
            and not entry.path.endswith(_COMPRESSED_SUFFIXES)
        )

    def _mark(self, path: str, end: int | None = None) -> list:
        """Return ``[position, fingerprint]`` at ``end``, by default after the last complete line. Missing files count as empty."""
        try:
            file = self._system.open_input_file(path)
        except FileNotFoundError:
            file = pa.BufferReader(b"")
        with file:
            end = _find_last_line_end(file) if end is None else min(end, file.size())
            return [end, _compute_fingerprint(file, end)]


def _find_last_line_end(file: pa.NativeFile) -> int:
    for end in range(file.size(), 0, -_FINGERPRINT_BYTES):
        start = max(end - _FINGERPRINT_BYTES, 0)
        if (newline_index := file.read_at(end - start, start).rfind(b"\n")) >= 0:
            return start + newline_index + 1
    return 0


def _compute_fingerprint(file: pa.NativeFile, end: int) -> str:
    size = min(end, _FINGERPRINT_BYTES)
    return hashlib.sha256(
        file.read_at(size, 0) + file.read_at(size, end - size)
    ).hexdigest()[:32]
