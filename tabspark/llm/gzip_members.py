"""Files of independently compressed gzip members, which tasks append to and read by byte range.

The folder must be shared by all executors and on a file system that PyArrow supports: file, HDFS, S3, GCS or Azure.
PyArrow takes its credentials from the executors' environment, not from the Hadoop configuration.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 10**9

# Hadoop uses a separate URI scheme for each of its S3 connectors.
_PYARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Higher levels take twice as long and save only a few percent.
_COMPRESSION_LEVEL = 3


class MemberLocation(NamedTuple):
    """The file name and byte range of a gzip member within its folder."""

    file: str
    offset: int
    length: int


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so that Python tasks and Spark resolve it to the same location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(folder))
    return to_pyarrow_uri(
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def to_pyarrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to the scheme that PyArrow uses for the same file system."""
    scheme, rest = uri.split(":", 1)
    return f"{_PYARROW_SCHEMES.get(scheme, scheme)}:{rest}"


class _OpenFile(AbstractContextManager):
    def __init__(self, uri: str) -> None:
        self.file_system, self.folder = FileSystem.from_uri(uri)
        self.name = self.stream = None

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()


class MemberWriter(_OpenFile):
    """Appends gzip members to new files. If ``preamble`` is given, each file starts with ``preamble(file_name)``.

    File names are random, so a retried task never overwrites the files of an earlier attempt. Only the files
    reported by a successful task are part of the output.
    """

    def __init__(
        self, uri: str, suffix: str, preamble: Callable[[str], bytes] | None = None
    ) -> None:
        super().__init__(uri)
        self.suffix, self.preamble = suffix, preamble

    def append(self, content: bytes) -> MemberLocation:
        """Compress and write one member."""
        if self.stream is None or self.stream.tell() >= MAX_FILE_BYTES:
            self._start_file()
        offset = self.stream.tell()
        return MemberLocation(
            self.name,
            offset,
            self.stream.write(gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)),
        )

    def _start_file(self) -> None:
        self.close()
        self.file_system.create_dir(self.folder)
        self.name = f"{uuid.uuid4().hex}{self.suffix}"
        self.stream = self.file_system.open_output_stream(
            f"{self.folder}/{self.name}", compression=None
        )
        if self.preamble:
            self.stream.write(gzip.compress(self.preamble(self.name), mtime=0))


class MemberReader(_OpenFile):
    """Reads gzip members by byte range, keeping the most recently used file open."""

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Read and decompress one member, verifying its checksum."""
        if file != self.name:
            self.close()
            self.name, self.stream = file, self.file_system.open_input_file(
                f"{self.folder}/{file}"
            )
        return gzip.decompress(self.stream.read_at(length, offset))
