"""Task-level file I/O on shared storage, for formats that have no Spark sink."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from flaresight.sources.folders import get_filesystem_and_path, require_new_path

# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3"}


@dataclass(frozen=True)
class SharedFolder:
    """A folder that every executor can access at the same ``uri``."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "SharedFolder":
        """Return the folder at ``path``, resolving the path the same way Spark does."""
        file_system, hadoop_path = get_filesystem_and_path(spark, path)
        scheme, _, rest = (
            file_system.makeQualified(hadoop_path)
            .toUri()
            .toASCIIString()
            .partition(":")
        )
        return cls(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")

    @classmethod
    def new(cls, spark: SparkSession, path: str) -> "SharedFolder":
        """Create the folder, raising an error if the path already exists."""
        require_new_path(spark, path)
        file_system, hadoop_path = get_filesystem_and_path(spark, path)
        file_system.mkdirs(hadoop_path)
        return cls.at(spark, path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a temp file and rename it on success, so failed tasks publish no partial output."""
        file_system, folder = fs.FileSystem.from_uri(self.uri)
        temp_path = f"{folder}/.attempt-{uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        file_system.move(temp_path, f"{folder}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for range reads."""
        file_system, folder = fs.FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{folder}/{name}")

    def map(self, name: str) -> pa.Buffer:
        """Return a file's bytes, memory-mapped if mounted locally and downloaded otherwise."""
        file_system, folder = fs.FileSystem.from_uri(self.uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with pa.memory_map(f"{folder}/{name}") if is_local else self.open(name) as file:
            return file.read_buffer()
