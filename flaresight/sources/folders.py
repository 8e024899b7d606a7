"""Directory operations for any file system in the cluster's Hadoop configuration."""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_FINISHED"


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_new_path(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"The output path already exists: {path}")


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(("_", "."))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not is_hidden(name))


def read_leading_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a non-hidden, non-empty file at or under ``path``.

    Listing stops at the first such file. Returns empty bytes if there is none.
    """
    fs, hadoop_path = get_filesystem_and_path(spark, path)

    def iter_visible_children(directory) -> Iterator:
        statuses = fs.listStatusIterator(directory)
        while statuses.hasNext():
            if not is_hidden((status := statuses.next()).getPath().getName()):
                yield status

    def iter_nonempty_files(statuses: Iterable) -> Iterator:
        for status in statuses:
            if status.isDirectory():
                yield from iter_nonempty_files(iter_visible_children(status.getPath()))
            elif status.getLen():
                yield status.getPath()

    if not (matches := fs.globStatus(hadoop_path)):
        raise FileNotFoundError(f"The input path does not exist: {path}")
    if (file_path := next(iter_nonempty_files(matches), None)) is None:
        return b""
    with closing(fs.open(file_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def write_marker_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a marker file as a single newline-terminated line."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(f"{text}\n".encode())


def read_marker_file(spark: SparkSession, path: str) -> str | None:
    """Return the text written by :func:`write_marker_file`, or None if missing or incomplete."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        text = bytes(stream.readAllBytes()).decode()
    return text[:-1] if text.endswith("\n") else None


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`publish` has finished moving all files into ``path``."""
    return exists(spark, f"{path}/{COMPLETION_MARKER}")


def _staging_path(path: str, name: str) -> str:
    """Return the staging path, hidden from readers, for a write attempt or manifest of ``path``."""
    parent_dir, basename = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent_dir, "_staging", basename.replace("=", "-"), name)


def _move_remaining_files(fs, source, target) -> None:
    """Move files from ``source`` that are not yet in ``target``, resuming any interrupted move."""
    if not fs.exists(source):
        return
    if not fs.exists(target):
        if not fs.rename(source, target):
            raise OSError(f"Could not rename {source} to {target}")
    elif fs.getFileStatus(source).isDirectory():
        for status in fs.listStatus(source):
            _move_remaining_files(
                fs, status.getPath(), target.suffix(f"/{status.getPath().getName()}")
            )


def finish_commit(spark: SparkSession, path: str) -> bool:
    """Move a committed attempt's files into ``path``. Return False if no attempt is committed."""
    if (attempt_id := read_marker_file(spark, _staging_path(path, "manifest"))) is None:
        return False
    _move_remaining_files(
        *get_filesystem_and_path(spark, _staging_path(path, attempt_id)),
        get_filesystem_and_path(spark, path)[1],
    )
    write_marker_file(spark, f"{path}/{COMPLETION_MARKER}", attempt_id)
    return True


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], object]) -> bool:
    """Write the directory ``path`` exactly once. Return False if an earlier run committed it.

    ``write_fn`` writes to a hidden staging directory, which is committed by recording its attempt
    ID in a manifest. A run that fails before the commit is redone from scratch. The files are then
    moved into place and a completion marker is written. A run that fails mid-move, which can happen
    where rename is a file-by-file copy, leaves no marker, and the next run moves the remaining
    files. Atomic renames are therefore not required.
    """
    if is_published(spark, path) or finish_commit(spark, path):
        return False
    if exists(spark, path):
        raise FileExistsError(f"{path} exists but is not a finished output")
    attempt_id = uuid4().hex
    write_fn(_staging_path(path, attempt_id))
    write_marker_file(spark, _staging_path(path, "manifest"), attempt_id)
    return finish_commit(spark, path)
