"""Lightweight metadata operations on the file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from datetime import UTC, datetime
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|_temporary|\.spark-staging-.*|.+=.*")
_SPARK_MARKER_PATTERN = re.compile(
    r"_SUCCESS|_(common_)?metadata|_(started|committed)_[0-9]+|\..*\.crc"
)


class FileEntry(NamedTuple):
    path: str
    name: str
    size: int
    modified_at: datetime


def is_hidden_data_file(name: str) -> bool:
    """Return whether Spark's readers skip this file name even though it is not a Spark marker file."""
    return is_ignored_by_spark(name) and not _SPARK_MARKER_PATTERN.fullmatch(name)


def is_ignored_by_spark(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def get_arrow_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and the path within it, given a path from ``qualify_path``."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def open_in_task(path: str) -> pa.NativeFile:
    fs, fs_path = get_arrow_filesystem(path)
    return fs.open_input_file(fs_path)


def tasks_can_open(spark: SparkSession, path: str) -> bool:
    """Return whether Python tasks can read this file system directly. Some are only accessible to Spark's readers."""
    try:
        fs, fs_path = get_arrow_filesystem(qualify_path(spark, path))
        fs.get_file_info(fs_path)
    except (pa.ArrowException, OSError):
        return False
    return True


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a percent-encoded URI with the scheme and authority that Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, like ``get_full_uri`` but without percent-encoding."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist. Intended for small folders."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Escape ``path`` if it exists as a literal path, because Spark treats every path as a glob pattern."""
    return _escape_glob(path) if exists(spark, path) else path


def glob_files(spark: SparkSession, pattern: str) -> list[FileEntry]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)

    def to_file_entry(status: Any) -> FileEntry:
        path = status.getPath()
        modified_at = datetime.fromtimestamp(status.getModificationTime() / 1e3, UTC)
        return FileEntry(path.toString(), path.getName(), status.getLen(), modified_at)

    return [
        to_file_entry(status)
        for status in fs.globStatus(hadoop_path) or ()
        if status.isFile()
    ]


def list_partition_folders(
    spark: SparkSession, pattern: str, depth: int = 1
) -> list[tuple[int, str]]:
    """Recursively list the depth and glob-escaped path of each ``name=value`` partition folder under ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, child_glob := f"{pattern.rstrip('/')}/*=*"
    )
    folders = [
        status.getPath().toString()
        for status in fs.globStatus(hadoop_path) or ()
        if status.isDirectory()
    ]
    return [(depth, _escape_glob(path)) for path in folders] + (
        list_partition_folders(spark, child_glob, depth + 1) if folders else []
    )


def list_hidden_files(
    spark: SparkSession, pattern: str
) -> list[tuple[list[str], FileEntry]]:
    """Return (partition folder names, file) pairs for the data files under ``pattern`` that Spark skips as hidden."""
    folder, _, name = pattern.rstrip("/").rpartition("/")
    globs = [(0, f"{folder or '.'}/[_.]{name}" if name.startswith("*") else pattern)]
    globs += [
        (depth, f"{parent}/[_.]*")
        for depth, parent in [(0, pattern), *list_partition_folders(spark, pattern)]
    ]
    hidden_files = [
        (depth, entry)
        for depth, glob in globs
        for entry in glob_files(spark, glob)
        if is_hidden_data_file(entry.name)
    ]
    return [
        (entry.path.split("/")[-1 - depth : -1], entry) for depth, entry in hidden_files
    ]


def list_empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return paths of zero-byte files that match ``pattern`` or are in a matching table, excluding Spark markers."""
    empty_paths = []
    for glob in (
        pattern,
        f"{pattern}/*",
        *[f"{folder}/*" for _, folder in list_partition_folders(spark, pattern)],
    ):
        fs, hadoop_path = _resolve_hadoop_path(spark, glob)
        empty_paths += [
            status.getPath()
            for status in fs.globStatus(hadoop_path) or ()
            if not status.getLen() and status.isFile()
        ]
    return [
        path.toString()
        for path in empty_paths
        if not _SPARK_MARKER_PATTERN.fullmatch(path.getName())
    ]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` unless ``path`` is missing, empty or holds complete or partial Spark output."""
    if not exists(spark, f"{path}/_SUCCESS"):
        unexpected = [
            name
            for name in list_child_names(spark, path)
            if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
        ]
        if unexpected:
            raise FileExistsError(
                f"{path} holds {unexpected[:3]}, which is no earlier result; choose another place."
            )


class TemporaryFolder:
    """A new, uniquely named folder under ``parent`` that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/tidyloom-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a progress marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
