"""Folder and small-file utilities for Hadoop-compatible file systems (HDFS, object stores or local disk).

Nothing is overwritten, and only scratch folders are deleted. Output is written to a hidden staging path and then
renamed, so partial output is never visible on file systems with atomic renames. Structured Streaming checkpoints
have the same requirement.
"""

import json
import uuid
from collections.abc import Callable
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class ScratchFolder:
    """A new temporary folder under ``parent``, deleted when it is released or the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = join_path(parent, f"scratch-{uuid.uuid4().hex}")
        self._store, self._made = _file_system(spark, self.path), _hadoop_path(
            spark, self.path
        )
        if not self._store.mkdirs(self._made):
            raise OSError(f"could not create {self.path}")
        self._store.deleteOnExit(self._made)

    def release(self) -> None:
        """Delete the folder and its contents."""
        self._store.delete(self._made, True)
        self._store.cancelDeleteOnExit(self._made)


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or a descendant of it, comparing fully qualified paths."""
    qualified_path, qualified_folder = (
        _file_system(spark, p).makeQualified(_hadoop_path(spark, p))
        for p in (path, folder)
    )
    return join_path(qualified_path.toString(), "").startswith(
        join_path(qualified_folder.toString(), "")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    return _file_system(spark, path).exists(_hadoop_path(spark, path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    if not exists(spark, folder):
        return []
    entries = _file_system(spark, folder).listStatus(_hadoop_path(spark, folder))
    return sorted(entry.getPath().getName() for entry in entries)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(
            f"{path} already exists and is never overwritten; choose another output folder"
        )


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` with the full URI of a hidden staging folder next to ``path``, then rename it to ``path``."""
    require_path_absent(spark, path)
    parent = (
        _file_system(spark, path)
        .makeQualified(_hadoop_path(spark, path))
        .getParent()
        .toString()
    )
    staging_path = join_path(parent, f"_staging-{uuid.uuid4().hex}")
    write(staging_path)
    require_path_absent(spark, path)
    if not _file_system(spark, path).rename(
        _hadoop_path(spark, staging_path), _hadoop_path(spark, path)
    ):
        raise OSError(f"could not rename {staging_path} to {path}")


def write_json_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as a model's settings, to a new file."""
    stream = _file_system(spark, path).create(_hadoop_path(spark, path), False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by :func:`write_json_document`."""
    stream = _file_system(spark, path).open(_hadoop_path(spark, path))
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(str(path))


def _file_system(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
