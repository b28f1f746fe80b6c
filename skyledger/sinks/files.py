"""Utilities for Hadoop-compatible file systems. Paths are treated literally, never as glob patterns."""

import re

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob characters such as ``[`` and ``*`` so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if there is no such directory."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.isDirectory(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file. Raises ``FileExistsError`` if the target already exists."""
    file_system, path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path):
        raise FileExistsError(f"another writer has already made {target}")
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def remove_own(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or directory. Use only on paths the caller named and created in this run."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.delete(path, True)
