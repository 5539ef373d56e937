"""Path and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path with its scheme. The catalog and readers resolve relative paths differently."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return (
        [status.getPath().getName() for status in file_system.listStatus(hadoop_path)]
        if file_system.exists(hadoop_path)
        else []
    )


@dataclass
class NewFolder:
    name: str
    path: str
    kept: bool = False


@contextmanager
def new_folder(
    spark: SparkSession, parent: str, prefix: str = ""
) -> Iterator[NewFolder]:
    """Create a uniquely named directory under ``parent`` and delete it on exit unless ``kept`` is set."""
    name = f"{prefix}{uuid.uuid4().hex}"
    folder = NewFolder(name, f"{parent}/{name}")
    file_system, hadoop_path = _get_file_system_and_path(spark, folder.path)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        if not folder.kept:
            file_system.delete(hadoop_path, True)


def _get_file_system_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
