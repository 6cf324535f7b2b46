"""Hadoop FileSystem operations that PySpark does not expose. The file system is resolved from each path."""

import re

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark resolves it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subfolder names of `path`. Intended for listing a database's tables, not data files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )


def has_glob_match(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether any entry under `path` matches the glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) + "/" + pattern
    )
    return bool(file_system.globStatus(hadoop_path))


class OwnedFolder:
    """A folder created by this run. The library never deletes pre-existing folders."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self.path = path

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
