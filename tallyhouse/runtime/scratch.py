"""Intermediate results that outlive a lost executor, kept in the folder that spark.checkpoint.dir names."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.folders import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scratch_folders: ContextVar[list[OwnedFolder]] = ContextVar("open_group")


class ScratchGroup:
    """Track the scratch folders this thread creates in a `with` block so they can be deleted before application exit."""

    def __init__(self):
        self._folders: list[OwnedFolder] = []

    def __enter__(self) -> "ScratchGroup":
        self._outer = _active_scratch_folders.set(self._folders)
        return self

    def __exit__(self, *_) -> None:
        _active_scratch_folders.reset(self._outer)

    def release(self) -> None:
        """Delete the tracked folders. DataFrames materialized in them can no longer be read."""
        while self._folders:
            self._folders.pop().remove()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted on application exit or when its `ScratchGroup` is released."""
    folder = _create_scratch_folder(spark)
    folder.remove_at_exit()
    _active_scratch_folders.get([]).append(folder)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so downstream joins are planned with its actual size, not an estimate."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession), df.sparkSession)


@contextmanager
def staged(df: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of a `with` block, optionally reading it back in another session."""
    spark = spark or df.sparkSession
    folder = _create_scratch_folder(spark)
    try:
        yield _write_and_read_back(df, folder.path, spark)
    finally:
        folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse across the writes in a `with` block. Lost cache blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    return OwnedFolder(
        spark, f"{get_shared_folder(spark).rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"
    )


def _write_and_read_back(df: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")
