"""Distributed listing, reading and copying of a directory tree, exposed as DataFrames.

Spark's built-in file sources skip empty files and names that start with '_' or '.', omit directories, and
hold the whole listing on the driver. A landing zone needs every entry listed and may have billions of them.
"""

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    decode,
    encode,
    explode,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    split,
)

from tallyhouse.operators.partitioning import distribute_work
from tallyhouse.runtime.folders import exists, qualify_path
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.workers import flat_map_rows, register_pickle_by_value

register_pickle_by_value(__name__)

# Number of entries a task examines under each assigned directory. Listing a directory counts as `_LISTING_COST` entries.
WALK_BUDGET = 10_000
_LISTING_COST = 12
# Text files larger than this are split across tasks.
SPLIT_BYTES = 16 << 20
# Target bytes per task. Opening a file counts as `OPEN_COST_BYTES`.
TASK_BYTES = 128 << 20
OPEN_COST_BYTES = 16 << 10

_BLOCK_BYTES = 1 << 20
_ENTRY_SCHEMA = "folder string, name string, is_dir boolean, length bigint, modified timestamp_ntz, pending boolean"


@dataclass(frozen=True)
class FileArea:
    """A directory tree on a mounted file system, HDFS or an object store. Paths are relative to `root`.

    Files copied into a store have the copy time as their modification time. To override it, set `times` to the path
    of a Parquet dataset with each file's `folder`, `name` and original timestamp (`landed`).
    """

    file_system: fs.FileSystem
    root: str
    times: str | None = None

    def path(self, *parts: str) -> str:
        return _join_path(self.root, *parts)

    def entries(self, folder: str) -> Iterator[tuple[str, bool, fs.FileInfo | None]]:
        """Yield `(name, is_dir, info)` for each entry in a folder. `info` is None if it would need an extra stat call."""
        path = self.path(folder)
        if not isinstance(self.file_system, fs.LocalFileSystem):
            for info in self.file_system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                yield info.base_name, info.type == fs.FileType.Directory, info
        elif os.path.isdir(path):
            with os.scandir(path) as dir_entries:
                for entry in dir_entries:
                    if entry.is_dir(follow_symlinks=False) or entry.is_file():
                        yield entry.name, entry.is_dir(), None

    def size_and_time(
        self, folder: str, name: str, info: fs.FileInfo | None = None
    ) -> tuple[int | None, int | None]:
        """Return an entry's size in bytes and modification time in epoch microseconds."""
        info = info or self.file_system.get_file_info(self.path(folder, name))
        return info.size, None if info.mtime_ns is None else info.mtime_ns // 1000


def open_area(spark: SparkSession, path: str | FileArea) -> FileArea:
    """Return a `FileArea` rooted at `path`, resolved as Spark would resolve it. A `FileArea` is returned unchanged."""
    if isinstance(path, FileArea):
        return path
    if not exists(spark, path):
        raise FileNotFoundError(path)
    scheme, _, location = qualify_path(spark, path).partition(":")
    if scheme == "file":
        return FileArea(fs.LocalFileSystem(), location)
    return FileArea(
        *fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
        )
    )


def list_area(
    spark: SparkSession,
    area: FileArea,
    folder: str = "",
    recursive: bool = False,
    walk_budget: int = WALK_BUDGET,
) -> DataFrame:
    """Return a snapshot of a folder's files and directories: `folder`, `name`, `is_dir`, `length`, `modified` (UTC).

    Only enumerating a single directory cannot be parallelized. Once a task exhausts `walk_budget`, it marks the
    remaining entries as pending, and later tasks list those directories and stat those files.
    """

    def scan_entry(parent: str, name: str, is_dir: bool) -> Iterable[tuple]:
        if is_dir:
            return _walk(area, _join_path(parent, name), recursive, walk_budget)
        return [(parent, name, False, *area.size_and_time(parent, name), False)]

    pending = spark.range(1, numPartitions=1).select(
        lit("").alias("folder"), lit(folder).alias("name"), lit(True)
    )
    listings = [materialize(flat_map_rows(pending, scan_entry, _ENTRY_SCHEMA))]
    while not (
        pending := listings[-1].where("pending").select("folder", "name", "is_dir")
    ).isEmpty():
        listings.append(
            materialize(
                flat_map_rows(distribute_work(pending), scan_entry, _ENTRY_SCHEMA)
            )
        )
    # Pending files reappear in a later listing. If the size is still null there, the file was deleted in the meantime.
    entries = (
        reduce(DataFrame.union, listings)
        .where("is_dir OR length IS NOT NULL")
        .drop("pending")
    )
    if not area.times:
        return entries
    joined = entries.join(spark.read.parquet(area.times), ["folder", "name"], "left")
    return joined.withColumn("modified", coalesce("landed", "modified")).select(
        *entries.columns
    )


def file_manifest(
    spark: SparkSession, area: FileArea, folder: str = "", recursive: bool = False
) -> DataFrame:
    """Return the `list_area` listing with directories filtered out."""
    return (
        list_area(spark, area, folder, recursive).where(~col("is_dir")).drop("is_dir")
    )


def read_files(manifest: DataFrame, area: FileArea) -> DataFrame:
    """Read each file in the manifest in full, returning `folder`, `name` and `content`."""

    def read_file(folder: str, name: str) -> Iterator[tuple]:
        with area.file_system.open_input_file(area.path(folder, name)) as handle:
            yield folder, name, handle.read()

    work_items = distribute_work(
        manifest.select("folder", "name"), tasks=_get_task_count(manifest)
    )
    return flat_map_rows(
        work_items, read_file, "folder string, name string, content binary"
    )


def read_parts(manifest: DataFrame, area: FileArea, part_bytes: int) -> DataFrame:
    """Read each file in chunks, returning `folder`, `name`, `parts` (count), `part` (zero-based index) and `content`.

    A file's parts are distributed across tasks. An empty file has one part, and the last part reads to EOF.
    """

    def read_part(
        folder: str, name: str, num_parts: int, part_index: int
    ) -> Iterator[tuple]:
        with area.file_system.open_input_file(area.path(folder, name)) as handle:
            handle.seek(part_index * part_bytes)
            yield folder, name, num_parts, part_index, handle.read(
                part_bytes if part_index + 1 < num_parts else None
            )

    part_counts = manifest.select(
        "folder",
        "name",
        greatest(ceil(col("length") / part_bytes), lit(1)).alias("parts"),
    )
    work_items = part_counts.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    schema = "folder string, name string, parts bigint, part bigint, content binary"
    return flat_map_rows(
        distribute_work(work_items, tasks=_get_task_count(manifest)), read_part, schema
    )


def read_lines(
    manifest: DataFrame,
    area: FileArea,
    partition_by: Sequence[str] = ("folder", "name"),
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return one row per line, with the manifest columns, the sort key `place` and the `line` as bytes.

    `manifest` must include `folder`, `name` and `length`. Lines are LF-delimited, and `place` increases monotonically
    within a file. Large files are split across tasks, and each line belongs to the split in which it starts. Small
    files with the same `partition_by` values are read by the same task.
    """
    columns = manifest.columns

    def read_split(*values) -> Iterator[tuple]:
        *manifest_values, split_start = values
        entry = dict(zip(columns, manifest_values))
        with area.file_system.open_input_file(
            area.path(entry["folder"], entry["name"])
        ) as handle:
            start, end = (
                _find_line_start(handle, offset, entry["length"])
                for offset in (split_start, split_start + split_bytes)
            )
            if start < end:
                yield *manifest_values, start, handle.read_at(end - start, start)

    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = manifest.where(col("length") > 0).withColumn(
        "_start", explode(split_offsets)
    )
    work_items = distribute_work(
        splits,
        [*partition_by, "_start"],
        None if manifest.isStreaming else _get_task_count(manifest),
    )
    blocks = flat_map_rows(
        work_items,
        read_split,
        f"{manifest.schema.toNullable().toDDL()}, _first bigint, _block binary",
    )
    # Latin-1 maps bytes to characters one to one, so invalid UTF-8 in one line cannot corrupt adjacent lines.
    lines = split(regexp_replace(decode("_block", "ISO-8859-1"), r"\n\z", ""), "\n")
    indexed_lines = blocks.select(
        *columns, "_first", posexplode(lines).alias("_index", "line")
    )
    sort_key = (col("_first") + col("_index")).alias("place")
    return indexed_lines.select(
        *columns, sort_key, encode("line", "ISO-8859-1").alias("line")
    )


def copy_files(
    manifest: DataFrame,
    area: FileArea,
    source_folder: str,
    target_folder: str,
    staging_folder: str,
) -> DataFrame:
    """Copy the manifest's files from `source_folder` to the same relative paths in `target_folder`, overwriting.

    Copying is lazy and runs when the result is evaluated. The result has the manifest columns plus `copied_length`
    and `sha256`, computed by reading back each copy. Files are written to `staging_folder` and then renamed, so a
    failed or retried task leaves no partial file at the target.
    """
    columns = manifest.columns

    def copy_file(*manifest_values) -> Iterator[tuple]:
        entry = dict(zip(columns, manifest_values))
        target_parent = target_folder + entry["folder"].removeprefix(source_folder)
        staging_path = area.path(staging_folder, uuid.uuid4().hex)
        target_path = area.path(target_parent, entry["name"])
        if target_parent != target_folder:
            area.file_system.create_dir(area.path(target_parent))
        area.file_system.copy_file(
            area.path(entry["folder"], entry["name"]), staging_path
        )
        area.file_system.move(staging_path, target_path)
        digest = hashlib.sha256()
        with area.file_system.open_input_file(target_path) as handle:
            while block := handle.read(_BLOCK_BYTES):
                digest.update(block)
            yield *manifest_values, handle.tell(), digest.hexdigest()

    for folder in (target_folder, staging_folder):
        area.file_system.create_dir(area.path(folder))
    work_items = distribute_work(manifest, tasks=_get_task_count(manifest))
    return flat_map_rows(
        work_items,
        copy_file,
        f"{manifest.schema.toNullable().toDDL()}, copied_length bigint, sha256 string",
    )


def estimated_task_count() -> Column:
    """Return an aggregate expression that estimates the number of tasks needed to read a manifest's files."""
    return ceil(F.sum(col("length") + OPEN_COST_BYTES) / TASK_BYTES)


def _get_task_count(manifest: DataFrame) -> int:
    return max(
        manifest.select(estimated_task_count()).first()[0] or 0,
        manifest.sparkSession.sparkContext.defaultParallelism,
    )


def _walk(
    area: FileArea, start_folder: str, recursive: bool, budget: int
) -> Iterator[tuple]:
    """Yield an `_ENTRY_SCHEMA` row per entry under `start_folder`, marking work beyond the budget as pending."""

    def scan_folder(folder: str) -> Iterator[tuple]:
        nonlocal budget
        budget -= _LISTING_COST
        for name, is_dir, info in area.entries(folder):
            budget -= 1
            is_pending = budget < 0 and (recursive if is_dir else info is None)
            metadata = (
                (None, None)
                if is_dir or is_pending
                else area.size_and_time(folder, name, info)
            )
            yield folder, name, is_dir, *metadata, is_pending
            if is_dir and recursive and not is_pending:
                yield from scan_folder(_join_path(folder, name))

    return scan_folder(start_folder)


def _find_line_start(handle, offset: int, length: int) -> int:
    """Return the byte offset of the first line that starts at or after `offset`, or `length` if there is none."""
    if offset == 0:
        return 0
    for position in range(offset - 1, length, _BLOCK_BYTES):
        newline_index = handle.read_at(_BLOCK_BYTES, position).find(b"\n")
        if newline_index >= 0:
            return min(position + newline_index + 1, length)
    return length


def _join_path(*parts: str) -> str:
    return "/".join(filter(None, parts))
