"""Write to managed or external catalog tables using Spark's built-in inserts and overwrites.

Spark cannot update file-based tables, so updates are overwrites. Individual partitions are replaced in place when the
write commits. A full overwrite is first written to a staging table and then copied to the target, so a failed
computation leaves the target unchanged, and the next writer completes an interrupted copy.

Neither operation is atomic for readers, and each table supports only one writer at a time.
"""

import hashlib
import re
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext, suppress
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import (
    all_of,
    column,
    columns,
    quote_identifier,
    sql_literal,
)
from tallyhouse.operators.conform import conform_to_schema, enforce_lengths
from tallyhouse.operators.joins import LookupTable
from tallyhouse.operators.merge import repeated_keys, upsert
from tallyhouse.operators.partitioning import MAX_OPEN_FILES, cluster_for_write
from tallyhouse.runtime import folders
from tallyhouse.runtime.scratch import scratch_folder, staged
from tallyhouse.runtime.session import temporary_settings

_STAGING_MARKER = "__staged_"
_SOURCE_FINGERPRINT_PROPERTY = "tallyhouse.source_state"

# The wrong overwrite mode deletes other partitions, and all threads of a session share the setting, hence the lock.
_OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"
_settings_lock = threading.Lock()

# Concurrent writers let a task with few output partitions avoid sorting and spilling its rows before writing.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def open_database(spark: SparkSession, folder: str | None = None) -> str:
    """Return the name of the database stored in `folder`, or of a new scratch database if no folder is given.

    If the database is not in the catalog, as in a new session without a metastore, existing Parquet folders
    are registered as its tables.
    """
    location = folders.qualify_path(spark, folder or scratch_folder(spark))
    database = _database_name("tallyhouse", location)
    if not spark.catalog.databaseExists(database):
        existing_tables = _list_table_folders(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(location)}"
        )
        for table in existing_tables:
            _register_existing_table(
                spark, f"{database}.{table}", f"{location}/{table}"
            )
    return database


def attach_database(spark: SparkSession, folder: str, paths: Mapping[str, str]) -> str:
    """Register existing Parquet data in `folder` as external tables for reading, and return the database name."""
    database = _database_name("tallyhouse_input", folders.qualify_path(spark, folder))
    if not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(scratch_folder(spark))}"
        )
    for table, path in paths.items():
        name = f"{database}.{table}"
        parquet_df = spark.read.parquet(path)
        # Other jobs may be reading or attaching the table, so recreate it only if its schema has changed.
        if (
            spark.catalog.tableExists(name)
            and spark.table(name).dtypes != parquet_df.dtypes
        ):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        with suppress(AnalysisException):
            spark.catalog.createTable(
                name, folders.qualify_path(spark, path), "parquet", parquet_df.schema
            )
        spark.catalog.refreshTable(name)
    return database


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the unqualified names of a database's tables, excluding views."""
    views = {
        row.viewName
        for row in spark.sql(f"SHOW VIEWS IN {database}").collect()
        if not row.isTemporary
    }
    table_rows = spark.sql(f"SHOW TABLES IN {database}").collect()
    return sorted(
        row.tableName
        for row in table_rows
        if not row.isTemporary and row.tableName not in views
    )


def read_table(
    spark: SparkSession, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table by qualified name, optionally selecting only `columns`."""
    table = spark.table(name)
    return table if columns is None else table.select(*map(column, columns))


def recover_and_read_table(spark: SparkSession, name: str) -> DataFrame:
    """Complete any interrupted overwrite, then read the table. Writers must read their target this way."""
    database, _, table = name.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    for row in spark.sql(
        f"SHOW TABLES IN {database} LIKE '{table}{_STAGING_MARKER}*'"
    ).collect():
        _publish_staging_table(spark, f"{database}.{row.tableName}", name)
    return spark.table(name)


def get_partition_columns(spark: SparkSession, name: str) -> list[str]:
    col_names = [row.col_name for row in spark.sql(f"DESCRIBE TABLE {name}").collect()]
    return (
        col_names[col_names.index("# col_name") + 1 :]
        if "# col_name" in col_names
        else []
    )


def save_table(
    df: DataFrame, name: str, partition_by: Sequence[str] = (), shuffle: bool = True
) -> DataFrame:
    """Create or overwrite a table with the schema and rows of `df`, and return the saved table.

    `partition_by` applies only to new tables. Disable `shuffle` if `df` is already clustered by those columns.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        recover_and_read_table(spark, name)
        return _overwrite_table(df, name)
    output_df = cluster_for_write(df, partition_by) if shuffle else df
    options = _orphaned_folder_options(spark, name)
    with _write_settings(spark, {}) if partition_by else nullcontext():
        output_df.write.saveAsTable(
            name, "parquet", "append", list(partition_by) or None, **options
        )
    return spark.table(name)


def create_table(
    spark: SparkSession, name: str, schema: StructType, partition_by: Sequence[str] = ()
) -> None:
    """Create an empty table if it does not already exist."""
    if not spark.catalog.tableExists(name):
        save_table(_create_empty_df(spark, schema), name, partition_by, shuffle=False)


def reload_table(df: DataFrame, name: str, replace_schema: bool = False) -> DataFrame:
    """Overwrite an existing table with `df`, which may be derived from that table via `recover_and_read_table`.

    The schema is preserved unless `replace_schema` is set, in which case the table is recreated if the schemas differ.
    """
    schema = recover_and_read_table(df.sparkSession, name).schema
    return _overwrite_table(df if replace_schema else _enforce_schema(df, schema), name)


def truncate_table(spark: SparkSession, name: str) -> DataFrame:
    """Delete all rows from a table, preserving its schema."""
    return _insert_overwrite(
        _create_empty_df(spark, recover_and_read_table(spark, name).schema),
        name,
        "static",
    )


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Append rows to an existing table, matching columns by name. A failed write raises and appends nothing."""
    spark = df.sparkSession
    _enforce_schema(df, recover_and_read_table(spark, name).schema).write.insertInto(
        name
    )
    return spark.table(name)


def append_idempotent(
    df: DataFrame, name: str, source_keys: Sequence[str]
) -> DataFrame:
    """Append rows whose `source_keys`, such as a file name, are not yet in the table, creating it if needed."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return save_table(df, name)
    return append_table(
        LookupTable(read_table(spark, name, source_keys).distinct(), source_keys).join(
            df, "anti"
        ),
        name,
    )


def merge_into(
    spark: SparkSession,
    name: str,
    source: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
    version: Sequence[str] = (),
    null_is_key: bool = False,
    keyed_partitions: Sequence[str] = (),
) -> DataFrame:
    """Upsert `source` into a table and return the updated table. Duplicate source keys raise before it is modified.

    `keyed_partitions` lists partition columns derived from the key, e.g. with `key_range_partition`. If it covers all
    partition columns, only the partitions present in the source are read and rewritten.
    """
    target = recover_and_read_table(spark, name)
    partition_by = get_partition_columns(spark, name)
    if not set(keyed_partitions) <= set(partition_by):
        raise ValueError(
            f"{name} is partitioned by {partition_by}, not by {list(keyed_partitions)}"
        )
    can_prune_partitions = set(partition_by) <= set(keyed_partitions)
    with staged(_enforce_schema(source, target.schema), spark) as changes:
        if not repeated_keys(changes, keys, null_is_key).isEmpty():
            raise ValueError(
                f"the source has several rows for one {tuple(keys)} of {name}"
            )
        if can_prune_partitions:
            target = filter_affected_partitions(target, changes, partition_by)
        if target.isEmpty():
            merged = cluster_for_write(changes, partition_by)
        else:
            merged = upsert(
                target,
                changes,
                keys,
                preserve,
                version,
                null_is_key,
                clustered_by=partition_by,
            )
        return (
            replace_partitions(merged, name)
            if can_prune_partitions
            else reload_table(merged, name)
        )


def filter_affected_partitions(
    table: DataFrame, changes: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Filter a table to the partitions present in `changes`. Only partition values are collected to the driver."""
    affected_partitions = (
        changes.select(*columns(partition_by)).distinct().collect()
        if partition_by
        else []
    )

    def is_affected(name: str) -> Column:
        values = {row[name] for row in affected_partitions}
        return column(name).isin(*values) | (
            column(name).isNull() & lit(None in values)
        )

    return table.where(all_of(map(is_affected, partition_by)))


def replace_partitions(df: DataFrame, name: str) -> DataFrame:
    """Overwrite the partitions in `df`, or all of an unpartitioned table. Prepare `df` with `cluster_for_write`."""
    spark = df.sparkSession
    if not get_partition_columns(spark, name):
        return reload_table(df, name)
    return _insert_overwrite(
        _enforce_schema(df, recover_and_read_table(spark, name).schema), name, "dynamic"
    )


def add_columns(spark: SparkSession, name: str, types: Mapping[str, str]) -> DataFrame:
    """Add missing columns as nullable without rewriting the table. `varchar(n)` limits are enforced on write."""
    existing_columns = recover_and_read_table(spark, name).columns
    column_defs = [
        f"{quote_identifier(col_name)} {data_type}"
        for col_name, data_type in types.items()
        if col_name not in existing_columns
    ]
    if column_defs:
        # Disable variable substitution so Spark does not expand column names such as ${env:HOME}.
        with temporary_settings(spark, {"spark.sql.variable.substitute": "false"}):
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(column_defs)})")
    return spark.table(name)


def backfill_columns(
    spark: SparkSession, name: str, expressions: Mapping[str, Column]
) -> DataFrame:
    """Backfill columns for every row in a single rewrite. Existing columns keep their types and length limits."""
    types = dict(spark.table(name).withColumns(dict(expressions)).dtypes)
    backfilled_df = add_columns(spark, name, types).withColumns(dict(expressions))
    updates_partition_column = any(
        partition_col in expressions
        for partition_col in get_partition_columns(spark, name)
    )
    return (
        reload_table(backfilled_df, name)
        if updates_partition_column
        else replace_partitions(backfilled_df, name)
    )


def mark_in_sync(spark: SparkSession, derived: str, source: str) -> None:
    """Mark `derived` as up to date by storing the current fingerprint of `source` in its table properties."""
    spark.sql(
        f"ALTER TABLE {derived} SET TBLPROPERTIES ('{_SOURCE_FINGERPRINT_PROPERTY}' = '{_table_fingerprint(spark, source)}')"
    )


def is_in_sync(spark: SparkSession, derived: str, source: str) -> bool:
    """Return whether `derived` exists and `source` has not been written to since `mark_in_sync`."""
    if not spark.catalog.tableExists(derived):
        return False
    return dict(spark.sql(f"SHOW TBLPROPERTIES {derived}").collect()).get(
        _SOURCE_FINGERPRINT_PROPERTY
    ) == _table_fingerprint(spark, source)


def _table_fingerprint(spark: SparkSession, name: str) -> str:
    return _digest("\n".join(sorted(spark.table(name).inputFiles())))


def _database_name(prefix: str, location: str) -> str:
    return f"{prefix}_{_digest(location)}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).select(), schema)


def _enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    if set(df.columns) != set(schema.names):
        raise ValueError(f"the table has the columns {schema.names}, not {df.columns}")
    return enforce_lengths(conform_to_schema(df, schema), schema)


def _overwrite_table(df: DataFrame, name: str) -> DataFrame:
    staging = f"{name}{_STAGING_MARKER}{uuid.uuid4().hex[:8]}"
    df.write.saveAsTable(staging, "parquet")
    _publish_staging_table(df.sparkSession, staging, name)
    return df.sparkSession.table(name)


def _publish_staging_table(spark: SparkSession, staging: str, name: str) -> None:
    """Replace the target with the staging table. Safe to retry, as the catalog lists only complete staging tables."""
    staging_df = spark.table(staging)
    target_exists = spark.catalog.tableExists(name)
    if target_exists and spark.table(name).dtypes == staging_df.dtypes:
        _insert_overwrite(
            cluster_for_write(staging_df, get_partition_columns(spark, name)),
            name,
            "static",
        )
    else:
        metadata = (
            dict(row[:2] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect())
            if target_exists
            else {}
        )
        if metadata.get("Type") == "EXTERNAL":
            staging_df.write.saveAsTable(
                name, "parquet", "overwrite", path=metadata["Location"]
            )
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    spark.sql(f"DROP TABLE IF EXISTS {staging}")


def _insert_overwrite(rows: DataFrame, name: str, mode: str) -> DataFrame:
    spark = rows.sparkSession
    with _write_settings(spark, {_OVERWRITE_MODE_SETTING: mode}):
        rows.write.insertInto(name, overwrite=True)
    return spark.table(name)


@contextmanager
def _write_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    with _settings_lock:
        max_open_files = spark.conf.get(_OPEN_FILES_SETTING, None) or str(
            MAX_OPEN_FILES
        )
        with temporary_settings(
            spark, {_OPEN_FILES_SETTING: max_open_files, **settings}
        ):
            yield


def _list_table_folders(spark: SparkSession, location: str) -> list[str]:
    entries = [
        entry
        for entry in folders.list_subfolders(spark, location)
        if re.fullmatch(r"[a-z]\w*", entry)
    ]
    for staging in (entry for entry in entries if _STAGING_MARKER in entry):
        table = staging.partition(_STAGING_MARKER)[0]
        staging_committed, target_committed = (
            folders.exists(spark, f"{location}/{entry}/_SUCCESS")
            for entry in (staging, table)
        )
        if staging_committed and not target_committed:
            raise RuntimeError(
                f"an overwrite of {location}/{table} was stopped; put {staging} in its place"
            )
    return [
        entry
        for entry in entries
        if _STAGING_MARKER not in entry
        and _contains_parquet(spark, f"{location}/{entry}")
    ]


def _contains_parquet(spark: SparkSession, folder: str) -> bool:
    return any(
        folders.has_glob_match(spark, folder, pattern)
        for pattern in ("part-*.parquet", "*=*/part-*.parquet")
    )


def _register_existing_table(spark: SparkSession, name: str, folder: str) -> None:
    spark.catalog.createTable(name, folder, "parquet", mergeSchema="true")
    if get_partition_columns(spark, name):
        spark.catalog.recoverPartitions(name)


def _orphaned_folder_options(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a `path` option if the folder holds only write markers, as managed tables require an empty location."""
    database, _, table = name.rpartition(".")
    folder = f"{unquote(spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri)}/{table}"
    has_markers, has_data = (
        folders.has_glob_match(spark, folder, pattern)
        for pattern in ("{_SUCCESS,_temporary}", "[^_.]*")
    )
    return {"path": folder} if has_markers and not has_data else {}
