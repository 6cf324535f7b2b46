"""The target sales table shared by all load jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.operators.merge import (
    UpsertPlan,
    key_range_partition,
    get_latest_versions,
)
from tallyhouse.operators.partitioning import cluster_for_write, is_clustered
from tallyhouse.sources import tables
from tallyhouse.sources.datasets import attach_datasets, read_validated_dataset

LINE_KEY = ["invoice_id", "line_no"]

# Each line records the feed row and the point-of-sale export that last updated it, so neither is applied twice.
CHANGE_NUMBER = "feed_id"
EXPORT_ORIGIN = "export_origin"
VERSION_COLUMNS = {
    CHANGE_NUMBER: "bigint",
    EXPORT_ORIGIN: "struct<landed: timestamp_ntz, path: string, place: bigint>",
}

_BLOCK_COLUMN = "invoice_block"


class SalesTable:
    """A catalog table of sales lines.

    Tables created by this library are partitioned by invoice ID range, so a merge rewrites only the affected
    partitions. Other tables are also supported; a merge adds a column to them to track each line's version.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._partitions = tables.get_partition_columns(spark, name)
        self._blocks = self._partitions if self._partitions == [_BLOCK_COLUMN] else []

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, database: str, name: str | None = None
    ) -> "SalesTable":
        """Open table `name` (default `<database>.invoice_lines`), creating it from the sales history if missing."""
        name = name or f"{database}.invoice_lines"
        if spark.catalog.tableExists(name):
            return cls(spark, name)
        return cls.create(
            read_validated_dataset(spark, data_dir, "invoice_lines"), name
        )

    @classmethod
    def create(cls, lines_df: DataFrame, name: str) -> "SalesTable":
        table_df = lines_df.withColumns(
            {
                CHANGE_NUMBER: lit(None).cast("bigint"),
                _BLOCK_COLUMN: key_range_partition("invoice_id"),
            }
        )
        tables.save_table(
            table_df,
            name,
            [_BLOCK_COLUMN],
            shuffle=not is_clustered(table_df, _BLOCK_COLUMN),
        )
        return cls(lines_df.sparkSession, name)

    @classmethod
    def name_for_view(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        name: str | None,
    ) -> str:
        """Return the table name a view should reference.

        Without `output_dir` or `name`, no later load could modify the table, so the history is read in place.
        """
        if output_dir or name:
            return cls.open(
                spark, data_dir, tables.open_database(spark, output_dir), name
            ).name
        return f"{attach_datasets(spark, data_dir, ['invoice_lines'])}.invoice_lines"

    def stored(self) -> DataFrame:
        return tables.recover_and_read_table(self.spark, self.name)

    def lines(self) -> DataFrame:
        """Return the current rows without the version and invoice block columns."""
        return self.stored().drop(*VERSION_COLUMNS, _BLOCK_COLUMN)

    def conformed(
        self, df: DataFrame, loaded_at: datetime, version: str | None = None
    ) -> DataFrame:
        """Conform `df` to the table schema and set the load time. Adds the `version` column to the table if missing."""
        schema = tables.add_columns(
            self.spark,
            self.name,
            {version: VERSION_COLUMNS[version]} if version else {},
        ).schema
        timestamp_column = "created_on" if "created_on" in schema.names else None
        return conform_to_schema(
            df.withColumn(_BLOCK_COLUMN, key_range_partition("invoice_id")),
            schema,
            timestamp_column,
            loaded_at,
        )

    def changes(
        self, df: DataFrame, loaded_at: datetime, version: str = CHANGE_NUMBER
    ) -> DataFrame:
        """Return the latest version of each line in `df`, conformed to the table schema."""
        return self.conformed(
            get_latest_versions(df, LINE_KEY, [version]), loaded_at, version
        )

    def merge(
        self,
        changes_df: DataFrame,
        preserve: Sequence[str] = (),
        version: str = CHANGE_NUMBER,
    ) -> DataFrame:
        """Upsert the output of `changes()` and return the updated lines."""
        preserved_columns = [
            *preserve,
            *(column for column in VERSION_COLUMNS if column != version),
        ]
        tables.merge_into(
            self.spark,
            self.name,
            changes_df,
            LINE_KEY,
            preserved_columns,
            [version],
            keyed_partitions=self._blocks,
        )
        return self.lines()

    def plan_merge(
        self, changes_df: DataFrame, tracked_columns: Sequence[str] = ()
    ) -> UpsertPlan:
        """Build an upsert plan from materialized feed changes, for inspection before calling `write_merge()`."""
        target_df = tables.filter_affected_partitions(
            self.stored(), changes_df, self._blocks
        )
        return UpsertPlan(
            target_df, changes_df, LINE_KEY, [CHANGE_NUMBER], watched=tracked_columns
        )

    def write_merge(self, merge_plan: UpsertPlan, insert: bool = True) -> None:
        merged_df = merge_plan.existing([EXPORT_ORIGIN], self._partitions)
        if insert:
            merged_df = merged_df.unionByName(
                cluster_for_write(merge_plan.inserted, self._partitions)
            )
        (tables.replace_partitions if self._blocks else tables.reload_table)(
            merged_df, self.name
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append the output of `conformed()` and return the updated lines."""
        tables.append_table(cluster_for_write(df, self._partitions), self.name)
        return self.lines()
