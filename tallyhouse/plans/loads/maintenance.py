"""Jobs that append to, alter or rewrite the sales table (or any named `table`) and return its updated contents."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, trunc

from tallyhouse.functions.dates import date_from_key, month_start_key
from tallyhouse.operators.conform import conform_to_schema, overlong_columns
from tallyhouse.operators.duplicates import distinct_rows
from tallyhouse.operators.merge import get_latest_versions, upsert
from tallyhouse.operators.partitioning import cluster_for_write
from tallyhouse.plans.conventions import LOAD_TIME
from tallyhouse.plans.loads.sales_table import (
    CHANGE_NUMBER,
    LINE_KEY,
    VERSION_COLUMNS,
    SalesTable,
)
from tallyhouse.runtime.scratch import staged
from tallyhouse.sources import tables
from tallyhouse.sources.datasets import validate_schema, read_validated_dataset

log = logging.getLogger(__name__)

REVIEW_COLUMNS = {
    "review_note": "varchar(255)",
    "source_system": "varchar(50)",
    "approved_by": "varchar(100)",
}


def append_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    table: str | None = None,
) -> DataFrame:
    """Append every feed row to the sales table. A failed write raises and leaves the table unchanged."""
    feed_df = read_validated_dataset(spark, data_dir, "invoice_feed")
    sales_table = SalesTable.open(
        spark, data_dir, tables.open_database(spark, output_dir), table
    )
    result_df = sales_table.append(sales_table.conformed(feed_df, loaded_at))
    log.info("appended the feed to %s", sales_table.name)
    return result_df


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Truncate the sales table, then drop and recreate it with the feed's schema and rows."""
    feed_df = read_validated_dataset(spark, data_dir, "invoice_feed")
    sales_table = SalesTable.open(
        spark, data_dir, tables.open_database(spark, output_dir), table
    )
    tables.truncate_table(spark, sales_table.name)
    return tables.reload_table(feed_df, sales_table.name, replace_schema=True)


def add_table_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    table: str | None = None,
) -> DataFrame:
    """Add three varchar columns, then append the feed. Rows over a length limit are quarantined in `overlong_feed`."""
    feed_df = read_validated_dataset(spark, data_dir, "invoice_feed")
    database = tables.open_database(spark, output_dir)
    sales_table = SalesTable.open(spark, data_dir, database, table)
    length_violations = overlong_columns(
        tables.add_columns(spark, sales_table.name, REVIEW_COLUMNS).schema
    )

    conformed_df = sales_table.conformed(feed_df, loaded_at)
    rejected_df = conformed_df.where(size(length_violations) > 0).withColumn(
        "overlong_columns", length_violations
    )
    tables.save_table(rejected_df, f"{database}.overlong_feed")
    return sales_table.append(conformed_df.where(size(length_violations) == 0))


def backfill_month_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Backfill `posted_date`, `month_start` and `month_start_key` from each line's `date_key`."""
    sales_table = SalesTable.open(
        spark, data_dir, tables.open_database(spark, output_dir), table
    )
    posted_date = date_from_key("date_key")
    derived_columns = {
        "posted_date": posted_date,
        "month_start": trunc(posted_date, "month"),
        "month_start_key": month_start_key("date_key"),
    }
    tables.backfill_columns(spark, sales_table.name, derived_columns)
    return sales_table.lines()


def deduplicate_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Rewrite the sales table with duplicate rows removed."""
    sales_table = SalesTable.open(
        spark, data_dir, tables.open_database(spark, output_dir), table
    )
    deduped_df = distinct_rows(sales_table.stored(), keep_highest=list(VERSION_COLUMNS))
    tables.replace_partitions(
        cluster_for_write(
            deduped_df, tables.get_partition_columns(spark, sales_table.name)
        ),
        sales_table.name,
    )
    return sales_table.lines()


def apply_staged_feed(
    spark: SparkSession,
    staging_table: str,
    target_table: str,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert a staging table into a sales table, backfill `month_start`, deduplicate and truncate the staging table.

    Both tables must exist in the catalog, and no metadata columns are added to either. The upsert, backfill and
    deduplication share a single rewrite. A run interrupted before the truncation is safe to retry.
    """
    feed_df = tables.recover_and_read_table(spark, staging_table)
    validate_schema(feed_df, "invoice_feed")
    target_df = tables.add_columns(spark, target_table, {"month_start": "date"})
    latest_df = get_latest_versions(feed_df, LINE_KEY, [CHANGE_NUMBER])
    with staged(
        conform_to_schema(latest_df, target_df.schema, "created_on", loaded_at)
    ) as changes_df:
        month_start = trunc(date_from_key("date_key"), "month")
        merged_df = upsert(target_df, changes_df, LINE_KEY).withColumn(
            "month_start", month_start
        )
        result_df = tables.reload_table(distinct_rows(merged_df), target_table)
    tables.truncate_table(spark, staging_table)
    return result_df
