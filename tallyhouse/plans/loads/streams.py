"""Streaming jobs that keep sales tables up to date. Each run ingests the files that arrived since the previous run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, year

from tallyhouse.plans.conventions import LOAD_TIME
from tallyhouse.plans.loads.sales_table import SalesTable
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.datasets import stream_dataset
from tallyhouse.sources.tables import open_database
from tallyhouse.streaming.sinks import process_batches, sync_aggregate_to_table


def stream_silver_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    files_per_batch: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Upsert each micro-batch of the feed into the sales table, ignoring stale and duplicate changes.

    The table stores each line's version, so the stream needs no state or watermark.
    """
    output_dir = output_dir or scratch_folder(spark)
    sales_table = SalesTable.open(
        spark, data_dir, open_database(spark, output_dir), table
    )
    process_batches(
        stream_dataset(spark, data_dir, "invoice_feed", files_per_batch),
        lambda batch_df, _: sales_table.merge(sales_table.changes(batch_df, loaded_at)),
        checkpoint=f"{output_dir}/checkpoints/{table or 'invoice_lines'}",
    )
    return sales_table.lines()


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update monthly sales per product. There is no watermark, so late lines are always counted."""
    output_dir = output_dir or scratch_folder(spark)
    group_keys = ["product_id", "month_start"]
    totals_df = (
        stream_dataset(spark, data_dir, "invoice_lines", files_per_batch)
        .where(col("sale_date").isNotNull())
        .withColumn("month_start", trunc("sale_date", "month"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("line_count"),
            F.sum("amount").alias("sales"),
            F.max("created_on").alias("last_loaded"),
        )
    )
    result_df = sync_aggregate_to_table(
        totals_df.withColumn("year", year("month_start")),
        f"{open_database(spark, output_dir)}.monthly_product_sales",
        group_keys,
        partition_by="year",
        checkpoint=f"{output_dir}/checkpoints/monthly_product_sales",
    )
    return result_df.select(*totals_df.columns)
