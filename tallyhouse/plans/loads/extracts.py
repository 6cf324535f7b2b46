"""Export sales lines to downstream systems as views and files."""

from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.calendar import filter_to_bounds, date_bounds
from tallyhouse.operators.cleaning import filter_range, rename_columns
from tallyhouse.operators.merge import union_history_sql
from tallyhouse.operators.ranking import ascending, descending, add_row_numbers
from tallyhouse.plans.conventions import (
    FISCAL_START,
    SUPERSEDED_HISTORY,
    EXCLUDED_LINE_VALUES,
)
from tallyhouse.plans.loads.sales_table import SalesTable
from tallyhouse.runtime.folders import exists
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.datasets import attach_datasets, read_dataset
from tallyhouse.sources.tables import open_database, read_table
from tallyhouse.sources.views import publish_view


def union_current_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Publish the `all_sales` view: the union of the feed and the sales table, without excluded or superseded lines."""
    query = union_history_sql(
        current=f"{attach_datasets(spark, data_dir, ['invoice_feed'])}.invoice_feed",
        history=SalesTable.name_for_view(spark, data_dir, output_dir, table),
        shown=[
            "invoice_id",
            "line_no",
            "amount",
            "order_type AS order_kind",
            "date_key",
        ],
        exclusions=EXCLUDED_LINE_VALUES,
        history_exclusions=SUPERSEDED_HISTORY,
    )
    return publish_view(spark, f"{open_database(spark, output_dir)}.all_sales", query)


def clip_feed_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to the date range covered by the sales history."""
    history_bounds = date_bounds(
        read_dataset(spark, data_dir, "invoice_lines"), "sale_date"
    )
    filtered_df = filter_to_bounds(
        read_dataset(spark, data_dir, "invoice_feed"), "sale_date", history_bounds
    )
    return filtered_df.select("feed_id", "invoice_id", "line_no", "sale_date", "amount")


def sorted_sales_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fiscal_year: int = 2024,
    table: str | None = None,
    fiscal_start: int = FISCAL_START,
) -> DataFrame:
    """Export a fiscal year's lines to Parquet, sorted by descending amount. File names follow the sort order.

    Each run writes to a new directory (`sales_fy<year>/run_0001` and so on), so earlier extracts are preserved.
    """
    table = (
        table or f"{attach_datasets(spark, data_dir, ['invoice_lines'])}.invoice_lines"
    )
    lines_df = read_table(
        spark, table, ["invoice_id", "line_no", "sale_date", "amount"]
    )
    start = date(fiscal_year - (fiscal_start > 1), fiscal_start, 1)
    end = start.replace(year=start.year + 1)
    extract_df = rename_columns(
        filter_range(lines_df, "sale_date", start, end, closed="left"),
        {"amount": "sales"},
    )
    sort_order = [
        descending("sales"),
        *map(ascending, ["sale_date", "invoice_id", "line_no"]),
    ]
    numbered_df = add_row_numbers(extract_df, sort_order).select(
        "position", *extract_df.columns
    )

    base_dir = f"{output_dir or scratch_folder(spark)}/sales_fy{fiscal_year}"
    run_dir = next(
        path
        for run in count(1)
        if not exists(spark, path := f"{base_dir}/run_{run:04d}")
    )
    numbered_df.write.parquet(run_dir)
    return spark.read.schema(numbered_df.schema).parquet(run_dir)
