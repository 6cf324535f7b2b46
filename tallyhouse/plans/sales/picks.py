"""Sales reports for users' saved date slicer selections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import date_key
from tallyhouse.operators.measures import get_fiscal_year_end
from tallyhouse.operators.selections import (
    key_range,
    range_for_label,
    compute_selection_totals,
    aggregate_by_ranges,
)
from tallyhouse.operators.spans import KeysBefore, MonthsBefore
from tallyhouse.plans.conventions import FISCAL_START, select_report_columns
from tallyhouse.sources.datasets import read_dataset


def range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and selected date range, omitting combinations with no sales."""
    ranges_df = select_report_columns(
        read_dataset(spark, data_dir, "slicer_picks"),
        "pick_id",
        first="from_date",
        last="to_date",
    )
    lines_df = read_dataset(spark, data_dir, "invoice_lines")
    totals_df = aggregate_by_ranges(
        lines_df, ranges_df, "sale_date", "amount", ["product_id"]
    )
    return select_report_columns(
        totals_df, "pick_id", "product_id", line_count="row_count", sales="total"
    )


def period_selector_sales(
    spark: SparkSession, data_dir: str, fiscal_start: int = FISCAL_START
) -> DataFrame:
    """Aggregate sales by selection and branch over the date range given by the selection's period label."""
    totals_df = compute_selection_totals(
        read_dataset(spark, data_dir, "invoice_lines"),
        read_dataset(spark, data_dir, "slicer_picks"),
        {
            "sales": range_for_label(
                "period_label",
                "from_date",
                "to_date",
                get_fiscal_year_end(fiscal_start),
            )
        },
        on="sale_date",
        value="amount",
        by=["branch_id"],
    )
    return select_report_columns(
        totals_df, "pick_id", "branch_id", "period_label", "sales"
    )


def key_window_12m_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each branch's posted sales for the year before each anchor date, using date key and month arithmetic."""
    return _compute_key_window_totals(
        spark,
        data_dir,
        sales_by_key=KeysBefore(years=1),
        sales_by_months=MonthsBefore(12),
    )


def key_window_short_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each branch's posted sales for the three months and the month before each anchor date.

    The `_as_written` columns use date key arithmetic, which is incorrect across a year boundary.
    """
    return _compute_key_window_totals(
        spark,
        data_dir,
        sales_3m_as_written=KeysBefore(months=3),
        sales_3m=MonthsBefore(3),
        sales_1m_as_written=KeysBefore(months=1),
        sales_1m=MonthsBefore(1),
    )


def _compute_key_window_totals(
    spark: SparkSession, data_dir: str, **spans: KeysBefore | MonthsBefore
) -> DataFrame:
    totals_df = compute_selection_totals(
        read_dataset(spark, data_dir, "invoice_lines"),
        read_dataset(spark, data_dir, "slicer_picks")
        .select("pick_id", "to_date")
        .where(col("to_date").isNotNull()),
        {name: key_range("to_date", span) for name, span in spans.items()},
        on="date_key",
        value="amount",
        by=["branch_id"],
    )
    return select_report_columns(
        totals_df.withColumn("anchor_key", date_key("to_date")),
        "pick_id",
        "branch_id",
        "anchor_key",
        *spans
    )
