"""Sales aggregated by calendar attributes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, year

from tallyhouse.functions import dates
from tallyhouse.operators.calendar import days_between, dim_date_fixed, join_date_dim
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.series import build_daily_series
from tallyhouse.plans.conventions import (
    FISCAL_START,
    REPORT_DATE,
    select_report_columns,
)
from tallyhouse.sources.datasets import read_dataset


def branch_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily sales series for each branch, from its first to its last sale date."""
    series_df = build_daily_series(
        read_dataset(spark, data_dir, "invoice_lines"),
        "sale_date",
        "amount",
        ["branch_id"],
    )
    return select_report_columns(
        series_df, "branch_id", "date", line_count="row_count", sales="total"
    )


def fiscal_quarter_sales(
    spark: SparkSession, data_dir: str, fiscal_start: int = FISCAL_START
) -> DataFrame:
    """Aggregate sales by territory, product category and fiscal quarter, grouping unmatched keys under null."""
    lines_df = read_dataset(spark, data_dir, "invoice_lines").withColumns(
        dates.fiscal_parts("sale_date", fiscal_start)
    )
    fact_df = lines_df.select(
        "product_id",
        "branch_id",
        "fiscal_year",
        "fiscal_quarter",
        lit(1).alias("lines"),
        "amount",
    )
    for dimension, join_key, attribute in (
        ("branches", "branch_id", "territory"),
        ("products", "product_id", "category"),
    ):
        fact_df = join_dimension(
            fact_df,
            read_dataset(spark, data_dir, dimension).select(join_key, attribute),
            join_key,
            ["lines", "amount"],
        )
    totals_df = fact_df.groupBy(
        "territory", "category", "fiscal_year", "fiscal_quarter"
    ).agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    label_columns = dates.fiscal_labels("fiscal_year", "fiscal_quarter")
    return select_report_columns(
        totals_df,
        "territory",
        "category",
        **label_columns,
        line_count="lines",
        sales="amount"
    )


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and week. Weeks start on Monday and are split at the year boundary."""
    week_columns = {
        "year": year("sale_date"),
        "week_of_year": dates.week_parts("sale_date")["week_of_year"],
        **dates.week_bounds("sale_date"),
    }
    return (
        _read_dated_lines(spark, data_dir)
        .withColumns(week_columns)
        .groupBy("product_id", *week_columns)
        .agg(count("*").alias("line_count"), F.sum("amount").alias("sales"))
    )


def posting_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts and sales by posting year and weekday, grouping unmatched date keys under null."""
    lines_df = read_dataset(spark, data_dir, "invoice_lines")
    daily_df = lines_df.groupBy("date_key").agg(
        count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    calendar_df = dim_date_fixed(spark).select(
        "date_key", "year", "day_of_week", "day_abbr"
    )
    totals_df = (
        join_date_dim(daily_df, calendar_df, on="date_key", key="date_key")
        .groupBy("year", "day_of_week", "day_abbr")
        .agg(F.sum("lines").alias("line_count"), F.sum("amount").alias("sales"))
    )
    return select_report_columns(totals_df, *totals_df.columns)


def relative_period_sales(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Aggregate each account's sales over periods relative to `today`."""
    period_filters = {
        "last_30_days": col("day_offset").between(-29, 0),
        "last_month": col("month_offset") == -1,
        "last_quarter": col("quarter_offset") == -1,
        "last_year": col("year_offset") == -1,
        "year_before_last": col("year_offset") == -2,
    }
    return (
        _read_dated_lines(spark, data_dir)
        .withColumns(dates.relative_offsets("sale_date", today))
        .groupBy("account_id")
        .agg(
            *[
                F.sum(when(condition, col("amount"))).alias(name)
                for name, condition in period_filters.items()
            ]
        )
    )


def account_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first and last sale dates and the number of days between them."""
    return days_between(
        read_dataset(spark, data_dir, "invoice_lines"), "sale_date", ["account_id"]
    )


def _read_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "invoice_lines").where(
        col("sale_date").isNotNull()
    )
