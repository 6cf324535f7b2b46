"""Sales trend reports. Unless noted otherwise, each group has a row for every period in the sales data's month range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from tallyhouse.functions.dates import fiscal_parts
from tallyhouse.operators import measures
from tallyhouse.operators.forecast import forecast_backtest
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.periods import Measure
from tallyhouse.plans.conventions import FISCAL_START, select_report_columns
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.tables import open_database, save_table

SCORECARD_DATE = date(2024, 8, 15)

_SCORECARD_COLUMNS = {
    "sales_3m": "trailing_3m",
    "sales_12m": "trailing_12m",
    "qtd_sales": "quarter_to_date",
    "ytd_sales": "year_to_date",
    "fiscal_ytd_sales": "fiscal_year_to_date",
    "yoy_growth": "yoy_growth",
}


def sales_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fiscal_start: int = FISCAL_START,
) -> DataFrame:
    """Publish monthly sales by product category with trailing totals, to-date totals and year-over-year growth."""
    lines_df = _read_invoice_lines(spark, data_dir).select(
        "product_id", trunc("sale_date", "month").alias("sale_date"), "amount"
    )
    categories_df = read_dataset(spark, data_dir, "products").select(
        "product_id", "category"
    )
    category_sales_df = join_dimension(
        lines_df, categories_df, "product_id", sums=["amount"]
    )
    scorecard_df = measures.build_scorecard(
        category_sales_df,
        _sales_measure("category"),
        measures.get_fiscal_year_end(fiscal_start),
    )
    report_df = select_report_columns(
        scorecard_df,
        "category",
        month_start="period_start",
        sales="total",
        **_SCORECARD_COLUMNS,
    )
    return save_table(report_df, f"{open_database(spark, output_dir)}.sales_scorecard")


def account_scorecard_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SCORECARD_DATE,
    fiscal_start: int = FISCAL_START,
) -> DataFrame:
    """Build each account's scorecard for the `as_of` date, as a report would show it with that date selected."""
    year_end = measures.get_fiscal_year_end(fiscal_start)
    scorecard_df = measures.build_scorecard(
        _read_invoice_lines(spark, data_dir),
        _sales_measure("account_id", as_of=as_of),
        year_end,
    )
    return select_report_columns(
        scorecard_df,
        "account_id",
        mtd_sales="total",
        **_SCORECARD_COLUMNS,
        mom_growth="mom_growth",
    )


def branch_daily_scorecard(
    spark: SparkSession, data_dir: str, fiscal_start: int = FISCAL_START
) -> DataFrame:
    """Build a daily scorecard for each branch, so reports can look up any anchor date."""
    year_end = measures.get_fiscal_year_end(fiscal_start)
    scorecard_df = measures.build_scorecard(
        _read_invoice_lines(spark, data_dir),
        _sales_measure("branch_id", grain="day"),
        year_end,
    )
    return select_report_columns(
        scorecard_df, "branch_id", date="anchor", sales="total", **_SCORECARD_COLUMNS
    )


def branch_labelled_periods(
    spark: SparkSession, data_dir: str, fiscal_start: int = FISCAL_START
) -> DataFrame:
    """Compute sales by branch, period label and month end, as the source table for a period slicer."""
    labels = list(measures.get_spans_by_label())
    year_end = measures.get_fiscal_year_end(fiscal_start)
    totals_df = measures.select_period(
        _read_invoice_lines(spark, data_dir),
        _sales_measure("branch_id"),
        labels,
        year_end,
    )
    return select_report_columns(
        totals_df, "branch_id", month_end="anchor", period_label="label", sales="total"
    )


def key_window_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which date key arithmetic misstates a branch's 3-month sales, with the correct total."""
    totals_df = measures.key_window_3m(
        _read_invoice_lines(spark, data_dir), _sales_measure("branch_id", grain="day")
    )
    mismatched_df = totals_df.where(~col("total").eqNullSafe(col("total_as_written")))
    return select_report_columns(
        mismatched_df,
        "branch_id",
        date="anchor",
        sales_3m="total",
        sales_3m_as_written="total_as_written",
    )


def order_type_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales by branch and order type alongside online sales, omitting combinations with no sales."""
    measure = _sales_measure("branch_id", "order_type", periods_with=lit(True))
    totals_df = measures.filtered_total(
        _read_invoice_lines(spark, data_dir), measure, "order_type", "Online"
    )
    return select_report_columns(
        totals_df,
        "branch_id",
        month_start="period_start",
        order_type="order_type",
        sales="total",
        online_sales="filtered_total",
    )


def trailing_12m_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 12-month sales by product and month."""
    totals_df = measures.trailing_12m(
        _read_invoice_lines(spark, data_dir), _sales_measure("product_id")
    )
    return select_report_columns(
        totals_df,
        "product_id",
        month_start="period_start",
        sales="total",
        sales_12m="trailing_12m",
    )


def trailing_3m_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 3-month sales by branch and day."""
    totals_df = measures.trailing_3m(
        _read_invoice_lines(spark, data_dir), _sales_measure("branch_id", grain="day")
    )
    return select_report_columns(
        totals_df,
        "branch_id",
        date="anchor",
        window_start="window_start",
        sales_3m="trailing_3m",
    )


def year_to_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar year-to-date sales by account and month."""
    totals_df = measures.year_to_date(
        _read_invoice_lines(spark, data_dir), _sales_measure("account_id")
    )
    return select_report_columns(
        totals_df,
        "account_id",
        month_start="period_start",
        sales="total",
        ytd_sales="to_date",
    )


def fiscal_year_to_date_sales(
    spark: SparkSession, data_dir: str, fiscal_start: int = FISCAL_START
) -> DataFrame:
    """Compute fiscal year-to-date sales by product and month."""
    year_end = measures.get_fiscal_year_end(fiscal_start)
    return select_report_columns(
        measures.fiscal_year_to_date(
            _read_invoice_lines(spark, data_dir), _sales_measure("product_id"), year_end
        ),
        "product_id",
        month_start="period_start",
        fiscal_year=fiscal_parts("anchor", fiscal_start)["fiscal_year"],
        fiscal_ytd_sales="to_date",
    )


def quarter_to_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-to-date sales by order type and day."""
    totals_df = measures.quarter_to_date(
        _read_invoice_lines(spark, data_dir), _sales_measure("order_type", grain="day")
    )
    return select_report_columns(
        totals_df, "order_type", date="anchor", sales="total", qtd_sales="to_date"
    )


def moving_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2-month and 90-day moving averages of daily sales by product and month end, over days with sales."""
    return select_report_columns(
        measures.moving_average(
            _read_invoice_lines(spark, data_dir), _sales_measure("product_id")
        ),
        "product_id",
        month_start="period_start",
        avg_2m="months_average",
        avg_90d="days_average",
        avg_as_written="average_as_written",
    )


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in each product's monthly and trailing 12-month sales."""
    return select_report_columns(
        measures.yoy_growth(
            _read_invoice_lines(spark, data_dir),
            _sales_measure("product_id"),
            months=12,
        ),
        "product_id",
        month_start="period_start",
        sales="current",
        prior_sales="base",
        growth="growth",
        growth_12m="trailing_growth",
    )


def trailing_3m_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth in each branch's trailing 3-month sales relative to the preceding three months."""
    growth_df = measures.trailing_3m_growth(
        _read_invoice_lines(spark, data_dir), _sales_measure("branch_id")
    )
    return select_report_columns(
        growth_df,
        "branch_id",
        month_start="period_start",
        sales_3m="current",
        prior_3m="base",
        growth="growth",
    )


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month sales growth by account and calendar month."""
    growth_df = measures.mom_growth(
        _read_invoice_lines(spark, data_dir), _sales_measure("account_id")
    )
    return select_report_columns(
        growth_df,
        "account_id",
        month_start="period_start",
        sales="current",
        prior_sales="base",
        growth="growth",
    )


def rolling_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling two-year compound annual growth rate (CAGR) by product and month."""
    cagr_df = measures.rolling_cagr(
        _read_invoice_lines(spark, data_dir), _sales_measure("product_id")
    )
    return select_report_columns(
        cagr_df,
        "product_id",
        month_start="period_start",
        sales_12m="current",
        base_12m="base",
        cagr="cagr",
    )


def sales_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each branch's forecast against actual sales, holding out the last 12 complete months."""
    backtest_df = forecast_backtest(
        _read_invoice_lines(spark, data_dir), "sale_date", "amount", ["branch_id"]
    )
    return select_report_columns(backtest_df, *backtest_df.columns)


def _read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "invoice_lines")


def _sales_measure(*group_columns: str, **options) -> Measure:
    return Measure("sale_date", "amount", group_columns, **options)
