"""Date dimensions that reports join to their fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from tallyhouse.operators import calendar
from tallyhouse.plans.conventions import FISCAL_START, REPORT_DATE
from tallyhouse.plans.loads.sales_table import SalesTable
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.tables import open_database
from tallyhouse.sources.views import publish_view


def dim_date_from_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    fiscal_start: int = FISCAL_START,
) -> DataFrame:
    """Redefine the `dim_date` view, initially the fixed calendar, to derive from the sales table's date keys."""
    view_name = f"{open_database(spark, output_dir)}.dim_date"
    if not spark.catalog.tableExists(view_name):
        publish_view(spark, view_name, calendar.fixed_calendar_sql())
    fact_table = SalesTable.name_for_view(spark, data_dir, output_dir, table)
    return publish_view(
        spark,
        view_name,
        calendar.fact_calendar_sql(fact_table, "date_key", fiscal_start),
    )


def dim_date_full(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    from_year: int | None = None,
    to_year: int | None = None,
    fiscal_start: int = 1,
    week_start: str = "monday",
) -> DataFrame:
    """Build the 30-column date dimension for whole years, by default from the first sale's year through `today`'s."""
    first_sale_year = (
        read_dataset(spark, data_dir, "invoice_lines")
        .select(year(F.min("sale_date")))
        .scalar()
    )
    return calendar.dim_date_full(
        spark, from_year or first_sale_year, today, to_year, fiscal_start, week_start
    )


def dim_date_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 8-column date dimension from the earliest to the latest entry date in the budget workbook."""
    return calendar.dim_date_from_column(
        read_dataset(spark, data_dir, "budget_sheet"), "entry_date"
    )
