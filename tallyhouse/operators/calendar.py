"""Date dimensions and the date bounds used to build them.

A calendar has one row per day, so its size is bounded by the date range regardless of the size of the fact table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, make_date, sequence
from pyspark.sql.types import DateType, IntegralType, StringType

from tallyhouse.functions import dates
from tallyhouse.functions.columns import column, columns, quote_identifier, sql_literal
from tallyhouse.functions.text import parse_text
from tallyhouse.operators.joins import broadcast_if_small

FIXED_START = date(2009, 1, 1)
FIXED_END = date(2049, 12, 31)

FULL_CALENDAR_COLUMNS = """
    date year year_start year_end month month_start month_end days_in_month day day_name day_of_week day_of_year
    month_name month_abbr quarter quarter_start quarter_end week_of_year week_of_month week_start week_end
    fiscal_year fiscal_quarter fiscal_month day_offset month_offset year_offset quarter_offset year_month
    year_month_code
""".split()
BASIC_CALENDAR_COLUMNS = (
    "date year month day quarter month_name day_of_week week_of_year".split()
)


def as_date(df: DataFrame, col_name: str) -> Column:
    """Convert a date, timestamp, yyyy-MM-dd string or yyyyMMdd key column to dates. Invalid values become null."""
    match df.schema[col_name].dataType:
        case StringType():
            return parse_text(col_name, DateType())
        case IntegralType():
            return dates.date_from_key(col_name)
    return column(col_name).cast("date")


def date_bounds(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return `first_date` and `last_date` per group for any column supported by `as_date`."""
    dates_df = df.select(*columns(by), as_date(df, date_col).alias("_day"))
    return dates_df.groupBy(*columns(by)).agg(
        F.min("_day").alias("first_date"), F.max("_day").alias("last_date")
    )


def fixed_bounds(spark: SparkSession, start: date | str, end: date | str) -> DataFrame:
    """Return a single row of constant bounds with the same columns as `date_bounds`."""
    return spark.range(1).select(
        dates.date_literal(start).alias("first_date"),
        dates.date_literal(end).alias("last_date"),
    )


def days_between(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return `date_bounds` plus their difference in days, e.g. 30 for January 1 to January 31."""
    return date_bounds(df, date_col, by).withColumn(
        "days_between", datediff("last_date", "first_date")
    )


def filter_to_bounds(df: DataFrame, date_col: str, bounds: DataFrame) -> DataFrame:
    """Keep the rows whose date is within `bounds`, inclusive. `bounds` must be a single row."""
    start = bounds.select("first_date").scalar()
    end = bounds.select("last_date").scalar()
    return df.where(as_date(df, date_col).between(start, end))


def date_spine(bounds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate one row per group and `date` within its bounds. Null or reversed bounds produce no rows."""
    valid_bounds = bounds.where(col("first_date") <= col("last_date"))
    return valid_bounds.select(
        *columns(by), explode(sequence("first_date", "last_date")).alias("date")
    )


def join_date_dim(
    fact: DataFrame, calendar: DataFrame, on: str, key: str = "date", how: str = "left"
) -> DataFrame:
    """Join calendar attributes onto each fact row. With `how='semi'`, only filter by the calendar."""
    return fact.join(broadcast_if_small(calendar.withColumnRenamed(key, on)), on, how)


def dim_date_full(
    spark: SparkSession,
    from_year: int | Column,
    today: date,
    to_year: int | None = None,
    fiscal_start: int = 1,
    week_start: str = "monday",
) -> DataFrame:
    """Build the 30-column date dimension over whole years, by default through the year of `today`.

    `from_year` may be a scalar subquery, so that the calendar starts in the first year of a fact table.
    """
    bounds = spark.range(1).select(
        make_date(lit(from_year), lit(1), lit(1)).alias("first_date"),
        dates.date_literal(date(to_year or today.year, 12, 31)).alias("last_date"),
    )
    attributes = {
        **dates.calendar_parts("date"),
        **dates.calendar_labels("date"),
        **dates.period_bounds("date", week_start),
        **dates.week_parts("date", week_start),
        **dates.fiscal_parts("date", fiscal_start),
        **dates.relative_offsets("date", today),
        "year_month_code": dates.date_key("date", "month"),
    }
    return date_spine(bounds).withColumns(attributes).select(*FULL_CALENDAR_COLUMNS)


def dim_date_from_column(
    df: DataFrame, date_col: str, week_start: str = "sunday"
) -> DataFrame:
    """Build the 8-column date dimension from the earliest to the latest date in a column."""
    attributes = (
        dates.calendar_parts("date")
        | dates.calendar_labels("date")
        | dates.week_parts("date", week_start)
    )
    return (
        date_spine(date_bounds(df, date_col))
        .withColumns(attributes)
        .select(*BASIC_CALENDAR_COLUMNS)
    )


def dim_date_fixed(
    spark: SparkSession, start: date = FIXED_START, end: date = FIXED_END
) -> DataFrame:
    """Return the result of `fixed_calendar_sql` as a DataFrame."""
    return spark.sql(fixed_calendar_sql(start, end))


def dim_date_from_fact(fact: DataFrame, key: str, fiscal_start: int = 10) -> DataFrame:
    """Run `fact_calendar_sql` against a fact DataFrame, which need not be a stored table."""
    keys = fact.select(column(key).alias("key"))
    return fact.sparkSession.sql(
        fact_calendar_sql("{keys}", "key", fiscal_start), keys=keys
    )


def fixed_calendar_sql(start: date = FIXED_START, end: date = FIXED_END) -> str:
    """Return view SQL for the 12-column keyed calendar over a fixed range, with Sunday as day 1."""
    return _keyed_calendar_sql(
        f"SELECT {sql_literal(start)} AS first_date, {sql_literal(end)} AS last_date"
    )


def fact_calendar_sql(table: str, key: str, fiscal_start: int = 10) -> str:
    """Return view SQL for the keyed calendar with six fiscal columns, spanning the valid date keys of a table."""
    date_expr = f"try_to_date(CAST({quote_identifier(key)} AS STRING), 'yyyyMMdd')"
    bounds_sql = f"""
        SELECT min({date_expr}) AS first_date, max({date_expr}) AS last_date
        FROM (SELECT DISTINCT {quote_identifier(key)} FROM {table} WHERE {quote_identifier(key)} BETWEEN 10000101 AND 99991231)"""
    fiscal_date_expr = f"add_months(date, {dates.fiscal_month_offset(fiscal_start)})"
    return f"""
        SELECT *,
               year({fiscal_date_expr}) AS fiscal_year,
               quarter({fiscal_date_expr}) AS fiscal_quarter,
               month({fiscal_date_expr}) AS fiscal_month,
               date_format(date, 'MMM yyyy') AS year_month,
               'FY ' || fiscal_year AS fiscal_year_name,
               'Q' || fiscal_quarter AS fiscal_quarter_name
        FROM ({_keyed_calendar_sql(bounds_sql)})"""


def _keyed_calendar_sql(bounds_sql: str) -> str:
    return f"""
        SELECT year(date) * 10000 + month(date) * 100 + day(date) AS date_key,
               date,
               year(date) AS year,
               quarter(date) AS quarter,
               'Q' || quarter(date) AS quarter_name,
               month(date) AS month,
               rpad(date_format(date, 'MMMM'), {dates.PADDED_NAME_WIDTH}) AS month_name,
               date_format(date, 'MMM') AS month_abbr,
               day(date) AS day,
               dayofweek(date) AS day_of_week,
               rpad(date_format(date, 'EEEE'), {dates.PADDED_NAME_WIDTH}) AS day_name,
               date_format(date, 'EEE') AS day_abbr
        FROM (SELECT explode(sequence(first_date, last_date)) AS date FROM ({bounds_sql}) WHERE first_date <= last_date)"""
