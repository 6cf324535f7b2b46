"""Days on hand (DOH): the number of days of sales that a period's inventory would cover.

Each function returns one row per group and period with a stock count, in the same layout as the results of
`operators.measures`. Sales and stock are unioned rather than joined, which avoids join fan-out and
needs no special handling for null grouping keys.

The `_as_written` columns apply the monthly-to-daily factor of 12/365 even when the value is already a
daily rate.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    greatest,
    last_day,
    lit,
    month,
    when,
)

from tallyhouse.functions.columns import column, columns
from tallyhouse.functions.numbers import annual_growth_factor, safe_divide
from tallyhouse.operators.calendar import as_date, date_bounds
from tallyhouse.operators.measures import compute_span_totals
from tallyhouse.operators.partitioning import repartition_by_group
from tallyhouse.operators.periods import (
    DailyMean,
    Measure,
    Total,
    count_distinct_days,
    compute_period_metrics,
    segment_start,
)
from tallyhouse.operators.spans import Period, Span, TrailingDays, TrailingMonths

LOOKBACK_DAYS = 90
GROWTH_YEARS = 2
DAYS_PER_YEAR = 365


@dataclass(frozen=True, eq=False)
class Stock:
    """Stock counts with the same grouping columns as the measure. Counts within a period are summed."""

    counts: DataFrame
    date: str
    value: str


def backward_doh(
    fact: DataFrame, stock: Stock, m: Measure, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute `doh` as `inventory` / `daily_sales`, the mean over days with sales in the trailing `days` days.

    `doh_as_written` uses the period's own sales instead of that mean.
    """
    metrics_df = _compute_period_metrics(
        _union_sales_and_stock(_sales(fact, m), stock, m),
        m,
        inventory=Total(Period(), "_stock"),
        daily_sales=DailyMean(TrailingDays(days)),
        sales=Total(Period()),
    )
    return metrics_df.withColumns(
        {
            "doh": safe_divide("inventory", "daily_sales"),
            "doh_as_written": safe_divide(
                "inventory", _monthly_to_daily_rate(col("sales"))
            ),
        }
    )


def prior_backward_doh(
    fact: DataFrame, stock: Stock, m: Measure, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the prior-year `inventory` and `doh` of `backward_doh`.

    `average_as_written` ignores stock and applies the one-year offset twice, so it is a mean of sales two years ago.
    """
    span = TrailingDays(days, back=12)
    # Every period looks back a year, so sales in the twelve months up to the latest stock count, or later, are never used.
    cutoff_date = (
        date_bounds(stock.counts, stock.date)
        .select(last_day(add_months("last_date", -12)))
        .scalar()
    )
    sales_df = _sales(fact, m).where(col("_date") <= cutoff_date)
    metrics_df = _compute_period_metrics(
        _with_prior_year_values(
            _union_sales_and_stock(sales_df, stock, m), "_sales", m, span
        ),
        replace(m, is_daily=True),
        inventory=Total(Period(back=12), "_stock"),
        daily_sales=DailyMean(span, days="_days"),
        average_as_written=DailyMean(span, "_year_ago", days="_days"),
    )
    return metrics_df.withColumn("doh", safe_divide("inventory", "daily_sales"))


def forward_doh(fact: DataFrame, stock: Stock, m: Measure) -> DataFrame:
    """Compute `doh` as `inventory` / the trailing year's mean daily sales, each day scaled by its rolling growth factor.

    `doh_as_written` scales the period's own sales by the year's mean growth factor.
    """
    metrics_df = _compute_period_metrics(
        _union_sales_and_stock(_growth_adjusted_sales(fact, m), stock, m),
        replace(m, is_daily=True),
        inventory=Total(Period(), "_stock"),
        daily_sales=DailyMean(TrailingMonths(12), "_grown"),
        growth_factor=DailyMean(TrailingMonths(12), "_factor"),
        sales=Total(Period()),
    )
    doh_as_written = safe_divide(
        "inventory", _monthly_to_daily_rate(col("sales") * col("growth_factor"))
    )
    return metrics_df.withColumns(
        {
            "doh": safe_divide("inventory", "daily_sales"),
            "doh_as_written": doh_as_written,
        }
    )


def prior_forward_doh(fact: DataFrame, stock: Stock, m: Measure) -> DataFrame:
    """Compute the prior-year `inventory` and `doh` of `forward_doh`. `doh_as_written` uses sales from two years ago."""
    adjusted_sales_df = _growth_adjusted_sales(fact, m).where(col("_grown").isNotNull())
    metrics_df = _compute_period_metrics(
        _with_prior_year_values(
            _union_sales_and_stock(adjusted_sales_df, stock, m), "_grown", m
        ),
        replace(m, is_daily=True),
        inventory=Total(Period(back=12), "_stock"),
        daily_sales=DailyMean(TrailingMonths(12, back=12), "_grown"),
        daily_sales_as_written=DailyMean(TrailingMonths(12, back=12), "_year_ago"),
    )
    doh_as_written = safe_divide(
        "inventory", _monthly_to_daily_rate(col("daily_sales_as_written"))
    )
    return metrics_df.withColumns(
        {
            "doh": safe_divide("inventory", "daily_sales"),
            "doh_as_written": doh_as_written,
        }
    )


def forward_l12m_doh(fact: DataFrame, stock: Stock, m: Measure) -> DataFrame:
    """Compute `doh` as `inventory` / the daily rate of `sales_12m`, scaled by year-over-year growth where available."""
    return _compute_l12m_doh(fact, stock, m, back=0)


def prior_forward_l12m_doh(fact: DataFrame, stock: Stock, m: Measure) -> DataFrame:
    """Compute the columns of `forward_l12m_doh` for the prior year."""
    return _compute_l12m_doh(fact, stock, m, back=12)


def compute_inventory_coverage(
    fact: DataFrame, stock: Stock, m: Measure, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute `inventory`, `sales`, backward `doh` and the prior year's `prior_doh` for periods with stock or sales."""
    metrics_df = _compute_period_metrics(
        _union_sales_and_stock(_sales(fact, m), stock, m).withColumn(
            "_shown", lit(True)
        ),
        m,
        inventory=Total(Period(), "_stock"),
        sales=Total(Period()),
        daily_sales=DailyMean(TrailingDays(days)),
        prior_inventory=Total(Period(back=12), "_stock"),
        prior_daily_sales=DailyMean(TrailingDays(days, back=12)),
    )
    return metrics_df.withColumns(
        {
            "doh": safe_divide("inventory", "daily_sales"),
            "prior_doh": safe_divide("prior_inventory", "prior_daily_sales"),
        }
    )


def _compute_l12m_doh(
    fact: DataFrame, stock: Stock, m: Measure, back: int
) -> DataFrame:
    metrics_df = _compute_period_metrics(
        _union_sales_and_stock(_sales(fact, m), stock, m),
        m,
        inventory=Total(Period(back), "_stock"),
        sales_12m=Total(TrailingMonths(12, back)),
        base_12m=Total(TrailingMonths(12, back + 12)),
    )
    projected_sales = col("sales_12m") * coalesce(
        safe_divide("sales_12m", "base_12m"), lit(1.0)
    )
    return metrics_df.withColumn(
        "doh", safe_divide("inventory", projected_sales / DAYS_PER_YEAR)
    )


def _sales(fact: DataFrame, m: Measure) -> DataFrame:
    return fact.select(
        *columns(m.by),
        as_date(fact, m.date).alias("_date"),
        column(m.value).alias("_sales"),
    )


def _growth_adjusted_sales(fact: DataFrame, m: Measure) -> DataFrame:
    """Return each calendar day's sales, the growth factor as of that day, and their product."""
    daily_df = compute_span_totals(
        fact,
        Measure(m.date, m.value, m.by, grain="day"),
        _sales=Period(),
        _current=TrailingMonths(12),
        _base=TrailingMonths(12, back=12 * GROWTH_YEARS),
    ).withColumn("_factor", annual_growth_factor("_current", "_base", GROWTH_YEARS))
    adjusted_sales = col("_sales") * col("_factor")
    return daily_df.select(
        *columns(m.by),
        col("anchor").alias("_date"),
        "_sales",
        "_factor",
        adjusted_sales.alias("_grown"),
    )


def _union_sales_and_stock(sales: DataFrame, stock: Stock, m: Measure) -> DataFrame:
    stock_df = stock.counts.select(
        *columns(m.by),
        as_date(stock.counts, stock.date).alias("_date"),
        column(stock.value).alias("_stock"),
        lit(True).alias("_shown"),
    )
    return sales.unionByName(stock_df, allowMissingColumns=True)


def _with_prior_year_values(
    df: DataFrame, value: str, m: Measure, span: Span | None = None
) -> DataFrame:
    """Add rows that carry each day's `value`, as `_year_ago`, to the matching dates one year later.

    February 29 has no matching date, and the February 28 before a leap year has two. If the `span` to be averaged
    is given, rows are pre-aggregated into date segments, and `_days` counts the days in each that have a value.
    """
    day, entry_date = col("_date"), col("_entry")
    start_date = _yoy_segment_start(day, m, span) if span else day
    aggregated_df = df.groupBy(*columns(m.by), start_date.alias("_date")).agg(
        F.sum(value).alias(value),
        F.sum("_stock").alias("_stock"),
        F.max("_shown").alias("_shown"),
        count_distinct_days(day, value).alias("_days"),
    )
    next_year = add_months(day, 12)
    exploded_df = repartition_by_group(aggregated_df, m.by).withColumn(
        "_entry", explode(array(day, next_year, next_year + 1))
    )
    return exploded_df.where(
        (entry_date == day) | (add_months(entry_date, -12) == day)
    ).select(
        *columns(m.by),
        entry_date.alias("_date"),
        "_days",
        when(entry_date != day, col(value)).alias("_year_ago"),
        *[
            when(entry_date == day, col(name)).alias(name)
            for name in (value, "_stock", "_shown")
        ],
    )


def _yoy_segment_start(day: Column, m: Measure, span: Span) -> Column:
    """Return `segment_start` for days also shifted forward a year. A day with zero or two matches is its own segment."""
    next_year = add_months(day, 12)
    return greatest(
        segment_start(day, m, [span]),
        add_months(segment_start(next_year, m, [span]), -12),
        when(_is_leap_day(day) | _is_leap_day(next_year + 1), day),
    )


def _is_leap_day(day: Column) -> Column:
    return (month(day) == 2) & (F.day(day) == 29)


def _compute_period_metrics(
    df: DataFrame, m: Measure, **metrics: Total | DailyMean
) -> DataFrame:
    return compute_period_metrics(
        df,
        replace(m, date="_date", value="_sales", periods_with=col("_shown")),
        metrics,
    )


def _monthly_to_daily_rate(monthly_value: Column) -> Column:
    return monthly_value.cast("double") * 12 / DAYS_PER_YEAR
