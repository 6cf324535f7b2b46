"""Time-intelligence measures: trailing and to-date totals, growth rates and moving averages.

A report evaluates a measure for one filter selection at a time. These functions compute all selections at once,
returning one row per group and period with the grouping columns, `period_start`, `anchor` and the documented metrics.
Columns ending in `_as_written` hold the uncorrected form of a formula, for reconciliation with legacy reports.
"""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyhouse.functions.columns import column, columns
from tallyhouse.functions.numbers import annual_growth_factor, growth
from tallyhouse.operators.periods import (
    DailyMean,
    Measure,
    Total,
    compute_period_metrics,
)
from tallyhouse.operators.spans import (
    KeysBefore,
    MonthsBefore,
    Period,
    Span,
    ToDate,
    TrailingDays,
    TrailingMonths,
    WholeMonths,
)

FISCAL_YEAR_END = "09-30"


def get_fiscal_year_end(fiscal_start: int) -> str:
    """Return the 'MM-dd' end date of a fiscal year that starts in month `fiscal_start`."""
    return f"{date(2001, fiscal_start, 1) - timedelta(days=1):%m-%d}"


def fiscal_year_span(year_end: str = FISCAL_YEAR_END) -> ToDate:
    """Return the fiscal year-to-date span for a year ending on 'MM-dd'. February 28 and 29 both mean month end."""
    end_date = date.fromisoformat(f"2000-{year_end}")
    if end_date.day >= monthrange(2001, end_date.month)[1]:
        return ToDate(12, start_month=end_date.month % 12 + 1)
    return ToDate(12, start_month=end_date.month, late_days=end_date.day)


def get_spans_by_label(year_end: str = FISCAL_YEAR_END) -> dict[str, Span]:
    """Map each period selector label to the span it aggregates."""
    return {
        "Last Month": Period(),
        "Last 3 Months": TrailingMonths(3),
        "Last 12 Months": TrailingMonths(12),
        "QTD": ToDate(3),
        "Calendar YTD": ToDate(12),
        "Fiscal YTD": fiscal_year_span(year_end),
    }


def compute_span_totals(fact: DataFrame, m: Measure, **spans: Span) -> DataFrame:
    """Compute a total for each named span in a single pass over the fact table."""
    return compute_period_metrics(
        fact, m, {name: Total(span) for name, span in spans.items()}
    )


def period_total(fact: DataFrame, m: Measure) -> DataFrame:
    """Compute `total`, the sum for each period."""
    return compute_span_totals(fact, m, total=Period())


def filtered_total(fact: DataFrame, m: Measure, name: str, equals: object) -> DataFrame:
    """Compute `total`, and `filtered_total` over the rows where column `name` has the given value.

    The filter overrides any grouping by that column, so all of its groups show the same filtered total.
    """
    masked_df = fact.withColumn(
        "_matching", when(column(name) == equals, column(m.value))
    )
    totals_df = compute_period_metrics(
        masked_df,
        m,
        {"total": Total(Period()), "filtered_total": Total(Period(), "_matching")},
    )
    if name not in m.by:
        return totals_df
    window = Window.partitionBy(
        *columns(key for key in m.by if key != name), "period_start"
    )
    return totals_df.withColumn("filtered_total", F.max("filtered_total").over(window))


def trailing_12m(fact: DataFrame, m: Measure) -> DataFrame:
    """Compute `total`, and `trailing_12m` over the twelve months ending on the anchor date."""
    return compute_span_totals(fact, m, total=Period(), trailing_12m=TrailingMonths(12))


def trailing_3m(fact: DataFrame, m: Measure) -> DataFrame:
    """Compute `trailing_3m` over the three months from `window_start` to the anchor date."""
    span = TrailingMonths(3)
    return compute_span_totals(fact, m, trailing_3m=span).withColumn(
        "window_start", span.days(col("anchor"), m.grain)[0]
    )


def months_before(fact: DataFrame, m: Measure, months: int = 12) -> DataFrame:
    """Compute `total` over the `months` months before the anchor date (exclusive)."""
    return compute_span_totals(fact, m, total=MonthsBefore(months))


def key_window_12m(fact: DataFrame, m: Measure) -> DataFrame:
    """Compute `total` over the year before the anchor by date key arithmetic. Differs from `months_before` on February 29."""
    return compute_span_totals(fact, m, total=KeysBefore(years=1))


def key_window_3m(fact: DataFrame, m: Measure) -> DataFrame:
    """Compute `total` over the three months before the anchor date. `total_as_written` is truncated at January 1."""
    return compute_span_totals(
        fact, m, total=MonthsBefore(3), total_as_written=KeysBefore(months=3)
    )


def key_window_1m(fact: DataFrame, m: Measure) -> DataFrame:
    """Compute `total` over the month before the anchor date. `total_as_written` is truncated at January 1."""
    return compute_span_totals(
        fact, m, total=MonthsBefore(1), total_as_written=KeysBefore(months=1)
    )


def year_to_date(fact: DataFrame, m: Measure) -> DataFrame:
    """Compute `total`, and the running total `to_date` from January 1."""
    return compute_span_totals(fact, m, total=Period(), to_date=ToDate(12))


def quarter_to_date(fact: DataFrame, m: Measure) -> DataFrame:
    """Compute `total`, and the running total `to_date` from the start of the calendar quarter."""
    return compute_span_totals(fact, m, total=Period(), to_date=ToDate(3))


def fiscal_year_to_date(
    fact: DataFrame, m: Measure, year_end: str = FISCAL_YEAR_END
) -> DataFrame:
    """Compute `total`, and the running total `to_date` from the start of the fiscal year."""
    return compute_span_totals(
        fact, m, total=Period(), to_date=fiscal_year_span(year_end)
    )


def yoy_growth(fact: DataFrame, m: Measure, months: int | None = None) -> DataFrame:
    """Compute `current`, `base` and `growth` for each period versus the same period a year earlier.

    If `months` is given, `trailing_growth` makes the same comparison over that many trailing months.
    """
    if months is None:
        return _compare_periods(fact, m, Period(), Period(back=12))
    trailing_spans = {
        "_current": TrailingMonths(months),
        "_base": TrailingMonths(months, back=12),
    }
    comparison_df = _compare_periods(
        fact, m, Period(), Period(back=12), **trailing_spans
    )
    return comparison_df.withColumn(
        "trailing_growth", growth("_current", "_base")
    ).drop(*trailing_spans)


def trailing_3m_growth(fact: DataFrame, m: Measure) -> DataFrame:
    """Compute `current`, `base` and `growth` for the trailing three months versus three full months a quarter earlier."""
    return _compare_periods(fact, m, TrailingMonths(3), WholeMonths(3, back=3))


def mom_growth(fact: DataFrame, m: Measure) -> DataFrame:
    """Compute `current`, `base` and `growth` for each period versus the previous full calendar month."""
    return _compare_periods(fact, m, Period(), WholeMonths(1, back=1))


def rolling_cagr(fact: DataFrame, m: Measure, years: int = 2) -> DataFrame:
    """Compute `cagr` for the `current` twelve months versus the `base` twelve months `years` years earlier.

    The result is -1 if either total is missing or zero, and null if their signs differ.
    """
    totals_df = compute_span_totals(
        fact, m, current=TrailingMonths(12), base=TrailingMonths(12, back=12 * years)
    )
    return totals_df.withColumn(
        "cagr", annual_growth_factor("current", "base", years) - 1
    )


def moving_average(
    fact: DataFrame, m: Measure, months: int = 2, days: int = 90
) -> DataFrame:
    """Compute the mean daily total over the trailing months (`months_average`) and days (`days_average`).

    `average_as_written` ignores the day being averaged over, so it equals the period total.
    """
    metrics = {
        "months_average": DailyMean(TrailingMonths(months)),
        "days_average": DailyMean(TrailingDays(days)),
        "average_as_written": Total(Period()),
    }
    return compute_period_metrics(fact, m, metrics)


def select_period(
    fact: DataFrame,
    m: Measure,
    labels: Sequence[str | None],
    year_end: str = FISCAL_YEAR_END,
) -> DataFrame:
    """Return one row per group, period and `label`, with the `total` for that label's span (null for unknown labels)."""
    spans = get_spans_by_label(year_end)
    label_structs = [
        struct(
            lit(label).cast("string").alias("label"),
            (column(label) if label in spans else lit(None)).alias("total"),
        )
        for label in labels
    ]
    return compute_span_totals(fact, m, **spans).select(
        *columns(m.by), "period_start", "anchor", inline(array(*label_structs))
    )


def build_scorecard(
    fact: DataFrame, m: Measure, year_end: str = FISCAL_YEAR_END
) -> DataFrame:
    """Compute the standard measures in one table: period, trailing and to-date totals, plus YoY and MoM growth."""
    totals_df = compute_span_totals(
        fact,
        m,
        total=Period(),
        trailing_3m=TrailingMonths(3),
        trailing_12m=TrailingMonths(12),
        quarter_to_date=ToDate(3),
        year_to_date=ToDate(12),
        fiscal_year_to_date=fiscal_year_span(year_end),
        last_year=Period(back=12),
        last_month=WholeMonths(1, back=1),
    )
    return totals_df.withColumns(
        {
            "yoy_growth": growth("total", "last_year"),
            "mom_growth": growth("total", "last_month"),
        }
    )


def _compare_periods(
    fact: DataFrame, m: Measure, current: Span, base: Span, **extra_spans: Span
) -> DataFrame:
    totals_df = compute_span_totals(fact, m, current=current, base=base, **extra_spans)
    return totals_df.withColumn("growth", growth("current", "base"))
