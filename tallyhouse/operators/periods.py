"""Totals and daily means over date spans, for every group and period of a fact table.

All time-intelligence measures are derived from the metrics that `compute_period_metrics` returns. The fact
table is first pre-aggregated to months or days, so even a skewed group with a third of the rows enters the
window functions with at most one row per calendar day. Any number of metrics takes two shuffles, or one for
a single as-of date.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date as Date
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    date_from_unix_date,
    desc,
    greatest,
    last_day,
    least,
    lit,
    posexplode,
    row_number,
    trunc,
    unix_date,
    when,
)

from tallyhouse.functions.columns import column, columns, named
from tallyhouse.functions.dates import date_literal, from_month_index, to_month_index
from tallyhouse.functions.numbers import sum_non_null, safe_divide
from tallyhouse.operators.calendar import as_date
from tallyhouse.operators.partitioning import shared, repartition_by_group
from tallyhouse.operators.series import fill_gaps, position_bounds
from tallyhouse.operators.spans import Frame, Period, Span, Timeline

_DAY = "_day"
_PERIOD = "_period"
_REPORTED = "_reported"


@dataclass(frozen=True, eq=False)
class Measure:
    """Defines the value a report aggregates and the rows it outputs.

    date: the fact table's date, timestamp, date string or date key column. Rows without a date are ignored.
    value: an additive column.
    by: the grouping columns; null is treated as its own group.
    grain: 'month' or 'day'.
    calendar: a single `date_bounds` row, defaulting to the fact table's date range. Every group gets every
        period in that range, extended to whole months. Rows outside the range still contribute to spans.
    as_of: output only the period containing this date, truncated at it, for groups with rows on or before it.
    periods_with: instead of using the calendar, output the periods in which a group has a row matching this condition.
    is_daily: declares that averaged columns already have one value per group and day, which skips an aggregation.
    """

    date: str
    value: str
    by: Sequence[str] = ()
    grain: str = "month"
    calendar: DataFrame | None = None
    as_of: Date | None = None
    periods_with: Column | None = None
    is_daily: bool = False

    def __post_init__(self):
        if self.grain not in ("month", "day"):
            raise ValueError(f"grain must be 'month' or 'day', not {self.grain!r}")
        if isinstance(self.by, str):
            raise TypeError("by takes a list of column names")


@dataclass(frozen=True)
class Total:
    """The sum of a column over a span, or null if the span has no values. Defaults to the measure's value column."""

    span: Span
    value: str | None = None


@dataclass(frozen=True)
class DailyMean:
    """The mean of a column's daily sums over a span. Days without a value are ignored.

    days: for an `is_daily` fact table pre-aggregated by `segment_start`, the column containing each row's
        `count_distinct_days`.
    """

    span: Span
    value: str | None = None
    days: str | None = None


Metrics = Mapping[str, Total | DailyMean]


def compute_period_metrics(
    fact: DataFrame, measure: Measure, metrics: Metrics
) -> DataFrame:
    """Return one row per group and period, with the grouping columns, `period_start`, `anchor` and each metric."""
    source_cols = dict.fromkeys(
        metric.value or measure.value for metric in metrics.values()
    )
    aliases = {source: f"_value{index}" for index, source in enumerate(source_cols)}
    metrics = {
        name: replace(metric, value=aliases[metric.value or measure.value])
        for name, metric in metrics.items()
    }
    df = fact.select(
        *columns(measure.by),
        as_date(fact, measure.date).alias(_DAY),
        (lit(True) if measure.periods_with is None else measure.periods_with).alias(
            _REPORTED
        ),
        *[column(source).alias(alias) for source, alias in aliases.items()],
        *columns(
            dict.fromkeys(
                mean.days for mean in _get_mean_metrics(metrics).values() if mean.days
            )
        ),
    ).where(col(_DAY).isNotNull())

    if measure.as_of:
        return _aggregate_at_anchor(df, measure, metrics)
    timeline = Timeline(columns(measure.by), col(_DAY), col(_PERIOD), measure.grain)
    frames = {metric.span: metric.span.frames(timeline) for metric in metrics.values()}
    if all(frames.values()):
        periods_df = _aggregate_over_frames(df, measure, metrics, frames)
    else:
        periods_df = _aggregate_from_running_totals(df, measure, metrics)
    start, anchor = _period_bounds(measure)
    return periods_df.select(
        *columns(measure.by),
        start.alias("period_start"),
        anchor.alias("anchor"),
        *columns(metrics),
    )


def segment_start(day: Column, measure: Measure, spans: Iterable[Span]) -> Column:
    """Return the first day of the segment containing `day`.

    A segment is a run of days within one month that each span either fully includes or fully excludes, so it
    can be pre-aggregated to one row under its start date. If the spans are not computed with monthly window
    frames, every day is its own segment.
    """
    timeline = Timeline(columns(measure.by), day, col(_PERIOD), measure.grain)
    frames = [span.frames(timeline) for span in spans]
    if measure.as_of or measure.grain == "day" or not all(frames):
        return day
    boundaries = [
        when(since <= day, since) for _, since in chain(*frames) if since is not None
    ]
    return reduce(greatest, boundaries, trunc(day, "month"))


def count_distinct_days(day: Column, value: str) -> Column:
    """Count the distinct days on which `value` is not null. All rows must be from the same month.

    Uses a bitmask with one bit per day of the month, whereas `count_distinct` would shuffle a row per day.
    """
    day_bit = call_function("shiftleft", lit(1), F.day(day) - 1)
    return bit_count(bit_or(when(column(value).isNotNull(), day_bit)))


def _aggregate_at_anchor(
    df: DataFrame, measure: Measure, metrics: Metrics
) -> DataFrame:
    """Compute metrics by conditional aggregation, since a single anchor date makes every span a fixed range."""
    day = col(_DAY)
    anchor = date_literal(measure.as_of)
    start, _ = Period().days(anchor, measure.grain)
    date_ranges = {
        metric.span: metric.span.days(anchor, measure.grain)
        for metric in metrics.values()
    }
    df = df.where(day <= anchor)
    if measure.periods_with is not None:
        # Older rows cannot add a group to this report, so the scan can skip them.
        df = df.where(
            day >= least(start, *[first for first, _ in date_ranges.values()])
        )
    if _needs_daily_grain(measure, metrics):
        df = _aggregate_daily(df, measure, metrics)

    def aggregate(metric: Total | DailyMean) -> Column:
        value = when(day.between(*date_ranges[metric.span]), col(metric.value))
        return (
            F.sum(value)
            if isinstance(metric, Total)
            else safe_divide(F.sum(value), count(value))
        )

    aggregated_df = df.groupBy(*columns(measure.by)).agg(
        F.max(col(_REPORTED) & (day >= start)).alias(_REPORTED),
        *named({name: aggregate(metric) for name, metric in metrics.items()}),
    )
    if measure.periods_with is not None:
        aggregated_df = aggregated_df.where(_REPORTED)
    return aggregated_df.select(
        *columns(measure.by),
        start.alias("period_start"),
        anchor.alias("anchor"),
        *columns(metrics),
    )


def _aggregate_over_frames(
    df: DataFrame,
    measure: Measure,
    metrics: Metrics,
    frames: Mapping[Span, list[Frame]],
) -> DataFrame:
    """Aggregate by period, then sum the period totals over each span's window frames."""
    if _needs_daily_grain(measure, metrics):
        if measure.grain == "month":
            means = {
                name: replace(mean, days=f"{mean.value}_days")
                for name, mean in _get_mean_metrics(metrics).items()
            }
            metrics = {**metrics, **means}
        daily_df, measure = _with_calendar(
            _aggregate_daily(df, measure, metrics), col(_DAY), measure
        )
        df = repartition_by_group(daily_df, measure.by)

    period_aggs = {_REPORTED: F.max(_REPORTED)}
    window_exprs = {}
    for name, metric in metrics.items():
        totals, day_counts = [], []
        for window, since in frames[metric.span]:
            sum_col, value = metric.value, col(metric.value)
            if since is not None:
                sum_col = f"_part{len(period_aggs)}"
                value = when(col(_DAY) >= since, value)
            period_aggs[sum_col] = F.sum(value)
            totals.append(
                col(sum_col) if metric.span == Period() else F.sum(sum_col).over(window)
            )
            if isinstance(metric, DailyMean):
                day_count = (
                    F.sum(when(value.isNotNull(), column(metric.days)))
                    if metric.days
                    else count(value)
                )
                period_aggs[f"{sum_col}_days"] = day_count
                day_counts.append(F.sum(f"{sum_col}_days").over(window))
        window_exprs[name] = (
            safe_divide(sum_non_null(totals), sum_non_null(day_counts))
            if day_counts
            else sum_non_null(totals)
        )

    periods_df = df.groupBy(
        *columns(measure.by), _period_number(col(_DAY), measure).alias(_PERIOD)
    ).agg(*named(period_aggs))
    if measure.periods_with is None:
        periods_df = _fill_missing_periods(
            *_with_calendar(periods_df, _period_bounds(measure)[0], measure)
        )
    return periods_df.withColumns(window_exprs).where(_REPORTED)


def _aggregate_from_running_totals(
    df: DataFrame, measure: Measure, metrics: Metrics
) -> DataFrame:
    """Compute arbitrary spans as the running total on the last day minus that on the day before the first.

    Each period emits a marker row for both boundary dates. A single pass in date order assigns every marker
    its running total, so the cost is independent of span length.
    """
    keys = columns(measure.by)
    daily_df, measure = _with_calendar(
        _aggregate_daily(df, measure, metrics), col(_DAY), measure
    )
    daily_df = repartition_by_group(daily_df, measure.by).withColumn(
        _PERIOD, _period_number(col(_DAY), measure)
    )
    if measure.periods_with is None:
        daily_df = _fill_missing_periods(daily_df, measure)
    else:
        row_num = row_number().over(
            Window.partitionBy(*keys, _PERIOD).orderBy(desc(_REPORTED))
        )
        daily_df = daily_df.withColumn(_REPORTED, col(_REPORTED) & (row_num == 1))
    daily_df = daily_df.withColumn("_anchor", _period_bounds(measure)[1])

    # Index 0 carries the row's own totals. Index 1 is the anchor, shared by all spans that end on it.
    anchor = col("_anchor")
    marker_dates = [col(_DAY), anchor]
    span_indices = {}
    for span in dict.fromkeys(metric.span for metric in metrics.values()):
        first, last = span.days(anchor, measure.grain)
        span_indices[span] = (
            len(marker_dates),
            1 if last is anchor else len(marker_dates) + 1,
        )
        marker_dates += [first - 1] if last is anchor else [first - 1, last]
    row_dates = when(col(_REPORTED), array(*marker_dates)).otherwise(array(_DAY))
    exploded_df = daily_df.select(
        *keys, _PERIOD, *_values(metrics), posexplode(row_dates).alias("_stop", "_date")
    )

    marker_index = col("_stop")
    running_window = Window.partitionBy(*keys).orderBy("_date")
    running_totals = {}
    for value in _values(metrics):
        daily_value = when(marker_index == 0, col(value))
        running_totals |= {
            f"{value}_total": F.sum(daily_value).over(running_window),
            f"{value}_days": count(daily_value).over(running_window),
        }
    markers_df = (
        exploded_df.where(col("_date").isNotNull())
        .withColumns(running_totals)
        .where(marker_index > 0)
    )

    def span_delta(name: str, span: Span) -> Column:
        start_index, end_index = span_indices[span]
        return F.sum(
            when(marker_index == end_index, col(name)).when(
                marker_index == start_index, -col(name)
            )
        )

    def aggregate(metric: Total | DailyMean) -> Column:
        total, day_count = (
            span_delta(f"{metric.value}_{suffix}", metric.span)
            for suffix in ("total", "days")
        )
        return (
            when(day_count > 0, total)
            if isinstance(metric, Total)
            else safe_divide(total, day_count)
        )

    return markers_df.groupBy(*keys, _PERIOD).agg(
        *named({name: aggregate(metric) for name, metric in metrics.items()})
    )


def _aggregate_daily(df: DataFrame, measure: Measure, metrics: Metrics) -> DataFrame:
    """Aggregate to one row per group and day, or per segment where the metrics allow it (see `segment_start`)."""
    day = col(_DAY)
    start = segment_start(day, measure, [metric.span for metric in metrics.values()])
    sums = {value: F.sum(value) for value in _values(metrics)}
    counts = {
        mean.days: count_distinct_days(day, mean.value)
        for mean in _get_mean_metrics(metrics).values()
        if mean.days
    }
    return df.groupBy(*columns(measure.by), start.alias(_DAY)).agg(
        F.max(_REPORTED).alias(_REPORTED), *named(sums | counts)
    )


def _with_calendar(
    totals_df: DataFrame, day: Column, measure: Measure
) -> tuple[DataFrame, Measure]:
    """Set a default calendar if the measure needs one, deriving it from the totals to avoid a second fact table scan."""
    if measure.calendar is not None or measure.periods_with is not None:
        return totals_df, measure
    totals_df = shared(totals_df)
    return totals_df, replace(
        measure,
        calendar=totals_df.agg(
            F.min(day).alias("first_date"), F.max(day).alias("last_date")
        ),
    )


def _fill_missing_periods(totals_df: DataFrame, measure: Measure) -> DataFrame:
    """Fill gaps so that each group has exactly one reported row for every calendar period."""
    first = _period_number(trunc("first_date", "month"), measure)
    last = _period_number(last_day("last_date"), measure)
    bounds = measure.calendar.select(position_bounds(first, last)).scalar()
    return fill_gaps(
        totals_df.drop(_REPORTED), _PERIOD, measure.by, bounds, marker=_REPORTED
    )


def _period_number(day: Column, measure: Measure) -> Column:
    return to_month_index(day) if measure.grain == "month" else unix_date(day)


def _period_bounds(measure: Measure) -> tuple[Column, Column]:
    if measure.grain == "day":
        return date_from_unix_date(_PERIOD), date_from_unix_date(_PERIOD)
    start = from_month_index(_PERIOD)
    return start, last_day(start)


def _values(metrics: Metrics) -> list[str]:
    return list(dict.fromkeys(metric.value for metric in metrics.values()))


def _get_mean_metrics(metrics: Metrics) -> dict[str, DailyMean]:
    return {
        name: metric
        for name, metric in metrics.items()
        if isinstance(metric, DailyMean)
    }


def _needs_daily_grain(measure: Measure, metrics: Metrics) -> bool:
    return not measure.is_daily and any(
        isinstance(metric, DailyMean) for metric in metrics.values()
    )
