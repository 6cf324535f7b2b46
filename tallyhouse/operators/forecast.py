"""Monthly forecasting from trend and seasonality, backtested on a holdout period.

forecast = level x growth x seasonality. Seasonality is fitted across all groups. Each group's growth rate is shrunk
towards the global rate, more strongly the noisier its own estimate is. Estimates use medians, so the forecast
is robust to outliers such as a month lost to an outage or one very large order.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    median,
    pmod,
    try_divide,
    var_samp,
    when,
)

from tallyhouse.functions.columns import column, columns
from tallyhouse.functions.dates import from_month_index, to_month_index
from tallyhouse.operators.calendar import as_date
from tallyhouse.operators.series import fill_gaps, position_bounds
from tallyhouse.runtime.scratch import materialize

HORIZON_MONTHS = 12
# Number of most recent training months used to estimate a group's level.
LEVEL_MONTHS = 24
# Prior standard deviation of annual log growth across groups, and the cap on extrapolated growth.
GROWTH_SPREAD, GROWTH_LIMIT = 0.05, 1.0
# A group is treated as closed if the probability of its trailing zero months occurring by chance is below this.
CLOSURE_PROBABILITY = 0.01


def forecast_backtest(
    fact: DataFrame, date: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `actual`, `baseline` and `forecast` per group for the twelve months before the fact table's last month.

    The last month may be incomplete and is excluded. The model is trained only on rows before the holdout period,
    and only groups with such rows are returned. `baseline` is the same month a year earlier. Missing months are 0.
    """
    day, month = as_date(fact, date), col("_month")
    monthly_df = materialize(
        fact.where(day.isNotNull())
        .groupBy(*columns(by), to_month_index(day).alias("_month"))
        .agg(coalesce(F.sum(column(value)), lit(0)).alias("actual"))
    )
    global_totals = dict(
        monthly_df.groupBy(month).agg(F.sum("actual").cast("double")).collect()
    )
    test_start = max(global_totals, default=0) - HORIZON_MONTHS
    train_totals = {
        month_index: total
        for month_index, total in global_totals.items()
        if month_index < test_start
    }
    seasonal_factors, global_growth = _fit_global_seasonality_and_trend(train_totals)

    test_end = test_start + HORIZON_MONTHS - 1
    series_df = (
        fill_gaps(
            monthly_df.where(month <= test_end),
            "_month",
            by,
            position_bounds(None, test_end),
        )
        .withColumn("actual", coalesce("actual", lit(0)))
        .withColumn(
            "baseline",
            lag("actual", 12, 0).over(Window.partitionBy(*columns(by)).orderBy(month)),
        )
    )
    forecast_df = _with_forecast(
        series_df, by, test_start, seasonal_factors, global_growth
    )
    return forecast_df.where(
        (month >= test_start) & col("forecast").isNotNull()
    ).select(
        *columns(by),
        from_month_index(month).alias("month_start"),
        "actual",
        "baseline",
        "forecast"
    )


def _fit_global_seasonality_and_trend(
    totals: Mapping[int, float],
) -> tuple[list[float], float]:
    """Estimate a seasonal factor per calendar month and the annual log growth from monthly totals."""
    log_totals = np.log(
        pd.Series(
            {month: total for month, total in totals.items() if total > 0}, dtype=float
        )
    )
    log_totals = log_totals.reindex(
        range(min(totals, default=0), max(totals, default=0) + 1)
    )
    yoy_log_diffs = log_totals.diff(12).dropna()
    if yoy_log_diffs.empty:
        return [1.0] * 12, 0.0
    growth = float(yoy_log_diffs.median())
    detrended = (log_totals - growth * log_totals.index / 12).dropna()
    month_effects = detrended.groupby(detrended.index % 12).median()
    return (
        np.exp(month_effects - month_effects.mean())
        .reindex(range(12), fill_value=1.0)
        .tolist(),
        growth,
    )


def _with_forecast(
    series_df: DataFrame,
    by: Sequence[str],
    test_start: int,
    seasonal_factors: Sequence[float],
    global_growth: float,
) -> DataFrame:
    """Add a `forecast` column to a gap-filled series. It is null for groups without training data."""
    window = Window.partitionBy(*columns(by))
    month = col("_month")
    train_actual = when(month < test_start, col("actual").cast("double"))

    yoy_log_diff = log(train_actual) - log("baseline")
    sampling_variance = try_divide(
        var_samp(yoy_log_diff).over(window), count(yoy_log_diff).over(window)
    )
    weight = GROWTH_SPREAD**2 / (GROWTH_SPREAD**2 + sampling_variance)
    growth = global_growth + coalesce(
        weight * (median(yoy_log_diff).over(window) - global_growth), lit(0.0)
    )
    growth = greatest(lit(-GROWTH_LIMIT), least(growth, lit(GROWTH_LIMIT)))
    features_df = series_df.withColumns(
        {
            "_shape": lit(list(seasonal_factors))[pmod(month, 12)]
            * exp(growth * (month - test_start) / 12),
            "_last_sale": F.max(when(train_actual != 0, month)).over(window),
        }
    )

    level = median(
        when(month >= test_start - LEVEL_MONTHS, train_actual / col("_shape"))
    ).over(window)
    is_active = month <= col("_last_sale")
    zero_rate = (count_if(is_active & (train_actual == 0)).over(window) + 1) / (
        count_if(is_active).over(window) + 2
    )
    is_closed = (
        F.pow(zero_rate, test_start - 1 - col("_last_sale")) < CLOSURE_PROBABILITY
    )
    return features_df.withColumn(
        "forecast", when(is_closed, 0.0).otherwise(level * col("_shape"))
    )
