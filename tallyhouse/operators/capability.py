"""Process capability statistics: measurement variation compared with specification limits.

Null, NaN and infinite values are treated as missing. Groups use partial aggregation and are never collected.
When group statistics are joined back to the rows, the statistics are broadcast or skewed keys are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tallyhouse.functions.columns import columns, named
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.joins import LookupTable
from tallyhouse.runtime.scratch import materialize

# The "within" standard deviation uses only values at most this many population standard deviations from the mean.
WITHIN_SIGMAS = 1.3

# Prevents rounding error in the standard deviation from excluding a value that is exactly on the boundary.
BOUNDARY_TOLERANCE = 1 + 1e-12

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def dispersion_aggregates(value: Column) -> dict[str, Column]:
    """Build `value_count`, `mean`, `sample_sd` and `population_sd`. Constant values have a deviation of exactly 0."""
    count = F.count(value)
    all_equal = F.min(value) == F.max(value)
    population_sd = when(all_equal, 0.0).otherwise(stddev_pop(value))
    return {
        "value_count": count,
        "mean": when(all_equal, F.min(value)).otherwise(avg(value)),
        "sample_sd": when(count > 1, population_sd * sqrt(count / (count - 1))),
        "population_sd": population_sd,
    }


def spec_limit_aggregates(lsl_col: str, usl_col: str) -> dict[str, Column]:
    """Build `lsl` and `usl` as the maximum of each limit, which for the lower limit is the strictest."""
    return {
        "lsl": F.max(finite_or_null(lsl_col)),
        "usl": F.max(finite_or_null(usl_col)),
    }


def overall_stats(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute `dispersion_aggregates` for each group."""
    return df.groupBy(*columns(by)).agg(
        *named(dispersion_aggregates(finite_or_null(value_col)))
    )


def spec_limits(
    df: DataFrame, lsl_col: str, usl_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `spec_limit_aggregates` for each group, including rows without a measurement."""
    return df.groupBy(*columns(by)).agg(*named(spec_limit_aggregates(lsl_col, usl_col)))


def sigma_filter(
    df: DataFrame, value_col: str, by: Sequence[str] = (), k: float = WITHIN_SIGMAS
) -> DataFrame:
    """Keep the rows at most `k` population standard deviations from their group's mean, without iterating."""
    finite_df = df.where(finite_or_null(value_col).isNotNull())
    return (
        _with_deviation(finite_df, value_col, by, k)
        .where("_kept")
        .select(*columns(df.columns))
    )


def within_stddev(
    df: DataFrame, value_col: str, by: Sequence[str] = (), k: float = WITHIN_SIGMAS
) -> DataFrame:
    """Return the count (`kept_count`) and population standard deviation (`within_sd`) after `sigma_filter`."""
    return (
        _with_deviation(df, value_col, by, k)
        .groupBy(*columns(by))
        .agg(*named(_within_aggregates()))
    )


def capability_stats(
    df: DataFrame,
    value_col: str,
    lsl_col: str,
    usl_col: str,
    by: Sequence[str] = (),
    k: float = WITHIN_SIGMAS,
) -> DataFrame:
    """Compute the columns of `overall_stats`, `within_stddev` and `spec_limits` in two scans."""
    # The second scan aggregates deviations from the first scan's mean, which is numerically stable when the
    # values are large and their variance is small.
    overall = dispersion_aggregates(col("_deviation"))
    overall["mean"] += F.max("_centre")
    aggregates = (
        overall | _within_aggregates() | spec_limit_aggregates(lsl_col, usl_col)
    )
    return (
        _with_deviation(df, value_col, by, k)
        .groupBy(*columns(by))
        .agg(*named(aggregates))
    )


def capability_intervals(
    df: DataFrame,
    value_col: str,
    lsl_col: str,
    usl_col: str,
    by: Sequence[str] = (),
    k: float = WITHIN_SIGMAS,
) -> DataFrame:
    """Return the three intervals of a capability plot per group: `interval_name`, `mean`, `low` and `high`.

    'Overall' and 'Within' are both centred on the mean of all values; 'Specs' spans the specification limits.
    """
    mean = col("mean")
    bounds = {
        "Overall": (mean - col("sample_sd"), mean + col("sample_sd")),
        "Within": (mean - col("within_sd"), mean + col("within_sd")),
        "Specs": (col("lsl"), col("usl")),
    }
    intervals = [
        struct(
            lit(name).alias("interval_name"), mean, low.alias("low"), high.alias("high")
        )
        for name, (low, high) in bounds.items()
    ]
    return capability_stats(df, value_col, lsl_col, usl_col, by, k).select(
        *columns(by), inline(array(*intervals))
    )


def capability_percentiles(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `value_count` and the approximate 16th (`low`), 50th (`median`) and 84th (`high`) percentiles per group.

    These lie one standard deviation apart for normally distributed data, but are robust to outliers.
    """
    value = finite_or_null(value_col)
    estimates = percentile_approx(value, [0.16, 0.5, 0.84], PERCENTILE_ACCURACY)
    percentiles = [
        estimates[index].alias(name)
        for index, name in enumerate(("low", "median", "high"))
    ]
    return (
        df.where(value.isNotNull())
        .groupBy(*columns(by))
        .agg(F.count("*").alias("value_count"), *percentiles)
    )


def _with_deviation(
    df: DataFrame, value_col: str, by: Sequence[str], k: float
) -> DataFrame:
    stats = materialize(
        overall_stats(df, value_col, by).select(*columns(by), "mean", "population_sd")
    )
    max_deviation = col("population_sd") * (k * BOUNDARY_TOLERANCE)
    stats_lookup = LookupTable(
        stats, by, carry=[col("mean").alias("_centre"), max_deviation.alias("_reach")]
    )
    deviation = finite_or_null(value_col) - col("_centre")
    return stats_lookup.join(df).withColumns(
        {"_deviation": deviation, "_kept": F.abs(deviation) <= col("_reach")}
    )


def _within_aggregates() -> dict[str, Column]:
    inlier_stats = dispersion_aggregates(when(col("_kept"), col("_deviation")))
    return {
        "kept_count": inlier_stats["value_count"],
        "within_sd": inlier_stats["population_sd"],
    }
