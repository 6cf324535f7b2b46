"""Sigma clipping: iterative outlier removal until each group converges."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    size,
    stddev_pop,
    when,
)

from tallyhouse.functions.columns import columns
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.capability import BOUNDARY_TOLERANCE
from tallyhouse.operators.joins import LookupTable
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Groups with at most this many values (4 MB) are clipped within a single task.
MAX_VALUES_PER_TASK = 500_000

_RESULT_SCHEMA = "passes int, kept_count bigint, dropped_count bigint, mean double, population_sd double"
_RESULT_COLUMNS = [field.split()[0] for field in _RESULT_SCHEMA.split(",")]


def sigma_clip(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    k: float = 3.0,
    task_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return the `mean` and `population_sd` after iterative outlier removal, for each group with finite values.

    Each pass permanently drops all values more than `k` population standard deviations from the mean of the
    remaining values. `passes` counts the passes that dropped values; `kept_count` and `dropped_count` count values.

    Groups of at most `task_values` values are shuffled once and converge within a task. Larger groups are never
    collected: each pass runs as a distributed aggregation. Both paths shift values by the remaining minimum and
    scale them by a power of two near the largest magnitude, so constant values have a deviation of exactly 0
    and squaring cannot overflow.
    """
    if k < 1:
        raise ValueError(
            f"k must be at least 1, or a pass could drop every value; got {k}"
        )
    values = df.select(*columns(by), finite_or_null(value_col).alias("_value")).where(
        col("_value").isNotNull()
    )
    group_stats = values.groupBy(*columns(by)).agg(
        *_count_min_max_aggregates(col("_value"))
    )
    large_groups = materialize(group_stats.where(col("_count") > task_values))
    if large_groups.isEmpty():
        return _clip_small_groups(values, by, k)
    lookup = LookupTable(large_groups, by)
    small_values = lookup.join(values, "anti")
    large_values = materialize(lookup.join(values, "semi"))
    return _clip_small_groups(small_values, by, k).unionByName(
        _clip_large_groups(large_values, large_groups, by, k)
    )


def _clip_small_groups(values: DataFrame, by: Sequence[str], k: float) -> DataFrame:
    max_sigmas = k * BOUNDARY_TOLERANCE

    @arrow_udf(_RESULT_SCHEMA)
    def clip(groups: pa.Array) -> pa.Array:
        return _clip_batch(groups, max_sigmas)

    grouped_df = (
        values.groupBy(*columns(by))
        .agg(collect_list("_value").alias("_values"))
        .where(size("_values") > 0)
    )
    return grouped_df.withColumn("_result", clip("_values")).select(
        *columns(by), "_result.*"
    )


def _clip_batch(groups: pa.ListArray, max_sigmas: float) -> pa.StructArray:
    """Clip all groups of a batch in one vectorized loop. A group is finished as soon as a pass drops no values."""
    sizes = groups.value_lengths().to_numpy().astype(np.int64)
    values = groups.flatten().to_numpy()
    active = np.arange(len(groups))
    counts = sizes
    passes = np.zeros(len(groups), np.int32)
    kept_counts = sizes.copy()
    means = np.zeros(len(groups))
    stddevs = np.zeros(len(groups))
    while len(active):
        starts = np.cumsum(counts) - counts
        min_values = np.minimum.reduceat(values, starts)
        max_values = np.maximum.reduceat(values, starts)
        scale = np.ldexp(1.0, np.frexp(np.maximum(-min_values, max_values))[1] - 1)
        offsets = values / np.repeat(scale, counts) - np.repeat(
            min_values / scale, counts
        )
        mean_offsets = np.add.reduceat(offsets, starts) / counts
        deviations = offsets - np.repeat(mean_offsets, counts)
        scaled_stddevs = np.sqrt(np.add.reduceat(deviations**2, starts) / counts)
        means[active], stddevs[active] = (
            min_values / scale + mean_offsets
        ) * scale, scaled_stddevs * scale
        is_outlier = np.abs(deviations) > np.repeat(max_sigmas * scaled_stddevs, counts)
        dropped_counts = np.add.reduceat(is_outlier, starts)
        kept_counts[active] -= dropped_counts
        values = values[~is_outlier & np.repeat(dropped_counts > 0, counts)]
        active = active[dropped_counts > 0]
        counts = kept_counts[active]
        passes[active] += 1
    return pa.StructArray.from_arrays(
        [passes, kept_counts, sizes - kept_counts, means, stddevs], _RESULT_COLUMNS
    )


def _count_min_max_aggregates(value: Column) -> list[Column]:
    return [
        count(value).alias("_count"),
        F.min(value).alias("_lowest"),
        F.max(value).alias("_highest"),
    ]


def _clip_large_groups(
    values: DataFrame, groups: DataFrame, by: Sequence[str], k: float
) -> DataFrame:
    """Clip groups with distributed aggregations.

    The remaining values of a group always form a contiguous range, so passes carry its min and max instead of rows.
    """
    value, min_value, max_value, scale = (
        col(name) for name in ("_value", "_lowest", "_highest", "_unit")
    )
    exponent = coalesce(floor(log2(greatest(-min_value, max_value))), lit(0))
    offset = value / scale - min_value / scale

    def get_remaining_values(state: DataFrame) -> DataFrame:
        lookup = LookupTable(
            state, by, carry=[name for name in state.columns if name not in by]
        )
        return lookup.join(values).where(value.between(min_value, max_value))

    groups = groups.withColumn("_size", col("_count"))
    results = []
    while not groups.isEmpty():
        groups = groups.withColumn(
            "_unit", F.pow(2.0, greatest(least(exponent, lit(1023)), lit(-1074)))
        )
        moments = avg(offset).alias("_mean"), stddev_pop(offset).alias("_spread")
        stats_df = materialize(
            get_remaining_values(groups).groupBy(*columns(groups.columns)).agg(*moments)
        )
        is_inlier = F.abs(offset - col("_mean")) <= col("_spread") * (
            k * BOUNDARY_TOLERANCE
        )
        summary_cols = [
            col("_count").alias("kept_count"),
            (col("_size") - col("_count")).alias("dropped_count"),
            ((min_value / scale + col("_mean")) * scale).alias("mean"),
            (col("_spread") * scale).alias("population_sd"),
        ]
        inlier_aggs = _count_min_max_aggregates(when(is_inlier, value))
        clipped_df = materialize(
            get_remaining_values(stats_df)
            .groupBy(*columns(by), "_size", *summary_cols)
            .agg(*inlier_aggs)
        )
        if not clipped_df.where("_count = 0").isEmpty():
            raise ArithmeticError("rounding left a group without any value")
        is_converged = col("_count") == col("kept_count")
        converged_df = clipped_df.where(is_converged).withColumn(
            "passes", lit(len(results))
        )
        results.append(converged_df.select(*columns(by), *_RESULT_COLUMNS))
        groups = clipped_df.where(~is_converged).select(
            *columns(by), "_size", "_count", "_lowest", "_highest"
        )
    return reduce(DataFrame.unionByName, results)
