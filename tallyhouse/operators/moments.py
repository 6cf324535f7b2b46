"""Summary statistics that can be updated incrementally without rereading the raw measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.columns import columns, named
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.capability import spec_limit_aggregates, dispersion_aggregates
from tallyhouse.operators.joins import composite_key


def compute_summary_stats(
    df: DataFrame, value: str, lsl: str, usl: str, by: Sequence[str]
) -> DataFrame:
    """Compute `row_count`, `value_count`, `mean`, `sample_sd`, and the maximum `lsl` and `usl` per group."""
    aggregates = (
        {"row_count": count("*")}
        | dispersion_aggregates(finite_or_null(value))
        | spec_limit_aggregates(lsl, usl)
    )
    return df.groupBy(*columns(by)).agg(*named(aggregates)).drop("population_sd")


def merge_summary_stats(
    new_stats: DataFrame, old_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Combine each group's statistics in `new_stats` with those of the same group in `old_stats`, if any."""
    new, old = col("new"), col("old")
    n_new = new["value_count"]
    n_old = coalesce(old["value_count"], lit(0))
    n = n_new + n_old
    delta = new["mean"] - old["mean"]

    def sum_of_squares(stats: Column) -> Column:
        return coalesce(stats["sample_sd"] ** 2 * (stats["value_count"] - 1), lit(0.0))

    ss_between = coalesce(try_divide(delta**2 * n_new * n_old, n), lit(0.0))
    merged_stats = {
        "row_count": new["row_count"] + coalesce(old["row_count"], lit(0)),
        "value_count": n,
        "mean": coalesce(
            old["mean"] + try_divide(delta * n_new, n), old["mean"], new["mean"]
        ),
        "sample_sd": when(
            n > 1,
            sqrt((sum_of_squares(new) + sum_of_squares(old) + ss_between) / (n - 1)),
        ),
        **{limit: greatest(new[limit], old[limit]) for limit in ("lsl", "usl")},
    }
    new_stats, old_stats = (
        df.select(composite_key(by).alias("key"), struct("*").alias(name))
        for df, name in ((new_stats, "new"), (old_stats, "old"))
    )
    return new_stats.join(old_stats, "key", "left").select(
        *[new[name].alias(name) for name in by], *named(merged_stats)
    )
