"""Data profiling: summaries of a table's value distributions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import column
from tallyhouse.functions.dates import season
from tallyhouse.functions.numbers import safe_divide

# 2^15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15


def season_summary(df: DataFrame, month: str, value: str, item: str) -> DataFrame:
    """Compute the `average` of non-null values and the `item_count` of non-null items per `season`."""
    return df.groupBy(season(month).alias("season")).agg(
        avg(column(value)).alias("average"), count(column(item)).alias("item_count")
    )


def season_average(df: DataFrame, month: str, value: str) -> DataFrame:
    return season_summary(df, month, value, value).drop("item_count")


def season_count(df: DataFrame, month: str, item: str) -> DataFrame:
    return season_summary(df, month, month, item).drop("average")


def summarize_bins(
    df: DataFrame, bin_col: str, value: str, item: str, width: int = 20
) -> DataFrame:
    """Compute `item_count`, `total` and `total_per_item` per bin of an integer column. Nulls form their own bin.

    The total includes rows with a null item, so `total_per_item` is not a simple average.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, not {width}")
    bins_df = df.groupBy(
        (floor(column(bin_col) / width) * width).alias("bin_start")
    ).agg(count(column(item)).alias("item_count"), F.sum(column(value)).alias("total"))
    start = col("bin_start")
    end = col("bin_start") + (width - 1)
    return bins_df.select(
        start,
        end.alias("bin_end"),
        concat(start.cast("string"), lit("-"), end.cast("string")).alias("bin_label"),
        "item_count",
        "total",
        safe_divide("total", "item_count").alias("total_per_item"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's exact `row_count` and `null_count` and its `distinct_estimate`, in one scan per table."""
    return reduce(
        DataFrame.unionByName, [_profile_table(name, df) for name, df in tables.items()]
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    row_count, profiles = count("*"), []
    for name in df.columns:
        value = column(name)
        # Hash first so the sketch supports every data type and counts empty strings, which it would otherwise skip.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                row_count.alias("row_count"),
                (row_count - count(value)).alias("null_count"),
                least(hll_sketch_estimate(sketch), count(value)).alias(
                    "distinct_estimate"
                ),
            )
        )
    profile_df = df.agg(array(*profiles).alias("columns"))
    return profile_df.select(lit(table_name).alias("table_name"), inline("columns"))
