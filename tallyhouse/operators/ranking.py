"""Sorting, row numbering and top-k reports."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.runtime.scratch import checkpoint

# Number of low bits in which `monotonically_increasing_id` stores the row's offset within its partition.
_ROW_OFFSET_BITS = 33


def ascending(value: ColumnOrName) -> Column:
    """Return an ascending sort expression with nulls last."""
    return column(value).asc_nulls_last()


def descending(value: ColumnOrName) -> Column:
    """Return a descending sort expression with nulls last."""
    return column(value).desc_nulls_last()


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort globally, adding a tiebreaker so that rows with equal sort keys can be split across tasks."""
    salted_df = df.withColumn("_tie", spark_partition_id())
    return salted_df.orderBy(*order, "_tie").drop("_tie")


def add_row_numbers(
    df: DataFrame, order: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Sort a table of any size and add 1-based row numbers without moving the data to a single partition.

    The sorted partitions are checkpointed so that task retries cannot change the partition boundaries. Only the
    partition sizes are collected to the driver.
    """
    sorted_df = checkpoint(
        sort_rows(df, order).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col, partition_offset + col("_place") % (1 << _ROW_OFFSET_BITS)
    ).drop("_place")


def top_k(
    df: DataFrame, metric: str, tie_break: Sequence[str], k: int = 100
) -> DataFrame:
    """Return the `k` rows with the highest metric, with their `position`. Each task emits only its local top `k`."""
    return _rank_top_rows(df, [descending(metric), *map(ascending, tie_break)], k)


def top_k_frequency(
    df: DataFrame, key: str, metric: str, tie_break: Sequence[str], k: int = 100
) -> DataFrame:
    """Return each key's `row_count` and `position` among the top `k` rows with a non-null key, most frequent first."""
    top_df = top_k(df.where(column(key).isNotNull()), metric, tie_break, k)
    key_counts = top_df.groupBy(column(key)).agg(count("*").alias("row_count"))
    return _rank_top_rows(key_counts, [descending("row_count"), ascending(key)], k)


def _rank_top_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )
