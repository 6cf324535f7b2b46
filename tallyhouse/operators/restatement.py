"""Incremental maintenance of stored totals from the rows changed by a merge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.columns import any_of, column, columns
from tallyhouse.operators.joins import LookupTable

# `value_count` distinguishes a zero total from a group with no non-null values left.
METRIC_COLUMNS = ("row_count", "value_count", "total")


def compute_group_totals(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute `METRIC_COLUMNS` per group, in the schema used for stored totals."""
    return df.groupBy(*columns(by)).agg(
        count("*").alias("row_count"),
        count(column(value)).alias("value_count"),
        F.sum(column(value)).alias("total"),
    )


def compute_restatements(
    stored_df: DataFrame,
    removed_df: DataFrame,
    added_df: DataFrame,
    by: Sequence[str],
    value: str,
) -> DataFrame:
    """Return the `old_` and `new_` metrics of each group whose totals are changed by the removed and added rows."""

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *columns(by),
            lit(sign).alias("row_count"),
            when(column(value).isNull(), 0).otherwise(sign).alias("value_count"),
            (column(value) * sign).alias("total"),
            lit(False).alias("_stored"),
        )

    def sum_metrics(prefix: str, condition: Column) -> list[Column]:
        row_count, value_count, total = (
            F.sum(when(condition, col(name)).otherwise(0)) for name in METRIC_COLUMNS
        )
        total = when(value_count > 0, total).cast(stored_df.schema["total"].dataType)
        return [
            metric.alias(f"{prefix}_{name}")
            for metric, name in zip((row_count, value_count, total), METRIC_COLUMNS)
        ]

    combined_df = (
        stored_df.withColumn("_stored", lit(True))
        .unionByName(to_deltas(removed_df, -1))
        .unionByName(to_deltas(added_df, 1))
    )
    comparison_df = combined_df.groupBy(*columns(by)).agg(
        *sum_metrics("old", col("_stored")), *sum_metrics("new", lit(True))
    )
    return comparison_df.where(
        any_of(
            ~col(f"old_{name}").eqNullSafe(col(f"new_{name}"))
            for name in METRIC_COLUMNS
        )
    )


def apply_restatements(
    stored_df: DataFrame, changes_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Apply the output of `compute_restatements` to the stored totals. The operation is idempotent."""
    updated_df = changes_df.select(
        *columns(by), *[col(f"new_{name}").alias(name) for name in METRIC_COLUMNS]
    )
    changes_lookup = LookupTable(changes_df, by)
    candidates_df, unaffected_df = changes_lookup.sift(stored_df) or (
        stored_df,
        stored_df.limit(0),
    )
    unchanged_df = unaffected_df.unionByName(changes_lookup.join(candidates_df, "anti"))
    return unchanged_df.unionByName(updated_df.where(col("row_count") > 0))
