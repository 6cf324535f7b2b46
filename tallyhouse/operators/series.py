"""Gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.columns import column, columns
from tallyhouse.operators.calendar import as_date


def fill_gaps(
    totals_df: DataFrame,
    position: str,
    by: Sequence[str] = (),
    bounds: Column | None = None,
    marker: str | None = None,
) -> DataFrame:
    """Add a row of nulls for every integer `position` missing from a group.

    Each group spans its own minimum to maximum position, extended to `bounds` if given (see `position_bounds`).
    `marker` names an optional flag column that is true on one row per group and position within the bounds.

    Each row is exploded to fill the gap after it, so the generated rows are never joined or shuffled. Each group
    is processed by a single task, so aggregate to days or months first.
    """
    current_pos = column(position)
    window = Window.partitionBy(*columns(by)).orderBy(current_pos)
    neighbours_df = totals_df.withColumns(
        {
            "_previous": lag(current_pos).over(window),
            "_next": lead(current_pos).over(window),
        }
    )
    bounded_df = neighbours_df.withColumn(
        "_bounds", position_bounds(None, None) if bounds is None else bounds
    )
    first = col("_bounds.first")
    last = col("_bounds.last")
    fill_start = when(col("_previous").isNull(), least(current_pos, first)).otherwise(
        current_pos
    )
    fill_end = coalesce(col("_next") - 1, greatest(current_pos, last))
    exploded_df = bounded_df.withColumn(
        "_filled", explode(sequence(fill_start, greatest(fill_end, current_pos)))
    )

    filled_pos = col("_filled")
    is_original = filled_pos == current_pos
    value_cols = [
        name for name in totals_df.columns if name != position and name not in by
    ]
    return exploded_df.select(
        *columns(by),
        filled_pos.alias(position),
        *[when(is_original, column(name)).alias(name) for name in value_cols],
        *(
            [
                filled_pos.between(
                    greatest(fill_start, first), least(fill_end, last)
                ).alias(marker)
            ]
            if marker
            else []
        ),
    )


def position_bounds(first: Column | int | None, last: Column | int | None) -> Column:
    """Build the bounds for `fill_gaps`. A missing bound defaults to each group's own minimum or maximum."""
    return struct(
        lit(first).cast("int").alias("first"), lit(last).cast("int").alias("last")
    )


def build_daily_series(
    fact_df: DataFrame, date: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and `total` for every day from each group's earliest to its latest `date`."""
    day = as_date(fact_df, date)
    totals_df = (
        fact_df.where(day.isNotNull())
        .groupBy(*columns(by), unix_date(day).alias("_day"))
        .agg(count("*").alias("row_count"), F.sum(column(value)).alias("total"))
    )
    return fill_gaps(totals_df, "_day", by).select(
        *columns(by),
        date_from_unix_date("_day").alias("date"),
        coalesce("row_count", lit(0)).alias("row_count"),
        "total",
    )
