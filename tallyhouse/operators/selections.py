"""Aggregations over date ranges stored in a table, such as report users' saved selections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tallyhouse.functions.columns import ColumnOrName, column, columns
from tallyhouse.functions.dates import date_key, to_month_index
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.measures import FISCAL_YEAR_END, get_spans_by_label
from tallyhouse.operators.partitioning import shared, repartition_by_group
from tallyhouse.operators.spans import KeysBefore, MonthsBefore, Period

Range = tuple[Column, Column]

_SALT_BUCKETS = 64


def aggregate_by_ranges(
    fact_df: DataFrame,
    ranges_df: DataFrame,
    on: str,
    value: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `row_count` and `total` for each range and group with matching rows. Ranges may overlap.

    `on` is a date or yyyyMMdd key column; keys are compared as plain integers. `ranges_df` has inclusive `first`
    and `last` bounds of the same type, and its other columns identify the range. Null and inverted ranges match
    nothing.

    The range join runs as an equi-join on month, so daily totals are compared only with ranges that overlap their
    month. If the ranges are small enough to broadcast, matches are aggregated map-side and never shuffled.
    """
    first, last = ranges_df.agg(F.min("first"), F.max("last")).first()
    return _sum_daily_over_ranges(
        _aggregate_daily(fact_df, on, value, by).where(
            col("_day").between(first, last)
        ),
        ranges_df,
        by,
    )


def compute_selection_totals(
    fact_df: DataFrame,
    selections_df: DataFrame,
    ranges: Mapping[str, Range],
    on: str,
    value: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct selection and fact group, with a total column per named range (null if empty).

    `ranges` are expressions over the columns of `selections_df`. All of those columns are included in the result.
    """
    selections_df = selections_df.distinct()
    selection_cols = columns(selections_df.columns)
    range_structs = [
        struct(lit(name).alias("_range"), first.alias("first"), last.alias("last"))
        for name, (first, last) in ranges.items()
    ]
    daily_df = shared(_aggregate_daily(fact_df, on, value, by))
    totals_df = _sum_daily_over_ranges(
        daily_df,
        selections_df.select(*selection_cols, inline(array(*range_structs))),
        by,
    )
    return (
        totals_df.unionByName(
            _build_report_grid(selections_df, daily_df, by), allowMissingColumns=True
        )
        .groupBy(*selection_cols, *columns(by))
        .agg(
            *[
                F.max(when(col("_range") == name, col("total"))).alias(name)
                for name in ranges
            ]
        )
    )


def range_for_label(
    label: ColumnOrName,
    start: ColumnOrName,
    anchor: ColumnOrName,
    year_end: str = FISCAL_YEAR_END,
) -> Range:
    """Return the date range for a period label. 'Last Month' maps to the selection itself, whatever its length."""
    label, anchor = column(label), column(anchor)
    start_dates = [
        when(
            label == span_label,
            column(start) if span == Period() else span.days(anchor, "day")[0],
        )
        for span_label, span in get_spans_by_label(year_end).items()
    ]
    return coalesce(*start_dates), anchor


def key_range(anchor: ColumnOrName, span: KeysBefore | MonthsBefore) -> Range:
    """Convert a span before the anchor to a range of raw date keys, including keys that are not valid dates."""
    anchor_key = date_key(anchor)
    if isinstance(span, KeysBefore):
        return anchor_key - span.distance, anchor_key - 1
    return date_key(span.days(column(anchor), "day")[0]), anchor_key - 1


def _aggregate_daily(
    fact_df: DataFrame, on: str, value: str, by: Sequence[str]
) -> DataFrame:
    day = (
        column(on)
        if isinstance(fact_df.schema[on].dataType, IntegralType)
        else column(on).cast("date")
    )
    metrics = count("*").alias("row_count"), F.sum(column(value)).alias("total")
    return fact_df.groupBy(*columns(by), day.alias("_day")).agg(*metrics)


def _sum_daily_over_ranges(
    daily_df: DataFrame, ranges_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    is_date_key = isinstance(daily_df.schema["_day"].dataType, IntegralType)

    def to_month_bucket(name: str) -> Column:
        return floor(col(name) / 100) if is_date_key else to_month_index(name)

    range_months_df = ranges_df.where(col("first") <= col("last")).withColumn(
        "_month", explode(sequence(to_month_bucket("first"), to_month_bucket("last")))
    )
    range_id_cols = [
        name for name in ranges_df.columns if name not in ("first", "last")
    ]
    return (
        repartition_by_group(daily_df, by)
        .withColumn("_month", to_month_bucket("_day"))
        .join(broadcast_if_small(range_months_df), "_month")
        .where(col("_day").between(col("first"), col("last")))
        .groupBy(*columns(range_id_cols), *columns(by))
        .agg(F.sum("row_count").alias("row_count"), F.sum("total").alias("total"))
    )


def _build_report_grid(
    selections_df: DataFrame, fact_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Cross join selections and groups to produce exactly the rows of the report, without totals.

    Selections are salted and each group is replicated to every salt bucket, so neither side has to fit in memory.
    """
    if not by:
        return selections_df
    salted_df = selections_df.withColumn(
        "_lane", pmod(F.hash(*columns(selections_df.columns)), _SALT_BUCKETS)
    )
    groups_df = fact_df.select(*columns(by)).distinct()
    replicated_df = groups_df.withColumn(
        "_lane", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return replicated_df.join(salted_df, "_lane").drop("_lane")
