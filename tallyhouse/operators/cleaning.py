"""Row-level cleaning: renaming, casting, deriving, selecting by position and filtering. No shuffles are needed."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    isnan,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, StringType

from tallyhouse.functions.columns import all_of, column, quote_identifier, sql_literal
from tallyhouse.functions.text import parse_text

ColumnTypes = Mapping[str, DataType | str]


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two may swap names. Raise `ValueError` for unknown columns."""
    unknown = sorted(set(mapping) - set(df.columns))
    if unknown:
        raise ValueError(f"no such columns: {unknown}")
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def derive_columns(
    df: DataFrame, expressions: Mapping[str, Column], drop: Iterable[str] = ()
) -> DataFrame:
    """Add or replace columns in order, so that each may reference earlier ones, then remove the `drop` columns."""
    for name, expression in expressions.items():
        df = df.withColumn(name, expression)
    return df.drop(*drop)


def select_by_position(df: DataFrame, *positions: int) -> DataFrame:
    """Select columns by zero-based position, regardless of their names."""
    return df.select(*[column(df.columns[position]) for position in positions])


def copy_by_position(df: DataFrame, position: int, name: str) -> DataFrame:
    """Add a copy of the column at a zero-based position."""
    return df.withColumn(name, column(df.columns[position]))


def try_cast_columns(df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Cast columns, replacing invalid values with null. See `parse_text` for how strings are parsed."""
    return df.withColumns(_build_cast_expressions(df, types))


def cast_columns(df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Cast columns. A non-null value that cannot be cast fails the job with an error naming the column."""

    def build_cast_error(name: str) -> Column:
        message = concat(
            lit(f"{name} cannot be converted: "), column(name).cast("string")
        )
        return when(column(name).isNotNull(), raise_error(message))

    return df.withColumns(
        {
            name: coalesce(expr, build_cast_error(name))
            for name, expr in _build_cast_expressions(df, types).items()
        }
    )


def unconvertible_columns(df: DataFrame, types: ColumnTypes) -> Column:
    """Return a per-row array of the column names on which `cast_columns` would fail."""
    cast_exprs = _build_cast_expressions(df, types)
    failed_names = [
        when(column(name).isNotNull() & expr.isNull(), name)
        for name, expr in cast_exprs.items()
    ]
    return array_compact(array(*failed_names))


def exclude_values(df: DataFrame, exclusions: Mapping[str, Sequence[Any]]) -> DataFrame:
    """Drop rows that contain an excluded value. As with SQL's NOT IN, a null in a filtered column also drops the row."""
    return df.where(exclusion_sql(exclusions))


def exclusion_sql(exclusions: Mapping[str, Sequence[Any]]) -> str:
    """Return the `exclude_values` predicate as a SQL string, for use in view definitions."""
    predicates = [
        f"{quote_identifier(name)} NOT IN ({', '.join(map(sql_literal, values))})"
        for name, values in exclusions.items()
        if values
    ]
    return " AND ".join(predicates) or "true"


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of the columns."""
    float_cols = {
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    }
    not_null_checks = [column(name).isNotNull() for name in columns]
    return df.where(
        all_of(
            not_null_checks
            + [~isnan(column(name)) for name in columns if name in float_cols]
        )
    )


def filter_range(
    df: DataFrame, col_name: str, low: Any, high: Any, closed: str = "both"
) -> DataFrame:
    """Keep rows between `low` and `high`. `closed` sets which bounds are inclusive: both, left, right or neither."""
    if closed not in ("both", "left", "right", "neither"):
        raise ValueError(f"closed must be both, left, right or neither, not {closed!r}")
    value = column(col_name)
    above_low = value >= low if closed in ("both", "left") else value > low
    below_high = value <= high if closed in ("both", "right") else value < high
    return df.where(above_low & below_high)


def _build_cast_expressions(df: DataFrame, types: ColumnTypes) -> dict[str, Column]:
    cast_exprs = {}
    for name, target_type in types.items():
        target_type = (
            DataType.fromDDL(target_type)
            if isinstance(target_type, str)
            else target_type
        )
        is_string = isinstance(df.schema[name].dataType, StringType)
        cast_exprs[name] = (
            parse_text(name, target_type)
            if is_string
            else column(name).try_cast(target_type)
        )
    return cast_exprs
