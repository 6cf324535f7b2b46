"""Helpers for column references and SQL literals that safely escape dots, spaces and quotes."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote `name` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int | float | Decimal | date) -> str:
    """Format a value as a SQL literal, for statements that cannot be parameterized.

    None is rejected because an equality comparison with NULL never matches.
    """
    match value:
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
        case datetime():
            return f"TIMESTAMP '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case int() | float() | Decimal():
            return str(value)
    raise ValueError(f"{value!r} cannot be written as an SQL constant")


def column(value: ColumnOrName) -> Column:
    """Convert to a Column. A string is treated as a top-level column name, never as a nested field path."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def columns(values: Iterable[ColumnOrName]) -> list[Column]:
    return [column(value) for value in values]


def named(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [expression.alias(name) for name, expression in expressions.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
