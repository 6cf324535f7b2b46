"""Null-safe arithmetic for reporting. Undefined results are null, never an error or NaN."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from tallyhouse.functions.columns import ColumnOrName, column


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = column(value).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(number) < float("inf"), number)


def sum_non_null(terms: Sequence[Column]) -> Column:
    """Sum the non-null terms, or return null if all are null."""
    if len(terms) == 1:
        return terms[0]
    return when(
        coalesce(*terms).isNotNull(),
        reduce(add, [coalesce(term, lit(0)) for term in terms]),
    )


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide without rounding, returning null for a null operand or a zero divisor."""
    return try_divide(column(dividend).cast("double"), column(divisor).cast("double"))


def growth(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute (current - base) / base. A null `current` is treated as 0; a null or zero `base` returns null."""
    return safe_divide(coalesce(column(current), lit(0)) - column(base), base)


def annual_growth_factor(
    current: ColumnOrName, base: ColumnOrName, years: int
) -> Column:
    """Compute one plus the compound annual growth rate (CAGR) from `base` to `current`.

    Returns 0 when either value is null or zero, and null when their signs differ.
    """
    ratio = coalesce(safe_divide(current, base), lit(0.0))
    return when(ratio >= 0, F.pow(ratio, 1 / years))
