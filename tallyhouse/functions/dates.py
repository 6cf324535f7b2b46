"""Calendar and fiscal attributes of a date.

Functions that compute several attributes return a dict keyed by column name, so callers can pass it to
`withColumns` or select a single entry. They work on fact tables of any size as well as on date dimensions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofyear,
    floor,
    last_day,
    lit,
    make_date,
    quarter,
    rpad,
    trunc,
    weekday,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, column

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Months in each season. Any other value, including null, maps to Fall.
SEASON_MONTHS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}
DEFAULT_SEASON = "Fall"

# Width of month and day names in the fixed-width calendars.
PADDED_NAME_WIDTH = 10


def date_key(date_col: ColumnOrName, unit: str = "day") -> Column:
    """Convert a date to a yyyyMMdd integer key, or yyyyMM when `unit` is 'month'."""
    if unit not in ("day", "month"):
        raise ValueError(f"unit must be 'day' or 'month', not {unit!r}")
    date_col = column(date_col)
    month_key = F.year(date_col) * 100 + F.month(date_col)
    return month_key if unit == "month" else month_key * 100 + F.day(date_col)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a yyyyMMdd integer key to a date, or null unless it is a valid eight-digit date."""
    key = column(key)
    year = when(key >= 10_000_000, floor(key / 10_000))
    first_day = month_start(year, floor(key / 100) % 100)
    day = (key % 100).cast("int")
    return when(
        day.between(1, F.day(last_day(first_day))), date_add(first_day, day - 1)
    )


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null unless `year` is 1 to 9999 and `month` is 1 to 12."""
    year, month = column(year), column(month)
    return when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )


def month_start_key(key: ColumnOrName) -> Column:
    """Truncate a yyyyMMdd key to the first day of its month. Invalid keys return null."""
    key = column(key)
    return when(date_from_key(key).isNotNull(), key - key % 100 + 1)


def to_month_index(date_col: ColumnOrName) -> Column:
    """Return the months since January 1970, so consecutive months differ by one across year boundaries."""
    date_col = column(date_col)
    return F.year(date_col) * 12 + F.month(date_col) - (1970 * 12 + 1)


def from_month_index(month_index: ColumnOrName) -> Column:
    """Convert an index from `to_month_index` to the first day of that month."""
    return add_months(date_from_unix_date(lit(0)), column(month_index))


def shift_months(date_col: ColumnOrName, months: int) -> Column:
    """Shift a date by whole months, preserving month ends: April 30 minus three months is January 31."""
    date_col = column(date_col)
    if months == 0:
        return date_col
    shifted = add_months(date_col, months)
    return when(date_col == last_day(date_col), last_day(shifted)).otherwise(shifted)


def date_literal(value: date | str) -> Column:
    """Create a date literal that is independent of the time zone."""
    return lit(str(value)).cast("date")


def calendar_parts(date_col: ColumnOrName) -> dict[str, Column]:
    date_col = column(date_col)
    return {
        "year": F.year(date_col),
        "quarter": quarter(date_col),
        "month": F.month(date_col),
        "day": F.day(date_col),
        "day_of_year": dayofyear(date_col),
        "days_in_month": F.day(last_day(date_col)),
    }


def calendar_labels(date_col: ColumnOrName, pad: bool = False) -> dict[str, Column]:
    """Return English display labels. If `pad` is set, right-pad month and day names to a fixed width."""
    date_col = column(date_col)
    names = {
        "month_name": date_format(date_col, "MMMM"),
        "day_name": date_format(date_col, "EEEE"),
    }
    if pad:
        names = {
            label: rpad(name, PADDED_NAME_WIDTH, " ") for label, name in names.items()
        }
    return {
        **names,
        "month_abbr": date_format(date_col, "MMM"),
        "day_abbr": date_format(date_col, "EEE"),
        "quarter_name": _add_prefix("Q", quarter(date_col)),
        "year_month": date_format(date_col, "MMM yyyy"),
    }


def week_bounds(
    date_col: ColumnOrName, week_start: str = "monday"
) -> dict[str, Column]:
    """Return the first and last day of the date's week, even if they fall in another year."""
    date_col = column(date_col)
    first_day = date_sub(date_col, _days_since_week_start(date_col, week_start))
    return {"week_start": first_day, "week_end": date_add(first_day, 6)}


def period_bounds(
    date_col: ColumnOrName, week_start: str = "monday"
) -> dict[str, Column]:
    """Return the first and last day of the date's year, quarter, month and week."""
    date_col = column(date_col)
    bounds = {}
    for period, months in (("year", 12), ("quarter", 3), ("month", 1)):
        first_day = trunc(date_col, period)
        bounds[f"{period}_start"] = first_day
        bounds[f"{period}_end"] = last_day(add_months(first_day, months - 1))
    return bounds | week_bounds(date_col, week_start)


def week_parts(
    date_col: ColumnOrName, week_start: str = "monday", base: int = 0
) -> dict[str, Column]:
    """Return the day of week (numbered from `base`), week of year and week of month.

    Week 1 contains the period's first day, and a new week begins on each later `week_start`. These are not ISO weeks.
    """
    date_col = column(date_col)
    weekday_offset = _days_since_week_start(date_col, week_start)

    def to_week_number(day_number: Column) -> Column:
        return (ceil((day_number - 1 - weekday_offset) / 7) + 1).cast("int")

    return {
        "day_of_week": weekday_offset + base,
        "week_of_year": to_week_number(dayofyear(date_col)),
        "week_of_month": to_week_number(F.day(date_col)),
    }


def fiscal_month_offset(fiscal_start: int) -> int:
    """Return how many months a fiscal year starting in month `fiscal_start` is ahead of the calendar year."""
    if fiscal_start not in range(1, 13):
        raise ValueError(
            f"fiscal_start must be a month from 1 to 12, not {fiscal_start!r}"
        )
    return (1 - fiscal_start) % 12


def fiscal_parts(date_col: ColumnOrName, fiscal_start: int) -> dict[str, Column]:
    """Return the fiscal year, quarter and month. A fiscal year is named for the calendar year in which it ends."""
    shifted = add_months(column(date_col), fiscal_month_offset(fiscal_start))
    return {
        "fiscal_year": F.year(shifted),
        "fiscal_quarter": quarter(shifted),
        "fiscal_month": F.month(shifted),
    }


def fiscal_parts_from_month(
    year: ColumnOrName, month: ColumnOrName, fiscal_start: int = 10
) -> dict[str, Column]:
    """Compute `fiscal_parts` from a year and month. An attribute is null if an input it needs is out of range.

    `fiscal_year_as_written` increments the year for months from `fiscal_start` onward, even when that is January.
    """
    year, month = column(year), column(month)
    year = when(year.between(1, 9999), year)
    month = when(month.between(1, 12), month)
    shifted_month = month - 1 + fiscal_month_offset(fiscal_start)
    return {
        "fiscal_year": (year + floor(shifted_month / 12)).cast("int"),
        "fiscal_quarter": (floor(shifted_month % 12 / 3) + 1).cast("int"),
        "fiscal_month": (shifted_month % 12 + 1).cast("int"),
        "fiscal_year_as_written": (year + (month >= fiscal_start).cast("int")).cast(
            "int"
        ),
    }


def fiscal_labels(
    fiscal_year: ColumnOrName, fiscal_quarter: ColumnOrName
) -> dict[str, Column]:
    """Return display labels such as 'FY 2025' and 'Q1'."""
    return {
        "fiscal_year_name": _add_prefix("FY ", column(fiscal_year)),
        "fiscal_quarter_name": _add_prefix("Q", column(fiscal_quarter)),
    }


def relative_offsets(date_col: ColumnOrName, today: date) -> dict[str, Column]:
    """Return the offset from `today` in calendar days, months, quarters and years. Past periods are negative."""
    date_col = column(date_col)
    year_offset = F.year(date_col) - today.year
    return {
        "day_offset": datediff(date_col, date_literal(today)),
        "month_offset": year_offset * 12 + F.month(date_col) - today.month,
        "quarter_offset": year_offset * 4 + quarter(date_col) - (today.month + 2) // 3,
        "year_offset": year_offset,
    }


def rate_per_day(
    value: ColumnOrName, start_date: ColumnOrName, today: date
) -> dict[str, Column]:
    """Return `age` (days since `start_date`) and `per_day` (the value divided by the age).

    At age 0, `per_day` is the value itself. The age is negative when `today` is before `start_date`.
    """
    age = datediff(date_literal(today), column(start_date))
    return {
        "age": age,
        "per_day": column(value).cast("double") / when(age == 0, 1).otherwise(age),
    }


def season(month: ColumnOrName) -> Column:
    month = column(month)
    cases = [when(month.isin(*months), name) for name, months in SEASON_MONTHS.items()]
    return coalesce(*cases, lit(DEFAULT_SEASON))


def _days_since_week_start(date_col: Column, week_start: str) -> Column:
    if week_start not in WEEKDAYS:
        raise ValueError(f"week_start must be one of {WEEKDAYS}, not {week_start!r}")
    return (weekday(date_col) + (7 - WEEKDAYS.index(week_start))) % 7


def _add_prefix(prefix: str, number: Column) -> Column:
    return concat(lit(prefix), number.cast("string"))
