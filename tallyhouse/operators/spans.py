"""Date ranges defined relative to a report period.

A period is a month or a day, depending on the grain. Its anchor is its last calendar day, or the selected date
when a report is cut off mid-month. `back` shifts a span that many months into the past.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    greatest,
    last_day,
    pmod,
    trunc,
    when,
)

from tallyhouse.functions.dates import from_month_index, to_month_index, shift_months


class Frame(NamedTuple):
    """A window over period indexes, with the first day to include if the periods are only partly covered."""

    window: WindowSpec
    since: Column | None = None


class Timeline(NamedTuple):
    """The columns used to build window frames: the grouping keys, the row's date and its period index."""

    keys: Sequence[Column]
    day: Column
    period: Column
    grain: str

    def between(self, first: int, last: int) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy(self.period)
            .rangeBetween(first, last)
        )


class Span(ABC):
    @abstractmethod
    def days(self, anchor: Column, grain: str) -> tuple[Column, Column]:
        """Return the span's first and last day, both inclusive."""

    def frames(self, timeline: Timeline) -> list[Frame]:
        """Return window frames that together cover the span, for cheap aggregation, or an empty list if unsupported."""
        return []


@dataclass(frozen=True)
class Period(Span):
    """The report period itself."""

    back: int = 0

    def days(self, anchor, grain):
        end_date = shift_months(anchor, -self.back)
        return (trunc(end_date, "month") if grain == "month" else end_date), end_date

    def frames(self, timeline):
        if timeline.grain == "day" and self.back:
            return []
        return [Frame(timeline.between(-self.back, -self.back))]


@dataclass(frozen=True)
class TrailingMonths(Span):
    """Trailing months ending on the anchor: three months to May 15 start on February 16, to April 30 on February 1."""

    months: int
    back: int = 0

    def days(self, anchor, grain):
        end_date = shift_months(anchor, -self.back)
        return shift_months(end_date, -self.months) + 1, end_date

    def frames(self, timeline):
        if timeline.grain == "day":
            return []
        return [Frame(timeline.between(1 - self.months - self.back, -self.back))]


@dataclass(frozen=True)
class WholeMonths(TrailingMonths):
    """Complete calendar months, regardless of the anchor's day of month."""

    def days(self, anchor, grain):
        return super().days(last_day(anchor), grain)


@dataclass(frozen=True)
class TrailingDays(Span):
    """A fixed number of days ending on the anchor."""

    length: int
    back: int = 0

    def days(self, anchor, grain):
        end_date = shift_months(anchor, -self.back)
        return end_date - (self.length - 1), end_date

    def frames(self, timeline):
        if timeline.grain == "day":
            return [] if self.back else [Frame(timeline.between(1 - self.length, 0))]
        # The latest months are fully covered whatever their length; the one or two before them need a start date.
        full_months, day = self.length // 31, timeline.day
        frames = (
            TrailingMonths(full_months, self.back).frames(timeline)
            if full_months
            else []
        )
        for lag in range(full_months, (self.length - 1) // 28 + 1):
            start_date = last_day(add_months(day, lag)) - (self.length - 1)
            frames.append(
                Frame(timeline.between(-lag - self.back, -lag - self.back), start_date)
            )
        return frames


@dataclass(frozen=True)
class ToDate(Span):
    """The range from the start of the current cycle to the anchor, such as year-to-date.

    Each cycle lasts `months` months, aligned so that one starts `late_days` after the first day of `start_month`.
    """

    months: int
    start_month: int = 1
    late_days: int = 0

    def days(self, anchor, grain):
        month_index = to_month_index(anchor - self.late_days)
        return from_month_index(self._cycle_start(month_index)) + self.late_days, anchor

    def frames(self, timeline):
        if timeline.grain == "day":
            cycle_start, _ = self.days(
                date_from_unix_date(timeline.period), timeline.grain
            )
        elif self.late_days == 0:
            cycle_start = self._cycle_start(timeline.period)
        else:
            return []
        return [
            Frame(
                Window.partitionBy(*timeline.keys, cycle_start).orderBy(timeline.period)
            )
        ]

    def _cycle_start(self, month_index: Column) -> Column:
        return month_index - pmod(month_index - (self.start_month - 1), self.months)


@dataclass(frozen=True)
class MonthsBefore(Span):
    """The range from the same day `months` months earlier, clamped to month end, to the day before the anchor."""

    months: int

    def days(self, anchor, grain):
        return add_months(anchor, -self.months), anchor - 1


@dataclass(frozen=True)
class KeysBefore(Span):
    """The days whose yyyyMMdd key is at most `distance` below the anchor's key, excluding the anchor.

    Subtracting 10000 goes back a year and 100 a month, but months do not roll over into the previous year:
    20240115 - 300 is 20239815, so the span is truncated at January 1.
    """

    years: int = 0
    months: int = 0

    @property
    def distance(self) -> int:
        return self.years * 10_000 + self.months * 100

    def days(self, anchor, grain):
        shifted_date = add_months(anchor, -12 * self.years - self.months)
        next_valid_date = when(
            F.day(shifted_date) < F.day(anchor), shifted_date + 1
        ).otherwise(shifted_date)
        return (
            greatest(
                next_valid_date, add_months(trunc(anchor, "year"), -12 * self.years)
            ),
            anchor - 1,
        )
