from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import month, struct, year

from tallyhouse.functions import dates
from tallyhouse.operators import calendar
from tallyhouse.sources.tables import append_table, reload_table, save_table
from tallyhouse.sources.views import publish_view
from tests.by_hand import ONE_DAY, back, days, to_date_key
from tests.support import assert_same_rows, evaluate, make_df, rows_of


@pytest.fixture
def every_day(spark):
    return calendar.date_spine(calendar.fixed_bounds(spark, "1995-01-01", "2049-12-31"))


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.dates(date(1000, 1, 1)), min_size=20), st.integers(0, 40))
def test_date_keys_round_trip_and_shift_months_preserves_month_ends(
    spark, input_dates, months
):
    expression = struct(
        dates.date_from_key(dates.date_key("x")), dates.shift_months("x", -months)
    )
    results = [
        tuple(result.values())
        for result in evaluate(spark, expression, "date", input_dates)
    ]
    assert results == [(day, back(day, months)) for day in input_dates]


def test_invalid_date_keys_return_null(spark):
    keys = [
        None,
        0,
        -20240101,
        9990101,
        20230229,
        20240001,
        20241301,
        20240100,
        20240431,
        100000101,
        2**62,
    ]
    assert evaluate(spark, dates.date_from_key("x"), "bigint", keys) == [None] * len(
        keys
    )
    assert evaluate(spark, dates.month_start_key("x"), "int", [20240229, 20230229]) == [
        20240201,
        None,
    ]


@pytest.mark.parametrize("week_start", dates.WEEKDAYS)
def test_week_attributes_match_iterative_reference(every_day, week_start):
    expected, week_of_year, week_of_month = [], 0, 0
    for day in days(date(1995, 1, 1), date(2049, 12, 31)):
        weekday_offset = (day.weekday() - dates.WEEKDAYS.index(week_start)) % 7
        week_of_year = (
            1
            if (day.month, day.day) == (1, 1)
            else week_of_year + (weekday_offset == 0)
        )
        week_of_month = 1 if day.day == 1 else week_of_month + (weekday_offset == 0)
        expected.append(
            (
                weekday_offset + 1,
                week_of_year,
                week_of_month,
                day - weekday_offset * ONE_DAY,
                day + (6 - weekday_offset) * ONE_DAY,
            )
        )
    attributes = dates.week_parts("date", week_start, base=1) | dates.week_bounds(
        "date", week_start
    )
    assert rows_of(every_day.select(*attributes.values())) == expected


@pytest.mark.parametrize("fiscal_start", range(1, 13))
def test_fiscal_parts_from_date_and_from_month_match(every_day, fiscal_start):
    parts_from_date = dates.fiscal_parts("date", fiscal_start)
    parts_from_month = dates.fiscal_parts_from_month(
        year("date"), month("date"), fiscal_start
    )
    differences = [
        parts_from_month[name] - part for name, part in parts_from_date.items()
    ]
    uncorrected_year_diff = (
        parts_from_month["fiscal_year_as_written"] - parts_from_date["fiscal_year"]
    )
    assert rows_of(
        every_day.select(*differences, uncorrected_year_diff).distinct()
    ) == [(0, 0, 0, fiscal_start == 1)]


def test_calendar_views_match_column_functions(spark):
    view_df = calendar.dim_date_from_fact(
        make_df(spark, "`the.key` int", [(20090101,), (20491231,), (0,)]), "the.key", 7
    )
    attributes = {
        "date_key": dates.date_key("date"),
        **dates.calendar_parts("date"),
        **dates.calendar_labels("date", pad=True),
        **dates.week_parts("date", "sunday", base=1),
        **dates.fiscal_parts("date", 7),
    }
    labels = dates.fiscal_labels("fiscal_year", "fiscal_quarter")
    expected_df = view_df.select("date").withColumns(attributes).withColumns(labels)
    assert rows_of(view_df) == rows_of(expected_df.select(*view_df.columns))
    fixed_calendar_rows = rows_of(calendar.dim_date_fixed(spark))
    assert len(fixed_calendar_rows) == 14975 and fixed_calendar_rows == [
        row[:12] for row in rows_of(view_df)
    ]


def test_calendar_view_reflects_fact_table_changes(spark, database):
    def make_fact_df(*fact_dates):
        return make_df(
            spark, "date_key int", [(to_date_key(day),) for day in fact_dates]
        )

    fact_table = f"{database}.fact"
    view_name = f"{database}.dim_date"
    save_table(make_fact_df(date(2024, 1, 1), date(2024, 1, 3)), fact_table)
    publish_view(spark, view_name, calendar.fixed_calendar_sql())
    assert (
        publish_view(
            spark, view_name, calendar.fact_calendar_sql(fact_table, "date_key")
        ).count()
        == 3
    )
    append_table(make_fact_df(date(2024, 1, 10)), fact_table)
    assert spark.table(view_name).count() == 10
    reload_table(make_fact_df(date(2030, 1, 1)), fact_table)
    assert spark.table(view_name).count() == 1


def test_dim_date_full_applies_options(spark):
    calendar_df = calendar.dim_date_full(
        spark, 2023, date(2024, 5, 20), 2026, fiscal_start=7, week_start="sunday"
    )
    row = calendar_df.where("date = '2023-07-01'").first()
    assert calendar_df.count() == 1461
    assert (row.fiscal_year, row.fiscal_month, row.day_of_week, row.week_start) == (
        2024,
        1,
        6,
        date(2023, 6, 25),
    )
    assert (row.day_offset, row.month_offset, row.quarter_offset, row.year_offset) == (
        -324,
        -10,
        -3,
        -1,
    )


def test_date_spine_skips_null_and_reversed_bounds(spark):
    first_date = date(2024, 2, 28)
    last_date = date(2024, 3, 1)
    ranges = [
        (1, first_date, last_date),
        (2, last_date, first_date),
        (3, None, last_date),
    ]
    bounds_df = make_df(spark, "id int, first_date date, last_date date", ranges)
    assert_same_rows(
        calendar.date_spine(bounds_df, ["id"]),
        [(1, day) for day in days(first_date, last_date)],
    )


def test_join_date_dim_enriches_or_filters_fact_rows(spark):
    fact_df = make_df(
        spark, "sold date", [(date(2024, 1, 6),), (date(2024, 1, 8),), (None,)]
    )
    saturdays_df = (
        calendar.dim_date_fixed(spark)
        .where("day_of_week = 7")
        .select("date", "day_abbr")
    )
    assert_same_rows(
        calendar.join_date_dim(fact_df, saturdays_df, "sold").select("day_abbr"),
        [("Sat",), (None,), (None,)],
    )
    assert_same_rows(
        calendar.join_date_dim(fact_df, saturdays_df, "sold", how="semi"),
        [(date(2024, 1, 6),)],
    )
