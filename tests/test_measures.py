"""Test each measure against a day-by-day reference implementation at month grain, day grain and an as-of date."""

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import cache, partial

import pytest
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.dates import date_key
from tallyhouse.operators import inventory, measures
from tallyhouse.operators.calendar import fixed_bounds
from tallyhouse.operators.inventory import Stock
from tallyhouse.operators.periods import (
    DailyMean,
    Measure,
    Total,
    compute_period_metrics,
)
from tallyhouse.operators.spans import TrailingDays
from tests.awkward import AMOUNTS, EDGE_CASE_DATES
from tests.by_hand import (
    ONE_DAY,
    Series,
    back,
    days,
    safe_divide,
    growth,
    to_date_key,
    mean,
    month_end,
    subtract_months,
    times,
)
from tests.support import assert_same_rows, check_concurrently, make_df

SCHEMA = "`the.group` string, day date, amount decimal(18,2)"
GROUPS = ["a", "b", None]
RANDOM = random.Random(1)
SALES = [
    (
        RANDOM.choice(GROUPS),
        RANDOM.choice([None, *EDGE_CASE_DATES]),
        RANDOM.choice(AMOUNTS),
    )
    for _ in range(600)
]
SALES += [("a", date(2023, 2, 28), Decimal(7)), ("a", date(2020, 2, 29), Decimal(9))]
SALES += [("b", date(2021, 7, 7), Decimal(-90000))]
STOCK_COUNTS = [
    (
        RANDOM.choice([*GROUPS, "c"]),
        RANDOM.choice(EDGE_CASE_DATES),
        RANDOM.choice(AMOUNTS),
    )
    for _ in range(200)
]
STOCK_COUNTS += [
    ("a", date(*day), Decimal(50))
    for day in [(2025, 2, 28), (2024, 2, 29), (2025, 5, 28), (2024, 5, 1)]
]

MONTHLY = Measure("day", "amount", ["the.group"])
MEASURE_CONFIGS = {
    "by month": MONTHLY,
    "by day": replace(MONTHLY, grain="day"),
    "mid-month": replace(MONTHLY, as_of=date(2025, 5, 30)),
    "leap day": replace(MONTHLY, grain="day", as_of=date(2024, 2, 29)),
}


def get_period_start(anchor, m):
    return anchor.replace(day=1) if m.grain == "month" else anchor


def filter_key_window(sales, anchor, key_offset):
    return sales.where(
        lambda day: to_date_key(anchor) - key_offset
        <= to_date_key(day)
        < to_date_key(anchor)
    )


def filter_year_to_date(sales, anchor, start_month, start_day):
    return sales.between(
        date(
            anchor.year - ((anchor.month, anchor.day) < (start_month, start_day)),
            start_month,
            start_day,
        ),
        anchor,
    )


def expected_sales_measures(sales, anchor, m):
    """Return the expected column values of each sales measure for one period."""
    period_start = get_period_start(anchor, m)
    prior_year_anchor = back(anchor, 12)
    total = sales.between(period_start, anchor)
    growth_factor = sales.growth_factor(anchor)
    preceding_totals = {
        months: sales.between(subtract_months(anchor, months), anchor - ONE_DAY)
        for months in (1, 3, 12)
    }
    return {
        "period_total": {"total": total},
        "trailing_12m": {"trailing_12m": sales.trailing(anchor, 12)},
        "trailing_3m": {
            "trailing_3m": sales.trailing(anchor, 3),
            "window_start": back(anchor, 3) + ONE_DAY,
        },
        "months_before": {"total": preceding_totals[12]},
        "key_window_12m": {"total": filter_key_window(sales, anchor, 10000)},
        "key_window_3m": {
            "total": preceding_totals[3],
            "total_as_written": filter_key_window(sales, anchor, 300),
        },
        "key_window_1m": {
            "total": preceding_totals[1],
            "total_as_written": filter_key_window(sales, anchor, 100),
        },
        "year_to_date": {"to_date": filter_year_to_date(sales, anchor, 1, 1)},
        "quarter_to_date": {
            "to_date": filter_year_to_date(
                sales, anchor, (anchor.month - 1) // 3 * 3 + 1, 1
            )
        },
        "fiscal_year_to_date": {"to_date": filter_year_to_date(sales, anchor, 10, 1)},
        "tax_year_to_date": {"to_date": filter_year_to_date(sales, anchor, 4, 6)},
        "yoy_growth": {
            "growth": growth(
                total,
                sales.between(
                    get_period_start(prior_year_anchor, m), prior_year_anchor
                ),
            ),
            "trailing_growth": growth(
                sales.trailing(anchor, 12), sales.trailing(prior_year_anchor, 12)
            ),
        },
        "trailing_3m_growth": {
            "growth": growth(
                sales.trailing(anchor, 3), sales.trailing(back(month_end(anchor), 3), 3)
            )
        },
        "mom_growth": {
            "growth": growth(total, sales.trailing(anchor.replace(day=1) - ONE_DAY, 1))
        },
        "rolling_cagr": {"cagr": None if growth_factor is None else growth_factor - 1},
        "moving_average": {
            "months_average": mean(
                map(sales.on, days(back(anchor, 2) + ONE_DAY, anchor))
            ),
            "days_average": mean(map(sales.on, days(anchor - 89 * ONE_DAY, anchor))),
            "average_as_written": total,
        },
    }


def expected_stock_measures(sales, stock_counts, growth_factor, anchor, m):
    def project_sales(day):
        return times(sales.on(day), growth_factor(day))

    def compute_doh_metrics(period_end):
        on_hand = stock_counts.between(get_period_start(period_end, m), period_end)
        quarter_days = days(period_end - 89 * ONE_DAY, period_end)
        year_days = days(back(period_end, 12) + ONE_DAY, period_end)
        growth_rate = (
            growth(
                sales.trailing(period_end, 12), sales.trailing(back(period_end, 12), 12)
            )
            or 0
        )
        run_rates = (
            mean(map(sales.on, quarter_days)),
            mean(map(project_sales, year_days)),
            times(sales.trailing(period_end, 12), 1 + growth_rate, 1 / 365),
        )
        return (
            on_hand,
            quarter_days,
            year_days,
            [safe_divide(on_hand, run_rate) for run_rate in run_rates],
        )

    on_hand, _, year_days, (backward, forward, l12m) = compute_doh_metrics(anchor)
    (
        prior_on_hand,
        prior_quarter_days,
        prior_year_days,
        (prior_backward, prior_forward, prior_l12m),
    ) = compute_doh_metrics(back(anchor, 12))
    total = sales.between(get_period_start(anchor, m), anchor)
    mean_growth_factor = mean(
        growth_factor(day) for day in year_days if CALENDAR[0] <= day <= CALENDAR[-1]
    )
    two_year_lag_mean = mean(
        project_sales(subtract_months(day, 12)) for day in prior_year_days
    )
    return {
        "backward_doh": {
            "doh": backward,
            "doh_as_written": safe_divide(on_hand, times(total, 12 / 365)),
        },
        "prior_backward_doh": {
            "doh": prior_backward,
            "average_as_written": mean(
                sales.on(subtract_months(day, 12)) for day in prior_quarter_days
            ),
        },
        "forward_doh": {
            "doh": forward,
            "doh_as_written": safe_divide(
                on_hand, times(total, mean_growth_factor, 12 / 365)
            ),
        },
        "prior_forward_doh": {
            "doh": prior_forward,
            "doh_as_written": safe_divide(
                prior_on_hand, times(two_year_lag_mean, 12 / 365)
            ),
        },
        "forward_l12m_doh": {"inventory": on_hand, "doh": l12m},
        "prior_forward_l12m_doh": {"inventory": prior_on_hand, "doh": prior_l12m},
    }


def build_group_series(rows, group):
    return Series(row[1:] for row in rows if row[0] == group)


SALE_DAYS = [day for _, day, _ in SALES if day]
CALENDAR = days(min(SALE_DAYS).replace(day=1), month_end(max(SALE_DAYS)))


@cache
def expected_sales(m):
    anchors = (
        [m.as_of]
        if m.as_of
        else [day for day in CALENDAR if m.grain == "day" or day == month_end(day)]
    )
    sales_by_group = {group: build_group_series(SALES, group) for group in GROUPS}
    return {
        (group, anchor): expected_sales_measures(sales, anchor, m)
        for group, sales in sales_by_group.items()
        for anchor in anchors
    }


@cache
def expected_stock(m):
    expected = {}
    for group in {row[0] for row in STOCK_COUNTS}:
        sales, stock_counts = build_group_series(SALES, group), build_group_series(
            STOCK_COUNTS, group
        )
        growth_factor, count_dates = cache(sales.growth_factor), [
            day for row_group, day, _ in STOCK_COUNTS if row_group == group
        ]
        if m.as_of:
            anchors = {
                m.as_of
                for day in count_dates
                if get_period_start(m.as_of, m) <= day <= m.as_of
            }
        else:
            anchors = {
                month_end(day) if m.grain == "month" else day for day in count_dates
            }
        expected |= {
            (group, anchor): expected_stock_measures(
                sales, stock_counts, growth_factor, anchor, m
            )
            for anchor in anchors
        }
    return expected


def assert_measure_matches(result_df, expected, name, m):
    measure_columns = next(iter(expected.values()))[name]
    assert_same_rows(
        result_df.select("`the.group`", "period_start", "anchor", *measure_columns),
        [
            (group, get_period_start(anchor, m), anchor, *values[name].values())
            for (group, anchor), values in expected.items()
        ],
    )


MEASURE_VARIANTS = {
    "yoy_growth": partial(measures.yoy_growth, months=12),
    "tax_year_to_date": partial(measures.fiscal_year_to_date, year_end="04-05"),
}
EMPTY_SERIES = Series([])


@pytest.mark.parametrize(
    "name", expected_sales_measures(EMPTY_SERIES, date(2024, 1, 1), MONTHLY)
)
def test_sales_measure_matches_reference(spark, name):
    def assert_matches_reference(config_name):
        m = MEASURE_CONFIGS[config_name]
        measure = MEASURE_VARIANTS.get(name) or getattr(measures, name)
        assert_measure_matches(
            measure(make_df(spark, SCHEMA, SALES), m), expected_sales(m), name, m
        )

    check_concurrently(assert_matches_reference, MEASURE_CONFIGS)


@pytest.mark.parametrize(
    "name",
    expected_stock_measures(
        EMPTY_SERIES,
        EMPTY_SERIES,
        EMPTY_SERIES.growth_factor,
        date(2024, 1, 1),
        MONTHLY,
    ),
)
def test_days_on_hand_matches_reference(spark, name):
    def assert_matches_reference(config_name):
        m = MEASURE_CONFIGS[config_name]
        stock = Stock(make_df(spark, SCHEMA, STOCK_COUNTS), "day", "amount")
        assert_measure_matches(
            getattr(inventory, name)(make_df(spark, SCHEMA, SALES), stock, m),
            expected_stock(m),
            name,
            m,
        )

    check_concurrently(assert_matches_reference, MEASURE_CONFIGS)


# Expected values for January 2020 and for January, April and November 2024, with no grouping. Daily sales are
# 1 in 2020 and increase by 1 each year; month-end inventory is 100 times daily sales.
WORKED_EXAMPLES = [
    (measures.trailing_12m, "trailing_12m", [31, 1491, 1585, 1799]),
    (measures.key_window_3m, "total_as_written", [30, 150, 455, 460]),
    (measures.fiscal_year_to_date, "to_date", [31, 523, 973, 305]),
    (measures.rolling_cagr, "cagr", [-1, 0.3997, 0.3655, 0.3003]),
    (inventory.backward_doh, "doh", [100, 115.0895, 100, 100]),
    (inventory.prior_backward_doh, "average_as_written", [None, 2.3444, 3, 3]),
    (inventory.forward_doh, "doh", [None, 80.861, 79.6131, 74.9962]),
    (inventory.forward_doh, "doh_as_written", [None, 64.722, 69.6675, 74.6888]),
    (
        inventory.prior_forward_doh,
        "doh_as_written",
        [None, 5565.1226, 2603.6733, 1454.6731],
    ),
    (inventory.prior_forward_l12m_doh, "doh", [None, 87.6316, 84.0658, 76.0729]),
]


@pytest.mark.parametrize(("measure", "column", "expected"), WORKED_EXAMPLES)
def test_measure_matches_worked_example(spark, measure, column, expected):
    dates = days(date(2020, 1, 1), date(2024, 12, 31))
    inputs = [
        make_df(
            spark, "day date, amount int", [(day, day.year - 2019) for day in dates]
        )
    ]
    if measure.__module__ == inventory.__name__:
        stock_df = (
            inputs[0]
            .where("day = last_day(day)")
            .withColumn("value", col("amount") * 100)
        )
        inputs.append(Stock(stock_df, "day", "value"))
    value_by_anchor = dict(
        measure(*inputs, Measure("day", "amount")).select("anchor", column).collect()
    )
    anchors = [
        date(2020, 1, 31),
        date(2024, 1, 31),
        date(2024, 4, 30),
        date(2024, 11, 30),
    ]
    assert [value_by_anchor[anchor] for anchor in anchors] == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize("length", [1, 28, 29, 31, 32, 60, 365])
def test_trailing_days_supports_any_window_length(spark, length):
    metrics = {
        "total": Total(TrailingDays(length)),
        "mean": DailyMean(TrailingDays(length)),
    }
    result_df = compute_period_metrics(
        make_df(spark, SCHEMA, SALES), MONTHLY, metrics
    ).drop("period_start")
    expected = []
    for group, anchor in expected_sales(MONTHLY):
        sales = build_group_series(SALES, group)
        window_start = anchor - (length - 1) * ONE_DAY
        expected.append(
            (
                group,
                anchor,
                sales.between(window_start, anchor),
                mean(map(sales.on, days(window_start, anchor))),
            )
        )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("grain", ["month", "day"])
def test_calendar_bounds_filter_periods_without_truncating_lookback(spark, grain):
    fact_df = make_df(spark, SCHEMA, SALES)
    m = replace(MONTHLY, grain=grain)
    bounded_measure = replace(
        m, calendar=fixed_bounds(spark, "2024-02-10", "2024-03-05")
    )
    expected_df = measures.trailing_12m(fact_df, m).where(
        "anchor BETWEEN '2024-02-01' AND '2024-03-31'"
    )
    assert_same_rows(measures.trailing_12m(fact_df, bounded_measure), expected_df)


def test_accepts_integer_date_keys(spark):
    fact_df = make_df(spark, SCHEMA, SALES)
    date_key_df = fact_df.withColumn("day", coalesce(date_key("day"), lit(20230229)))
    assert_same_rows(
        measures.year_to_date(date_key_df, MONTHLY),
        measures.year_to_date(fact_df, MONTHLY),
    )


def test_unknown_period_labels_return_null(spark):
    fact_df = make_df(
        spark, "day date, amount int", [(date(2024, 9, 1), 1), (date(2024, 10, 1), 2)]
    )
    labels = ["Last 3 Months", "Fiscal YTD", "qtd", None]
    result_df = measures.select_period(
        fact_df, Measure("day", "amount", as_of=date(2024, 10, 5)), labels
    )
    assert_same_rows(
        result_df.select("label", "total"), zip(labels, [3, 2, None, None])
    )


def test_filtered_total_without_grouping_by_filter_column(spark):
    fact_df = make_df(
        spark,
        SCHEMA,
        [("a", date(2024, 1, 5), Decimal(1)), (None, date(2024, 1, 6), Decimal(2))],
    )
    result_df = measures.filtered_total(
        fact_df, Measure("day", "amount"), "the.group", "a"
    )
    assert_same_rows(result_df.select("total", "filtered_total"), [(3, 1)])


def test_rejects_invalid_measure_config():
    with pytest.raises(ValueError, match="grain"):
        Measure("day", "amount", grain="week")
    with pytest.raises(TypeError, match="list"):
        Measure("day", "amount", by="branch")
