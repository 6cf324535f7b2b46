"""Tests that daily means by month count each sales day once, even though days are pre-aggregated before the shuffle."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators import inventory, measures
from tallyhouse.operators.inventory import Stock
from tallyhouse.operators.periods import Measure
from tests.by_hand import (
    ONE_DAY,
    Series,
    back,
    days,
    safe_divide,
    mean,
    month_end,
    subtract_months,
)
from tests.support import (
    assert_same_rows,
    make_df,
    recorded_plans,
    rows_of,
    get_shuffle_row_counts,
)

SCHEMA = "product string, day date, amount decimal(18,2)"
BY_PRODUCT = Measure("day", "amount", ["product"])
ALL_DAYS = days(date(2022, 11, 1), date(2026, 6, 30))
MONTH_ENDS = [day for day in ALL_DAYS if day == month_end(day)]
WINDOW_LENGTHS = [1, 29, 62, 90, 365]

SALES = [
    *[
        ("twice a day", day, Decimal(index**2 % 997))
        for index, day in enumerate(ALL_DAYS)
    ]
    * 2,
    *[(None, day, Decimal(day.day) if day.day % 3 else None) for day in ALL_DAYS[::2]],
    *[
        ("refunded", day, Decimal(amount))
        for day in ALL_DAYS[::5]
        for amount in (5, -5 if day.day % 2 else 1)
    ],
    *[("unpriced", day, None) for day in ALL_DAYS[::7]],
    *[("dearest", day, Decimal("9999999999999999.99")) for day in ALL_DAYS[:90]],
    *[
        ("leap days", day, Decimal(day.year + day.day))
        for day in ALL_DAYS
        if day.month == 2 and day.day > 26
    ],
    ("never counted", date(2024, 1, 1), Decimal(1)),
    ("twice a day", None, Decimal(1000)),
]
STOCKED_PRODUCTS = [
    "twice a day",
    None,
    "refunded",
    "unpriced",
    "dearest",
    "leap days",
    "never sold",
]
STOCK_COUNTS = [
    *[
        (product, end.replace(day=9), Decimal(end.month))
        for product in STOCKED_PRODUCTS
        for end in MONTH_ENDS
    ]
    * 2,
    *[
        (product, end, None if end.month % 2 else Decimal(100))
        for product in STOCKED_PRODUCTS
        for end in MONTH_ENDS[:-1]
    ],
    ("twice a day", None, Decimal(1000)),
]


def build_product_series(rows, product):
    return Series(row[1:] for row in rows if row[0] == product)


def get_trailing_days(end, length):
    return days(end - (length - 1) * ONE_DAY, end)


def table(spark, rows):
    """Build a DataFrame with at most four partitions.

    Each task shuffles its own partial aggregates, so the task count must not depend on the machine's core count.
    """
    return make_df(spark, SCHEMA, rows).coalesce(4)


def compute_stock_cover(spark, measure_fn, sales=SALES, counts=STOCK_COUNTS, length=90):
    stock = Stock(table(spark, counts), "day", "amount")
    return measure_fn(table(spark, sales), stock, BY_PRODUCT, length)


def get_max_shuffle_rows(df):
    with recorded_plans(df.sparkSession) as plans:
        df.collect()
    return max(get_shuffle_row_counts(plans))


def make_constant_sales(sale_dates):
    return [("steady", day, Decimal(1)) for day in sale_dates]


@pytest.mark.parametrize("length", WINDOW_LENGTHS)
def test_prior_backward_doh_counts_each_sales_day_once(spark, length):
    expected = []
    for product in STOCKED_PRODUCTS:
        sales, counts = build_product_series(SALES, product), build_product_series(
            STOCK_COUNTS, product
        )
        for anchor in MONTH_ENDS:
            end = back(anchor, 12)
            on_hand, window = counts.between(
                end.replace(day=1), end
            ), get_trailing_days(end, length)
            average_as_written = mean(
                sales.on(subtract_months(day, 12)) for day in window
            )
            expected.append(
                (
                    product,
                    anchor,
                    on_hand,
                    safe_divide(on_hand, mean(map(sales.on, window))),
                    average_as_written,
                )
            )
    result = compute_stock_cover(spark, inventory.prior_backward_doh, length=length)
    assert_same_rows(
        result.select("product", "anchor", "inventory", "doh", "average_as_written"),
        expected,
    )


def test_prior_backward_doh_with_empty_sales_or_stock(spark):
    assert (
        rows_of(compute_stock_cover(spark, inventory.prior_backward_doh, counts=[]))
        == []
    )
    no_sales_df = compute_stock_cover(
        spark, inventory.prior_backward_doh, sales=[]
    ).select("doh", "average_as_written")
    assert rows_of(no_sales_df) == [(None, None)] * len(STOCKED_PRODUCTS) * len(
        MONTH_ENDS
    )


def test_prior_backward_doh_bounds_shuffle_rows_per_month(spark):
    result = compute_stock_cover(
        spark,
        inventory.prior_backward_doh,
        make_constant_sales(ALL_DAYS),
        make_constant_sales(MONTH_ENDS),
    )
    assert get_max_shuffle_rows(result) <= 4 * len(MONTH_ENDS)


def test_prior_backward_doh_filters_recent_sales_before_shuffle(spark):
    in_window_sales = [("steady", date(2024, 2, 29), Decimal(4))]
    recent_sales = make_constant_sales(days(date(2024, 3, 1), ALL_DAYS[-1]))
    counts = make_constant_sales([date(2024, 2, 1), date(2025, 2, 1)])
    result = compute_stock_cover(
        spark, inventory.prior_backward_doh, in_window_sales + recent_sales, counts
    ).select("anchor", "doh")
    assert get_max_shuffle_rows(result) <= len(in_window_sales + counts)
    assert_same_rows(result, [(date(2024, 2, 29), None), (date(2025, 2, 28), 0.25)])


@pytest.mark.parametrize("length", WINDOW_LENGTHS)
def test_moving_average_counts_each_sales_day_once(spark, length):
    expected = []
    for product in {row[0] for row in SALES}:
        sales = build_product_series(SALES, product)
        for end in MONTH_ENDS:
            means = [
                mean(map(sales.on, window))
                for window in (
                    days(back(end, 2) + ONE_DAY, end),
                    get_trailing_days(end, length),
                )
            ]
            expected.append(
                (
                    product,
                    end.replace(day=1),
                    end,
                    *means,
                    sales.between(end.replace(day=1), end),
                )
            )
    assert_same_rows(
        measures.moving_average(table(spark, SALES), BY_PRODUCT, days=length), expected
    )


@pytest.mark.parametrize("sales", [[], make_constant_sales([None])])
def test_moving_average_is_empty_without_dated_sales(spark, sales):
    assert rows_of(measures.moving_average(table(spark, sales), BY_PRODUCT)) == []


def test_moving_average_bounds_shuffle_rows_per_month(spark):
    result = measures.moving_average(
        table(spark, make_constant_sales(ALL_DAYS)), BY_PRODUCT
    )
    assert get_max_shuffle_rows(result) <= 4 * len(MONTH_ENDS)


@pytest.mark.parametrize("length", WINDOW_LENGTHS)
def test_backward_doh_counts_each_sales_day_once(spark, length):
    expected = []
    for product in STOCKED_PRODUCTS:
        sales = build_product_series(SALES, product)
        counts = build_product_series(STOCK_COUNTS, product)
        for end in MONTH_ENDS:
            on_hand = counts.between(end.replace(day=1), end)
            avg_daily_sales = mean(map(sales.on, get_trailing_days(end, length)))
            expected.append(
                (
                    product,
                    end,
                    on_hand,
                    avg_daily_sales,
                    sales.between(end.replace(day=1), end),
                    safe_divide(on_hand, avg_daily_sales),
                )
            )
    result = compute_stock_cover(spark, inventory.backward_doh, length=length)
    assert_same_rows(
        result.select("product", "anchor", "inventory", "daily_sales", "sales", "doh"),
        expected,
    )


def test_backward_doh_with_empty_sales_or_stock(spark):
    assert rows_of(compute_stock_cover(spark, inventory.backward_doh, counts=[])) == []
    no_sales_df = compute_stock_cover(spark, inventory.backward_doh, sales=[]).select(
        "doh", "doh_as_written"
    )
    assert rows_of(no_sales_df) == [(None, None)] * len(STOCKED_PRODUCTS) * len(
        MONTH_ENDS
    )


def test_backward_doh_bounds_shuffle_rows_per_month_for_hot_key(spark):
    result = compute_stock_cover(
        spark,
        inventory.backward_doh,
        make_constant_sales(sorted(ALL_DAYS * 20)),
        make_constant_sales(ALL_DAYS),
    )
    assert get_max_shuffle_rows(result) <= 8 * len(MONTH_ENDS)
