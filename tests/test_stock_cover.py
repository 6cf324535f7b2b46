from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.stock.cover import stock_cover_as_of
from tests.support import assert_same_rows, write_dataset

# Rows are (bin, snapshot date, product, value). Bin 3 is reassigned to another product in November.
STOCK_COUNTS = [
    (1, "10-31", 1, 100),
    (2, "09-30", 1, 50),
    (3, "10-31", 2, 70),
    (1, "11-30", 1, 10),
    (3, "11-20", 3, 40),
]
SALES = [("08-20", 20), ("11-10", 10), ("11-16", 50)]


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (date(2024, 9, 29), []),
        (date(2024, 11, 15), [(1, 150, 15.0, 10.0), (2, 70, None, None)]),
        (date(2024, 12, 1), [(1, 60, 30.0, 2.0), (3, 40, None, None)]),
    ],
)
def test_stock_cover_as_of_uses_latest_snapshot_per_bin(
    spark, tmp_path, as_of, expected
):
    def parse_date(month_day):
        return date.fromisoformat(f"2024-{month_day}")

    snapshots = [
        (bin_id, parse_date(day), product, None, None, Decimal(value))
        for bin_id, day, product, value in STOCK_COUNTS
    ]
    lines = [
        {"product_id": 1, "sale_date": parse_date(day), "amount": Decimal(amount)}
        for day, amount in SALES
    ]
    write_dataset(tmp_path, "stock_snapshots", snapshots)
    write_dataset(tmp_path, "invoice_lines", lines)
    assert_same_rows(stock_cover_as_of(spark, str(tmp_path), as_of), expected)
