import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tallyhouse.operators.forecast import forecast_backtest
from tallyhouse.operators.regression import fit_least_squares
from tallyhouse.plans.conventions import REPORT_DATE
from tallyhouse.plans.sales.trends import sales_forecast_backtest
from tallyhouse.plans.tracks.catalogue import track_streams_regression
from tallyhouse.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    make_df,
    rows_of,
    query_duckdb,
)

HOLDOUT_MONTHS_SQL = """
    WITH lines AS (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM invoice_lines),
    cut AS (SELECT max(month) - INTERVAL 12 MONTH AS first FROM lines),
    tests AS (SELECT first, (first + to_months(step))::DATE AS month_start FROM cut, range(12) steps(step))
    SELECT branch_id, month_start,
           coalesce(sum(amount) FILTER (month = month_start), 0),
           coalesce(sum(amount) FILTER (month = month_start - INTERVAL 1 YEAR), 0)
    FROM lines, tests
    GROUP BY branch_id, month_start, first
    HAVING min(month) < first"""

SEASONS = ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]


def fit_predict_with_numpy(levels, features, target):
    design_matrix = np.column_stack(
        [np.equal.outer(levels, sorted(set(levels))), features]
    ).astype(float)
    return (
        design_matrix @ np.linalg.lstsq(design_matrix, target, rcond=None)[0]
    ).tolist()


def test_backtest_covers_holdout_months(spark, data_dir):
    rows = rows_of(sales_forecast_backtest(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in rows], query_duckdb(data_dir, HOLDOUT_MONTHS_SQL)
    )
    assert all(math.isfinite(row[4]) for row in rows)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_root, size):
    backtest_df = sales_forecast_backtest(spark, f"{sample_root}/{size}")
    errors_df = backtest_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(baseline - actual))"
    )
    forecast_error, baseline_error = errors_df.first()
    assert forecast_error < baseline_error


def test_forecast_is_independent_of_holdout_amounts_and_partitioning(spark, sample_dir):
    lines_df = read_dataset(spark, sample_dir, "invoice_lines")
    perturbed_df = lines_df.withColumn(
        "amount", expr("if(sale_date >= '2023-12-01', amount * -7, amount)")
    ).repartition(5)
    original_forecast, perturbed_forecast = (
        set(
            rows_of(
                forecast_backtest(fact_df, "sale_date", "amount", ["branch_id"]).drop(
                    "actual"
                )
            )
        )
        for fact_df in (lines_df, perturbed_df)
    )
    assert original_forecast == perturbed_forecast


def test_forecast_captures_trend_seasonality_and_closed_branches(spark):
    def simulate_sales(month_index, yearly_growth):
        return (
            100
            * yearly_growth ** (month_index / 12)
            * (2 if month_index % 12 == 11 else 1)
        )

    months = [
        (month_index, date(2020 + month_index // 12, month_index % 12 + 1, 1))
        for month_index in range(61)
    ]
    growth_rates = {"slow": 1.05, "fast": 1.1}
    rows = [
        (branch, month, simulate_sales(month_index, rate))
        for branch, rate in growth_rates.items()
        for month_index, month in months
    ]
    rows += [("closed", month, 0.01) for _, month in months[:44]]
    fact_df = make_df(spark, "branch string, day date, amount double", rows)
    backtest_rows = rows_of(forecast_backtest(fact_df, "day", "amount", ["branch"]))
    assert len(backtest_rows) == 36
    assert [row[4] for row in backtest_rows] == pytest.approx(
        [row[2] for row in backtest_rows], rel=0.01
    )


@pytest.mark.parametrize("lakehouse", ["sample_dir", "awkward_dir"])
def test_streams_regression_matches_numpy(spark, request, lakehouse):
    data_dir = request.getfixturevalue(lakehouse)
    tracks = [
        track
        for track in read_dataset_rows(data_dir, "tracks")
        if None not in (track["streams"], track["bpm"], track["release_date"])
        and track["streams"] >= 0
        and track["release_date"] <= REPORT_DATE
    ]
    seasons = [
        dict(enumerate(SEASONS, 1)).get(track["release_month"], "Fall")
        for track in tracks
    ]
    features = [
        (math.log1p((REPORT_DATE - track["release_date"]).days), track["bpm"])
        for track in tracks
    ]
    target = [math.log1p(track["streams"]) for track in tracks]
    expected = zip(
        [track["track_id"] for track in tracks],
        seasons,
        target,
        fit_predict_with_numpy(seasons, features, target),
    )
    assert_same_rows(track_streams_regression(spark, data_dir), expected)


def test_streams_regression_handles_empty_input(spark, empty_dir):
    assert track_streams_regression(spark, empty_dir).count() == 0


@pytest.mark.parametrize(
    "features",
    [
        lambda i: (0.1, 0.7),
        lambda i: (0.1 * i, 0.1),
        lambda i: (0.1 * i, 3 - 0.7 * i),
        lambda i: (0.3 * (i % 2), i * i),
    ],
    ids=["both constant", "one constant", "collinear", "constant within levels"],
)
def test_least_squares_handles_rank_deficient_features(spark, features):
    levels = ["ab"[i % 2] for i in range(21)]
    feature_values = [tuple(map(float, features(i))) for i in range(21)]
    target = [math.sin(i) for i in range(21)]
    training_df = make_df(
        spark,
        "level string, u double, v double, y double",
        zip(levels, *zip(*feature_values), target),
    )
    fitted_df = fit_least_squares(
        training_df, "y", ["u", "v"], "level", ["a", "b", "unused"]
    )
    assert [row[-1] for row in rows_of(fitted_df)] == pytest.approx(
        fit_predict_with_numpy(levels, feature_values, target), abs=1e-9
    )
