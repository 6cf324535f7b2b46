import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import exp, randn

from tallyhouse.operators import capability
from tallyhouse.operators.clipping import sigma_clip
from tallyhouse.plans.gauges import readings
from tallyhouse.sources.datasets import read_dataset
from tests import by_hand
from tests.support import assert_same_rows, read_dataset_rows, make_df, rows_of


def group_values_by_gauge(data_dir):
    groups = defaultdict(list)
    for row in read_dataset_rows(data_dir, "gauge_readings"):
        if row["value"] is not None and math.isfinite(row["value"]):
            groups[row["product_id"], row["characteristic"]].append(row["value"])
    return groups


def expected_sigma_clip_rows(data_dir):
    return [
        (*gauge_key, *by_hand.sigma_clip(values))
        for gauge_key, values in group_values_by_gauge(data_dir).items()
    ]


def assert_percentiles(values, value_count, *estimates):
    sorted_values = sorted(values)
    assert value_count == len(sorted_values) and list(estimates) == sorted(estimates)
    for quantile, estimate in zip((0.16, 0.5, 0.84), estimates, strict=True):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert (
            lower_rank < upper_rank
            and lower_rank / value_count <= quantile + 0.005
            and upper_rank / value_count >= quantile - 0.005
        )


def test_known_statistics_with_dotted_column_names(spark):
    rows = [(float(value), 1.0, 8.0) for value in (2, 4, 4, 4, 5, 5, 7, 9)] + [
        (None, 1.5, None),
        (math.nan,) * 3,
    ]
    df = make_df(spark, "`the.value` double, `.LSL` double, `.USL` double", rows)
    sample_sd = math.sqrt(32 / 7)
    within_sd = statistics.pstdev([4, 4, 4, 5, 5, 7])
    assert_same_rows(
        capability.overall_stats(df, "the.value"), [(8, 5.0, sample_sd, 2.0)]
    )
    assert_same_rows(capability.sigma_filter(df, "the.value"), rows[1:7])
    assert_same_rows(capability.within_stddev(df, "the.value"), [(6, within_sd)])
    assert_same_rows(capability.spec_limits(df, ".LSL", ".USL"), [(1.5, 8.0)])
    assert_same_rows(
        capability.capability_intervals(df, "the.value", ".LSL", ".USL"),
        [
            ("Overall", 5.0, 5 - sample_sd, 5 + sample_sd),
            ("Within", 5.0, 5 - within_sd, 5 + within_sd),
            ("Specs", 5.0, 1.5, 8.0),
        ],
    )


def test_sigma_filter_keeps_boundary_values(spark):
    # With two values in a 169:100 ratio, the less frequent one is exactly 1.3 standard deviations from the mean.
    rows = [
        (scale, 0.1 * scale * is_minority)
        for scale in range(1, 30)
        for is_minority in [0] * 169 + [1] * 100
    ]
    assert capability.sigma_filter(
        make_df(spark, "g int, value double", rows), "value", ["g"]
    ).count() == len(rows)


def test_constant_values_have_zero_stddev(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id % 10 AS g", "0.1D * (1 + id % 10) AS value"
    )
    stats = capability.capability_stats(df, "value", "value", "value", ["g"])
    assert set(
        rows_of(stats.select("sample_sd", "population_sd", "within_sd", "kept_count"))
    ) == {(0, 0, 0, 100)}


def test_numerically_stable_for_large_mean_and_small_variance(spark):
    rng = random.Random(3)
    values = [1e12 + rng.gauss(0, 0.01) for _ in range(500)]
    df = make_df(spark, "value double", zip(values))
    stats = capability.capability_stats(df, "value", "value", "value").first()
    assert stats.sample_sd == pytest.approx(statistics.stdev(values), rel=1e-10)
    for task_values in (1, 1000):
        assert_same_rows(
            sigma_clip(df, "value", task_values=task_values),
            [by_hand.sigma_clip(values)],
        )


def test_sigma_clip_matches_exact_reference(spark, data_dir):
    assert_same_rows(
        readings.sigma_clip_converged(spark, data_dir),
        expected_sigma_clip_rows(data_dir),
    )


@pytest.mark.parametrize("task_values", [0, 45])
def test_sigma_clip_matches_reference_for_groups_over_task_limit(
    spark, awkward_dir, task_values
):
    df = read_dataset(spark, awkward_dir, "gauge_readings")
    assert_same_rows(
        sigma_clip(df, "value", readings.GAUGE_KEY, task_values=task_values),
        expected_sigma_clip_rows(awkward_dir),
    )


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(st.floats(-1e6, 1e6), min_size=5, max_size=20, unique=True), st.randoms()
)
def test_distributed_and_single_task_sigma_clip_match_exact_reference(
    spark, base_values, rng
):
    outliers = [999999.1, -1e200, 1.7e308, -1.7e308, 1e-300]
    groups = [
        [base_value / 10] * rng.randint(12, 40)
        + rng.sample(outliers, rng.randint(0, 2))
        for base_value in [1, *base_values]
    ]
    df = make_df(
        spark,
        "g int, value double",
        [(g, value) for g, values in enumerate(groups) for value in values],
    )
    expected = [(g, *by_hand.sigma_clip(values)) for g, values in enumerate(groups)]
    for task_values in (0, 1000):
        actual = sorted(
            rows_of(sigma_clip(df, "value", ["g"], task_values=task_values))
        )
        for actual_row, expected_row in zip(actual, expected, strict=True):
            assert actual_row[:4] == expected_row[:4] and actual_row[
                4:
            ] == pytest.approx(expected_row[4:], rel=1e-12, abs=1e-12 * expected_row[5])


def test_sigma_clip_keeps_constant_values_in_group_just_over_task_limit(spark):
    df = spark.range(500_001).selectExpr("if(id = 7, 999999D, 0.1D) AS value")
    assert rows_of(sigma_clip(df, "value")) == [(1, 500_000, 1, 0.1, 0.0)]


def test_approx_percentiles_per_group(spark, data_dir):
    groups = group_values_by_gauge(data_dir)
    estimates = rows_of(readings.approx_capability_percentiles(spark, data_dir))
    assert_same_rows([row[:2] for row in estimates], groups)
    for row in estimates:
        assert_percentiles(groups[row[:2]], *row[2:])


def test_approx_percentiles_for_group_spanning_many_partitions(spark):
    df = spark.range(300_000, numPartitions=40).select(
        exp(randn(seed=1)).alias("value")
    )
    assert_percentiles(
        [row[0] for row in rows_of(df)],
        *capability.capability_percentiles(df, "value").first(),
    )
