"""Test query plans under large-data conditions: broadcast joins disabled and a third of the rows skewed to one key."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators import inventory
from tallyhouse.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    LookupTable,
    fits_broadcast,
)
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.partitioning import is_clustered
from tallyhouse.operators.periods import Measure
from tallyhouse.plans import load_equivalent_sql, find_jobs
from tallyhouse.runtime.session import temporary_settings
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_executed_plan,
    recorded_plans,
    rows_of,
    query_duckdb,
)

JOBS = find_jobs()
NO_BROADCAST_OR_COALESCE = {
    **NO_BROADCAST,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "name",
    [
        "sales_scorecard",
        "fiscal_quarter_sales",
        "posting_weekday_sales",
        "inventory_cover_report",
        "range_totals",
        "period_selector_sales",
        "key_window_short_sales",
        "capability_by_fiscal_quarter",
        "sigma_filter_readings",
        "silver_merge",
        "restated_month_totals",
        "load_then_report",
    ],
)
def test_jobs_match_reference_sql_with_broadcast_disabled(spark, awkward_dir, name):
    with temporary_settings(spark, NO_BROADCAST):
        result_df = JOBS[name](spark, awkward_dir)
        assert_same_rows(
            result_df, query_duckdb(awkward_dir, load_equivalent_sql(JOBS[name]))
        )
        assert not re.search("Broadcast|Cartesian", get_executed_plan(result_df))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("account_scorecard_as_of", 1),
        ("trailing_12m_sales", 2),
        ("trailing_3m_sales", 2),
        ("branch_daily_scorecard", 2),
        ("moving_average_sales", 2),
        ("branch_daily_series", 2),
        ("backward_doh", 2),
        ("prior_backward_doh", 2),
        ("range_totals", 2),
        ("latest_file_per_folder", 1),
        ("top_tracks", 0),
        ("clip_feed_to_history", 0),
        ("auth_key_extract", 0),
        ("login_request_xml", 0),
    ],
)
def test_reports_have_expected_shuffle_count_and_no_python_udfs(
    spark, awkward_dir, name, shuffles
):
    plan = get_executed_plan(JOBS[name](spark, awkward_dir))
    assert plan.count("- Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "measure", [inventory.prior_backward_doh, inventory.backward_doh]
)
def test_window_partition_count_scales_with_input_size(spark, measure):
    def get_partition_count(num_rows):
        df = spark.range(num_rows).selectExpr(
            "id DIV 99 AS product", "date_from_unix_date(int(id % 99)) AS day", "id"
        )
        cover_df = measure(
            df, inventory.Stock(df, "day", "id"), Measure("day", "id", ["product"])
        )
        plan = cover_df._jdf.queryExecution().executedPlan().toString()
        return int(
            re.search(r"Exchange hashpartitioning\(product#\w+, (\d+)\)", plan)[1]
        )

    assert get_partition_count(10 << 24) == 10 * get_partition_count(1 << 24)


def test_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scorecard_plan = get_executed_plan(
            JOBS["account_scorecard_as_of"](spark, awkward_dir)
        )
        stock_cover_plan = get_executed_plan(
            JOBS["stock_cover_as_of"](spark, awkward_dir)
        )
    assert "GreaterThanOrEqual(sale_date,2024-09-02)" in stock_cover_plan
    assert "LessThanOrEqual(sale_date,2024-08-15)" in scorecard_plan
    assert (
        "ReadSchema: struct<sale_date:date,account_id:bigint,amount:decimal(18,2)>"
        in scorecard_plan
    )


def test_fits_broadcast_uses_size_in_bytes(spark):
    wide_df = spark.range(3).select(
        struct(array(repeat(lit("x"), 1000)).alias("texts")).alias("nested")
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "2000"}):
        assert (
            fits_broadcast(spark.range(3))
            and not fits_broadcast(spark.range(300))
            and not fits_broadcast(wide_df)
        )


def test_only_unclustered_rows_need_shuffle_before_partitioned_write(spark):
    df = spark.range(1000, numPartitions=10).selectExpr(
        "id DIV 30 AS ordered", "id % 30 AS scattered"
    )
    assert is_clustered(df, "ordered") and not is_clustered(df, "scattered")


def test_shuffle_is_not_needed_when_output_files_are_large(spark):
    df = spark.range(6_000_000, numPartitions=6).selectExpr(
        "id % 6 AS coarse", "id % 600 AS fine"
    )
    assert is_clustered(df, "coarse") and not is_clustered(df, "fine")
    assert is_clustered(df.limit(0), "fine")


@pytest.mark.parametrize(
    ("how", "expected"),
    [("left", 90_000), ("inner", 60_000), ("semi", 60_000), ("anti", 30_000)],
)
def test_join_spreads_hot_key_across_partitions(spark, how, expected):
    df = spark.range(90_000, numPartitions=32).select(
        when(col("id") % 3 > 0, col("id")).alias("key")
    )
    lookup_df = (
        df.where("key IS NULL OR key % 3 = 1").select(col("key").cast("int")).distinct()
    )
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE):
        partition_sizes = Counter(
            rows_of(
                LookupTable(lookup_df, ["key"])
                .join(df, how)
                .select(spark_partition_id())
            )
        )
    assert partition_sizes.total() == expected
    assert max(partition_sizes.values()) < expected / 4


@pytest.mark.parametrize("hot_key_changes", [True, False])
def test_upsert_spreads_target_hot_key_across_partitions(spark, hot_key_changes):
    target_df = spark.range(90_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "0 AS value"
    )
    source_df = spark.range(0 if hot_key_changes else 1, 3).selectExpr(
        "id AS key", "1 AS value"
    )
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE):
        merged_rows = rows_of(
            upsert(target_df, source_df, ["key"]).select(spark_partition_id(), "value")
        )
    assert sum(value for _, value in merged_rows) == 2 + 30_000 * hot_key_changes
    assert (
        max(Counter(partition_id for partition_id, _ in merged_rows).values())
        < 90_000 / 4
    )


@pytest.mark.parametrize("name", ["silver_merge", "restated_month_totals"])
def test_merge_reads_target_with_one_pruned_scan_and_one_full_scan(
    spark, awkward_dir, tmp_path, name
):
    JOBS[name](spark, awkward_dir, str(tmp_path))
    with temporary_settings(spark, NO_BROADCAST), recorded_plans(spark) as plans:
        JOBS[name](spark, awkward_dir, str(tmp_path))
    scans = re.findall(
        r"\) Scan parquet \S+\.invoice_lines\s+Output \[\d+\]: (.*)", "\n".join(plans)
    )
    assert ["memo" in columns for columns in scans if "invoice_id" in columns] == [
        False,
        True,
    ]
    assert not any("BroadcastExchange" in plan for plan in plans)


@pytest.mark.parametrize(
    "name",
    [
        "trailing_12m_sales",
        "trailing_3m_sales",
        "moving_average_sales",
        "forward_doh",
        "period_selector_sales",
        "key_window_12m_sales",
    ],
)
def test_reports_scan_fact_table_once(spark, sample_dir, name):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(JOBS[name](spark, sample_dir))
    )
    assert (
        len(
            [
                columns
                for columns in scans
                if not re.search("snapshot_date|pick_id", columns)
            ]
        )
        == 1
    )


def test_stream_reading_stats_uses_no_python_udfs(spark, awkward_dir):
    with recorded_plans(spark) as plans:
        JOBS["stream_reading_stats"](spark, awkward_dir)
    assert plans and not any(re.search("Python|Arrow", plan) for plan in plans)


def test_aqe_splits_unsalted_skewed_partitions(spark):
    is_skewed = col("id") % 400 == 0
    df = spark.range(200_000, numPartitions=8).select(
        when(~is_skewed, col("id")).alias("key"),
        when(
            is_skewed, expr("transform(sequence(1, 1000), step -> xxhash64(id, step))")
        ).alias("bulk"),
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, NO_BROADCAST | low_skew_thresholds):
        assert "skew=true" in get_executed_plan(
            LookupTable(df.select("key").distinct(), ["key"]).join(df, "left")
        )
