"""Test that loads and streams produce the same tables regardless of batching, reruns or interruptions."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import load_equivalent_sql
from tallyhouse.plans.calendars.dimensions import dim_date_from_fact
from tallyhouse.plans.gauges.readings import stream_reading_stats
from tallyhouse.plans.loads import extracts, maintenance, merges, streams
from tallyhouse.plans.sales.summaries import weekly_sales
from tallyhouse.runtime.session import temporary_settings
from tallyhouse.sources import tables
from tallyhouse.sources.datasets import (
    TABLE_SETTING_PREFIX,
    SchemaMismatch,
    read_dataset,
)
from tests.awkward import build_edge_case_datasets
from tests.support import (
    assert_same_rows,
    rows_of,
    query_duckdb,
    stopping_at_overwrite,
    without_catalog,
    write_dataset,
)

DATASETS = build_edge_case_datasets()

MERGED_TOTALS_SQL = f"""
    SELECT product_id, date_trunc('month', sale_date)::DATE, count(*), count(amount), sum(amount)
    FROM ({load_equivalent_sql(streams.stream_silver_merge)})
    WHERE sale_date IS NOT NULL
    GROUP BY ALL"""


@pytest.fixture
def small_dir(tmp_path):
    line = {
        "invoice_id": 1,
        "line_no": 1,
        "date_key": 20240103,
        "order_type": "Rush",
        "quantity": 1,
    }
    write_dataset(
        tmp_path,
        "invoice_lines",
        [line] * 3 + [line | {"invoice_id": 2, "date_key": 20240101}],
    )
    feed_rows = [
        line | {"feed_id": 1, "quantity": 5},
        line | {"feed_id": 2, "invoice_id": 3, "date_key": 20240110},
    ]
    write_dataset(tmp_path, "invoice_feed", feed_rows)
    return str(tmp_path)


@pytest.mark.parametrize("own_table", [False, True])
def test_sequential_loads_share_target_table_and_views_stay_current(
    spark, small_dir, database, own_table
):
    options = {
        "output_dir": f"{small_dir}/lake",
        "table": f"{database}.mine" if own_table else None,
    }
    if own_table:
        read_dataset(spark, small_dir, "invoice_lines").write.saveAsTable(
            options["table"], partitionBy="quantity"
        )

    def run_job(job):
        return job(spark, small_dir, **options)

    assert (
        run_job(dim_date_from_fact).count(),
        run_job(extracts.union_current_history).count(),
    ) == (3, 6)
    assert_same_rows(
        run_job(maintenance.deduplicate_table).select("invoice_id", "quantity"),
        [(1, 1), (2, 1)],
    )
    assert_same_rows(
        run_job(merges.silver_merge).select("invoice_id", "quantity"),
        [(1, 5), (2, 1), (3, 1)],
    )
    assert run_job(maintenance.append_feed).count() == 5
    assert (
        spark.table(f"{database}.dim_date").count(),
        spark.table(f"{database}.all_sales").count(),
    ) == (10, 7)


def test_report_can_read_merged_table(spark, awkward_dir, tmp_path, database):
    dated_count = (
        merges.silver_merge(spark, awkward_dir, f"{tmp_path}/lake")
        .where("sale_date IS NOT NULL")
        .count()
    )
    with temporary_settings(
        spark, {TABLE_SETTING_PREFIX + "invoice_lines": f"{database}.invoice_lines"}
    ):
        assert_same_rows(
            weekly_sales(spark, "unused").agg(F.sum("line_count")), [(dated_count,)]
        )


def test_staging_table_is_truncated_only_after_target_is_written(
    spark, small_dir, database
):
    staging_table = f"{database}.staging"
    target_table = f"{database}.target"
    read_dataset(spark, small_dir, "invoice_feed").write.saveAsTable(staging_table)
    read_dataset(spark, small_dir, "invoice_lines").write.saveAsTable(target_table)
    with stopping_at_overwrite(1, "during"):
        maintenance.apply_staged_feed(spark, staging_table, target_table)
    assert spark.table(staging_table).count() == 2
    for _ in range(2):
        lines_df = maintenance.apply_staged_feed(spark, staging_table, target_table)
        actual_df = lines_df.selectExpr("invoice_id", "quantity", "string(month_start)")
        assert_same_rows(
            actual_df,
            [(1, 5, "2024-01-01"), (2, 1, "2024-01-01"), (3, 1, "2024-01-01")],
        )
    assert spark.table(staging_table).select("feed_id").isEmpty()
    catalog_tables = [
        (table.name, table.tableType) for table in spark.catalog.listTables(database)
    ]
    assert catalog_tables == [("staging", "MANAGED"), ("target", "MANAGED")]


def test_load_then_report_restarts_with_different_fiscal_start(
    spark, awkward_dir, tmp_path
):
    with stopping_at_overwrite(1):
        merges.load_then_report(spark, awkward_dir, str(tmp_path))
    report_df = merges.load_then_report(
        spark, awkward_dir, str(tmp_path), fiscal_start=4
    )
    april_start_sql = load_equivalent_sql(merges.load_then_report).replace(
        "6 MONTH", "9 MONTH"
    )
    assert_same_rows(report_df, query_duckdb(awkward_dir, april_start_sql))


@pytest.mark.parametrize(
    ("when", "restart"),
    [("before", without_catalog), ("after", without_catalog), ("after", str)],
)
def test_nightly_refresh_recovers_after_interruption(
    spark, awkward_dir, tmp_path, when, restart
):
    with stopping_at_overwrite(1, when):
        merges.nightly_refresh(spark, awkward_dir, f"{tmp_path}/out")
    output_dir = restart(f"{tmp_path}/out")
    report_df = merges.nightly_refresh(spark, awkward_dir, output_dir)
    database = tables.open_database(spark, output_dir)
    assert_same_rows(
        report_df,
        query_duckdb(awkward_dir, load_equivalent_sql(merges.nightly_refresh)),
    )
    assert tables.list_tables(spark, database) == [
        "calendar",
        "invoice_lines",
        "monthly_branch_sales",
    ]
    sale_dates_df = (
        spark.table(f"{database}.invoice_lines").select("sale_date").dropna()
    )
    assert sale_dates_df.subtract(
        spark.table(f"{database}.calendar").select("date")
    ).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        maintenance.full_refresh,
        maintenance.backfill_month_start,
        maintenance.deduplicate_table,
    ],
)
def test_maintenance_jobs_are_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)),
        query_duckdb(awkward_dir, load_equivalent_sql(job)),
    )


def test_merge_quarantines_ambiguous_rows_and_is_idempotent_for_non_null_keys(
    spark, awkward_dir, tmp_path
):
    has_key = "invoice_id IS NOT NULL AND line_no IS NOT NULL"
    first, second = (
        rows_of(merges.silver_merge(spark, awkward_dir, str(tmp_path)).where(has_key))
        for _ in range(2)
    )
    assert_same_rows(second, first)
    ambiguous_rows_sql = """
        SELECT * FROM invoice_feed WHERE invoice_id IS NOT NULL AND line_no IS NOT NULL
        QUALIFY count(DISTINCT feed_id) OVER (PARTITION BY invoice_id, line_no) > 1"""
    rejected_df = spark.table(
        f"{tables.open_database(spark, str(tmp_path))}.rejected_feed"
    )
    assert_same_rows(rejected_df, query_duckdb(awkward_dir, ambiguous_rows_sql))
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]


@pytest.mark.parametrize("changed", ["invoice_feed", "invoice_lines"])
def test_schema_mismatch_fails_load_before_any_write(
    spark, awkward_dir, tmp_path, changed
):
    for name in ("invoice_feed", "invoice_lines"):
        df = read_dataset(spark, awkward_dir, name)
        (df.drop("amount") if name == changed else df).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with pytest.raises(SchemaMismatch, match=f"{changed}: amount should be decimal"):
        merges.nightly_refresh(spark, str(tmp_path), f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/*"))
