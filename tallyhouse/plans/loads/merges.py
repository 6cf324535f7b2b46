"""Jobs that merge the feed of new and corrected lines into the sales table (or any named `table`)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from tallyhouse.operators.calendar import (
    date_bounds,
    dim_date_full,
    fact_calendar_sql,
    join_date_dim,
)
from tallyhouse.operators.joins import LookupTable
from tallyhouse.operators.measures import compute_span_totals
from tallyhouse.operators.merge import get_latest_versions, union_history_sql
from tallyhouse.operators.periods import Measure, Total, compute_period_metrics
from tallyhouse.operators.restatement import (
    compute_group_totals,
    apply_restatements,
    compute_restatements,
)
from tallyhouse.operators.spans import Period, ToDate, TrailingMonths
from tallyhouse.plans.conventions import (
    FISCAL_START,
    LOAD_TIME,
    SUPERSEDED_HISTORY,
    EXCLUDED_LINE_VALUES,
    select_report_columns,
)
from tallyhouse.plans.loads.sales_table import CHANGE_NUMBER, LINE_KEY, SalesTable
from tallyhouse.runtime.scratch import cached, staged
from tallyhouse.sources import tables
from tallyhouse.sources.datasets import (
    attach_datasets,
    validate_schema,
    read_validated_dataset,
)
from tallyhouse.sources.tables import open_database, read_table, save_table
from tallyhouse.sources.views import publish_view

_PRODUCT_MONTH_KEY = ["product_id", "month_start"]


def silver_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    table: str | None = None,
) -> DataFrame:
    """Upsert the feed into the sales table. Lines with multiple versions are quarantined in `rejected_feed`."""
    feed_df = read_table(
        spark, f"{attach_datasets(spark, data_dir, ['invoice_feed'])}.invoice_feed"
    )
    validate_schema(feed_df, "invoice_feed")
    database = open_database(spark, output_dir)
    sales_table = SalesTable.open(spark, data_dir, database, table)
    is_ambiguous = col("ambiguous")
    extra_columns = set(feed_df.columns) - {
        *sales_table.stored().columns,
        *LINE_KEY,
        CHANGE_NUMBER,
    }
    with staged(
        get_latest_versions(
            feed_df.drop(*extra_columns), LINE_KEY, [CHANGE_NUMBER], flag="ambiguous"
        )
    ) as latest_df:
        rejected_df, _ = LookupTable(latest_df.where(is_ambiguous), LINE_KEY).split(
            feed_df
        )
        save_table(rejected_df, f"{database}.rejected_feed")
        return sales_table.merge(
            sales_table.conformed(
                latest_df.where(~is_ambiguous), loaded_at, CHANGE_NUMBER
            )
        )


def silver_merge_preserve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    table: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each line, preserving the creation time and other columns missing from the feed."""
    feed_df = read_validated_dataset(spark, data_dir, "invoice_feed")
    sales_table = SalesTable.open(
        spark, data_dir, open_database(spark, output_dir), table
    )
    target_only_columns = [
        name for name in sales_table.lines().columns if name not in feed_df.columns
    ]
    return sales_table.merge(
        sales_table.changes(feed_df, loaded_at), preserve=target_only_columns
    )


def load_then_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    history_table: str | None = None,
    current_table: str | None = None,
    fiscal_start: int = 7,
) -> DataFrame:
    """Apply feed updates to the history table, upsert new lines into the current table, and report on both via views.

    The `counted_sales` and `fiscal_calendar` views are published first and reflect the load automatically. The
    `branch_months` report holds each branch's monthly, trailing 12-month and fiscal year-to-date sales by posting date.
    """
    feed_df = read_validated_dataset(spark, data_dir, "invoice_feed")
    database = open_database(spark, output_dir)
    history = SalesTable.open(spark, data_dir, database, history_table)
    current_table = current_table or f"{database}.current_lines"
    if not spark.catalog.tableExists(current_table):
        SalesTable.create(history.lines().limit(0), current_table)
    current = SalesTable(spark, current_table)

    sales_view = f"{database}.counted_sales"
    calendar_view = f"{database}.fiscal_calendar"
    view_columns = [*LINE_KEY, "date_key", "branch_id", "order_type", "amount"]
    union_sql = union_history_sql(
        current.name,
        history.name,
        view_columns,
        EXCLUDED_LINE_VALUES,
        SUPERSEDED_HISTORY,
    )
    publish_view(spark, sales_view, union_sql)
    publish_view(
        spark, calendar_view, fact_calendar_sql(sales_view, "date_key", fiscal_start)
    )

    with staged(history.changes(feed_df, loaded_at)) as changes_df:
        merge_plan = history.plan_merge(changes_df)
        current.merge(current.conformed(merge_plan.inserted, loaded_at, CHANGE_NUMBER))
        history.write_merge(merge_plan, insert=False)

    month_start = trunc("date", "month").alias("month_start")
    with staged(
        spark.table(calendar_view).select("date_key", month_start, "fiscal_year")
    ) as calendar_df:
        daily_df = (
            spark.table(sales_view)
            .groupBy("branch_id", "date_key")
            .agg(F.sum("amount").alias("amount"))
        )
        totals_df = compute_span_totals(
            join_date_dim(
                daily_df, calendar_df, "date_key", key="date_key", how="inner"
            ),
            Measure(
                "month_start",
                "amount",
                ["branch_id"],
                calendar=date_bounds(calendar_df, "month_start"),
            ),
            sales=Period(),
            sales_12m=TrailingMonths(12),
            fiscal_ytd_sales=ToDate(12, start_month=fiscal_start),
        )
        monthly_df = totals_df.withColumnRenamed("period_start", "month_start")
        monthly_df = join_date_dim(
            monthly_df,
            calendar_df.drop("date_key").distinct(),
            "month_start",
            key="month_start",
        )
        report_df = select_report_columns(
            monthly_df,
            "branch_id",
            "month_start",
            "fiscal_year",
            "sales",
            "sales_12m",
            "fiscal_ytd_sales",
        )
        return save_table(report_df, f"{database}.branch_months")


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    table: str | None = None,
    fiscal_start: int = FISCAL_START,
) -> DataFrame:
    """Merge the feed, rebuild the `calendar` table and publish each branch's monthly and fiscal year-to-date sales.

    Every step is idempotent, so an interrupted job can be rerun with the same arguments.
    """
    feed_df = read_validated_dataset(spark, data_dir, "invoice_feed")
    database = open_database(spark, output_dir)
    sales_table = SalesTable.open(spark, data_dir, database, table)
    sales_table.merge(sales_table.changes(feed_df, loaded_at))

    with cached(
        compute_group_totals(
            _with_month_start(sales_table.lines()),
            ["branch_id", "month_start"],
            "amount",
        )
    ) as monthly_df:
        today = loaded_at.date()
        years = [
            day.year
            for day in (today, *date_bounds(monthly_df, "month_start").first())
            if day
        ]
        calendar_df = save_table(
            dim_date_full(spark, min(years), today, max(years), fiscal_start),
            f"{database}.calendar",
        )

        fiscal_ytd = ToDate(12, start_month=fiscal_start)
        metrics_df = compute_period_metrics(
            monthly_df,
            Measure("month_start", "total", ["branch_id"], periods_with=lit(True)),
            {
                "lines": Total(Period(), "row_count"),
                "sales": Total(Period()),
                "to_date": Total(fiscal_ytd),
            },
        )
        report_df = select_report_columns(
            join_date_dim(
                metrics_df, calendar_df.select("date", "fiscal_year"), "period_start"
            ),
            "branch_id",
            month_start="period_start",
            fiscal_year="fiscal_year",
            line_count="lines",
            sales="sales",
            fiscal_ytd_sales="to_date",
        )
        return save_table(report_df, f"{database}.monthly_branch_sales")


def restated_month_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    table: str | None = None,
) -> DataFrame:
    """Merge the feed, update `monthly_product_totals` and write the months that changed to `restated_months`.

    Totals are updated incrementally from the affected lines, unless another job has modified the table since the last
    run. Changes and corrections are persisted before either is applied, so the next run can resume an interrupted one.
    """
    feed_df = read_validated_dataset(spark, data_dir, "invoice_feed")
    database = open_database(spark, output_dir)
    sales_table = SalesTable.open(spark, data_dir, database, table)
    totals_table, changes_table, corrections_table = (
        f"{database}.{name}"
        for name in ("monthly_product_totals", "last_changes", "pending_corrections")
    )
    was_interrupted = (
        spark.catalog.tableExists(corrections_table)
        and not tables.recover_and_read_table(spark, corrections_table).isEmpty()
    )
    if was_interrupted:
        sales_table.merge(
            sales_table.conformed(
                tables.recover_and_read_table(spark, changes_table),
                loaded_at,
                CHANGE_NUMBER,
            )
        )
    if was_interrupted or not tables.is_in_sync(spark, totals_table, sales_table.name):
        save_table(
            compute_group_totals(
                _with_month_start(sales_table.lines()), _PRODUCT_MONTH_KEY, "amount"
            ),
            totals_table,
        )

    merge_plan = sales_table.plan_merge(
        save_table(sales_table.changes(feed_df, loaded_at), changes_table),
        ["product_id", "sale_date", "amount"],
    )
    removed_df = _with_month_start(merge_plan.removed())
    added_df = _with_month_start(merge_plan.added())
    with staged(
        compute_restatements(
            spark.table(totals_table),
            removed_df,
            added_df,
            _PRODUCT_MONTH_KEY,
            "amount",
        )
    ) as restatements_df:
        tables.create_table(spark, corrections_table, restatements_df.schema)
        pending_df = tables.append_table(restatements_df, corrections_table)
        tables.reload_table(
            apply_restatements(
                spark.table(totals_table), restatements_df, _PRODUCT_MONTH_KEY
            ),
            totals_table,
        )
    sales_table.write_merge(merge_plan)
    tables.mark_in_sync(spark, totals_table, sales_table.name)

    report_df = select_report_columns(
        pending_df.where(
            "old_row_count != new_row_count OR old_total IS DISTINCT FROM new_total"
        ),
        *_PRODUCT_MONTH_KEY,
        old_lines="old_row_count",
        new_lines="new_row_count",
        old_sales="old_total",
        new_sales="new_total",
    )
    result_df = save_table(report_df, f"{database}.restated_months")
    tables.truncate_table(spark, corrections_table)
    return result_df


def _with_month_start(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(col("sale_date").isNotNull()).withColumn(
        "month_start", trunc("sale_date", "month")
    )
