"""Days on hand (DOH) reports for each month that has an inventory snapshot."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators import inventory
from tallyhouse.operators.inventory import Stock
from tallyhouse.operators.joins import fits_broadcast, join_dimension
from tallyhouse.operators.periods import Measure
from tallyhouse.plans.conventions import select_report_columns
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.tables import open_database, save_table

# End of the latest month with complete inventory and sales data.
LAST_CLOSE_DATE = date(2024, 11, 30)


def backward_doh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days on hand per product from trailing 90-day average daily sales."""
    return _build_doh_report(
        spark,
        data_dir,
        inventory.backward_doh,
        "product_id",
        inventory_value="inventory",
        avg_daily_sales="daily_sales",
        doh="doh",
        doh_as_written="doh_as_written",
    )


def prior_backward_doh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior-year backward days on hand per product."""
    return _build_doh_report(
        spark,
        data_dir,
        inventory.prior_backward_doh,
        "product_id",
        prior_inventory="inventory",
        prior_doh="doh",
        avg_as_written="average_as_written",
    )


def forward_doh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days on hand per branch, projecting prior-year daily sales at the rolling two-year growth rate."""
    return _build_doh_report(
        spark,
        data_dir,
        inventory.forward_doh,
        "branch_id",
        inventory_value="inventory",
        doh="doh",
        doh_as_written="doh_as_written",
    )


def prior_forward_doh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior-year forward days on hand per branch."""
    return _build_doh_report(
        spark,
        data_dir,
        inventory.prior_forward_doh,
        "branch_id",
        prior_inventory="inventory",
        prior_doh="doh",
        prior_doh_as_written="doh_as_written",
    )


def forward_l12m_doh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days on hand per product, projecting trailing 12-month sales at the year-over-year growth rate."""
    return _build_doh_report(
        spark,
        data_dir,
        inventory.forward_l12m_doh,
        "product_id",
        inventory_value="inventory",
        sales_12m="sales_12m",
        doh="doh",
    )


def prior_forward_l12m_doh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior-year 12-month forward days on hand per product."""
    return _build_doh_report(
        spark,
        data_dir,
        inventory.prior_forward_l12m_doh,
        "product_id",
        prior_inventory="inventory",
        prior_sales_12m="sales_12m",
        prior_doh="doh",
    )


def stock_cover_as_of(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSE_DATE
) -> DataFrame:
    """Compute days on hand per product at `as_of`, from each bin's latest snapshot to date and 90 days of sales."""
    sales = read_dataset(spark, data_dir, "invoice_lines")
    snapshot_date = col("snapshot_date")
    snapshots = read_dataset(spark, data_dir, "stock_snapshots").where(
        snapshot_date <= as_of
    )
    snapshots = snapshots.groupBy("bin_id", snapshot_date, "product_id").agg(
        F.sum("inventory_value").alias("value")
    )
    flagged = snapshots.withColumn(
        "is_latest",
        snapshot_date == F.max(snapshot_date).over(Window.partitionBy("bin_id")),
    )
    stock = Stock(
        flagged.where("is_latest").withColumn("held_on", lit(as_of)), "held_on", "value"
    )
    coverage = inventory.backward_doh(
        sales, stock, Measure("sale_date", "amount", ["product_id"], as_of=as_of)
    )
    return select_report_columns(
        coverage,
        "product_id",
        inventory_value="inventory",
        avg_daily_sales="daily_sales",
        doh="doh",
    )


def inventory_cover_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly inventory, sales, and current and prior-year days on hand by territory and product category."""
    territories = read_dataset(spark, data_dir, "branches").select(
        "branch_id", "territory"
    )
    categories = read_dataset(spark, data_dir, "products").select(
        "product_id", "category"
    )
    broadcast_territories = fits_broadcast(territories)
    broadcast_categories = fits_broadcast(categories)

    def read_enriched_fact(dataset: str, date_col: str, value_col: str) -> DataFrame:
        fact = read_dataset(spark, data_dir, dataset).select(
            "branch_id", "product_id", date_col, value_col
        )
        fact = join_dimension(
            fact, territories, "branch_id", [value_col], broadcast_territories
        )
        return join_dimension(
            fact, categories, "product_id", [value_col], broadcast_categories
        )

    coverage = inventory.compute_inventory_coverage(
        read_enriched_fact("invoice_lines", "sale_date", "amount"),
        Stock(
            read_enriched_fact("stock_snapshots", "snapshot_date", "inventory_value"),
            "snapshot_date",
            "inventory_value",
        ),
        Measure("sale_date", "amount", ["territory", "category"]),
    )
    report = select_report_columns(
        coverage,
        "territory",
        "category",
        month_end="anchor",
        inventory_value="inventory",
        sales="sales",
        doh="doh",
        prior_doh="prior_doh",
    )
    return save_table(report, f"{open_database(spark, output_dir)}.inventory_cover")


def _read_sales_and_stock(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Stock]:
    snapshots = read_dataset(spark, data_dir, "stock_snapshots")
    return read_dataset(spark, data_dir, "invoice_lines"), Stock(
        snapshots, "snapshot_date", "inventory_value"
    )


def _build_doh_report(
    spark: SparkSession,
    data_dir: str,
    compute_doh: Callable[[DataFrame, Stock, Measure], DataFrame],
    group_col: str,
    **output_cols: str,
) -> DataFrame:
    sales, stock = _read_sales_and_stock(spark, data_dir)
    return select_report_columns(
        compute_doh(sales, stock, Measure("sale_date", "amount", [group_col])),
        group_col,
        month_end="anchor",
        **output_cols,
    )
