"""Jobs that clean and cast the manually entered text of the budget workbook for reporting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from tallyhouse.functions.dates import fiscal_labels, fiscal_parts
from tallyhouse.functions.text import concat_columns, recode_map, recode_other
from tallyhouse.operators import cleaning
from tallyhouse.plans.conventions import FISCAL_START, select_report_columns
from tallyhouse.sources.datasets import (
    read_validated_dataset,
    discover_dataset,
    read_dataset,
)
from tallyhouse.sources.tables import open_database, save_table

CHANNELS = ("Retail", "Wholesale", "Online", "Export", "Partner")
STATUS_LABELS = {"A": "Approved", "D": "Draft"}
COLUMN_TYPES = {
    "entry_date": "date",
    "units_text": "int",
    "amount_text": "decimal(18,2)",
}


def try_cast_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each amount to a number, returning null if it cannot be parsed."""
    amounts_df = _read_budget_sheet(spark, data_dir).select(
        "row_id", "amount_text", col("amount_text").alias("amount")
    )
    return cleaning.try_cast_columns(amounts_df, {"amount": "double"})


def strict_typed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the workbook into the typed table `budget`. Rows that fail to cast go to `rejected_budget` instead."""
    sheet_df = read_validated_dataset(spark, data_dir, "budget_sheet")
    database = open_database(spark, output_dir)
    checked_df = sheet_df.withColumn(
        "failing_columns", cleaning.unconvertible_columns(sheet_df, COLUMN_TYPES)
    )
    is_invalid = size("failing_columns") > 0
    save_table(checked_df.where(is_invalid), f"{database}.rejected_budget")
    typed_df = cleaning.cast_columns(
        checked_df.where(~is_invalid).select("row_id", *COLUMN_TYPES), COLUMN_TYPES
    )
    renamed_df = cleaning.rename_columns(
        typed_df, {"units_text": "units", "amount_text": "amount"}
    )
    return save_table(renamed_df, f"{database}.budget")


def budget_workbook_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fiscal_start: int = FISCAL_START,
    channels: Sequence[str] = CHANNELS,
    status_labels: Mapping[str, str] = STATUS_LABELS,
) -> DataFrame:
    """Write the cleaned rows to `cleaned_budget` and publish totals by fiscal quarter, channel and status.

    Unparseable dates and amounts become null, so every row of the sheet is counted in `budget_report`.
    """
    sheet_df = read_validated_dataset(spark, data_dir, "budget_sheet")
    database = open_database(spark, output_dir)
    typed_df = cleaning.try_cast_columns(
        sheet_df, COLUMN_TYPES | {"amount_text": "double"}
    )
    fiscal_cols = fiscal_parts("entry_date", fiscal_start)
    group_cols = {
        "fiscal_year_name": fiscal_labels(
            fiscal_cols["fiscal_year"], fiscal_cols["fiscal_quarter"]
        )["fiscal_year_name"],
        "fiscal_quarter": fiscal_cols["fiscal_quarter"],
        "channel_group": recode_other("channel", channels, "Other"),
        "status": recode_map("status_code", status_labels),
    }
    org_label = concat_columns(["division", "department", "team"])
    selected_df = select_report_columns(
        typed_df,
        "row_id",
        "entry_date",
        **group_cols,
        org_label=org_label,
        units="units_text",
        amount="amount_text",
    )
    cleaned_df = save_table(selected_df, f"{database}.cleaned_budget")
    totals_df = cleaned_df.groupBy(*group_cols).agg(
        count("*").alias("entry_count"),
        count("amount").alias("amount_count"),
        F.sum("amount").alias("budget"),
    )
    return save_table(totals_df, f"{database}.budget_report")


def recode_other_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode every sales channel not in `CHANNELS` as 'Other'."""
    channel_group = recode_other("channel", CHANNELS, "Other")
    return _read_budget_sheet(spark, data_dir).select(
        "row_id", "channel", channel_group.alias("channel_group")
    )


def expand_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map known status codes to their labels."""
    status = recode_map("status_code", STATUS_LABELS)
    return _read_budget_sheet(spark, data_dir).select(
        "row_id", "status_code", status.alias("status")
    )


def concat_org_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate division, department and team into one display label."""
    org_label = concat_columns(["division", "department", "team"])
    return _read_budget_sheet(spark, data_dir).select(
        "row_id", org_label.alias("org_label")
    )


def columns_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the workbook's first and third columns and a copy of the first, regardless of their headers."""
    selected_df = cleaning.select_by_position(
        discover_dataset(spark, data_dir, "budget_sheet"), 0, 2
    )
    return cleaning.copy_by_position(selected_df, 0, "first_column_copy")


def _read_budget_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "budget_sheet")
