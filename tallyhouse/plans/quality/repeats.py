"""Uniqueness, cardinality and referential integrity checks for the lakehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import duplicates
from tallyhouse.operators.calendar import dim_date_fixed
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.operators.relationships import (
    Relationship,
    compute_key_usage,
    orphan_keys,
    summarize_key_usage,
)
from tallyhouse.plans.loads.sales_table import LINE_KEY
from tallyhouse.runtime.scratch import staged
from tallyhouse.sources.datasets import (
    SCHEMAS,
    attach_datasets,
    discover_dataset,
    read_dataset,
)
from tallyhouse.sources.tables import list_tables, open_database, read_table, save_table

FACT_TABLES = ("invoice_lines", "invoice_feed", "stock_snapshots")

# Foreign keys, as `fact.column=dimension.column`. `calendar` is the fixed date dimension covering 2009 to 2049.
RELATIONSHIPS = (
    *(
        f"{fact}.product_id=products.product_id"
        for fact in (*FACT_TABLES, "gauge_readings")
    ),
    *(f"{fact}.branch_id=branches.branch_id" for fact in FACT_TABLES),
    *(f"{fact}.sale_date=calendar.date" for fact in ("invoice_lines", "invoice_feed")),
    *(
        f"{fact}.date_key=calendar.date_key"
        for fact in ("invoice_lines", "invoice_feed")
    ),
    "stock_snapshots.snapshot_date=calendar.date",
)


def duplicate_audit(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Count exact duplicate rows in each table of `database`, which defaults to the reporting datasets."""
    database = database or attach_datasets(
        spark, data_dir, SCHEMAS.keys() - {"xml_files"}
    )
    tables = {
        name: read_table(spark, f"{database}.{name}")
        for name in list_tables(spark, database)
    }
    if not tables:
        raise ValueError(f"{database} has no tables")
    return duplicates.audit_duplicates(tables)


def relationship_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    relationships: Sequence[str] = RELATIONSHIPS,
) -> DataFrame:
    """Count the fact rows that match each dimension. Unmatched keys, which reports would drop, go to `orphan_keys`."""
    parsed_relationships = list(
        dict.fromkeys(
            Relationship(*spec.replace("=", ".").split(".")) for spec in relationships
        )
    )
    table_names = {
        name for rel in parsed_relationships for name in (rel.fact_table, rel.dimension)
    } - {"calendar"}
    tables = {
        name: (read_dataset if name in SCHEMAS else discover_dataset)(
            spark, data_dir, name
        )
        for name in table_names
    }
    database = open_database(spark, output_dir)
    with staged(
        compute_key_usage(
            {**tables, "calendar": dim_date_fixed(spark)}, parsed_relationships
        )
    ) as key_usage_df:
        save_table(orphan_keys(key_usage_df), f"{database}.orphan_keys")
        return save_table(
            summarize_key_usage(key_usage_df), f"{database}.relationship_audit"
        )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows in the sales history, comparing all columns of its discovered schema."""
    return duplicates.find_duplicate_rows(
        discover_dataset(spark, data_dir, "invoice_lines")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate merge keys in the sales history."""
    return duplicates.find_duplicate_keys(
        read_dataset(spark, data_dir, "invoice_lines"), LINE_KEY
    )


def surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gauge readings that deduplication would remove."""
    return duplicates.surplus_rows(read_dataset(spark, data_dir, "gauge_readings"))


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each fact table column to identify candidate keys."""
    return profile_columns(
        {name: discover_dataset(spark, data_dir, name) for name in FACT_TABLES}
    )
