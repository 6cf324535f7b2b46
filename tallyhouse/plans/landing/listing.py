"""Queries on the `landed_files` dataset, the file area's inventory, that do not need to open any files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tallyhouse.functions.text import file_extension, split_column
from tallyhouse.operators.manifests import filter_files, get_latest_file_per_folder
from tallyhouse.plans.conventions import select_report_columns
from tallyhouse.sources.datasets import read_dataset


def filter_library_files(
    spark: SparkSession,
    data_dir: str,
    folder: str = "library/Finance",
    prefix: str = "budget",
    contains: str = "final",
) -> DataFrame:
    """Return the files in a library folder whose names match a prefix and a substring, by default final budgets."""
    length = coalesce(octet_length("content"), lit(0)).cast("long")
    filtered_df = filter_files(
        _read_landed_files(spark, data_dir), folder, prefix, contains
    )
    return select_report_columns(
        filtered_df, "file_id", "folder", "name", "created_at", length=length
    )


def latest_file_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of the latest file in each folder, or '' if the folder has no files."""
    latest_df = get_latest_file_per_folder(
        read_dataset(spark, data_dir, "landed_files"), "created_at"
    )
    return latest_df.withColumnRenamed("name", "latest_name")


def split_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file name on underscores and on dots, and extract its extension."""
    return select_report_columns(
        _read_landed_files(spark, data_dir),
        "file_id",
        "name",
        name_parts=split_column("name", "_"),
        dot_parts=split_column("name", "."),
        file_type=file_extension("name"),
    )


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "landed_files").where(~col("is_dir"))
