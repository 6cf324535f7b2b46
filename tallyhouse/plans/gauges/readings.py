"""Process capability statistics for each product and characteristic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import fiscal_parts
from tallyhouse.operators import capability, moments
from tallyhouse.operators.clipping import sigma_clip
from tallyhouse.operators.merge import key_range_partition
from tallyhouse.plans.conventions import FISCAL_START
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.datasets import read_dataset, stream_dataset
from tallyhouse.sources.tables import (
    create_table,
    merge_into,
    open_database,
    filter_affected_partitions,
)
from tallyhouse.streaming.redeliveries import first_deliveries
from tallyhouse.streaming.sinks import process_batches

GAUGE_KEY = ["product_id", "characteristic"]

_PRODUCTS_PER_BLOCK = 4096


def capability_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capability plot intervals: overall spread, spread without outliers, and specification limits."""
    return capability.capability_intervals(
        _read_gauge_readings(spark, data_dir), "value", "lsl", "usl", GAUGE_KEY
    )


def capability_by_fiscal_quarter(
    spark: SparkSession, data_dir: str, fiscal_start: int = FISCAL_START
) -> DataFrame:
    """Compute the overall spread, within spread and specification limits per fiscal quarter."""
    readings_df = _read_gauge_readings(spark, data_dir).withColumns(
        fiscal_parts(col("measured_at").cast("date"), fiscal_start)
    )
    return capability.capability_stats(
        readings_df,
        "value",
        "lsl",
        "usl",
        [*GAUGE_KEY, "fiscal_year", "fiscal_quarter"],
    )


def sigma_filter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings within 1.3 standard deviations of their group's mean."""
    return capability.sigma_filter(
        _read_gauge_readings(spark, data_dir).drop("lsl", "usl"), "value", GAUGE_KEY
    )


def sigma_clip_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean and spread by dropping readings beyond three standard deviations until convergence."""
    return sigma_clip(
        _read_gauge_readings(spark, data_dir), "value", GAUGE_KEY
    ).withColumnRenamed("passes", "rounds")


def approx_capability_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-resistant capability interval from the median and the one-sigma percentiles."""
    return capability.capability_percentiles(
        _read_gauge_readings(spark, data_dir), "value", GAUGE_KEY
    )


def stream_reading_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update mean, spread and limits. Readings are deduplicated however late they are redelivered."""
    output_dir = output_dir or scratch_folder(spark)
    database = open_database(spark, output_dir)
    partition_cols = ["product_block"]
    stats_table = f"{database}.reading_stats"
    readings_df = stream_dataset(spark, data_dir, "gauge_readings", files_per_batch)

    def add_storage_columns(summary_df: DataFrame, batch_id: int) -> DataFrame:
        product_block = key_range_partition("product_id", _PRODUCTS_PER_BLOCK)
        return summary_df.withColumns(
            {"batch": lit(batch_id), "product_block": product_block}
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with first_deliveries(
            spark, batch_df, batch_id, "reading_id", f"{database}.seen_readings"
        ) as deduplicated_df:
            batch_stats_df = add_storage_columns(
                moments.compute_summary_stats(
                    deduplicated_df, "value", "lsl", "usl", GAUGE_KEY
                ),
                batch_id,
            )
            stored_df = filter_affected_partitions(
                spark.table(stats_table), batch_stats_df, partition_cols
            )
            combined_df = add_storage_columns(
                moments.merge_summary_stats(batch_stats_df, stored_df, GAUGE_KEY),
                batch_id,
            )
            # Versioning by batch makes replays idempotent: groups updated before a restart are left unchanged.
            merge_into(
                spark,
                stats_table,
                combined_df,
                GAUGE_KEY,
                version=["batch"],
                null_is_key=True,
                keyed_partitions=partition_cols,
            )

    create_table(
        spark,
        stats_table,
        add_storage_columns(
            moments.compute_summary_stats(
                readings_df, "value", "lsl", "usl", GAUGE_KEY
            ),
            0,
        ).schema,
        partition_cols,
    )
    process_batches(
        readings_df.drop("measured_at"),
        upsert_batch,
        checkpoint=f"{output_dir}/checkpoints/reading_stats",
    )
    output_cols = ["reading_count", "value_count", "mean", "sample_sd", "lsl", "usl"]
    return (
        spark.table(stats_table)
        .withColumnRenamed("row_count", "reading_count")
        .select(*GAUGE_KEY, *output_cols)
    )


def _read_gauge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "gauge_readings")
