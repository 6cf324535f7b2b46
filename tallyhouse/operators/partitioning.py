"""Explicit partitioning strategies that operators use in place of Spark's defaults."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, spark_partition_id, struct

from tallyhouse.functions.columns import column, columns

# Fact data expands to about 100 times its on-disk size in a report's aggregations and windows.
_INPUT_BYTES_PER_TASK = 4 << 20
_MAX_TASKS = 20_000

# Once files average this many rows, compacting them is not worth a full table shuffle.
_ROWS_PER_FILE = 100_000

# Number of table partitions a task can write concurrently. Beyond this it has to sort its rows.
MAX_OPEN_FILES = 16


def repartition_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Co-locate each group's daily or monthly totals in one partition, so later steps need no further shuffle.

    The partition count grows with the input to keep partition sizes stable. AQE would size partitions by their
    compressed bytes, which greatly underestimates the memory those steps use.
    """
    if not by:
        return df
    spark = df.sparkSession
    num_tasks = min(_estimate_input_bytes(df) // _INPUT_BYTES_PER_TASK, _MAX_TASKS)
    if num_tasks <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*columns(by))
    return distribute_work(df, by, max(num_tasks, get_shuffle_partitions(spark)))


def distribute_work(
    df: DataFrame, by: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Hash-partition rows that are expensive to process on the `by` columns, or on all columns by default.

    An explicit partition count stops AQE from coalescing partitions that are only a few bytes in size.
    """
    return df.repartition(
        tasks or get_shuffle_partitions(df.sparkSession), *columns(by or df.columns)
    )


def shared(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that multiple branches of a query reuse an aggregate's scan and shuffle.

    Spark reuses an exchange only when the plans below it are identical. This filter is always true, but it
    blocks column pruning and predicate pushdown from the individual branches.
    """
    return df.where(F.hash(*columns(df.columns), spark_partition_id()) <= 2**31 - 1)


def cluster_for_write(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rebalance rows for a write partitioned on `by`, producing few large files and splitting skewed values."""
    return df.hint("rebalance", *columns(by)) if by else df


def compact_for_write(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Apply `cluster_for_write` to stored rows, skipping the shuffle if each task can write all table partitions.

    In that case, coalesce until each task has enough rows for large files. Triggers a scan of the `by` columns.
    """
    if not by:
        return df
    row_count, partition_count = df.select(
        count("*"), count_distinct(struct(*columns(by)))
    ).first()
    if partition_count > MAX_OPEN_FILES:
        return cluster_for_write(df, by)
    return df.coalesce(max(row_count // (max(partition_count, 1) * _ROWS_PER_FILE), 1))


def is_clustered(df: DataFrame, by: str) -> bool:
    """Check whether writing `df` as is, partitioned on `by`, would produce few or large files. Scans that column."""
    rows_per_file = (
        df.select(spark_partition_id().alias("task"), column(by).alias("value"))
        .groupBy("task", "value")
        .count()
    )
    has_few_files = count("*") <= 2 * (count_distinct("task") + count_distinct("value"))
    return rows_per_file.select(
        has_few_files | (avg("count") >= _ROWS_PER_FILE)
    ).first()[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of `df`'s source tables from plan statistics, ignoring sources of unknown size."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    ]
    return sum(size for size in sizes if size < 2**63 - 1)
