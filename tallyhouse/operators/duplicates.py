"""Find and remove duplicate rows and keys. Null equals null, NaN equals NaN, and strings are compared exactly.

All operations pre-aggregate before the shuffle, so even a row with a billion duplicates is shuffled once per task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField

from tallyhouse.functions.columns import column, columns
from tallyhouse.operators.partitioning import distribute_work

_DIGEST_LENGTH = 64


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count: str = "copies"
) -> DataFrame:
    """Return the keys that occur more than once, with their row count in the column named by `count`."""
    if count in keys:
        raise ValueError(
            f"a column is already called {count!r}; pass another name as count"
        )
    return (
        df.groupBy(*columns(keys))
        .agg(F.count("*").alias(count))
        .where(column(count) > 1)
    )


def find_duplicate_rows(df: DataFrame, count: str = "copies") -> DataFrame:
    """Return each row that occurs more than once, with its occurrence count."""
    return find_duplicate_keys(df, df.columns, count)


def distinct_rows(df: DataFrame, keep_highest: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows. Columns in `keep_highest` are excluded from the comparison and take their maximum value."""
    max_exprs = [
        F.max(column(name)).alias(name) for name in keep_highest if name in df.columns
    ]
    key_cols = columns(name for name in df.columns if name not in keep_highest)
    return (
        df.groupBy(*key_cols).agg(*max_exprs).select(*columns(df.columns))
        if max_exprs
        else df.distinct()
    )


def surplus_rows(df: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """Return the duplicates that `distinct_rows` drops: a row that occurs n times is returned n - 1 times.

    The duplicates are regenerated in chunks distributed across the cluster, whereas `exceptAll` would
    produce all copies of a row in a single task.
    """
    surplus_count = col("_copies") - 1
    offset = col("_done")
    chunks_df = find_duplicate_rows(df, "_copies").withColumn(
        "_done", explode(sequence(lit(0), surplus_count - 1, lit(chunk_rows)))
    )
    copies = array_repeat(
        lit(True), least(surplus_count - offset, lit(chunk_rows)).cast("int")
    )
    return (
        distribute_work(chunks_df)
        .withColumn("_copy", explode(copies))
        .select(*columns(df.columns))
    )


def audit_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's column count and its total, distinct, duplicated and surplus row counts."""
    return reduce(
        DataFrame.unionByName, [_audit_table(name, df) for name, df in tables.items()]
    )


def _audit_table(name: str, df: DataFrame) -> DataFrame:
    counts_df = df.groupBy(*map(_hash_long_values, df.schema)).agg(
        F.count("*").alias("_copies")
    )
    total_count = coalesce(F.sum("_copies"), lit(0))
    distinct_count = F.count("*")
    return counts_df.agg(
        lit(name).alias("table_name"),
        lit(len(df.columns)).alias("column_count"),
        total_count.alias("total_rows"),
        distinct_count.alias("distinct_rows"),
        count_if(col("_copies") > 1).alias("duplicated_rows"),
        (total_count - distinct_count).alias("surplus_rows"),
    )


def _hash_long_values(field: StructField) -> Column:
    """Hash long string and binary values with SHA-256 to shrink the shuffle. Shorter values cannot match a digest."""
    value = column(field.name)
    if not isinstance(field.dataType, StringType | BinaryType):
        return value
    return when(octet_length(value) < _DIGEST_LENGTH, value).otherwise(
        sha2(value, 256).cast(field.dataType)
    )
