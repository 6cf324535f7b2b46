"""Helpers shared by the corpus operators: id deduplication, skew-safe grouping and materialization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    get,
    greatest,
    lit,
    log2,
    min_by,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tallyhouse.operators.partitioning import get_shuffle_partitions
from tallyhouse.runtime.scratch import checkpoint, materialize
from tallyhouse.runtime.session import temporary_settings

_MATERIALIZE_CONF = {
    # Split skewed join partitions even when the next operator could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_LEAST_TASK_BYTES = 1 << 20
_FAIR_TASK_BYTES = 8 << 20


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, where it survives executor loss, and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def materialize_to(df: DataFrame, output_dir: str) -> None:
    """Like `settle`, but write Parquet to a new `output_dir` that persists after the application exits."""
    with temporary_settings(df.sparkSession, _MATERIALIZE_CONF):
        df.write.parquet(output_dir)


def repartition_by_doc_id(docs: DataFrame) -> DataFrame:
    """Repartition, sort and checkpoint by `doc_id`, so that later joins on it shuffle only the other side."""
    spark = docs.sparkSession
    # Disable AQE: checkpointing an adaptive plan loses its output partitioning and ordering.
    with temporary_settings(
        spark, {**_MATERIALIZE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        return checkpoint(
            docs.repartition(
                get_shuffle_partitions(spark), "doc_id"
            ).sortWithinPartitions("doc_id")
        )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table by `key` if it is so small that its few row groups would leave most cores idle."""
    size_bytes = _estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _LEAST_TASK_BYTES)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < num_cores * _FAIR_TASK_BYTES
        else df
    )


def get_coalesce_partition_count(df: DataFrame, target_bytes: int = 128 << 20) -> int:
    """Return a partition count that gives about `target_bytes` per partition, with at least one partition per core."""
    num_partitions = max(
        _estimate_size_bytes(df) // target_bytes,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return min(num_partitions, 2**31 - 1)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep one row per id, choosing the one whose JSON sorts first. All rows with a null id are kept."""
    keyed = df.select(col(key).alias("id"), struct("*").alias("row"))
    if not keyed.agg(count("id") - count_distinct("id")).first()[0]:
        return df
    deduplicated = (
        keyed.where("id IS NOT NULL")
        .groupBy("id")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return settle(deduplicated.union(keyed.where("id IS NULL")).select("row.*"))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )
    return texts.where("doc_id IS NOT NULL")


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null becomes an empty string."""
    # The pattern skips single spaces, which avoids a replacement after nearly every word.
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))", " "
    )


def assign_group_representatives(df: DataFrame, key: str) -> DataFrame:
    """Return each row's `doc_id` with the minimum id (`first_id`) and row count (`group_size`) of its `key` group.

    Keys are salted by id and pre-aggregated to one row per salt value, so arbitrarily large groups do not cause skew.
    """
    salt = pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.select("doc_id", col(key).alias("key"), salt.alias("lane"))
    partial_aggs = salted.groupBy("key", "lane").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("group_size")
    )
    key_window = Window.partitionBy("key")
    totals = partial_aggs.withColumns(
        {
            "first_id": F.min("first_id").over(key_window),
            "group_size": F.sum("group_size").over(key_window),
        }
    )
    return salted.join(totals, ["key", "lane"]).select(
        "doc_id", "first_id", "group_size"
    )


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of a bigint array, using a Hillis-Steele scan that doubles the offset on each pass."""
    exponents = sequence(
        lit(0), floor(log2(greatest(size(values), lit(1)))).cast("int")
    )

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - offset), lit(0)),
        )

    return aggregate(exponents, values, scan_step)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
