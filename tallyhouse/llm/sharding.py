"""Uniformly shuffle rows into exact-size shards using a hypergeometric communication matrix.

Under a uniformly random permutation, the row counts sent from each input partition to each shard follow a
multivariate hypergeometric distribution, so those counts are sampled first. Each partition then permutes its rows and
distributes them according to its row of the matrix, and each shard permutes the rows it receives (Gustedt,
"Randomized permutations in a coarse grained parallel environment", 2003). All steps, including the sampling, are
DataFrame expressions.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import prefix_sums, settle
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.partitioning import get_shuffle_partitions

# The low bits of monotonically_increasing_id hold the row number within a partition.
_ROW_NUMBER_MASK = (1 << 33) - 1

# Sampling is truncated to this many standard deviations around the mean; the tail probability is below 1e-20.
_MAX_STDDEVS = 10

_SEGMENTS_PER_TASK = 4
_LEVELS_PER_STAGE = 6


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random `shard` and a `slot`, its zero-based position within that shard.

    Shard sizes differ by at most one, with the larger shards first. Assignment ignores column values, so nulls,
    duplicate rows and texts of any length are treated like any other row, and empty input gives empty output.
    The result is deterministic for the same seed, input partitions and number of shuffle partitions.
    """
    if num_shards < 1:
        raise ValueError("there must be a shard")
    sort_key = xxhash64(monotonically_increasing_id(), lit(seed))
    permuted_df = df.select(
        struct("*").alias("row"), sort_key.alias("lot")
    ).sortWithinPartitions("lot")
    rank = monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
    # Materialize so that the ranks stay consistent with the partition counts if a task is retried.
    permuted_df = settle(
        permuted_df.select(
            "row", spark_partition_id().alias("source"), rank.alias("rank")
        )
    )

    sizes_df = settle(permuted_df.groupBy("source").agg(F.count("*").alias("size")))
    matrix_df = sample_communication_matrix(sizes_df, num_shards, seed)
    matrix_df = settle(
        matrix_df.select("source", prefix_sums(col("counts")).alias("ends"))
    )
    # A shard is too large for one task, so permute it by assigning rows to random segments and shuffling each segment.
    num_segments = ceil(
        _SEGMENTS_PER_TASK
        * max(sizes_df.count(), get_shuffle_partitions(df.sparkSession))
        / num_shards
    )
    assigned_df = permuted_df.join(broadcast_if_small(matrix_df), "source").withColumns(
        {
            "shard": F.size(F.filter("ends", lambda end: end <= col("rank"))),
            "segment": pmod(
                xxhash64("source", "rank", lit(seed), lit("segment")), lit(num_segments)
            ),
        }
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("segment")) - col(
        "count"
    )
    offsets_df = settle(
        assigned_df.groupBy("shard", "segment")
        .count()
        .select("shard", "segment", offset.alias("before"))
    )
    segment_window = Window.partitionBy("shard", "segment").orderBy(
        xxhash64("source", "rank", lit(seed)), "source", "rank"
    )
    ranked_df = assigned_df.withColumn("place", row_number().over(segment_window))
    ranked_df = ranked_df.join(broadcast_if_small(offsets_df), ["shard", "segment"])
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("before") + col("place") - 1)
    )
    return ranked_df.select(row.alias("row")).select("row.*")


def sample_communication_matrix(
    sizes_df: DataFrame, num_shards: int, seed: int = 0
) -> DataFrame:
    """Sample the per-shard row `counts` for each `source` partition, given its `size`.

    The sources are split in half recursively. At each split, the first half samples its rows from the slots that the
    two halves share in each shard. The halves are then independent, so sampling runs in parallel across the cluster.
    """
    total = _total_size(col("sources"))
    shard_sizes = transform(
        sequence(lit(0), lit(num_shards - 1)),
        lambda shard: call_function(
            "div", total + num_shards - 1 - shard, lit(num_shards)
        ),
    )
    splits_df = sizes_df.agg(
        sort_array(collect_list(struct("source", "size"))).alias("sources")
    )
    splits_df = splits_df.select("sources", shard_sizes.alias("counts"))

    midpoint = F.ceil(F.size("sources") / 2).cast("int")
    first_half = F.slice("sources", 1, midpoint)
    second_half = F.slice("sources", midpoint + 1, midpoint)
    split_seed = xxhash64(lit(seed), get("sources", 0)["source"], F.size("sources"))
    sampled_counts = _sample_multivariate_hypergeometric(
        col("counts"), total, _total_size(first_half), split_seed
    )
    halves = array(
        struct(first_half.alias("sources"), col("drawn").alias("counts")),
        struct(
            second_half.alias("sources"),
            zip_with("counts", "drawn", lambda a, b: a - b).alias("counts"),
        ),
    )
    for level in range(max(sizes_df.count() - 1, 0).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            splits_df = settle(splits_df).repartition(
                min(1 << level, get_shuffle_partitions(sizes_df.sparkSession))
            )
        splits_df = splits_df.withColumn("drawn", sampled_counts).select(inline(halves))
    return splits_df.select(explode("sources.source").alias("source"), "counts")


def _total_size(sources: Column) -> Column:
    return aggregate(
        sources, lit(0).cast("bigint"), lambda acc, source: acc + source["size"]
    )


def _sample_multivariate_hypergeometric(
    category_sizes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for `draws` draws without replacement, given `category_sizes[i]` items in category i."""

    def make_state(
        counts: Column, remaining_items: Column, remaining_draws: Column
    ) -> Column:
        return struct(
            counts.alias("drawn"),
            remaining_items.alias("left"),
            remaining_draws.alias("missing"),
        )

    def sample_category(acc: Column, size: Column) -> Column:
        counts = acc["drawn"]
        remaining_items = acc["left"]
        remaining_draws = acc["missing"]
        count = array(
            sample_hypergeometric(
                remaining_items, size, remaining_draws, xxhash64(seed, F.size(counts))
            )
        )
        return transform(
            count,
            lambda n: make_state(
                array_append(counts, n), remaining_items - size, remaining_draws - n
            ),
        )[0]

    return aggregate(
        category_sizes,
        make_state(array().cast("array<bigint>"), total, draws),
        sample_category,
    )["drawn"]


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement, given `successes` among `total` items.

    Uses the Gumbel-max trick: add Gumbel noise, derived from the hash `seed`, to the log probability of each possible
    count and take the argmax. This selects each count with exactly its probability.
    """
    mean = draws.cast("double") * successes / greatest(total, lit(1))
    half_width = _MAX_STDDEVS * (sqrt(mean) + 3)
    min_count = greatest(lit(0), draws + successes - total, floor(mean - half_width))
    max_count = least(draws, successes, F.ceil(mean + half_width))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, count: Column) -> Column:
        return struct(score.alias("score"), count.alias("count"))

    def update_state(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        best = greatest(
            acc["best"], make_candidate(acc["log_weight"] - log(-log(uniform)), count)
        )
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (total - successes - draws + count + 1)
        )
        return make_state(acc["log_weight"] + log(pmf_ratio), best)

    initial_state = make_state(lit(0.0), make_candidate(lit(float("-inf")), min_count))
    return aggregate(sequence(min_count, max_count), initial_state, update_state)[
        "best"
    ]["count"]
