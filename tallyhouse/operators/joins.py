"""Many-to-one joins that broadcast a table only if its measured size is small, and handle key skew otherwise."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from tallyhouse.functions.columns import (
    ColumnOrName,
    all_of,
    column,
    columns,
    quote_identifier,
)
from tallyhouse.operators.partitioning import get_shuffle_partitions
from tallyhouse.runtime.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.tallyhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Salt a key if it accounts for more than 1 / HOT_KEY_DIVISOR of the rows. Adaptive query execution handles milder skew.
HOT_KEY_DIVISOR = 100
_SAMPLE_FRACTION = 0.01

_ROW_BYTES, _FIELD_BYTES = 32, 8

# Each key sets one bit in every word of one Bloom filter row. At this load the false positive rate is about 1%.
_FILTER_WORDS, _KEYS_PER_FILTER_ROW = 8, 48
_FILTER_ROW_BYTES = _ROW_BYTES + _FIELD_BYTES * (1 + _FILTER_WORDS)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. Always false if broadcast joins are disabled.

    This evaluates `df`, because Spark's size estimate ignores compression and rows added by `explode`.
    """
    limit = _get_broadcast_limit(df)
    if limit < 0:
        return False
    size_exprs = [
        expr
        for field in df.schema
        for expr in _size_expressions(quote_identifier(field.name), field.dataType)
    ]
    return (
        df.selectExpr(f"sum({_ROW_BYTES}L + {' + '.join(size_exprs)})").first()[0] or 0
    ) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the broadcast limit, and a sort-merge join hint otherwise."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    sums: Sequence[str],
    is_small: bool | None = None,
) -> DataFrame:
    """Replace the fact table's `key` with the dimension's attributes before aggregation. Unmatched keys get nulls.

    A dimension too large to broadcast forces a shuffle. In that case the `sums` columns are pre-aggregated by the
    remaining fact columns, which shrinks the shuffle and leaves few rows even for hot keys. Pass `is_small` to
    reuse an earlier `fits_broadcast` result for the dimension.
    """
    if fits_broadcast(dimension) if is_small is None else is_small:
        return fact.join(broadcast(dimension), key, "left").drop(key)
    group_cols = [name for name in fact.columns if name not in sums]
    aggregated_df = fact.groupBy(*columns(group_cols)).agg(
        *[F.sum(column(name)).alias(name) for name in sums]
    )
    return aggregated_df.join(dimension.hint("merge"), key, "left").drop(key)


def composite_key(key_cols: Sequence[ColumnOrName]) -> Column:
    """Combine key columns into a single struct for null-safe comparison."""
    return struct(
        *[
            column(key_col).alias(f"part{index}")
            for index, key_col in enumerate(key_cols)
        ]
    )


class LookupTable:
    """A table with at most one row per key, for joining to data that cannot be pre-aggregated.

    Key comparison is null-safe. The table is evaluated once to measure its size, so it should be materialized or cheap.
    """

    def __init__(
        self,
        table: DataFrame,
        key: Sequence[ColumnOrName],
        carry: Sequence[ColumnOrName] = (),
    ):
        self._key = composite_key(key)
        self._table = table.select(self._key.alias("_key"), *columns(carry))
        self.is_small = fits_broadcast(self._table)

    def join(
        self, df: DataFrame, how: str = "inner", hot_keys: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to the lookup table's `carry` columns. `how` is 'inner', 'left', 'semi' or 'anti'.

        If the table is too large to broadcast, hot keys are salted across all partitions and their lookup rows
        are replicated for each salt. Pass a small `hot_keys` DataFrame to skip the scan that detects them.
        """
        keyed_df, lookup_df = self._keyed(df)
        if self.is_small:
            return keyed_df.join(broadcast(lookup_df), "_key", how).drop("_key")
        if hot_keys is None:
            hot_hashes = _find_hot_key_hashes(keyed_df)
        else:
            hot_hashes = [
                row[0]
                for row in self._keyed(hot_keys)[0]
                .select(xxhash64("_key"))
                .take(HOT_KEY_DIVISOR)
            ]
        is_hot = xxhash64("_key").isin(hot_hashes)
        num_salts = when(is_hot, 4 * get_shuffle_partitions(df.sparkSession)).otherwise(
            1
        )
        # Salt by input partition ID rather than a random number, so a row keeps its salt when a task is retried.
        salted_df = keyed_df.withColumn("_salt", spark_partition_id() % num_salts)
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df.hint("merge"), ["_key", "_salt"], how).drop(
            "_key", "_salt"
        )

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame] | None:
        """Split `df` into possible matches and definite non-matches, so a join only has to shuffle the former.

        Uses a Bloom filter of about two bytes per key. Its size is capped at the broadcast limit, beyond which
        the false positive rate rises. Returns None if the lookup table itself can be broadcast, if broadcast
        joins are disabled, or if a collation allows equal keys to have different hashes.
        """
        max_slots = _get_broadcast_limit(df) // _FILTER_ROW_BYTES
        if (
            self.is_small
            or max_slots < 1
            or "collate" in dict(self._table.dtypes)["_key"]
        ):
            return None
        keyed_df, lookup_df = self._keyed(df)
        num_slots = min(lookup_df.count() // _KEYS_PER_FILTER_ROW + 1, max_slots)
        key_hash = xxhash64("_key").alias("_hash")
        slot = pmod(xxhash64("_hash"), lit(num_slots))
        masks = {
            f"_word{index}": F.expr(
                f"shiftleft(1L, int(shiftright(_hash, {6 * index}) & 63))"
            )
            for index in range(_FILTER_WORDS)
        }
        # Shuffle the hashes before aggregating, because a hash is much smaller than a Bloom filter row.
        hashes_df = (
            lookup_df.select(key_hash).repartition(slot).withColumn("_slot", slot)
        )
        bloom_df = materialize(
            hashes_df.groupBy("_slot").agg(
                *[bit_or(mask).alias(word) for word, mask in masks.items()]
            )
        )
        probed_df = (
            keyed_df.select("*", key_hash)
            .withColumn("_slot", slot)
            .join(broadcast(bloom_df), "_slot", "left")
        )
        might_match = all_of(
            col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()
        ).eqNullSafe(True)
        return probed_df.where(might_match).select(
            *columns(df.columns)
        ), probed_df.where(~might_match).select(*columns(df.columns))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` exactly into matched and unmatched rows.

        When `sift` applies, only keys are shuffled, to identify the Bloom filter's false positives. Full rows are
        not shuffled as long as the false positive keys are small enough to broadcast.
        """
        prefiltered = self.sift(df)
        if not prefiltered:
            # Adaptive query execution handles skew in semi and anti joins, so no salting is needed.
            return self.join(df, "semi", df.limit(0)), self.join(
                df, "anti", df.limit(0)
            )
        candidates_df, rejected_df = prefiltered
        keyed_df, lookup_df = self._keyed(candidates_df)
        false_positives_df = (
            keyed_df.select("_key")
            .distinct()
            .join(lookup_df.hint("merge"), "_key", "anti")
        )
        false_positives_df = broadcast_if_small(materialize(false_positives_df))
        matched_df, unmatched_df = (
            keyed_df.join(false_positives_df, "_key", how).drop("_key")
            for how in ("anti", "semi")
        )
        return matched_df, rejected_df.unionByName(unmatched_df)

    def _keyed(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return both sides with the join key cast to a common type, so that equal keys have equal hashes."""
        key_type = (
            df.select(self._key).union(self._table.select("_key")).schema[0].dataType
        )
        lookup_df = self._table.withColumn("_key", col("_key").cast(key_type))
        return df.withColumn("_key", self._key.cast(key_type)), lookup_df


def _get_broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast size limit in bytes, or a negative value if broadcast joins are disabled."""
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _find_hot_key_hashes(keyed_df: DataFrame) -> list[int]:
    """Detect hot key hashes from a sample. Sampling affects only partitioning, never the join result."""
    sample_df = keyed_df.select(xxhash64("_key").alias("hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sample_df.rollup("hash")
        .count()
        .orderBy(desc("count"))
        .take(HOT_KEY_DIVISOR + 1)
    )
    sample_size = counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in counts.items()
        if count * HOT_KEY_DIVISOR > sample_size
    ]


def _size_expressions(path: str, data_type: DataType) -> Iterator[str]:
    yield str(_FIELD_BYTES)
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _size_expressions(
                f"{path}.{quote_identifier(field.name)}", field.dataType
            )
    elif isinstance(data_type, StringType | BinaryType) or not isinstance(
        data_type, AtomicType
    ):
        yield f"coalesce(octet_length(CAST({path} AS STRING)), 0)"
