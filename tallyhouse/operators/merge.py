"""Upserts and unions of current data with history."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    floor,
    lit,
    log1p,
    max_by,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.columns import all_of, column, columns
from tallyhouse.operators.cleaning import exclude_values, exclusion_sql
from tallyhouse.operators.duplicates import find_duplicate_keys
from tallyhouse.operators.joins import HOT_KEY_DIVISOR, LookupTable, composite_key
from tallyhouse.operators.partitioning import cluster_for_write, compact_for_write
from tallyhouse.runtime.scratch import materialize

Exclusions = Mapping[str, Sequence[Any]]

# Minimum number of target rows for a key to be salted. Only the most frequent qualifying keys are salted.
HOT_KEY_MIN_ROWS = 10_000


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
    version: Sequence[str] = (),
    null_is_key: bool = False,
    clustered_by: Sequence[str] = (),
) -> DataFrame:
    """Merge `source` into `target` and return the result.

    `source` must have the target's columns and at most one row per key. Matched target rows are updated with
    all source values, including nulls, except in the `preserve` columns. Unmatched source rows are inserted,
    and unmatched target rows are unchanged. A key containing a null never matches unless `null_is_key` is set.

    With `version` columns, a row is replaced only by a higher version, and a source row whose key contains a
    null is inserted only if that version does not exist yet. This makes the merge idempotent and order-independent.

    The target is scanned twice. Unless broadcast joins are disabled, only candidate matches from either side are
    shuffled for the join; with no preserved columns, only rows whose key is duplicated in the target. If the
    target's files are clustered by the `clustered_by` columns, the result is laid out for a write partitioned by them.
    """
    plan = UpsertPlan(
        target,
        source,
        keys,
        version,
        null_is_key,
        settle=set(preserve).isdisjoint(target.columns),
    )
    merged_df = plan.existing(preserve, clustered_by).unionByName(
        cluster_for_write(plan.inserted, clustered_by)
    )
    return (
        merged_df
        if plan.settled is None
        else merged_df.unionByName(compact_for_write(plan.settled, clustered_by))
    )


class UpsertPlan:
    """The components of an `upsert`, for loads that need more than the merged result.

    `inserted` contains the unmatched source rows. With `watched` columns, the scan that finds them also captures
    the matched rows' previous values in those columns, so `removed` and `added` can report the changes.

    A load that preserves no columns and writes all components together can set `settle` to resolve changes by key
    when they are too large to broadcast. Result rows that need no join then appear only in `settled`.
    """

    def __init__(
        self,
        target: DataFrame,
        source: DataFrame,
        keys: Sequence[str],
        version: Sequence[str] = (),
        null_is_key: bool = False,
        watched: Sequence[str] = (),
        settle: bool = False,
    ):
        self._keys, self._watched = keys, watched
        join_keys = _identity(keys, () if null_is_key else version)
        can_match = _is_matchable(keys, version, null_is_key)
        row_struct = struct(*columns(target.columns)).alias("_new")
        self._changes = LookupTable(
            source.where(can_match), join_keys, carry=[row_struct]
        )
        self._replaces = F.col("_new").isNotNull()
        if version:
            self._replaces &= composite_key(
                [F.col("_new")[name] for name in version]
            ) > composite_key(version)

        self._untouched = self.settled = None
        self._stays_in_place = self._changes.is_small
        if prefiltered := self._changes.sift(target):
            candidates_df, self._untouched = prefiltered
            target = materialize(candidates_df)
            if settle:
                self.settled, target, source = _resolve_without_join(
                    target, source, keys, version, null_is_key
                )
                self._changes = LookupTable(source, join_keys, carry=[row_struct])

        self._target = target
        existing_df = target
        self._hot_keys = None
        if watched:
            required_cols = dict.fromkeys([*keys, *version, *watched])
            new_values = struct(
                *[F.col("_new")[name].alias(name) for name in required_cols]
            ).alias("_new")
            # Hot keys are not known yet, so rely on AQE to handle skew in this join of only a few columns.
            matched_df = self._changes.join(target, hot_keys=target.limit(0))
            existing_df = self._matched = materialize(
                matched_df.select(*columns(required_cols), new_values)
            )
        elif self._changes.is_small:
            existing_df = self._changes.join(target, "semi")

        key = composite_key(join_keys).alias("_identity")
        incoming_df = source.where(can_match).select(key, row_struct)
        if self._changes.is_small:
            unmatched_df = incoming_df.join(
                broadcast(existing_df.select(key).distinct()), "_identity", "anti"
            )
        else:
            key_names = [*keys, *(() if null_is_key else version)]
            key_counts = existing_df.groupBy(key).agg(count("*").alias("_rows"))
            is_new = F.col("_rows").isNull()
            is_hot = F.col("_rows") >= HOT_KEY_MIN_ROWS
            if prefiltered:
                # Keys alone distinguish updates from inserts, so only updates are joined with the target.
                key_stats = materialize(key_counts)
                existing_keys = LookupTable(
                    key_stats.select("_identity.*").toDF(*key_names), join_keys
                )
                updates_df, inserts_df = existing_keys.split(source.where(can_match))
                self._changes = LookupTable(updates_df, join_keys, carry=[row_struct])
                unmatched_df = inserts_df.select(row_struct)
            else:
                key_stats = materialize(
                    key_counts.join(incoming_df, "_identity", "full").where(
                        is_new | is_hot
                    )
                )
                unmatched_df = key_stats.where(is_new)
            hot_keys_df = (
                key_stats.where(is_hot).orderBy(desc("_rows")).limit(HOT_KEY_DIVISOR)
            )
            self._hot_keys = hot_keys_df.select("_identity.*").toDF(*key_names)
        self.inserted = unmatched_df.select("_new.*").unionByName(
            source.where(~can_match)
        )

    def existing(
        self, preserve: Sequence[str] = (), clustered_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the target rows with updates applied to those that match."""
        update_cols = [
            name
            for name in self._target.columns
            if name not in (*self._keys, *preserve)
        ]
        assignments = {
            name: when(self._replaces, F.col("_new")[name]).otherwise(column(name))
            for name in update_cols
        }
        updated_df = (
            self._changes.join(self._target, "left", self._hot_keys)
            .withColumns(assignments)
            .drop("_new")
        )
        clustered_df = (
            updated_df
            if self._stays_in_place
            else cluster_for_write(updated_df, clustered_by)
        )
        return (
            clustered_df
            if self._untouched is None
            else self._untouched.unionByName(clustered_df)
        )

    def removed(self) -> DataFrame:
        """Return the watched columns of updated rows, with their values before the update."""
        return self._matched.where(self._replaces).select(*columns(self._watched))

    def added(self) -> DataFrame:
        """Return the watched columns of updated and inserted rows, with their new values."""
        updates_df = self._matched.where(self._replaces).select("_new.*")
        return updates_df.select(*columns(self._watched)).union(
            self.inserted.select(*columns(self._watched))
        )


def repeated_keys(
    source: DataFrame, keys: Sequence[str], null_is_key: bool = False
) -> DataFrame:
    """Return duplicate source keys, for which multiple source rows would match the same target rows."""
    return find_duplicate_keys(
        source if null_is_key else source.where(_has_non_null_keys(keys)),
        keys,
        "_copies",
    ).drop("_copies")


def key_range_partition(
    key: str, min_width: int = 1 << 20, resolution: int = 256
) -> Column:
    """Derive a stable range partition number from an integer key, so a row never changes partition.

    Adjacent keys share a range, so changes to recent records touch few partitions. Each range spans
    `min_width` keys plus 1/`resolution` of the keys below it, which gives a small table a few partitions
    and the largest tables a few thousand.
    """
    magnitude = F.abs(coalesce(column(key), lit(0)).cast("double")) / (
        min_width * resolution
    )
    return floor(log1p(magnitude) * resolution).cast("int")


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version: Sequence[str], flag: str | None = None
) -> DataFrame:
    """Deduplicate to the highest version of each key. Keys containing a null keep one row per version.

    If `flag` is set, add a boolean column of that name indicating whether the key had multiple versions.
    """
    dedup_keys = _identity(keys, version)
    if version and not flag:
        # Like the aggregate, this shuffles one row per key per task, but it also lets Spark prune unused columns.
        window = Window.partitionBy(*dedup_keys).orderBy(
            *[col.desc() for col in columns(version)]
        )
        return (
            df.withColumn("_place", row_number().over(window))
            .where("_place = 1")
            .drop("_place")
        )
    version_struct = struct(*columns(version))
    latest_df = df.groupBy(*dedup_keys).agg(
        max_by(struct(*columns(df.columns)), version_struct).alias("_row"),
        (F.min(version_struct) != F.max(version_struct)).alias("_several"),
    )
    return latest_df.select(
        "_row.*", *([F.col("_several").alias(flag)] if flag else [])
    )


def union_history(
    current: DataFrame,
    history: DataFrame,
    exclusions: Exclusions,
    history_exclusions: Exclusions,
) -> DataFrame:
    """Union both tables, applying `exclusions` to all rows and `history_exclusions` (superseded values) to history."""
    return exclude_values(
        current.unionByName(exclude_values(history, history_exclusions)), exclusions
    )


def union_history_sql(
    current: str,
    history: str,
    shown: Sequence[str],
    exclusions: Exclusions,
    history_exclusions: Exclusions,
) -> str:
    """Build view SQL equivalent to `union_history` on two stored tables, selecting the `shown` SQL expressions."""
    select = f"SELECT {', '.join(shown)}"
    return f"""
        {select} FROM {current} WHERE {exclusion_sql(exclusions)}
        UNION ALL
        {select} FROM {history} WHERE {exclusion_sql(exclusions)} AND {exclusion_sql(history_exclusions)}"""


def _resolve_without_join(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    null_is_key: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the merged rows that need no join, followed by the target and source rows that still need one.

    When a key is unique in the target, a full-row merge keeps either the target row or the source row. Keys and
    versions determine which, so only those columns are shuffled. The source row is usually the one kept, so rows
    are filtered using the smaller set of keys for which it is not.
    """
    null_key_version = () if null_is_key else version
    join_keys = _identity(keys, null_key_version)
    key = composite_key(join_keys).alias("_identity")
    target_version = composite_key([F.max(col) for col in columns(version)])
    target_keys = target.groupBy(key).agg(
        count("*").alias("_rows"), target_version.alias("_old")
    )
    source_keys = source.where(_is_matchable(keys, version, null_is_key)).select(
        key, composite_key(version).alias("_new")
    )
    joined_df = target_keys.join(
        source_keys.hint("merge"), "_identity", "left"
    ).withColumn("_matches", F.col("_new").isNotNull())

    is_matched = F.col("_matches")
    is_unique = F.col("_rows") == 1
    is_newer = F.col("_new") > F.col("_old") if version else lit(True)
    exceptions_df = materialize(
        joined_df.where(~(is_matched & is_unique & is_newer)).drop("_old", "_new")
    )
    unchanged_keys, excluded_source_keys, duplicate_keys = (
        LookupTable(
            exceptions_df.where(condition)
            .select("_identity.*")
            .toDF(*keys, *null_key_version),
            join_keys,
        )
        for condition in (~is_matched | is_unique, is_matched, is_matched & ~is_unique)
    )
    (unchanged_df, _), (_, upserts_df) = unchanged_keys.split(
        target
    ), excluded_source_keys.split(source)
    return (
        unchanged_df.unionByName(upserts_df),
        materialize(duplicate_keys.split(target)[0]),
        materialize(duplicate_keys.split(source)[0]),
    )


def _identity(keys: Sequence[str], version: Sequence[str]) -> list[Column]:
    """Return the columns that identify a row: the key, plus the version if a null makes the key unmatchable."""
    return columns(keys) + [
        when(~_has_non_null_keys(keys), column(name)) for name in version
    ]


def _is_matchable(
    keys: Sequence[str], version: Sequence[str], null_is_key: bool
) -> Column:
    return lit(True) if null_is_key or version else _has_non_null_keys(keys)


def _has_non_null_keys(keys: Sequence[str]) -> Column:
    return all_of(column(key).isNotNull() for key in keys)
