"""Referential integrity checks between fact tables and their dimensions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import column, columns


class Relationship(NamedTuple):
    fact_table: str
    fact_column: str
    dimension: str
    dimension_column: str


RELATIONSHIP_COLUMNS = ["fact_table", "fact_column", "dimension"]


def compute_key_usage(
    tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]
) -> DataFrame:
    """Return the fact `row_count` per relationship and `key`, and whether the dimension has the key (`listed`).

    Keys from both sides are included, cast to string, and every relationship has a row for the null key. Each table
    is scanned once regardless of how many relationships it has. Keys are pre-aggregated before the shuffle, so hot
    keys do not cause skew.
    """

    def count_keys(
        table: str, key_by_relationship: Mapping[Relationship, str], is_dimension: bool
    ) -> DataFrame:
        keys = list(dict.fromkeys(key_by_relationship.values()))
        grouped = tables[table].groupingSets(
            [[column(key)] for key in keys], *columns(keys)
        )
        usage_structs = [
            struct(
                *[
                    lit(value).alias(name)
                    for value, name in zip(relationship, RELATIONSHIP_COLUMNS)
                ],
                column(key).cast("string").alias("key"),
                (grouping(column(key)) == 0).alias("applies"),
            )
            for relationship, key in key_by_relationship.items()
        ]
        counts_df = grouped.agg(
            count("*").alias("_rows"), array(*usage_structs).alias("_uses")
        )
        row_count = (lit(0) if is_dimension else col("_rows")).alias("row_count")
        in_dimension = lit(is_dimension).alias("listed")
        return (
            counts_df.select(inline("_uses"), row_count, in_dimension)
            .where("applies")
            .drop("applies")
        )

    count_dfs = [
        count_keys(
            table,
            {rel: rel.fact_column for rel in relationships if rel.fact_table == table},
            False,
        )
        for table in dict.fromkeys(rel.fact_table for rel in relationships)
    ] + [
        count_keys(
            table,
            {
                rel: rel.dimension_column
                for rel in relationships
                if rel.dimension == table
            },
            True,
        )
        for table in dict.fromkeys(rel.dimension for rel in relationships)
    ]
    null_keys = [struct(*map(lit, (*rel[:3], None, 0, False))) for rel in relationships]
    count_dfs.append(
        count_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(inline(array(*null_keys)))
    )
    grouped_usage = reduce(DataFrame.union, count_dfs).groupBy(
        *RELATIONSHIP_COLUMNS, "key"
    )
    return grouped_usage.agg(
        F.sum("row_count").alias("row_count"), F.max("listed").alias("listed")
    )


def orphan_keys(usage_df: DataFrame) -> DataFrame:
    """Return the non-null fact keys that are missing from their dimension."""
    return usage_df.where("key IS NOT NULL AND NOT listed").drop("listed")


def summarize_key_usage(usage_df: DataFrame) -> DataFrame:
    """Count null, matched and orphan fact rows, orphan keys and unused dimension keys per relationship."""
    row_count = col("row_count")
    has_key = col("key").isNotNull()
    in_dimension = col("listed")
    conditions = {
        "null_rows": ~has_key,
        "matched_rows": has_key & in_dimension,
        "orphan_rows": has_key & ~in_dimension,
    }
    return usage_df.groupBy(*RELATIONSHIP_COLUMNS).agg(
        F.sum(row_count).alias("row_count"),
        *[
            F.sum(when(condition, row_count).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ],
        count_if(has_key & ~in_dimension).alias("orphan_keys"),
        count_if(has_key & (row_count == 0)).alias("unused_keys"),
    )
