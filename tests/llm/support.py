"""Helpers for building small synthetic test corpora."""

from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.plans import load_equivalent_sql
from tests.support import assert_same_rows, make_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row id key lane count size rank lot spans cut found gap c x length prefix n sha first_id component ends segment "
    "before place shard slot toxicity n_words removed kept ids a.b"
).split()


def generate_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(
        partitions, "doc_id"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    result_df = query(spark, data_dir)
    expected = connection.sql(load_equivalent_sql(query))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
