from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.operators import duplicates
from tallyhouse.plans.quality import repeats
from tallyhouse.sources.tables import save_table
from tests.support import assert_same_rows, make_df, rows_of, query_duckdb

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "A", "a "]),
        st.sampled_from([None, 1.0, float("nan")]),
    )
)


@settings(max_examples=8, deadline=None, database=None)
@given(rows_strategy, st.integers(1, 3))
def test_union_of_distinct_and_surplus_rows_equals_input(spark, rows, chunk_rows):
    df = make_df(spark, "`the.text` string, count double", rows * 2)
    assert_same_rows(
        duplicates.distinct_rows(df).union(duplicates.surplus_rows(df, chunk_rows)),
        rows * 2,
    )


def test_duplicates_of_one_row_are_spread_across_partitions(spark):
    surplus_df = duplicates.surplus_rows(
        spark.range(10_001).select(lit("same").alias("text")), chunk_rows=100
    )
    rows_per_partition = Counter(rows_of(surplus_df.select(spark_partition_id())))
    assert (
        rows_per_partition.total() == 10_000
        and max(rows_per_partition.values()) < 3_000
    )


def test_rejects_count_column_name_collision(spark):
    df = make_df(spark, "copies int", [(1,), (1,), (2,)])
    with pytest.raises(ValueError, match="copies"):
        duplicates.find_duplicate_rows(df)
    assert_same_rows(duplicates.find_duplicate_rows(df, count="n"), [(1, 2)])


def test_duplicate_audit_discovers_tables_in_given_database(spark, database):
    long_blob = b"x" * 100
    contents = [long_blob, long_blob, long_blob, long_blob + b"y", b"", None, None]
    save_table(make_df(spark, "content binary", zip(contents)), f"{database}.blobs")
    save_table(spark.range(0), f"{database}.nothing")
    audit_df = repeats.duplicate_audit(spark, "", database)
    assert_same_rows(audit_df, [("blobs", 1, 7, 4, 2, 3), ("nothing", 1, 0, 0, 0, 0)])


def test_key_profile_distinct_estimates_are_within_five_percent(spark, data_dir):
    profile = rows_of(repeats.approx_key_profile(spark, data_dir))
    assert len({row[:2] for row in profile}) == 31
    for table, column, row_count, null_count, approx_distinct in profile:
        counts_sql = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        [(expected_row_count, non_null_count, exact_distinct)] = query_duckdb(
            data_dir, counts_sql
        )
        assert (row_count, null_count) == (
            expected_row_count,
            expected_row_count - non_null_count,
        )
        assert (
            abs(approx_distinct - exact_distinct) <= 0.05 * exact_distinct
            and approx_distinct <= non_null_count
        )
