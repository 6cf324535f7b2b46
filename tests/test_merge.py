from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.operators.merge import key_range_partition, get_latest_versions, upsert
from tallyhouse.runtime.session import temporary_settings
from tests.support import NO_BROADCAST, assert_same_rows, evaluate, make_df, rows_of

SIMPLE_SCHEMA = "`the.key` int, `the.value` string"
TARGET_ROWS = [(1, "old"), (1, "old too"), (2, "keep"), (3, "blanked"), (None, "stays")]
SOURCE_ROWS = [(1, "new"), (3, None), (4, "inserted"), (None, "no key")]

VERSIONED_SCHEMA = "a int, b int, version int, value int"
key_part_strategy = st.sampled_from([None, 1, 2])

parametrize_join_strategy = pytest.mark.parametrize(
    "join_settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"]
)


@parametrize_join_strategy
@pytest.mark.parametrize(
    ("null_is_key", "unmatched"), [(False, [(None, "stays")]), (True, [])]
)
def test_upsert(spark, join_settings, null_is_key, unmatched):
    with temporary_settings(spark, join_settings):
        merged_df = upsert(
            make_df(spark, SIMPLE_SCHEMA, TARGET_ROWS),
            make_df(spark, SIMPLE_SCHEMA, SOURCE_ROWS),
            ["the.key"],
            null_is_key=null_is_key,
        )
        assert_same_rows(merged_df, [(1, "new"), (2, "keep"), *SOURCE_ROWS, *unmatched])


def test_preserved_columns_keep_target_values(spark):
    merged_df = upsert(
        make_df(spark, SIMPLE_SCHEMA, TARGET_ROWS),
        make_df(spark, SIMPLE_SCHEMA, SOURCE_ROWS),
        ["the.key"],
        preserve=["the.value"],
    )
    assert_same_rows(merged_df, TARGET_ROWS + SOURCE_ROWS[2:])


@parametrize_join_strategy
@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(st.tuples(key_part_strategy, key_part_strategy), min_size=8, max_size=20),
    st.randoms(),
)
def test_versioned_upsert_handles_out_of_order_and_duplicate_changes(
    spark, join_settings, keys, rng
):
    initial_rows = [
        (1, 1, None, 0),
        (1, 1, None, 0),
        (None, 1, None, 0),
        (None, None, None, 0),
        (9, 9, None, 0),
    ]
    changes = [(*key, version, version * 10) for version, key in enumerate(keys)]
    expected = list(initial_rows)
    for change in changes:
        matched_indices = [
            index
            for index, row in enumerate(expected)
            if row[:2] == change[:2] and None not in change[:2]
        ]
        expected = [
            change if index in matched_indices else row
            for index, row in enumerate(expected)
        ] + [change] * (not matched_indices)

    change_events = rng.sample(changes * 2, 2 * len(changes))
    target_rows = initial_rows
    with temporary_settings(spark, join_settings):
        for batch in (change_events[::3], change_events[1::3], change_events[2::3]):
            latest_df = get_latest_versions(
                make_df(spark, VERSIONED_SCHEMA, batch), ["a", "b"], ["version"]
            )
            target_rows = rows_of(
                upsert(
                    make_df(spark, VERSIONED_SCHEMA, target_rows),
                    latest_df,
                    ["a", "b"],
                    version=["version"],
                )
            )
    assert_same_rows(target_rows, expected)


def test_key_range_partition_colocates_nearby_keys_and_bounds_partition_count(spark):
    keys = [
        None,
        0,
        1_000_000,
        2_000_000,
        3 * 10**12,
        3 * 10**12 + 10**6,
        31 * 10**11,
        -(2**63),
        2**63 - 1,
    ]
    partitions = evaluate(spark, key_range_partition("x"), "bigint", keys)
    assert (
        partitions[:4] == [0, 0, 0, 1]
        and partitions[4] == partitions[5] < partitions[6]
        and max(partitions) < 7000
    )


def test_conform_to_schema_aligns_columns_and_sets_load_timestamp(spark):
    schema = StructType.fromDDL(
        "missing string, `the.key` bigint, loaded timestamp_ntz"
    )
    source_df = make_df(spark, SIMPLE_SCHEMA, [(1, "extra")])
    load_time = datetime(2025, 1, 15, 12)
    conformed_df = conform_to_schema(source_df, schema, "loaded", load_time)
    assert conformed_df.schema.toNullable() == schema and rows_of(conformed_df) == [
        (None, 1, load_time)
    ]
    assert conform_to_schema(source_df, schema, "loaded").first().loaded is not None
    with pytest.raises(ValueError, match="absent"):
        conform_to_schema(source_df, schema, "absent")
