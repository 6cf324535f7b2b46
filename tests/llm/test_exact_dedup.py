import pytest

from tallyhouse.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    find_duplicate_candidates,
)
from tallyhouse.llm.queries import exact_copy_groups
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from tallyhouse.runtime.session import temporary_settings
from tests.llm.support import assert_matches_sql, documents, with_conflicting_columns
from tests.support import assert_same_rows

LONG_TEXT = "long " * 400_000
EDGE_CASE_ROWS = [
    (5, "a  b"),
    (3, "a\n\tb"),
    (4, " a b"),
    (6, "A b"),
    (7, None),
    (8, ""),
    (9, LONG_TEXT + "x"),
    (10, LONG_TEXT + "y"),
    (11, LONG_TEXT + "x"),
    (12, "twice"),
    (12, "twice"),
    (None, "a b"),
]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, exact_copy_groups, sample_dir)


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_edge_case_rows(spark, broadcast_limit):
    expected = [
        (3, 3, 2, True),
        (5, 3, 2, False),
        (4, 4, 1, True),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (9, 9, 2, True),
        (11, 9, 2, False),
        (10, 10, 1, True),
        (12, 12, 1, True),
        (None, None, 1, True),
    ]
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: str(broadcast_limit)}):
        assert_same_rows(
            find_duplicate_groups(
                with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
            ),
            expected,
        )


def test_deduplication_preserves_other_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "length"),
        [(doc_id, "length") for doc_id in (3, 4, 6, 7, 9, 10, 12, None)],
    )


def test_duplicate_candidates_require_matching_length_and_prefix(spark):
    docs_df = documents(spark, enumerate(["abcd", "abce", "xbcd", "abcde"]))
    assert_same_rows(find_duplicate_candidates(docs_df, prefix_chars=2), [(0,), (1,)])


def test_skewed_duplicate_group(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', string(id)) AS text"
    )
    assert_same_rows(
        find_duplicate_groups(docs_df)
        .where("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count(),
        [(1, 10_000, 10_000)],
    )


def test_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()
