from random import Random

import pytest

from tallyhouse.llm.id_sets import IdSet
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING, fits_broadcast
from tallyhouse.runtime.session import temporary_settings
from tests.support import assert_same_rows, get_executed_plan, make_df

BOUNDARY_IDS = [-(2**63), -32769, -32768, -1, 0, 7, 8, 32767, 32768, 2**63 - 1]
MEMBER_IDS_BY_CASE = {
    "none": [],
    "scattered": BOUNDARY_IDS,
    "dense": BOUNDARY_IDS + Random(0).sample(range(-2000, 2000), 2000),
}


@pytest.mark.parametrize("limit", [1 << 20, 0])
@pytest.mark.parametrize("kind", MEMBER_IDS_BY_CASE)
def test_all_representations_filter_the_same_rows(spark, kind, limit):
    member_ids = set(MEMBER_IDS_BY_CASE[kind])
    rows = [
        (doc_id, "a", "b")
        for doc_id in (
            *BOUNDARY_IDS,
            1 - 2**63,
            2**63 - 2,
            2**40,
            None,
            *range(-2100, 2100),
        )
    ]
    docs_df = make_df(spark, "doc_id bigint, block string, bitmap string", rows)
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        id_set = IdSet(
            make_df(spark, "doc_id bigint", zip([*MEMBER_IDS_BY_CASE[kind], None]))
        )
        assert_same_rows(
            id_set.keep(docs_df), [row for row in rows if row[0] in member_ids]
        )
        assert_same_rows(
            id_set.drop(docs_df), [row for row in rows if row[0] not in member_ids]
        )


def test_avoids_shuffling_documents_when_id_rows_exceed_broadcast_limit(spark):
    docs_df = spark.range(600_000).selectExpr("id AS doc_id", "string(id) AS text")
    ids_df = docs_df.where("doc_id % 3 = 0").select("doc_id")
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: str(100_000)}):
        assert not fits_broadcast(ids_df)
        filtered_df = IdSet(ids_df).drop(docs_df)
        assert "hashpartitioning(doc_id" not in get_executed_plan(
            filtered_df
        ) and "BroadcastHashJoin" in get_executed_plan(filtered_df)
        assert_same_rows(
            filtered_df.selectExpr("doc_id % 3 AS rest").groupBy("rest").count(),
            [(1, 200_000), (2, 200_000)],
        )


def test_sparse_ids_are_not_expanded_into_bitmaps(spark):
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: str(100_000)}):
        assert IdSet(spark.range(2000).selectExpr("xxhash64(id) AS doc_id")).is_small
