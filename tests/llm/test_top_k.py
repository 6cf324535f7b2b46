from math import inf, nan

import numpy as np
import pytest

from tallyhouse.llm.queries import nearest_embeddings
from tallyhouse.llm.top_k import prune_candidates, quantize, top_inner_products
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, nearest_embeddings, sample_dir)


@pytest.mark.parametrize("largest", [1, 200, 870, 10**5, 10**8])
def test_matches_brute_force_across_tiles_with_ties(spark, largest):
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (150, 11))
    vectors[::3] = vectors[0]
    df = make_df(
        spark, "vec_id bigint, vector array<bigint>", enumerate(vectors.tolist())
    )
    expected = []
    for query_id, scores in enumerate((vectors @ vectors.T).tolist()):
        neighbors = sorted(
            (-score, neighbor_id)
            for neighbor_id, score in enumerate(scores)
            if neighbor_id != query_id
        )[:4]
        expected += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(neighbors, 1)
        ]
    assert_same_rows(
        top_inner_products(df, df, 4, block_dimensions=3, block_values=500), expected
    )


@pytest.mark.parametrize("large", [2895, 4097, 67_108_863, 94_906_267])
def test_distinguishes_adjacent_scores_at_dtype_precision_limits(spark, large):
    df = make_df(
        spark,
        "vec_id bigint, vector array<bigint>",
        [(n, [large, n]) for n in range(1, 40)],
    )
    neighbors_df = top_inner_products(df.where("vec_id = 1"), df, 2, block_dimensions=1)
    assert_same_rows(
        neighbors_df, [(1, 1, 39, large**2 + 39), (1, 2, 38, large**2 + 38)]
    )


def test_prunes_most_candidates_before_scanning_all_dimensions():
    column_vectors = np.random.default_rng(1).integers(-50, 50, (64, 5000))
    remaining_candidates, _ = prune_candidates(
        column_vectors[:, 0], column_vectors, (column_vectors**2).sum(axis=0), 5, 16
    )
    assert 5 <= len(remaining_candidates) < 100


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [None, [1.0, None], [nan, 1.0], [inf, 0.0], [3e38, 0.0]]
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (None, [1.0, 1.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors = quantize(with_conflicting_columns(make_df(spark, EMBEDDING_SCHEMA, rows)))
    assert_same_rows(vectors, [(1, [256, -1]), (2, [128]), (3, [])])
    assert_same_rows(
        top_inner_products(vectors.where("vec_id = 1"), vectors, 5),
        [(1, 1, 2, 32768), (1, 2, 3, 0)],
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    nonempty_df, empty_df = (
        quantize(make_df(spark, EMBEDDING_SCHEMA, rows)) for rows in ([(1, [1.0])], [])
    )
    assert not any(
        top_inner_products(*inputs, 5).count()
        for inputs in (
            (nonempty_df, empty_df),
            (empty_df, nonempty_df),
            (empty_df, empty_df),
        )
    )
