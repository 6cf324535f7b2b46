"""Exact top-k inner product search using branch and bound on a dimension-major layout.

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is one group of a Spark cogroup.
Within a tile, candidates are stored in dimension-major order. Each query accumulates scores one block of dimensions at
a time, starting with its largest-magnitude components. By the Cauchy-Schwarz inequality, the remainder of a score is at
most the product of the two residual norms, so candidates that can no longer reach the top k are pruned and the rest
are compacted.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from tallyhouse.llm.corpus import deduplicate_by_id
from tallyhouse.llm.words import concat_ranges
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

QUANTIZATION_SCALE = 256
BLOCK_DIMENSIONS = 16

# Approximate number of vector components per query or candidate block.
BLOCK_VALUES = 1 << 22

_MAX_SQUARED_NORM = 2.0**61
_MIN_BLOCK_QUERIES = 64

# Widen each bound enough to cover the single-precision rounding error of its square roots.
_ROUNDING_MARGIN = 1 + 1e-6

# Gathering the remaining candidates is cheaper than scanning whole dimensions only once a tile is down to this fraction.
_COMPACTION_THRESHOLD = 0.2


def quantize(embeddings_df: DataFrame, scale: int = QUANTIZATION_SCALE) -> DataFrame:
    """Return `vec_id` and an integer `vector` holding floor(scale * x) for each component x of `embedding`.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm so large that a score could
    overflow 64 bits. Rows that share an id are deduplicated (see `deduplicate_by_id`).
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = deduplicate_by_id(embeddings_df, "vec_id").select(
        col("vec_id").cast("bigint"), scaled.alias("scaled")
    )
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.where(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.select(
        "vec_id", transform("scaled", lambda x: floor(x)).alias("vector")
    )


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    block_dimensions: int = BLOCK_DIMENSIONS,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for up to `k` highest-scoring candidates per query.

    Both inputs must be in the format returned by `quantize`. A candidate with the same id as the query is excluded,
    ties go to the smaller id, and shorter vectors are zero-padded. If either input is empty, so is the result.
    """
    (num_queries, query_dim), (num_candidates, dim) = (
        df.agg(count("*"), coalesce(F.max(size("vector")), lit(0))).first()
        for df in (queries_df, candidates_df)
    )
    dim = max(query_dim, dim, 1)
    grid_cols = max(1, ceil(num_candidates * dim / block_values))
    num_cores = queries_df.sparkSession.sparkContext.defaultParallelism
    grid_rows = max(
        1,
        ceil(num_queries * dim / block_values),
        min(num_cores // grid_cols, num_queries // _MIN_BLOCK_QUERIES),
    )

    def assign_tiles(
        df: DataFrame,
        num_blocks: int,
        block_stride: int,
        num_replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        first_tile = pmod(xxhash64("vec_id"), lit(num_blocks)) * block_stride
        tile_ids = sequence(
            first_tile,
            first_tile + (num_replicas - 1) * replica_stride,
            lit(replica_stride),
        )
        return df.select("vec_id", "vector", explode(tile_ids).alias("tile"))

    query_tiles = assign_tiles(queries_df, grid_rows, grid_cols, grid_cols, 1).groupBy(
        "tile"
    )
    tile_top_k_df = query_tiles.cogroup(
        assign_tiles(candidates_df, grid_cols, 1, grid_rows, grid_cols).groupBy("tile")
    ).applyInArrow(
        lambda queries, candidates: _search_tile(
            queries, candidates, k, dim, block_dimensions
        ),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def prune_candidates(
    query: np.ndarray,
    candidate_matrix: np.ndarray,
    squared_norms: np.ndarray,
    k: int,
    block_dimensions: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune candidates that cannot reach the top `k` and return the indices and full scores of the rest.

    `candidate_matrix` has one row per dimension, and `squared_norms` holds the squared norm of each column. All arrays
    must hold integer values in a dtype that keeps the arithmetic exact (see `choose_exact_dtype`).
    """
    remaining_dims = np.argsort(-np.abs(query))
    active_indices, scores, threshold = (
        np.arange(len(squared_norms)),
        np.zeros_like(squared_norms),
        -np.inf,
    )
    while len(remaining_dims):
        dims = remaining_dims[:block_dimensions]
        remaining_dims = remaining_dims[block_dimensions:]
        block = _block(candidate_matrix, dims, active_indices)
        scores, squared_norms = scores + query[
            dims
        ] @ block, squared_norms - _squared_norms(block)
        if len(remaining_dims) and len(active_indices) > k:
            # Fully score the current top k; their minimum is a lower bound on the final k-th best score.
            top_indices = np.argpartition(scores, -k)[-k:]
            query_residual = query[remaining_dims]
            threshold = max(
                threshold,
                (
                    scores[top_indices]
                    + query_residual
                    @ candidate_matrix[
                        np.ix_(remaining_dims, active_indices[top_indices])
                    ]
                ).min(),
            )
            residual_bound = np.ceil(
                np.sqrt(squared_norms)
                * (sqrt(query_residual @ query_residual) * _ROUNDING_MARGIN)
            ).astype(scores.dtype)
            keep_mask = scores + residual_bound >= threshold
            if (
                np.count_nonzero(keep_mask)
                <= _COMPACTION_THRESHOLD * candidate_matrix.shape[1]
            ):
                active_indices, scores, squared_norms = (
                    values.compress(keep_mask)
                    for values in (active_indices, scores, squared_norms)
                )
    return active_indices, scores


def choose_exact_dtype(max_squared_norm: int) -> type[np.number]:
    """Return the fastest dtype that represents every partial score and bound exactly.

    None of these values is much larger than `max_squared_norm`.
    """
    return next(
        (
            dtype
            for dtype in (np.float32, np.float64)
            if max_squared_norm < 2 ** np.finfo(dtype).nmant
        ),
        np.int64,
    )


def _block(
    matrix: np.ndarray, dims: np.ndarray, active_indices: np.ndarray
) -> np.ndarray:
    if len(active_indices) == matrix.shape[1]:
        return matrix[dims]
    return matrix.take(np.add.outer(dims * matrix.shape[1], active_indices))


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("dn,dn->n", matrix, matrix)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, dim: int, block_dimensions: int
) -> pa.Table:
    candidate_ids, candidate_matrix = candidates[
        "vec_id"
    ].to_numpy(), _to_dimension_major(candidates["vector"], dim)
    query_matrix, squared_norms = _to_dimension_major(
        queries["vector"], dim
    ), _squared_norms(candidate_matrix)
    dtype = choose_exact_dtype(
        np.append(squared_norms, _squared_norms(query_matrix)).max(initial=0)
    )
    query_matrix, candidate_matrix, squared_norms = (
        values.astype(dtype)
        for values in (query_matrix, candidate_matrix, squared_norms)
    )
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(queries["vec_id"].to_numpy(), query_matrix.T):
        active_indices, scores = prune_candidates(
            query, candidate_matrix, squared_norms, k + 1, block_dimensions
        )
        if len(active_indices) > k:
            top_indices = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1])
            active_indices = active_indices[top_indices]
            scores = scores[top_indices]
        order = np.lexsort((candidate_ids[active_indices], -scores))
        top_k = order[candidate_ids[active_indices[order]] != query_id][:k]
        results.append(
            np.stack(
                [
                    np.full(len(top_k), query_id),
                    candidate_ids[active_indices[top_k]],
                    scores[top_k].astype(np.int64),
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_dimension_major(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((dim, len(lengths)), np.int64)
    matrix[concat_ranges(lengths), np.repeat(np.arange(len(lengths)), lengths)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
