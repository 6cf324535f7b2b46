"""Distributed connected components for graphs that may not fit on a single machine."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tallyhouse.llm.corpus import settle
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_BLOCK = 500_000
_EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(
    edges_df: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each `node` to the smallest id in its `component`, given an edge list with two id columns.

    The smallest node of each component has no row of its own. Each iteration contracts blocks of about `block_links`
    edges into stars rooted at their smallest ids, then repoints each edge to its grandparent (pointer jumping). Edges
    are hash-partitioned into blocks by their larger endpoint, so a very large component does not cause skew.
    """
    current_df = settle(
        edges_df.toDF("node", "parent").mapInArrow(
            lambda batches: map(_contract_to_stars, batches), _EDGE_SCHEMA
        )
    )
    while True:
        block_id = pmod(
            xxhash64("node"), lit(max(1, ceil(current_df.count() / block_links)))
        )
        blocks = current_df.withColumn("block", block_id).groupBy("block")
        stars_df = settle(
            blocks.applyInArrow(
                lambda group: pa.table(_contract_to_stars(group)), _EDGE_SCHEMA
            )
        )
        if _are_stars_disjoint(stars_df):
            return stars_df.toDF("node", "component")
        grandparents_df = settle(
            stars_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        compressed_df = stars_df.join(grandparents_df, "parent", "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        current_df = settle(compressed_df)


def _are_stars_disjoint(stars_df: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge."""
    endpoints_df = stars_df.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return not degrees_df.where("is_child = 1 AND edges > 1").count()


def _contract_to_stars(edges: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        np.append(edges["node"].to_numpy(), edges["parent"].to_numpy()),
        return_inverse=True,
    )
    roots = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = ids[roots] != ids
    return pa.record_batch({"node": ids[is_child], "parent": ids[roots[is_child]]})
