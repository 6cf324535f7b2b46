"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full hashes.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Null text is
treated as empty, and texts are never truncated. Rows that share an id count as one document (see
`deduplicate_by_id`), and a row with a null id is never a duplicate. Empty input produces an empty result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    assign_group_representatives,
    select_doc_texts,
    deduplicate_by_id,
    settle,
    collapse_whitespace,
)
from tallyhouse.llm.id_sets import IdSet

PREFIX_CHARS = 256


def find_duplicate_groups(
    docs: DataFrame, carry: Sequence[Column] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the pass-through `carry` columns for each document.

    `keep_id` is the smallest id among documents with the same text.
    """
    docs = deduplicate_by_id(docs)
    projected = docs.select("doc_id", struct(*carry).alias("carried"))
    grouped = projected.join(_group_by_text_hash(docs, prefix_chars), "doc_id", "left")
    keep_id = coalesce("first_id", "doc_id")
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "carried.*",
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate documents by text, keeping the smallest id in each group. All columns are preserved."""
    docs = deduplicate_by_id(docs)
    return IdSet(
        _group_by_text_hash(docs, prefix_chars).where("doc_id <> first_id")
    ).drop(docs)


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the whitespace-normalized text, used for the final comparison."""
    return sha2(collapse_whitespace(text), 256)


def find_duplicate_candidates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the ids of documents that share both their length and prefix hash with another document."""
    normalized = select_doc_texts(docs).withColumn(
        "text", collapse_whitespace(col("text"))
    )
    prefix_hash = xxhash64(substring("text", 1, prefix_chars))
    candidates = normalized.select(
        "doc_id", octet_length("text").alias("length"), prefix_hash.alias("prefix")
    )
    for key_cols in (["length"], ["length", "prefix"]):
        candidates = settle(candidates)
        # Anti-join the singletons by id to avoid joining on the grouping key, which may be heavily skewed.
        singletons = (
            candidates.groupBy(*key_cols)
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n"))
            .where("n = 1")
        )
        candidates = candidates.join(singletons.select("doc_id"), "doc_id", "anti")
    return candidates.select("doc_id")


def _group_by_text_hash(docs: DataFrame, prefix_chars: int) -> DataFrame:
    candidate_ids = IdSet(find_duplicate_candidates(docs, prefix_chars))
    texts = select_doc_texts(docs)
    # If the ids are too large to broadcast, filtering first would shuffle every text, so hashing first is cheaper.
    hashes = (
        _compute_full_hashes(candidate_ids.keep(texts))
        if candidate_ids.is_small
        else candidate_ids.keep(_compute_full_hashes(texts))
    )
    return assign_group_representatives(hashes, "sha")


def _compute_full_hashes(texts: DataFrame) -> DataFrame:
    return settle(texts.select("doc_id", unhex(text_digest(col("text"))).alias("sha")))
