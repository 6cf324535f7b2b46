"""Build each document's word shingle set, sorted by ascending document frequency, with an adaptive-length prefix.

Document frequencies are exact over the whole corpus. A shingle unique to one document cannot contribute to any
intersection, so it counts toward the set size and is then dropped. Most documents have too many unique shingles to be
similar to any other.
"""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import settle, total_text_bytes
from tallyhouse.llm.memory import with_memory_cleanup
from tallyhouse.llm.parcels import RecordShuffler, assign_buckets
from tallyhouse.llm.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    iter_chunks,
    mix64,
    concat_ranges,
    find_runs,
    window_hashes,
)
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_MATCHES = 8
PARITY_WORDS = 4

# Per-shingle cost of verifying a candidate, relative to reading one posting list entry.
_VERIFY_COST = 0.05

_PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, shared array<bigint>, prefix_counts array<bigint>, matches int, "
    "parity array<bigint>, centrality double"
)
_SHINGLE_DTYPES = {"shingle": "<u8", "doc": "<i8", "count": "<i8"}

# Sentinel values for `count`. _FOLLOWS: another record in the same chunk looks up this shingle's count.
# _SIZE: the record's `shingle` field holds the size of the document's shingle set.
_FOLLOWS, _SIZE = 0, -1


def build_shingle_profiles(
    texts_df: DataFrame,
    shingle_length: int,
    threshold: Fraction,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one profile per document, with its `doc_id` and the `size` of its shingle set.

    Documents with enough shared shingles to reach the similarity threshold also get:

    - `digest`: a hash that is identical for identical sets.
    - `shared`: the hashes of the shingles that also occur in other documents, rarest first.
    - `prefix_counts`: the document frequency of each shared shingle in the prefix.
    - `matches`: the number of prefix shingles that a candidate must share.
    - `parity`: a bitmap in which each shared shingle toggles one bit. The Hamming distance between two bitmaps is a
      lower bound on the number of shingles in which the sets differ.
    - `centrality`: a score that is highest for the most representative document in a near-duplicate cluster.
    """
    if shingle_length < 1:
        raise ValueError("a shingle must have a word")
    num_buckets = total_text_bytes(texts_df) // chunk_bytes + 1
    shingle_shuffler = RecordShuffler({**_SHINGLE_DTYPES, "chunk": "<i8"})
    chunk_shuffler = RecordShuffler(_SHINGLE_DTYPES)
    schema = to_arrow_schema(StructType.fromDDL(_PROFILE_SCHEMA))

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            chunk_doc_ids = chunk["doc_id"].to_numpy()
            shingles, row_indices = _hash_distinct_shingles(
                chunk["text"], shingle_length
            )
            counts = np.append(
                _preaggregate_counts(shingles), np.full(len(chunk_doc_ids), _SIZE)
            )
            shingles = np.append(
                shingles,
                np.bincount(row_indices, minlength=len(chunk_doc_ids)).view(np.uint64),
            )
            doc_ids = np.append(chunk_doc_ids[row_indices], chunk_doc_ids)
            # Send only one record per chunk to each shingle's bucket, so that frequent shingles do not cause skew.
            buckets = assign_buckets(
                np.where(counts > 0, shingles, mix64(doc_ids)), num_buckets
            )
            yield shingle_shuffler.send(
                buckets,
                shingle=shingles,
                doc=doc_ids,
                count=counts,
                chunk=chunk_doc_ids[0],
            )

    def aggregate_counts(records: np.ndarray) -> pa.RecordBatch:
        count_indices = np.flatnonzero(records["count"] > 0)
        records["count"][count_indices] = _sum_counts_by_shingle(
            records["shingle"][count_indices], records["count"][count_indices]
        )
        records = records.compress(records["count"] != 1)
        return chunk_shuffler.send(
            records["chunk"], **{name: records[name] for name in _SHINGLE_DTYPES}
        )

    # Sort so that a retried task produces the same chunks.
    sorted_df = texts_df.select(
        "doc_id", col("text").cast("binary")
    ).sortWithinPartitions("doc_id")
    counts_df = shingle_shuffler.receive(
        sorted_df.mapInArrow(
            with_memory_cleanup(emit_shingles), shingle_shuffler.schema
        ),
        aggregate_counts,
        chunk_shuffler.schema,
    )
    profiles_df = chunk_shuffler.receive(
        counts_df,
        lambda records: pa.RecordBatch.from_pylist(
            list(_iter_profiles(records, threshold)), schema
        ),
        _PROFILE_SCHEMA,
    )
    return settle(profiles_df)


def choose_required_matches(doc_freqs: np.ndarray, threshold: Fraction) -> int:
    """Choose how many prefix shingles a candidate must share, given the full set's ascending document frequencies.

    The shortest safe prefix requires one match. Each additional shingle adds a posting list to scan but allows one
    more match to be required, and n posting list entries can yield at most n / m candidates with m matches.
    """
    min_length = _min_prefix_length(len(doc_freqs), threshold)
    num_postings = np.cumsum(doc_freqs[: min_length + MAX_MATCHES - 1] - 1)[
        min_length - 1 :
    ]
    max_candidates = num_postings / np.arange(1, len(num_postings) + 1)
    return (
        int(np.argmin(num_postings + max_candidates * _VERIFY_COST * len(doc_freqs)))
        + 1
    )


def _min_prefix_length(size: int, threshold: Fraction) -> int:
    return size - ceil(threshold * size) + 1


def _hash_distinct_shingles(
    texts: pa.Array, shingle_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and row indices of each text's distinct shingles.

    A text with at least one but fewer than `shingle_length` words forms a single shingle.
    """
    words = TokenizedTexts(
        pa.array([text.lower() for text in texts.to_pylist()], pa.large_binary())
    )
    word_hashes = words.hashes()
    windows = window_hashes(word_hashes, shingle_length)
    for num_words in range(1, shingle_length):
        starts = words.bounds[:-1][words.counts == num_words]
        windows[starts] = window_hashes(
            word_hashes[np.add.outer(starts, np.arange(num_words)).ravel()], num_words
        )[::num_words]
    counts = np.maximum(words.counts - shingle_length + 1, words.counts > 0)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    shingles = windows[words.bounds[row_indices] + concat_ranges(counts)]
    for doc_shingles in np.split(shingles, np.cumsum(counts)):
        doc_shingles.sort()
    distinct_indices, _ = find_runs(shingles, row_indices)
    return shingles[distinct_indices], row_indices[distinct_indices]


def _preaggregate_counts(shingles: np.ndarray) -> np.ndarray:
    order = np.argsort(shingles)
    run_starts, run_lengths = find_runs(shingles[order])
    counts = np.full(len(shingles), _FOLLOWS)
    counts[order[run_starts]] = run_lengths
    return counts


def _sum_counts_by_shingle(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each record, the total count over all records with the same shingle."""
    order = np.argsort(shingles)
    run_starts, run_lengths = find_runs(shingles[order])
    totals = np.empty(len(order), np.int64)
    totals[order] = np.repeat(np.add.reduceat(counts[order], run_starts), run_lengths)
    return totals


def _iter_profiles(records: np.ndarray, threshold: Fraction) -> Iterator[dict]:
    size_records, records = (
        records.compress(mask)
        for mask in (records["count"] == _SIZE, records["count"] != _SIZE)
    )
    order = np.argsort(records["doc"])
    doc_ids = records["doc"][order]
    shingles = records["shingle"][order]
    doc_freqs = _sum_counts_by_shingle(shingles, records["count"][order])
    starts, stops = (
        np.searchsorted(doc_ids, size_records["doc"], side).tolist()
        for side in ("left", "right")
    )
    for doc_id, size, start, stop in zip(
        size_records["doc"].tolist(), size_records["shingle"].tolist(), starts, stops
    ):
        profile = {"doc_id": doc_id, "size": size}
        if size and stop - start >= threshold * size:
            profile |= _build_profile_fields(
                doc_id, size, shingles[start:stop], doc_freqs[start:stop], threshold
            )
        yield profile


def _build_profile_fields(
    doc_id: int,
    size: int,
    shared: np.ndarray,
    doc_freqs: np.ndarray,
    threshold: Fraction,
) -> dict:
    order = np.lexsort((shared, doc_freqs))
    num_unshared = size - len(shared)
    shared = shared[order].view(np.int64)
    doc_freqs = np.append(np.ones(num_unshared, np.int64), doc_freqs[order])
    min_length = _min_prefix_length(size, threshold)
    required_matches = choose_required_matches(doc_freqs, threshold)
    bit_flips = np.bincount(shared % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return {
        "digest": sha256(
            np.append([num_unshared, doc_id if num_unshared else 0], shared).tobytes()
        ).digest(),
        "shared": shared,
        "prefix_counts": doc_freqs[num_unshared : min_length + required_matches - 1],
        "matches": required_matches,
        "parity": np.packbits(bit_flips % 2).view(np.int64),
        "centrality": doc_freqs[:min_length].mean(),
    }
