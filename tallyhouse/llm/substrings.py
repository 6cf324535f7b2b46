"""Find duplicate substrings by iteratively doubling the window length.

A window of words can only repeat if every shorter window inside it does. Short windows are therefore compared first,
and only spans in which all of them repeat are rescanned with windows twice as long. The texts are shuffled once;
subsequent shuffles contain only hashes and spans.

Words are split on ASCII whitespace and compared exactly. Null is treated as empty text, and texts are never truncated.
Rows that share an id are deduplicated (see `deduplicate_by_id`), and rows with a null id are excluded from comparison.
Empty input gives empty output.

Windows are compared by a 64-bit hash within a bucket chosen by a second hash. Since bucket size does not grow with the
corpus, about one false positive is expected per 100 TB.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    struct,
)

from tallyhouse.llm.corpus import deduplicate_by_id, repartition_by_doc_id, settle
from tallyhouse.llm.memory import with_memory_cleanup
from tallyhouse.llm.parcels import RecordShuffler, assign_buckets
from tallyhouse.llm.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    iter_chunks,
    to_list_array,
    mix64,
    concat_ranges,
    find_runs,
    window_hashes,
)
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 20
INITIAL_WINDOW_WORDS = 5

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_BYTES_PER_WORD = 6
_POSITION_DTYPES = {"doc": "<i8", "start": "<i4"}


def remove_duplicate_substrings(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    first_length: int = INITIAL_WINDOW_WORDS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs earlier, ordered by id and then position.

    Duplicates are detected on the original input, so the first occurrence is kept. Whitespace around the remaining
    words is preserved, and null text stays null. Adds `n_words` (the count before removal), `n_removed` and `removed`
    (the half-open word spans that were removed).
    """
    lengths = [window]
    while lengths[0] > 1 and (lengths[0] + 1) // 2 >= first_length:
        lengths.insert(0, (lengths[0] + 1) // 2)
    rows_df, spans_df = _stored(docs_df), None
    for length, next_length in pairwise(lengths):
        spans_df = _find_duplicate_spans(
            rows_df, spans_df, length, next_length, chunk_bytes, exact=False
        )
        if spans_df.isEmpty():
            break
    duplicates_df = _find_duplicate_spans(
        rows_df, spans_df, window, window, chunk_bytes, spare_first=True
    )

    rows_df = rows_df.join(duplicates_df, "doc_id", "left")
    rows_df = rows_df.withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))
    remove_spans_udf = arrow_udf(
        with_memory_cleanup(_remove_spans),
        "text binary, n_words bigint, n_removed bigint",
    )
    rows_df = rows_df.withColumn(
        "cut", remove_spans_udf(col("row.text").cast("binary"), col("spans"))
    )
    row = col("row").withField("text", col("cut.text").cast("string"))
    for name, source in (
        ("n_words", "cut.n_words"),
        ("n_removed", "cut.n_removed"),
        ("removed", "spans"),
    ):
        row = row.withField(name, col(source))
    return rows_df.select(row.alias("row")).select("row.*")


def iter_duplicate_spans_by_length(
    docs_df: DataFrame,
    first_length: int = INITIAL_WINDOW_WORDS,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[tuple[int, DataFrame]]:
    """Double the window length until no duplicates remain, to measure how long a corpus's duplicate substrings are.

    Yields each window length with a DataFrame of `doc_id` and the word `spans` in which all windows of that length
    are duplicated.
    """
    rows_df, spans_df = _stored(docs_df), None
    for level in count():
        length = first_length << level
        spans_df = _find_duplicate_spans(rows_df, spans_df, length, length, chunk_bytes)
        if spans_df.isEmpty():
            return
        yield length, spans_df


def _stored(docs_df: DataFrame) -> DataFrame:
    return repartition_by_doc_id(
        deduplicate_by_id(docs_df).select("doc_id", struct("*").alias("row"))
    )


def _get_candidate_spans(
    rows_df: DataFrame, previous_spans_df: DataFrame | None
) -> tuple[DataFrame, int]:
    """Return the texts with their candidate spans (initially the full text) and the spans' estimated size in bytes."""
    texts_df = rows_df.select(
        "doc_id", col("row.text").cast("binary").alias("text")
    ).dropna()
    if previous_spans_df is None:
        full_span = array(
            struct(lit(0).alias("start"), octet_length("text").alias("end"))
        )
        return (
            texts_df.withColumn("spans", full_span),
            texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0,
        )
    num_words = (
        previous_spans_df.select(inline("spans"))
        .agg(F.sum(col("end") - col("start")))
        .first()[0]
        or 0
    )
    return texts_df.join(previous_spans_df, "doc_id"), num_words * _BYTES_PER_WORD


def _find_duplicate_spans(
    rows_df: DataFrame,
    previous_spans_df: DataFrame | None,
    length: int,
    min_span_length: int,
    chunk_bytes: int,
    exact: bool = True,
    spare_first: bool = False,
) -> DataFrame:
    """Find each document's spans of at least `min_span_length` words in which every `length`-word window repeats.

    This runs one doubling level. Levels that only filter candidates can set `exact=False` to shuffle 32-bit instead of
    64-bit hashes. With `spare_first`, each window's first occurrence is excluded and adjacent spans are merged.
    """
    candidates_df, estimated_bytes = _get_candidate_spans(rows_df, previous_spans_df)
    num_buckets = estimated_bytes // chunk_bytes + 1
    hash_shuffler = RecordShuffler(
        {"hash": "<u8" if exact else "<u4", **_POSITION_DTYPES}
    )
    doc_shuffler = RecordShuffler(_POSITION_DTYPES)

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            bucket_keys, hashes, doc_ids, starts = _salt_repeated_windows(
                *_hash_candidate_windows(chunk, length, exact)
            )
            yield hash_shuffler.send(
                assign_buckets(bucket_keys, num_buckets),
                hash=hashes,
                doc=doc_ids,
                start=starts,
            )

    def emit_duplicates(windows: np.ndarray) -> pa.RecordBatch:
        dup_indices, first_indices = _find_duplicate_windows(
            windows["hash"], windows["doc"], windows["start"]
        )
        duplicates = windows.take(
            dup_indices[dup_indices != first_indices] if spare_first else dup_indices
        )
        return doc_shuffler.send(
            assign_buckets(mix64(duplicates["doc"]), num_buckets),
            doc=duplicates["doc"],
            start=duplicates["start"],
        )

    # Sort so that a retried task produces the same chunks.
    windows_df = candidates_df.sortWithinPartitions("doc_id").mapInArrow(
        with_memory_cleanup(emit_windows), hash_shuffler.schema
    )
    spans_df = doc_shuffler.receive(
        hash_shuffler.receive(windows_df, emit_duplicates, doc_shuffler.schema),
        lambda positions: _merge_windows_into_spans(
            positions, length, min_span_length, reach=length if spare_first else 1
        ),
        f"doc_id bigint, spans {_SPANS_TYPE}",
    )
    return settle(spans_df)


def _hash_candidate_windows(
    chunk: pa.RecordBatch, length: int, exact: bool
) -> tuple[np.ndarray, ...]:
    """Return the bucket key, comparison hash, document id and start position of every window in a candidate span."""
    words = TokenizedTexts(chunk["text"])
    spans = chunk["spans"].flatten()
    row_indices = pc.list_parent_indices(chunk["spans"]).to_numpy()
    span_starts = spans.field("start").to_numpy()
    span_lengths = (
        np.minimum(spans.field("end").to_numpy(), words.counts[row_indices])
        - span_starts
    )
    starts = np.repeat(span_starts, span_lengths) + concat_ranges(span_lengths)
    word_hashes = words.hashes(
        np.repeat(words.bounds[row_indices], span_lengths) + starts
    )
    in_span = starts <= np.repeat(span_starts + span_lengths - length, span_lengths)
    hashes = window_hashes(word_hashes, length)[in_span]
    bucket_keys = window_hashes(~word_hashes, length)[in_span] if exact else hashes
    return (
        bucket_keys,
        hashes,
        np.repeat(chunk["doc_id"].to_numpy()[row_indices], span_lengths)[in_span],
        starts[in_span].astype(np.int32),
    )


def _salt_repeated_windows(
    bucket_keys: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Salt the windows that repeat within a chunk, so that very frequent substrings do not cause bucket skew.

    Repeats match each other on their salted hashes. An unsalted copy of the first occurrence represents them when
    matching against other chunks.
    """
    dup_indices, first_indices = _find_duplicate_windows(hashes, doc_ids, starts)
    representatives = dup_indices[dup_indices == first_indices]
    bucket_keys, hashes, doc_ids, starts = (
        np.append(field, field[representatives])
        for field in (bucket_keys, hashes, doc_ids, starts)
    )
    salt = mix64(doc_ids[first_indices])
    bucket_keys[dup_indices], hashes[dup_indices] = mix64(
        bucket_keys[dup_indices] ^ salt
    ), mix64(hashes[dup_indices] ^ salt)
    return bucket_keys, hashes, doc_ids, starts


def _find_duplicate_windows(
    hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows with a duplicate hash and, for each, the index of its first occurrence."""
    order = np.argsort(hashes)
    _, run_lengths = find_runs(hashes[order])
    dup_indices = order[np.repeat(run_lengths > 1, run_lengths)]
    run_lengths = run_lengths[run_lengths > 1]
    position_order = _argsort_by_position(doc_ids[dup_indices], starts[dup_indices])
    ranks = np.empty_like(position_order)
    ranks[position_order] = np.arange(len(position_order))
    first_indices = dup_indices[
        position_order[np.minimum.reduceat(ranks, np.cumsum(run_lengths) - run_lengths)]
    ]
    return (
        dup_indices[position_order],
        np.repeat(first_indices, run_lengths)[position_order],
    )


def _argsort_by_position(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Argsort by document id and start using one packed integer key, which is several times faster than two keys."""
    encoded_ids = pa.array(doc_ids).dictionary_encode()
    ranks = np.argsort(np.argsort(encoded_ids.dictionary.to_numpy()))
    return np.argsort(ranks[encoded_ids.indices.to_numpy()] << 32 | starts)


def _merge_windows_into_spans(
    positions: np.ndarray, length: int, min_span_length: int, reach: int
) -> pa.RecordBatch:
    """Merge windows that start at most `reach` words apart into spans, dropping those below `min_span_length`."""
    order = _argsort_by_position(positions["doc"], positions["start"])
    doc_ids = positions["doc"][order]
    starts = positions["start"][order]
    run_starts, run_lengths = find_runs(
        doc_ids, np.cumsum(np.diff(starts, prepend=0) > reach)
    )
    doc_ids = doc_ids[run_starts]
    ends = starts[run_starts + run_lengths - 1] + np.int32(length)
    starts = starts[run_starts]
    is_long_enough = ends - starts >= min_span_length
    run_starts, run_lengths = find_runs(doc_ids[is_long_enough])
    spans = pa.StructArray.from_arrays(
        [starts[is_long_enough], ends[is_long_enough]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[is_long_enough][run_starts],
            "spans": to_list_array(run_lengths, spans),
        }
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for chunk in iter_chunks(
        pa.record_batch(list(arrays), names=["text", "spans"]) for arrays in batches
    ):
        words, texts = (
            TokenizedTexts(chunk["text"].fill_null(b"")),
            chunk["text"].to_pylist(),
        )
        removed_counts = np.zeros(len(texts), np.int64)
        for row, spans in enumerate(chunk["spans"].to_pylist()):
            if not spans:
                continue
            text_end = words.text_starts[row + 1] - 1
            span_bounds = np.array([(span["start"], span["end"]) for span in spans])
            # Each word is removed together with its trailing whitespace.
            word_starts = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
            )
            keep_offsets = [
                words.text_starts[row],
                *word_starts[span_bounds.ravel()],
                text_end,
            ]
            texts[row] = b"".join(
                words.data[start:end]
                for start, end in zip(keep_offsets[::2], keep_offsets[1::2])
            )
            removed_counts[row] = np.diff(span_bounds).sum()
        fields = [pa.array(texts, pa.binary()), words.counts, removed_counts]
        yield pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])
