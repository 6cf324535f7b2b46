"""Online bin packing of tokenized documents into training sequences, using the sum-of-squares algorithm.

The packer counts the open sequences at each fill level and places each document so as to minimize the sum of the
squared counts. This keeps gaps of nearly every size available for later documents (Csirik et al., "On the
sum-of-squares algorithm for bin packing", 2006). Each task tokenizes and packs its partition in a single pass, so no
shuffle is needed.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from tokenizers import AddedToken, Tokenizer

from tallyhouse.llm.corpus import get_coalesce_partition_count
from tallyhouse.llm.memo import WordCache
from tallyhouse.llm.memory import with_memory_cleanup
from tallyhouse.llm.words import CHUNK_BYTES, iter_chunks, to_list_array, sanitize_text
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCE_LENGTH = 4096

# Cannot occur inside a word, because text is split after each run of letters.
_SEPARATOR = "Q~Q"
_WORDS_PER_CALL = 256
_SEQUENCE_BITS = 32
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    Each row has `doc_id`, the piece's `start` and `length` within the document's `doc_tokens`, its `sequence_id` and
    `offset`, and its token `ids` as little-endian uint32 values.

    `end_id` is appended to every document, so a null or empty text yields only that token. Only documents longer than
    `capacity` are split, into full sequences plus a remainder. Every row is packed, including duplicates and rows
    with a null id. Empty input gives an empty result.

    `tokenizer_file` is in the `tokenizers` library format; special tokens in the input are treated as plain text.
    With `by_word`, each task tokenizes each distinct word only once. This is only correct for tokenizers that never
    merge across `split_into_words` boundaries: those that use the standard split patterns and add no prefix space.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json, by_word)
        packer = SumOfSquaresPacker(
            capacity, first_id=TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            yield _pack_batch(
                chunk["doc_id"], encoder.encode(chunk["text"]), end_id, packer
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text(col("text")).alias("text")
    )
    # Sort so that packing is deterministic across task retries. Coalesce because larger partitions leave a smaller
    # share of sequences partially filled and get more word cache hits.
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .coalesce(get_coalesce_partition_count(docs))
        .mapInArrow(with_memory_cleanup(pack_partition), _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `capacity` and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = call_function(
        "rpad",
        concatenated_ids,
        lit(capacity * _TOKEN_ID_DTYPE.itemsize),
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


class SumOfSquaresPacker:
    """Online bin packer that tracks its open sequences by fill level."""

    def __init__(self, capacity: int, first_id: int = 0):
        self.capacity, self._next_id = capacity, first_id
        self._levels: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence leaves or enters each level. Empty and full sequences are excluded.
        self._leaving = np.full(capacity, np.inf)
        self._entering = np.ones(capacity + 1)
        self._leaving[0] = self._entering[capacity] = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence id and offset. Ties go to the highest fill level."""
        max_level = self.capacity - size
        level = max_level - int(
            (self._leaving[max_level::-1] + self._entering[: size - 1 : -1]).argmin()
        )
        if level:
            sequence_id = self._levels[level].pop()
            self._recount(level)
        else:
            sequence_id, self._next_id = self._next_id, self._next_id + 1
        if level < max_level:
            self._levels[level + size].append(sequence_id)
            self._recount(level + size)
        return sequence_id, level

    def _recount(self, level: int) -> None:
        count = len(self._levels[level])
        self._leaving[level], self._entering[level] = (
            1 - 2 * count if count else np.inf
        ), 2 * count + 1


def _pack_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, packer: SumOfSquaresPacker
) -> pa.RecordBatch:
    tokenized_docs = np.split(
        encoded.values.to_numpy().view(_TOKEN_ID_DTYPE),
        encoded.offsets.to_numpy()[1:-1],
    )
    end_token = np.array([end_id], _TOKEN_ID_DTYPE)
    ids = np.concatenate(
        [part for tokens in tokenized_docs for part in (tokens, end_token)]
    )
    placements = []
    for row_index, token_count in enumerate(
        len(tokens) + 1 for tokens in tokenized_docs
    ):
        for start in range(0, token_count, packer.capacity):
            length = min(packer.capacity, token_count - start)
            placements.append(
                (row_index, start, length, token_count, *packer.place(length))
            )
    row_indices, *columns = np.array(placements).T.copy()
    byte_offsets = np.cumsum(
        np.append(0, columns[1]) * _TOKEN_ID_DTYPE.itemsize, dtype=np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    arrays = [
        doc_ids.take(row_indices),
        *columns,
        pa.Array.from_buffers(pa.binary(), len(row_indices), buffers),
    ]
    return pa.record_batch(
        arrays, names=[field.split()[0] for field in _PIECE_SCHEMA.split(",")]
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim_whitespace(words))


class _Encoder:
    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if by_word:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        ignores_case_and_space = np.array_equal(self._ids(" A\n"), self._ids("a"))
        self._memo = WordCache(
            self._encode_words, _normalize_words if ignores_case_and_space else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            return self._memo.encode(texts)
        return pa.array(
            [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in batches, terminating each word with a separator that has its own token id."""
        batch_sizes = np.diff(
            np.arange(0, len(words), _WORDS_PER_CALL), append=len(words)
        )
        batch_texts = pc.binary_join(
            to_list_array(batch_sizes, words), _SEPARATOR
        ).to_pylist()
        ids = np.concatenate(
            [self._ids(batch_text + _SEPARATOR) for batch_text in batch_texts]
        )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return to_list_array(
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1, ids[~is_separator]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )
