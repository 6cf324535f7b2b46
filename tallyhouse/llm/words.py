"""Vectorized NumPy tokenization and n-gram hashing over chunks of texts, for word-level operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tallyhouse.llm.memory import with_memory_cleanup
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 4 << 20
_ROW_BYTES = 64

# Lookup tables that flag which byte values are word characters.
NON_WHITESPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value >= 128 or bytes([value]).isalnum() for value in range(256))

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about `chunk_bytes` bytes of `text`. A text is never split."""
    buffered, size = [], 0
    for batch in batches:
        start = 0
        for stop, length in enumerate(
            pc.binary_length(batch["text"]).fill_null(0).to_pylist(), 1
        ):
            size += length + _ROW_BYTES
            if size >= chunk_bytes:
                yield pa.concat_batches([*buffered, batch[start:stop]])
                buffered, size, start = [], 0, stop
        buffered.append(batch[start:])
    if size:
        yield pa.concat_batches(buffered)


def map_texts(
    text: Column,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    data_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text, chunk by chunk, with a mapper that `mapper_factory` creates once per task.

    The mapper receives nulls as empty strings, and U+FFFD in place of invalid UTF-8 bytes.
    """

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for chunk in iter_chunks(
            (pa.record_batch({"text": texts}) for texts in arrays), chunk_bytes
        ):
            yield mapper(chunk["text"])

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into a filter on its result.
    return arrow_udf(with_memory_cleanup(apply), data_type).asNondeterministic()(
        sanitize_text(text)
    )


def sanitize_text(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


class TokenizedTexts:
    """Word offsets for a batch of texts concatenated into the byte buffer `data`.

    Word i is `data[starts[i]:ends[i]]`. Text j begins at byte `text_starts[j]`, is followed by one space, and has
    `counts[j]` words starting at word index `bounds[j]`.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE):
        raw = texts.cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *raw, b" " * 8])
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in raw)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of every word, or of those at `indices`. Whole words are hashed in 8-byte blocks."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        hashes = (
            mix64(self.load(starts, lengths)) + lengths.view(np.uint64) * _GOLDEN_RATIO
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * (concat_ranges(extra_blocks) + 1)
        block_hashes = mix64(
            self.load(starts[word_indices] + offsets, lengths[word_indices] - offsets)
        ) + offsets.view(np.uint64)
        np.add.at(hashes, word_indices, mix64(block_hashes))
        return mix64(hashes)

    def load(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian uint64."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[positions] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` words starting at each word. Hashes that cross the end of a text are invalid."""
    if length == 1:
        return hashes
    half_hashes = window_hashes(hashes, (length + 1) // 2)
    return mix64(half_hashes * _GOLDEN_RATIO + np.roll(half_hashes, -(length // 2)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys[0]), np.bool_)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into an Arrow list array with list lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        np.cumsum(np.append(0, counts), dtype=np.int32), values
    )
