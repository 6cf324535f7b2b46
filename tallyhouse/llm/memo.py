"""Word-level tokenization cache, so that a task does not re-encode repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import to_list_array
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

CACHE_BYTES = 40 << 20

_IS_LETTER = np.array([chr(code).isalpha() for code in range(0x800)])


class WordCache:
    """Cache of the token ids that `encode` returns per word. Frequent words appear early, so nothing is evicted.

    `simplify` optionally normalizes words by removing whatever `encode` ignores, which improves the hit rate.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        simplify: Callable | None = None,
    ):
        self._encode, self._simplify = encode, simplify
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split each text with `split_into_words` and return the concatenated token ids of its words."""
        texts = split_into_words(texts)
        words = texts.values.dictionary_encode()
        if self._simplify:
            simplified = self._simplify(words.dictionary).dictionary_encode()
            token_ids = (
                self._recall(simplified.dictionary)
                .take(simplified.indices)
                .take(words.indices)
            )
        else:
            token_ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(texts.offsets), token_ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table from the requested words, which are the smaller side, and probe it with the cache.
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        token_ids = (
            pa.concat_arrays([self._ids, self._encode(misses)])
            if len(misses)
            else self._ids
        )
        if token_ids.nbytes + self._words.nbytes + misses.nbytes <= CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), token_ids
        return token_ids.take(cache_indices)


def split_into_words(texts: pa.Array) -> pa.ListArray:
    """Split texts where the adjacent bytes alone imply a boundary under the common pre-tokenizer patterns.

    Boundaries fall before a word's leading space, between a word and following whitespace, and after a run of letters.
    """
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join([*text_bytes, b"  "]), np.uint8)
    text_starts = np.cumsum([0, *map(len, text_bytes)])
    is_letter = (data | 32) - ord("a") < 26
    is_visible = (data > 32) & (data < 127)
    is_boundary = np.append((data[:-1] == ord(" ")) & is_visible[1:], False)
    is_boundary[1:] |= is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    two_byte_starts = np.flatnonzero(
        (data[:-2] & 0xE0 == 0xC0) & is_visible[2:] & ~is_letter[2:]
    )
    is_boundary[two_byte_starts + 2] = _IS_LETTER[
        (data[two_byte_starts].astype(int) & 0x1F) << 6
        | data[two_byte_starts + 1] & 0x3F
    ]
    # The lookahead from a text's last byte reads into the next text, so discard any boundary at that byte.
    is_boundary[text_starts - 1], is_boundary[text_starts] = False, True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return to_list_array(np.diff(np.searchsorted(offsets, text_starts)), words)
