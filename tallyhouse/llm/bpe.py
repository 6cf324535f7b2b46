"""Byte-level BPE tokenization using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
Each byte prefix therefore has exactly one valid last token: the one that ends there and can follow the last token of
the preceding prefix. Only that table is stored. Appends extend it, edits truncate it, and backtracking yields the ids.

Rows are processed independently, so document ids, duplicate rows and other columns have no effect, and empty input
produces empty output. Null text is treated as an empty string, which has no tokens. Runtime is linear in text length.
"""

from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf
from os.path import commonprefix
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.memo import WordCache
from tallyhouse.llm.words import to_list_array, map_texts, sanitize_text
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN always ends a piece where whitespace follows non-whitespace, regardless of the surrounding text.
_SAFE_BOUNDARY_PATTERN = r"\S\s"

_CACHED_PIECES, _CACHED_PAIRS = 1 << 14, 1 << 18
_DECODE_BATCH_ROWS = 512


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from each token to its rank, which is also its id. Must include all 256 single-byte tokens."""

    ranks: Mapping[bytes, int]

    @classmethod
    def read(cls, ranks_file: str) -> "Vocabulary":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in filter(None, lines)}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(f"{ranks_file} lacks a token for some byte")
        return cls(ranks)

    def tokens(self) -> list[bytes | None]:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)]


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids, matching tiktoken's output without special tokens."""

    def create_batch_encoder() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(vocabulary)
        return WordCache(
            lambda words: _unpack_token_ids(
                [encoder.encode(word) for word in words.to_pylist()]
            )
        ).encode

    return map_texts(text, create_batch_encoder, "array<int>")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Returns null if the array is null or contains a null or unknown id."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary.tokens(), pa.binary())
        for batch in batches:
            for chunk in (
                batch[offset : offset + _DECODE_BATCH_ROWS]
                for offset in range(0, len(batch), _DECODE_BATCH_ROWS)
            ):
                flat_ids = chunk.flatten()
                valid_ids = pc.if_else(
                    pc.and_(
                        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
                    ),
                    flat_ids,
                    None,
                )
                token_lists = to_list_array(
                    pc.list_value_length(chunk).fill_null(0).to_numpy(),
                    tokens.take(valid_ids),
                )
                yield pc.if_else(
                    chunk.is_valid(), pc.binary_join(token_lists, b""), None
                )

    return arrow_udf(decode_batches, "binary")(ids)


def encode_edited(ids: Column, text: Column, vocabulary: Vocabulary) -> Column:
    """Compute `encode(text)` incrementally from the `ids` of a previous version. Null ids represent empty text.

    Only the words from the first to the last difference are re-encoded, so the cost of an append is roughly
    proportional to the appended text.
    """

    def reencode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for old_ids, texts in batches:
            yield _unpack_token_ids(
                [
                    encoder.encode_edited(old.as_py() or [], new.as_py())
                    for old, new in zip(old_ids, texts)
                ]
            )

    return arrow_udf(reencode_batches, "array<int>")(ids, sanitize_text(text))


class Encoder:
    """Per-task BPE encoder with lookup tables and caches.

    Bytes are represented as Latin-1 strings, and token ids are returned as packed 32-bit integers.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens()
        self.ranks = {
            token.decode("latin-1"): rank
            for token, rank in vocabulary.ranks.items()
            if token
        }
        self.longest = max(map(len, self.ranks))
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.may_follow = lru_cache(_CACHED_PAIRS)(self._may_follow)
        self._piece_ids = lru_cache(_CACHED_PIECES)(self._encode_piece)
        self._split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._piece_ids, self._split(text)))

    def encode_edited(self, ids: list[int], text: str) -> bytes:
        tokens = [self._tokens[token_id] for token_id in ids]
        old_text = b"".join(tokens).decode()
        prefix = commonprefix([old_text, text])
        suffix = commonprefix(
            [old_text[len(prefix) :][::-1], text[len(prefix) :][::-1]]
        )[::-1]
        left_match = regex.search(_SAFE_BOUNDARY_PATTERN, prefix, regex.REVERSE)
        right_match = regex.search(_SAFE_BOUNDARY_PATTERN, suffix)
        prefix = prefix[: left_match.start() + 1] if left_match else ""
        suffix = suffix[right_match.start() + 1 :] if right_match else ""
        offsets = np.cumsum([0, *map(len, tokens)])
        start, stop = np.searchsorted(
            offsets, [len(prefix.encode()), offsets[-1] - len(suffix.encode())]
        )
        edited_ids = self.encode(text[len(prefix) : len(text) - len(suffix)])
        return (
            array("i", ids[:start]).tobytes()
            + edited_ids
            + array("i", ids[stop:]).tobytes()
        )

    def _encode_piece(self, piece: str) -> bytes:
        table = PrefixTable(self)
        table.append(piece.encode())
        return array("i", table.ids()).tobytes()

    def _may_follow(self, left: str, right: str) -> bool:
        """Check whether merging two tokens' bytes, lowest rank first, yields the same tokens. `left` may be empty."""
        parts = list(left + right)
        get_rank = self.ranks.get
        pair_ranks = [
            get_rank(first + second, inf) for first, second in pairwise(parts)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < inf:
            idx = pair_ranks.index(min_rank)
            parts[idx] += parts.pop(idx + 1)
            del pair_ranks[idx]
            if idx:
                pair_ranks[idx - 1] = get_rank(parts[idx - 1] + parts[idx], inf)
            if idx < len(pair_ranks):
                pair_ranks[idx] = get_rank(parts[idx] + parts[idx + 1], inf)
        return parts == ([left, right] if left else [right])


class PrefixTable:
    """Dynamic programming table that stores the valid last token for each prefix of a piece."""

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self._data = ""
        self._last = [""]

    def append(self, data: bytes) -> None:
        """Append bytes and compute only their entries, since existing entries never depend on later bytes."""
        encoder = self._encoder
        last_tokens = self._last
        num_processed = len(self._data)
        may_follow = encoder.may_follow
        self._data += data.decode("latin-1")
        if not data:
            return
        for end, token in encoder.automaton.iter(
            self._data, max(0, num_processed - encoder.longest)
        ):
            if end == num_processed and may_follow(last_tokens[-len(token)], token):
                last_tokens.append(token)
                num_processed += 1

    def replace(self, start: int, stop: int, replacement: bytes) -> None:
        """Replace the byte range [start, stop), reusing the entries up to `start`."""
        suffix = self._data[stop:].encode("latin-1")
        self._data = self._data[:start]
        del self._last[start + 1 :]
        self.append(replacement + suffix)

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first `length` bytes (default: all).

        A prefix that is itself in the vocabulary is encoded as that single token.
        """
        ranks = self._encoder.ranks
        end = len(self._data) if length is None else length
        if (token_id := ranks.get(self._data[:end])) is not None:
            return [token_id]
        ids = []
        while end:
            token = self._last[end]
            ids.append(ranks[token])
            end -= len(token)
        return ids[::-1]


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    return to_list_array(
        np.array([len(ids) // 4 for ids in packed], np.int64),
        np.frombuffer(b"".join(packed), np.int32),
    )
