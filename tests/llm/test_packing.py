from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import memo, packing
from tallyhouse.llm.models import PACKING_TOKENIZER, resolve_tokenizer_path
from tallyhouse.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tallyhouse.llm.queries import packed_pieces
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    get_executed_plan,
    rows_of,
)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def check_sequence_lengths(pieces):
    """Assert that the pieces of each sequence are contiguous and return the sequence lengths."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimizes_sum_of_squares(sizes):
    def sum_of_squares(sequences):
        return sum(
            count**2
            for level, count in Counter(sequences.values()).items()
            if level < 12
        )

    packer = SumOfSquaresPacker(12)
    lengths = Counter()
    for size in sizes:
        candidates = [
            lengths + Counter({sequence: size})
            for sequence in [*lengths, "new"]
            if lengths[sequence] + size <= 12
        ]
        sequence, offset = packer.place(size)
        assert offset == lengths[sequence] <= 12 - size
        lengths[sequence] += size
        assert sum_of_squares(lengths) == min(map(sum_of_squares, candidates))


def test_query_packs_all_tokens_with_low_padding(spark, sample_dir):
    docs = read_dataset_rows(sample_dir, "documents")
    pieces = packed_pieces(spark, sample_dir).collect()
    expected = reference_token_ids(PACKING_TOKENIZER, [doc["text"] for doc in docs])
    assert {(piece.doc_id, piece.doc_tokens) for piece in pieces} == {
        (doc["doc_id"], len(token_ids)) for doc, token_ids in zip(docs, expected)
    }
    lengths = check_sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, expected))
        and max(lengths) == 4096
        and np.mean(lengths) > 0.97 * 4096
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_rows_round_trip(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(packing, "CHUNK_BYTES", 1)
    monkeypatch.setattr(memo, "CACHE_BYTES", 1000)
    texts = [
        None,
        "",
        " \n",
        "It's\xa0ΟΔΟΣ é ́ <|endoftext|>\x1c12",
        "x" * 30_000,
        generate_text(Random(0), 60_000),
    ]
    texts += [generate_text(Random(seed), 20, vocabulary=60) for seed in range(30)]
    texts += [
        "".join(Random(seed).choices(" \n\t'.<sSlQ~1éΣ\u0301\u0338\xa0", k=300))
        for seed in range(30)
    ]
    rows = [*enumerate(texts), (None, "no id")]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(name),
        2,
        64,
        by_word,
    )
    pieces = packed_df.collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert [tokens_by_doc[doc_id] for doc_id, _ in rows] == reference_token_ids(
        name, [text for _, text in rows]
    )
    assert max(check_sequence_lengths(pieces)) == 64


def test_duplicate_row_is_packed_twice_and_padded(spark):
    docs_df = spark.range(2, numPartitions=1).selectExpr(
        "7L AS doc_id", "'hello' AS text"
    )
    pieces_df = pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 2, capacity=6
    )
    expected = np.array(
        [*reference_token_ids(PACKING_TOKENIZER, ["hello"])[0] * 2, 9, 9], "<u4"
    ).tobytes()
    assert_same_rows(
        assemble_sequences(pieces_df, pad_id=9, capacity=6),
        [(0, expected, [7, 7], [2, 2])],
    )
    assert "Exchange" not in get_executed_plan(pieces_df)


def test_empty_input(spark):
    assert not rows_of(
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 2
        )
    )
