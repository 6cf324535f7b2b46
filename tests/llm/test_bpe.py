from array import array
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import bpe
from tallyhouse.llm.memo import split_into_words
from tallyhouse.llm.models import BYTE_BPE_RANKS_FILE, resolve_tokenizer_path
from tallyhouse.llm.queries import byte_bpe_digests
from tests.llm.support import documents, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    evaluate,
    make_df,
    rows_of,
)

TEXTS = st.text(" \n\t\x1c\x85\xa0'stlrehe01.-é中😀", max_size=40) | st.text(
    st.characters(max_codepoint=0x7FF)
)
THOROUGH_SETTINGS = settings(max_examples=600, deadline=None)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_query_matches_tiktoken(spark, sample_dir, library):
    expected = []
    for doc in read_dataset_rows(sample_dir, "documents"):
        token_ids = library.encode_ordinary(doc["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc["text"])
        ]
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert_same_rows(byte_bpe_digests(spark, sample_dir), expected)


@THOROUGH_SETTINGS
@given(TEXTS)
def test_encode_matches_tiktoken_on_arbitrary_text(encoder, library, text):
    assert list(array("i", encoder.encode(text))) == library.encode_ordinary(text)


@THOROUGH_SETTINGS
@given(st.lists(TEXTS | st.text(" \n'lsé.", max_size=9), min_size=1, max_size=5))
def test_word_splitting_preserves_pretokenization(texts):
    for text, words in zip(
        texts, split_into_words(pa.array(texts)).to_pylist(), strict=True
    ):
        pretokens = [
            pretoken
            for word in words
            for pretoken in regex.findall(bpe.SPLIT_PATTERN, word)
        ]
        assert pretokens == regex.findall(bpe.SPLIT_PATTERN, text)


@THOROUGH_SETTINGS
@given(
    st.lists(st.text("aeinrsth", max_size=30), min_size=2, max_size=4),
    st.integers(0, 20),
    st.integers(0, 5),
)
def test_prefix_table_encodes_all_prefixes_after_append_and_replace(
    encoder, library, parts, start, num_deleted
):
    table, word = bpe.PrefixTable(encoder), "".join(parts[1:])
    for part in parts[1:]:
        table.append(part.encode())
    table.replace(start, start + num_deleted, parts[0].encode())
    word = word[:start] + parts[0] + word[start + num_deleted :]
    assert all(
        table.ids(length) == library.encode_ordinary(word[:length])
        for length in range(len(word) + 1)
    )


@THOROUGH_SETTINGS
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_encoding_matches_full_encoding(
    encoder, library, prefix, old, new, suffix
):
    token_ids = encoder.encode_edited(
        library.encode_ordinary(prefix + old + suffix), prefix + new + suffix
    )
    assert list(array("i", token_ids)) == library.encode_ordinary(prefix + new + suffix)


def test_encode_edited_column(spark, vocabulary, library):
    previous_ids = library.encode_ordinary("one two thr")
    rows = [(previous_ids, "one two three four"), (previous_ids, None), (None, "new")]
    encoded_col = bpe.encode_edited(col("ids"), col("text"), vocabulary)
    result_df = make_df(spark, "ids array<int>, text string", rows).select(encoded_col)
    assert rows_of(result_df) == [
        (library.encode_ordinary(text or ""),) for _, text in rows
    ]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|>\0"),
        (3, "a" * 500_000),
        (4, " " * 100_000),
        (5, "é"),
        (5, "é"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    decoded_df = docs_df.select(
        "doc_id", bpe.decode(bpe.encode(col("text"), vocabulary), vocabulary)
    )
    assert_same_rows(
        decoded_df, [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )
    assert evaluate(spark, bpe.encode(col("x"), vocabulary), "string", [None]) == [[]]
    assert not rows_of(documents(spark, []).select(bpe.encode(col("text"), vocabulary)))


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    arrays = [None, [None], [-1], [10**6], [], [vocabulary.ranks[b"a"]]]
    assert evaluate(spark, bpe.decode(col("x"), vocabulary), "array<int>", arrays) == [
        None
    ] * 4 + [b"", b"a"]
