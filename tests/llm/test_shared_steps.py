import re
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import deduplicate_by_id, prefix_sums, collapse_whitespace
from tallyhouse.llm.parcels import RecordShuffler
from tallyhouse.llm.words import TokenizedTexts, iter_chunks, window_hashes
from tests.support import assert_same_rows, evaluate, get_executed_plan, make_df


@given(
    st.lists(
        st.text(" \t\n\x0b\x00\xa0aé", max_size=40)
        | st.text("ab", min_size=7, max_size=26),
        max_size=8,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [text.encode().split() for text in texts]
    words = [
        tokenized.data[start:end]
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert words == sum(expected, []) and list(tokenized.counts) == [
        len(doc_words) for doc_words in expected
    ]
    assert (
        len(set(words))
        == len(set(tokenized.hashes()))
        == len(set(zip(words, tokenized.hashes())))
    )


@given(st.text("ab", min_size=30, max_size=90), st.integers(1, 21))
def test_window_hashes_match_iff_windows_are_equal(letters, length):
    windows = [
        letters[start : start + length] for start in range(len(letters) - length + 1)
    ]
    hashes = window_hashes(
        TokenizedTexts(pa.array([" ".join(letters)])).hashes(), length
    )[: len(windows)]
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_chunking_preserves_rows_and_order():
    texts = ["a" * size for size in (0, 10, 5000, 1, 300, 300, 300, 0)] + [None]
    batches = [
        pa.record_batch({"text": pa.array(part, pa.string())})
        for part in (texts[:5], [], texts[5:])
    ]
    chunks = [chunk["text"].to_pylist() for chunk in iter_chunks(batches, 700)]
    assert sum(chunks, []) == texts and len(chunks) == 3


@pytest.mark.parametrize("keys", [20, 1000])
def test_record_shuffler_groups_by_key_in_one_shuffle(spark, keys):
    shuffler = RecordShuffler({"value": "<i8"})

    def emit_records(batches):
        for batch in batches:
            yield shuffler.send(
                batch["id"].to_numpy() % keys - 10, value=batch["id"].to_numpy()
            )

    def sum_values(records):
        return pa.record_batch(
            {"key": np.unique(records["key"]), "total": [records["value"].sum()]}
        )

    totals_df = shuffler.receive(
        spark.range(1000).mapInArrow(emit_records, shuffler.schema),
        sum_values,
        "key bigint, total bigint",
    )
    assert get_executed_plan(totals_df).count("Exchange") == 1
    assert_same_rows(
        totals_df, [(key - 10, sum(range(key, 1000, keys))) for key in range(keys)]
    )


def test_record_shuffler_packs_records_into_arrays_losslessly(spark):
    shuffler = RecordShuffler({"whole": "<u8", "half": "<u4", "doc": "<i8"})
    hashes = np.array([2**64 - 1, 5, 2**63], np.uint64)
    batch = shuffler.send(np.array([1, 2, 1]), whole=hashes, half=hashes, doc=-7)
    packed_df = spark.createDataFrame(pa.table(batch), shuffler.schema)
    assert_same_rows(
        packed_df, [(1, [-1, -(2**63)], [-1, 0], [-7, -7]), (2, [5], [5], [-7])]
    )
    assert not len(
        shuffler.send(np.array([], np.int64), whole=hashes[:0], half=hashes[:0], doc=-7)
    )

    def format_records(records):
        return pa.record_batch({"record": [str(record) for record in records.tolist()]})

    expected = [(1, 2**64 - 1, 2**32 - 1, -7), (2, 5, 5, -7), (1, 2**63, 0, -7)]
    assert_same_rows(
        shuffler.receive(packed_df, format_records, "record string"),
        [(str(record),) for record in expected],
    )


def test_connected_components_of_chain_and_star_across_blocks(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
        (-3, -4),
        (-4, -3),
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges).repartition(5), block_links=20
    )
    assert_same_rows(
        components_df,
        [
            *((n, 0) for n in range(1, 60)),
            *((n, 100) for n in (*range(101, 200), 999)),
            (-3, -4),
        ],
    )


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    df = make_df(
        spark,
        "doc_id bigint, row string",
        [(1, "b"), (1, "a"), (1, "a"), (2, None), (None, "c"), (None, "c")],
    )
    assert_same_rows(
        deduplicate_by_id(df), [(1, "a"), (2, None), (None, "c"), (None, "c")]
    )


def test_collapse_whitespace(spark):
    texts = [
        "",
        " ",
        "\t",
        "a  b",
        " a\r\n\x0b\x0cb ",
        "a\tb c",
        "a \xa0 b\x1c",
        "a" + " \n" * 50_000,
    ]
    expected = [re.sub("[ \t-\r]+", " ", text) for text in texts]
    assert evaluate(spark, collapse_whitespace(col("x")), "string", [*texts, None]) == [
        *expected,
        "",
    ]


def test_prefix_sums(spark):
    arrays = [list(range(3, 3 + size)) for size in range(20)]
    totals = evaluate(spark, prefix_sums(col("x")), "array<bigint>", arrays)
    assert totals == [list(accumulate(numbers)) for numbers in arrays]
