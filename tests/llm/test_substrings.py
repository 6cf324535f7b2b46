from random import Random

import numpy as np
import pytest

from tallyhouse.llm import substrings
from tallyhouse.llm.queries import repeated_passage_removal
from tallyhouse.llm.substrings import (
    remove_duplicate_substrings,
    iter_duplicate_spans_by_length,
)
from tallyhouse.runtime.session import temporary_settings
from tests.llm.support import (
    assert_matches_sql,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, assert_same_rows, get_executed_plan, rows_of


def reference_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, repeated_passage_removal, sample_dir)


@pytest.mark.parametrize("window, first_length", [(20, 5), (13, 2), (1, 1)])
def test_matches_brute_force_across_chunks(spark, window, first_length):
    rng = Random(window)
    passages = [
        generate_text(rng, size)
        for size in (window - 1, window, window + 1, 3 * window)
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(9))} {apply_random_edits(rng, rng.choice(passages), n % 3)}"
        for n in range(150)
    ]
    texts += [generate_text(rng, 300, vocabulary=2) for _ in range(20)] + [
        "echo " * 60,
        "",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = remove_duplicate_substrings(
        documents(spark, rows), window, first_length, chunk_bytes=2000
    )
    actual = rows_of(result.select("doc_id", "n_words", "n_removed", "text"))
    assert_same_rows(
        [(*row[:3], row[3].split()) for row in actual],
        reference_substring_dedup(rows, window),
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(1), 300_000, vocabulary=10**9)
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\na  b\tc y\nz"),
        (3, None),
        (4, ""),
        (None, "a b c"),
        (5, long_text),
        (6, long_text),
    ]
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), window=3, first_length=2
    )
    expected = [
        (1, "a b c", 3, []),
        (2, "x\n\ny\nz", 6, [{"start": 1, "end": 4}]),
        (3, None, 0, []),
        (4, "", 0, []),
        (None, "a b c", 3, []),
        (5, long_text, 300_000, []),
        (6, "", 300_000, [{"start": 0, "end": 300_000}]),
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_words", "removed", "spans"),
        [(*row, "spans") for row in expected],
    )


def test_window_length_doubles_until_no_duplicates_remain(spark):
    rng = Random(2)
    passage = generate_text(rng, 23)
    docs = documents(
        spark,
        [
            (1, f"one two {passage}"),
            (2, f"{passage} three"),
            (3, generate_text(rng, 99)),
        ],
    )
    spans_by_length = dict(iter_duplicate_spans_by_length(docs))
    assert list(spans_by_length) == [5, 10, 20]
    assert_same_rows(
        spans_by_length[20],
        [(1, [{"start": 2, "end": 25}]), (2, [{"start": 0, "end": 23}])],
    )


def test_join_shuffles_only_spans(spark):
    with temporary_settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            remove_duplicate_substrings(documents(spark, [(1, "a a")]), window=1)
        )
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_salting_leaves_one_unsalted_record_per_chunk_for_hot_window():
    hashes = np.full(1000, 7, np.uint64)
    routing_keys, _, doc_ids, _ = substrings._salt_repeated_windows(
        hashes, hashes, np.arange(1000)[::-1], np.zeros(1000, np.int32)
    )
    assert list(doc_ids[routing_keys == 7]) == [0]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
