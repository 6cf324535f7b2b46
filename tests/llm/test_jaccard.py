from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import jaccard
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallyhouse.llm.queries import near_copy_components
from tallyhouse.llm.shingles import MAX_MATCHES, choose_required_matches
from tests.llm.support import (
    assert_matches_sql,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_shingle_sets(rows, shingle_size):
    shingles = {}
    for doc_id, text in sorted(rows):
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    return shingles


def reference_similar_pairs(shingles, threshold_pct):
    counts = (
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(shingles, 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in counts
        if overlap and 100 * overlap >= threshold_pct * union
    ]


def reference_clusters(rows, shingle_size, threshold_pct):
    shingles = reference_shingle_sets(rows, shingle_size)
    components, canonical_ids = {doc_id: doc_id for doc_id in shingles}, {}
    for a, b, similarity in reference_similar_pairs(shingles, threshold_pct):
        low, high = sorted((components[a], components[b]))
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
        if similarity == 1:
            canonical_ids.setdefault(b, a)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            canonical_ids.get(doc_id, doc_id),
        )
        for doc_id in shingles
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, near_copy_components, sample_dir)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 60)])
def test_matches_brute_force_across_chunks_and_tiles(
    spark, monkeypatch, words, percent
):
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", 7)
    rng = Random(words)
    texts = [
        generate_text(
            rng, rng.choice([1, 2, 4, 9, 30, 70, 150]), rng.choice([8, 60, 5000])
        )
        for _ in range(60)
    ]
    for _ in range(400):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 4)))
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    docs_df = documents(spark, rows)
    expected = reference_clusters(rows, words, percent)
    assert_same_rows(
        find_near_duplicate_groups(docs_df, words, percent / 100, chunk_bytes=8000),
        expected,
    )

    pairs_df, members_df = find_similar_pairs(docs_df, words, percent / 100)
    class_ids = {doc_id: class_id for doc_id, _, _, class_id in expected}
    assert_same_rows(members_df, class_ids.items())
    canonical_rows = [row for row in rows if class_ids[row[0]] == row[0]]
    assert_same_rows(
        pairs_df,
        reference_similar_pairs(reference_shingle_sets(canonical_rows, words), percent),
    )


def test_edge_case_rows_and_inclusive_threshold(spark):
    base_text = "a b c d e f g h i j k l"
    long_text = generate_text(Random(0), 200_000)
    rows = [
        (1, base_text),
        (2, base_text[:-2]),
        (3, base_text[4:]),
        (4, "Two  WORDS"),
        (5, "two words"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [(8, ""), (9, " \n"), (10, long_text), (11, f"{long_text} more")]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (12, None), (None, base_text)])
    )
    expected = reference_clusters([*rows, (12, "")], 3, 90)
    assert [row[2] for row in expected] == [1, 1, 3, 4, 4, 6, 7, 8, 9, 10, 10, 12]
    assert_same_rows(find_near_duplicate_groups(docs_df, 3, 0.9), expected)
    deduped_df = drop_near_duplicates(docs_df, 3, 0.9)
    assert_same_rows(
        deduped_df.select("doc_id", "size"),
        [(doc_id, "size") for doc_id in (1, 3, 4, 6, 7, 8, 9, 10, 12, None)],
    )


def test_prefix_extends_only_while_posting_lists_are_short():
    def required_matches(*counts):
        return choose_required_matches(np.array(counts), Fraction(9, 10))

    assert (
        required_matches(*[3] * 100)
        == min(range(1, 9), key=lambda m: (20 + 2 * m) * (1 + 5 / m))
        == 7
    )
    assert required_matches(*[3] * 1000) == MAX_MATCHES
    assert required_matches(*[3] * 13, *[10_000] * 87) == 3
    assert required_matches(*[3] * 11, *[10_000] * 89) == 1
    assert required_matches(5) == 1


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
