from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyhouse.llm.queries import shuffled_shards
from tallyhouse.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)
from tallyhouse.runtime.session import temporary_settings
from tests.llm.support import documents, with_conflicting_columns
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_executed_plan,
    make_df,
    rows_of,
)


def expected_shard_positions(num_rows, num_shards):
    return [(index % num_shards, index // num_shards) for index in range(num_rows)]


def draws(spark, population, successes, num_draws, num_samples):
    count = sample_hypergeometric(
        *(lit(value).cast("bigint") for value in (population, successes, num_draws)),
        xxhash64("id"),
    )
    return spark.range(num_samples).select(count).toArrow().column(0).to_numpy()


def test_query_fills_every_slot_without_python_udfs(spark, sample_dir):
    sharded_df = shuffled_shards(spark, sample_dir)
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert_same_rows(
        sharded_df.select("shard", "slot"), expected_shard_positions(docs_df.count(), 8)
    )
    checksums_df = docs_df.selectExpr(
        "doc_id", "octet_length(text) + 1", "crc32(binary(text))"
    )
    assert_same_rows(sharded_df.select("doc_id", "size", "text_crc32"), checksums_df)
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_samples_follow_hypergeometric_distribution(spark):
    expected = np.array([comb(7, k) * comb(5, 8 - k) / comb(12, 8) for k in range(8)])
    observed = np.bincount(draws(spark, 12, 7, 8, 20_000), minlength=8) / 20_000
    assert observed == pytest.approx(expected, abs=0.012) and not observed[:3].any()


def test_hypergeometric_sampling_with_large_population(spark):
    samples = draws(spark, 4 * 10**10, 4 * 10**8, 10**7, 200)
    stddev = (10**7 * 0.01 * 0.99) ** 0.5
    assert samples.mean() == pytest.approx(10**5, abs=stddev / 4)
    assert samples.std() == pytest.approx(stddev, rel=0.2)


def test_communication_matrix_has_exact_marginals_and_random_cells(spark):
    sizes = [(3 * source, 700) for source in range(149)] + [(999, 3)]
    matrix = sorted(
        rows_of(
            sample_communication_matrix(
                make_df(spark, "source int, size bigint", sizes), 7
            )
        )
    )
    assert [(source, sum(counts)) for source, counts in matrix] == sizes
    cells = np.array([counts for _, counts in matrix])
    assert list(cells.sum(axis=0)) == [14901] * 3 + [14900] * 4
    assert cells[:-1].var() == pytest.approx(700 * 6 / 49, rel=0.15)


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input(spark):
    def run_shuffle(seed):
        return np.array(
            sorted(
                rows_of(
                    shuffle_into_shards(spark.range(6000, numPartitions=5), 3, seed)
                )
            )
        )

    with temporary_settings(spark, NO_BROADCAST):
        baseline = run_shuffle(1)
    assert (baseline == run_shuffle(1)).all()
    correlations = np.corrcoef(
        np.column_stack(
            [
                baseline[:, 1:],
                run_shuffle(2)[:, 1:],
                baseline[:, 0],
                baseline[:, 0] % 1200,
            ]
        ).T
    )
    assert np.abs(correlations - np.eye(6))[:4].max() < 0.05


@pytest.mark.parametrize("shards", [1, 20])
def test_edge_case_rows(spark, shards):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, None),
        (None, None),
        (2, ""),
        (3, "long " * 400_000),
    ]
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(documents(spark, rows)), shards
    )
    assert_same_rows(
        sharded_df.select("doc_id", "text", "rank"), [(*row, "rank") for row in rows]
    )
    assert_same_rows(
        sharded_df.select("shard", "slot"), expected_shard_positions(len(rows), shards)
    )


def test_empty_input(spark):
    assert shuffle_into_shards(documents(spark, []), 8).isEmpty()
