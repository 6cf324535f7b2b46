from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.operators import profiling
from tallyhouse.operators.ranking import (
    ascending,
    descending,
    add_row_numbers,
    sort_rows,
)
from tallyhouse.plans.loads.extracts import sorted_sales_extract
from tallyhouse.runtime.session import temporary_settings
from tests.support import assert_same_rows, make_df, rows_of

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_nulls_sort_last_in_both_directions(spark):
    df = make_df(spark, "x int", [(2,), (None,), (1,)])
    assert rows_of(sort_rows(df, [ascending("x")])) == [(1,), (2,), (None,)]
    assert rows_of(sort_rows(df, [descending("x")])) == [(2,), (1,), (None,)]


def test_add_row_numbers_spreads_ties_across_partitions(spark):
    df = spark.range(9000).select(
        when(col("id") % 3 == 0, col("id")).otherwise(4000).alias("x")
    )
    with temporary_settings(spark, NO_COALESCE):
        numbered_rows = rows_of(
            add_row_numbers(df, [descending("x")]).select(
                "x", "position", spark_partition_id()
            )
        )
    values, positions, partition_ids = zip(*numbered_rows)
    assert list(positions) == list(range(1, 9001))
    assert list(values) == sorted((row[0] for row in rows_of(df)), reverse=True)
    assert max(Counter(partition_ids).values()) < 3000


def test_extract_files_are_globally_sorted(spark, sample_dir, tmp_path):
    with temporary_settings(spark, NO_COALESCE):
        row_count = sorted_sales_extract(spark, sample_dir, str(tmp_path)).count()
    files = sorted((tmp_path / "sales_fy2024" / "run_0001").glob("part-*"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, row_count + 1))
    assert sorted_sales_extract(spark, sample_dir, str(tmp_path)).count() == row_count
    assert (
        files[0].exists()
        and (tmp_path / "sales_fy2024" / "run_0002" / "_SUCCESS").exists()
    )


def test_null_names_are_included_in_totals_but_not_counts(spark):
    rows = [(12, 100, 10, "x"), (1, 119, 30, None), (None, 120, 5, "")]
    tracks_df = make_df(spark, "month int, bpm int, streams int, name string", rows)
    bins_df = profiling.summarize_bins(tracks_df, "bpm", "streams", "name")
    assert_same_rows(
        bins_df.select("bin_label", "total_per_item"),
        [("100-119", 40.0), ("120-139", 5.0)],
    )
    assert_same_rows(
        profiling.season_average(tracks_df, "month", "streams"),
        [("Winter", 20.0), ("Fall", 5.0)],
    )
    assert_same_rows(
        profiling.season_count(tracks_df, "month", "name"), [("Winter", 1), ("Fall", 1)]
    )
