"""Test merging change feeds that exceed the broadcast threshold into a much larger target table."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING, LookupTable
from tallyhouse.operators.merge import get_latest_versions, upsert
from tallyhouse.operators.partitioning import MAX_OPEN_FILES, compact_for_write
from tallyhouse.operators.restatement import apply_restatements
from tallyhouse.plans import load_equivalent_sql, find_jobs
from tallyhouse.runtime.session import temporary_settings
from tallyhouse.sources import tables
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    recorded_plans,
    rows_of,
    get_total_shuffle_bytes,
    get_shuffle_row_counts,
    query_duckdb,
    write_dataset,
)

LOW_BROADCAST_THRESHOLD = {BROADCAST_LIMIT_SETTING: "1000"}
FILTER_BROADCAST_THRESHOLD = {BROADCAST_LIMIT_SETTING: "20000"}
STORED_LINE_COUNT = 20_000

LOAD_JOBS = [
    "nightly_refresh",
    "restated_month_totals",
    "load_then_report",
    "silver_merge_preserve",
    "stream_silver_merge",
    "silver_merge",
]


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write synthetic sales with duplicate keys, partially null keys, multi-version lines and duplicate feed rows."""

    def make_line(invoice_id, amount, line_no=1):
        sale = {
            "sale_date": date(2024, 12, 2),
            "date_key": 20241202,
            "order_type": "Rush",
            "amount": Decimal(amount),
        }
        return sale | {
            "invoice_id": invoice_id,
            "line_no": line_no,
            "product_id": amount % 3,
            "branch_id": amount % 2,
        }

    data_dir = tmp_path_factory.mktemp("large")
    audit_fields = {"memo": "stored", "created_on": datetime(2024, 12, 3)}
    target_rows = [make_line(100 * i, i) for i in range(STORED_LINE_COUNT)] + [
        make_line(0, 5),
        make_line(None, 6),
    ]
    changes = [make_line(30_000 * i, 7) for i in range(100)] + [
        make_line(0, 8),
        make_line(None, 9),
        make_line(100, 4, None),
    ]
    feed = [
        row | {"feed_id": feed_id, "changed_at": datetime(2025, 1, 2)}
        for feed_id, row in enumerate(changes)
    ]
    write_dataset(
        data_dir, "invoice_lines", [row | audit_fields for row in target_rows]
    )
    write_dataset(data_dir, "invoice_feed", feed + feed[-5:])
    return str(data_dir)


def make_invoice_lines(invoice_ids, **overrides):
    defaults = {
        "line_no": 1,
        "date_key": 20241202,
        "order_type": "Rush",
        "created_on": datetime(2024, 12, 3),
    }
    return [
        defaults | {"invoice_id": invoice_id, "amount": Decimal(1)} | overrides
        for invoice_id in invoice_ids
    ]


def make_feed_rows(invoice_ids, first_id=0, **overrides):
    lines = make_invoice_lines(
        invoice_ids, changed_at=datetime(2025, 1, 2), **overrides
    )
    return [
        line | {"feed_id": feed_id, "amount": Decimal(feed_id)}
        for feed_id, line in enumerate(lines, first_id)
    ]


def measure_load_shuffle_bytes(spark, job_name, data_dir, settings, **options):
    """Run a load job, check its output against the equivalent SQL and return the total bytes shuffled."""
    job = find_jobs()[job_name]
    with temporary_settings(spark, settings), recorded_plans(spark) as plans:
        result_df = job(spark, str(data_dir), **options)
    assert_same_rows(result_df, query_duckdb(data_dir, load_equivalent_sql(job)))
    return get_total_shuffle_bytes(plans)


@pytest.mark.parametrize("name", ["load_then_report"])
def test_inserts_above_broadcast_threshold_add_little_shuffle(spark, tmp_path, name):
    write_dataset(
        tmp_path, "invoice_lines", make_invoice_lines([*range(0, 4000, 2), 0, None])
    )
    write_dataset(
        tmp_path,
        "invoice_feed",
        make_feed_rows([*range(0, 1000, 2), *range(1, 16_000, 2), 1, None]),
    )
    baseline_shuffle_bytes = measure_load_shuffle_bytes(spark, name, tmp_path, {})
    assert (
        measure_load_shuffle_bytes(spark, name, tmp_path, FILTER_BROADCAST_THRESHOLD)
        < 1.3 * baseline_shuffle_bytes
    )


@pytest.mark.parametrize("null_is_key", [False, True])
@pytest.mark.parametrize(
    "version", [[], ["the.day", "step"]], ids=["unversioned", "versioned"]
)
def test_full_row_upsert_by_key_matches_join_based_upsert(spark, version, null_is_key):
    def build_df(ids_df, key_expr, day_expr):
        return ids_df.selectExpr(
            f"nullif({key_expr} DIV 3, 7) AS `the.key`",
            f"nullif({key_expr} % 3, 2) AS line",
            f"nullif({day_expr}, 0) AS `the.day`",
            f"{day_expr} % 2 AS step",
            f"concat('{day_expr}', id) AS value",
        )

    target_df = build_df(spark.range(900), "(id % 701)", "id % 5")
    source_df = build_df(spark.range(0, 800, 2), "int(id)", "id % 7")
    upsert_kwargs = {
        "keys": ["the.key", "line"],
        "version": version,
        "null_is_key": null_is_key,
        "clustered_by": ["line"],
    }
    expected_df = upsert(target_df, source_df, **upsert_kwargs)
    for threshold in ("150", "20000"):
        with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: threshold}):
            merged_df = upsert(target_df, source_df, **upsert_kwargs)
            assert merged_df.dtypes == expected_df.dtypes
            assert_same_rows(merged_df, expected_df)


@pytest.mark.parametrize(("values", "shuffles"), [(3, 0), (MAX_OPEN_FILES + 1, 1)])
def test_compaction_produces_large_files_and_skips_shuffle_for_few_partitions(
    spark, values, shuffles
):
    df = spark.range(200_000 * values, numPartitions=20).selectExpr(
        f"nullif(id % {values}, 0) AS part"
    )
    compacted_df = compact_for_write(df, ["part"])
    rows_per_file = [
        row_count
        for *_, row_count in rows_of(
            compacted_df.groupBy(spark_partition_id(), "part").count()
        )
    ]
    assert sum(rows_per_file) == 200_000 * values and min(rows_per_file) >= 100_000
    assert get_executed_plan(compacted_df).count("- Exchange") == shuffles
    assert compact_for_write(df.limit(0), ["part"]).isEmpty()


@pytest.mark.parametrize("name", ["silver_merge_preserve", "silver_merge"])
def test_feed_columns_missing_from_target_are_not_shuffled(spark, tmp_path, name):
    feed = make_feed_rows([*range(200), 1, None], source_system="x" * 5000)
    write_dataset(
        tmp_path, "invoice_lines", make_invoice_lines(range(100), memo="stored")
    )
    write_dataset(tmp_path, "invoice_feed", feed)
    assert 0 < measure_load_shuffle_bytes(spark, name, tmp_path, {}) < 1000 * len(feed)


def test_rejects_many_conflicting_rows_without_shuffling_feed(spark, tmp_path):
    feed = make_feed_rows(
        [*range(4000), *range(500), None, None], source_system="x" * 5000
    )
    write_dataset(tmp_path, "invoice_lines", make_invoice_lines(range(400, 600)))
    write_dataset(tmp_path, "invoice_feed", feed + feed[:1])
    output_dir = str(tmp_path / "lake")
    assert (
        0
        < measure_load_shuffle_bytes(
            spark,
            "silver_merge",
            tmp_path,
            FILTER_BROADCAST_THRESHOLD,
            output_dir=output_dir,
        )
        < 1000 * len(feed)
    )
    rejected_df = spark.table(
        f"{tables.open_database(spark, output_dir)}.rejected_feed"
    )
    assert_same_rows(
        rejected_df, query_duckdb(tmp_path, "FROM invoice_feed WHERE invoice_id < 500")
    )


def test_latest_versions_deduplicates_skewed_key_before_shuffle(spark):
    versions_df = spark.range(9000, numPartitions=4).selectExpr(
        "1 + id DIV 9000 AS key", "nullif(id, 5) AS version"
    )
    with recorded_plans(spark) as plans:
        assert_same_rows(
            get_latest_versions(versions_df, ["key"], ["version"]), [(1, 8999)]
        )
    assert get_shuffle_row_counts(plans) == [4]


def test_latest_versions_respects_key_collation(spark):
    versions_df = spark.range(6).selectExpr(
        "collate(if(id % 2 = 0, 'a', 'A'), 'UTF8_LCASE') AS key", "id AS version"
    )
    assert_same_rows(get_latest_versions(versions_df, ["key"], ["version"]), [("A", 5)])


@pytest.mark.parametrize(
    "limit",
    [0, 150, 5000, 10**6],
    ids=["no filter", "overfull filter", "filter", "broadcast"],
)
def test_lookup_splits_matched_and_unmatched_rows_exactly(spark, limit):
    df = spark.range(6000).selectExpr("id", "nullif(id % 3000, 0) AS key")
    lookup_df = spark.range(0, 3290, 7).selectExpr("int(nullif(id, 0)) AS key")
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        matched, unmatched = map(rows_of, LookupTable(lookup_df, ["key"]).split(df))
    assert_same_rows(
        matched, [(i, i % 3000 or None) for i in range(6000) if i % 3000 % 7 == 0]
    )
    assert_same_rows(matched + unmatched, df)


def test_restatement_does_not_shuffle_unchanged_totals(spark):
    stored_df = spark.range(5000).selectExpr(
        "nullif(id, 0) AS key", "1L AS row_count", "1L AS value_count", "id AS total"
    )
    changes_df = spark.range(100).selectExpr(
        "nullif(id, 0) AS key",
        "id % 2 AS new_row_count",
        "id % 2 AS new_value_count",
        "-id AS new_total",
    )
    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD), recorded_plans(
        spark
    ) as plans:
        totals = rows_of(apply_restatements(stored_df, changes_df, ["key"]))
    restated_rows = [(key, 1, 1, -key) for key in range(1, 100, 2)]
    assert_same_rows(
        totals, restated_rows + [(key, 1, 1, key) for key in range(100, 5000)]
    )
    assert max(get_shuffle_row_counts(plans)) < 500


@pytest.mark.parametrize("null_is_key", [False, True])
def test_saturated_key_filter_has_no_false_negatives(spark, null_is_key):
    target_df = spark.range(900).selectExpr(
        "nullif(id % 600, 7) AS key", "'old' AS value", "id AS kept"
    )
    source_df = spark.range(0, 700, 7).selectExpr(
        "int(nullif(id, 7)) AS key", "'new' AS value", "-id AS kept"
    )
    expected = rows_of(
        upsert(target_df, source_df, ["key"], ["kept"], null_is_key=null_is_key)
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "150"}):
        assert_same_rows(
            upsert(target_df, source_df, ["key"], ["kept"], null_is_key=null_is_key),
            expected,
        )


def test_upsert_respects_key_collation(spark):
    def build_df(prefix):
        return spark.range(50).selectExpr(
            f"collate(concat('{prefix}', id), 'UTF8_LCASE') AS key",
            f"'{prefix}' AS value",
        )

    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD):
        assert_same_rows(
            upsert(build_df("a"), build_df("A"), ["key"]).select("value"), [("A",)] * 50
        )


def test_clustered_rows_are_written_without_sort(spark, database):
    table_name = f"{database}.numbers"
    df = make_df(spark, "id int, part int", [(1, 0), (2, 1)])
    with recorded_plans(spark) as plans:
        tables.replace_partitions(
            tables.save_table(df, table_name, ["part"], shuffle=False), table_name
        )
    assert plans and not any("Sort" in plan for plan in plans)
    assert_same_rows(spark.table(table_name), df)
