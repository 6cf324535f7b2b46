"""Reports on top tracks and how stream counts relate to track age, release season and tempo."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, col, datediff, log1p, row_number

from tallyhouse.functions import dates
from tallyhouse.operators import profiling, ranking
from tallyhouse.operators.cleaning import derive_columns, drop_missing
from tallyhouse.operators.regression import fit_least_squares
from tallyhouse.plans.conventions import (
    FISCAL_START,
    REPORT_DATE,
    select_report_columns,
)
from tallyhouse.sources.datasets import read_dataset


def streams_per_day(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compute each track's age in days and its average streams per day since release."""
    rate_cols = dates.rate_per_day("streams", "release_date", today)
    return select_report_columns(
        _read_tracks(spark, data_dir),
        "track_id",
        "track_name",
        "artist_name",
        "release_date",
        "streams",
        days_since_release=rate_cols["age"],
        average_streams_per_day=rate_cols["per_day"],
    )


def fiscal_columns_from_month(
    spark: SparkSession, data_dir: str, fiscal_start: int = FISCAL_START
) -> DataFrame:
    """Derive each track's fiscal period from its release year and month, since the day may be unknown."""
    fiscal_cols = dates.fiscal_parts_from_month(
        "release_year", "release_month", fiscal_start
    )
    return select_report_columns(
        _read_tracks(spark, data_dir).withColumns(fiscal_cols),
        "track_id",
        "fiscal_year",
        "fiscal_month",
        "fiscal_quarter",
        fiscal_year_name=dates.fiscal_labels("fiscal_year", "fiscal_quarter")[
            "fiscal_year_name"
        ],
        month_start=dates.month_start("release_year", "release_month"),
    )


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average streams and the count of non-null track names per release season."""
    summary = profiling.season_summary(
        _read_tracks(spark, data_dir), "release_month", "streams", "track_name"
    )
    return select_report_columns(
        summary, "season", avg_streams="average", track_count="item_count"
    )


def top_tracks(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top `k` tracks ranked by stream count."""
    ranked = ranking.top_k(_read_tracks(spark, data_dir), "streams", ["track_id"], k)
    return ranked.select("position", "track_id", "track_name", "artist_name", "streams")


def top_track_keys(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Count tracks per musical key among the `k` most streamed tracks with a non-null key."""
    key_counts = ranking.top_k_frequency(
        _read_tracks(spark, data_dir), "musical_key", "streams", ["track_id"], k
    )
    return key_counts.withColumnRenamed("row_count", "track_count")


def bpm_bins(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    """Compute streams per song for each BPM bin, numbered in ascending order. The BPM range bounds the bin count."""
    return select_report_columns(
        profiling.summarize_bins(
            _read_tracks(spark, data_dir), "bpm", "streams", "track_name", width
        ),
        bin_start=col("bin_start").cast("int"),
        bin_end=col("bin_end").cast("int"),
        bin_label="bin_label",
        song_count="item_count",
        total_streams="total",
        streams_per_song="total_per_item",
        position=row_number().over(Window.orderBy(asc_nulls_first("bin_start"))),
    )


def track_streams_regression(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Regress log streams on log age, season and tempo, returning actual and fitted values per released track."""
    tracks = drop_missing(_read_tracks(spark, data_dir), ["bpm"])
    age_days = datediff(dates.date_literal(today), "release_date")
    features = derive_columns(
        tracks.where(
            (col("streams") >= 0) & (col("release_date") <= dates.date_literal(today))
        ),
        {
            "season": dates.season("release_month"),
            "log_streams": log1p("streams"),
            "log_age": log1p(age_days),
        },
    )
    seasons = [*dates.SEASON_MONTHS, dates.DEFAULT_SEASON]
    predictions = fit_least_squares(
        features, "log_streams", ["log_age", "bpm"], "season", seasons
    )
    return select_report_columns(
        predictions, "track_id", "season", "log_streams", expected_log_streams="fitted"
    )


def _read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "tracks")
