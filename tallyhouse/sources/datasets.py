"""Schemas and readers for the lakehouse input datasets, each a file or folder at `<folder>/<name>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.runtime.folders import is_file
from tallyhouse.sources.tables import attach_database

_LINE_SCHEMA = (
    "invoice_id bigint, line_no int, sale_date date, date_key int, account_id bigint, product_id bigint, "
    "branch_id bigint, order_type string, quantity int, amount decimal(18,2)"
)

_FILE_SCHEMA = "file_id bigint, folder string, name string, is_dir boolean, created_at timestamp_ntz, content binary"

# Set `<prefix><dataset name>` to a catalog table name to make reports read that table instead of the Parquet files.
TABLE_SETTING_PREFIX = "spark.tallyhouse.table."

SCHEMAS = {
    "invoice_lines": f"{_LINE_SCHEMA}, memo string, created_on timestamp_ntz",
    "invoice_feed": f"feed_id bigint, {_LINE_SCHEMA}, source_system string, changed_at timestamp_ntz",
    "stock_snapshots": (
        "bin_id bigint, snapshot_date date, product_id bigint, branch_id bigint, on_hand int, "
        "inventory_value decimal(18,2)"
    ),
    "products": "product_id bigint, product_name string, category string, list_price decimal(18,2)",
    "branches": "branch_id bigint, branch_name string, territory string",
    "slicer_picks": "pick_id bigint, from_date date, to_date date, period_label string",
    "budget_sheet": (
        "row_id bigint, entry_date string, channel string, status_code string, division string, "
        "department string, team string, units_text string, amount_text string"
    ),
    "tracks": (
        "track_id bigint, track_name string, artist_name string, release_date date, release_year int, "
        "release_month int, streams bigint, musical_key string, bpm int"
    ),
    "gauge_readings": (
        "reading_id bigint, product_id bigint, characteristic string, measured_at timestamp_ntz, "
        "value double, lsl double, usl double"
    ),
    "landed_files": _FILE_SCHEMA,
    "api_calls": (
        "call_id bigint, kind string, sent_at timestamp_ntz, sender_name string, sender_secret string, "
        "company_code string, slide_in string, user_name string, user_secret string, session_token string, "
        "object_name string, field_list string, query_text string"
    ),
    "api_responses": (
        "response_id bigint, call_id bigint, received_at timestamp_ntz, http_status int, content_type string, "
        "body string"
    ),
    "xml_files": _FILE_SCHEMA,
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a dataset or has the wrong type."""


def dataset_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, avoiding a schema inference job."""
    if table := spark.conf.get(TABLE_SETTING_PREFIX + name, None):
        return spark.table(table).select(*StructType.fromDDL(SCHEMAS[name]).names)
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(folder, name))


def discover_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset with its schema inferred from the source."""
    table = spark.conf.get(TABLE_SETTING_PREFIX + name, None)
    return (
        spark.table(table) if table else spark.read.parquet(dataset_path(folder, name))
    )


def read_validated_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Validate a dataset's schema and read it, so jobs that modify tables do not write nulls for a missing column."""
    validate_schema(discover_dataset(spark, folder, name), name)
    return read_dataset(spark, folder, name)


def validate_schema(df: DataFrame, name: str) -> None:
    """Raise `SchemaMismatch` unless `df` has all of the dataset's declared columns with the declared types."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")


def attach_datasets(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """Register the datasets as SQL tables and return the database name."""
    return attach_database(
        spark, folder, {name: dataset_path(folder, name) for name in names}
    )


def stream_dataset(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a dataset as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = dataset_path(folder, name)
    # The file stream source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        dataset_path(folder, f"{{{name}}}") if is_file(spark, path) else path
    )
