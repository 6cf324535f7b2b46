"""Jobs that list, ingest and archive landed files. They take a real directory tree, as a root path or a `FileArea`.

Loads that ingest each file only once cannot handle a file that changes afterwards, such as a partial upload.
They record such files in the `changed_files` table and log a warning.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    lit,
    max_by,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.manifests import changed_files, get_latest_files
from tallyhouse.operators.payloads import filter_malformed
from tallyhouse.plans.conventions import LOAD_TIME, REPORT_DATE, select_report_columns
from tallyhouse.plans.loads.sales_table import EXPORT_ORIGIN, SalesTable
from tallyhouse.runtime.folders import exists
from tallyhouse.runtime.scratch import cached, scratch_folder, staged
from tallyhouse.sources import records
from tallyhouse.sources.files import FileArea, copy_files, file_manifest, open_area
from tallyhouse.sources.records import FILE_KEY
from tallyhouse.sources.tables import (
    append_idempotent,
    append_table,
    create_table,
    open_database,
    save_table,
)
from tallyhouse.streaming.landing import register_new_files, ingest_json_lines

log = logging.getLogger(__name__)

INBOX = "inbox"
ARCHIVE = f"{INBOX}/archive"
LOADED = "loaded"

AreaOrPath = str | FileArea

# The fields loaded from each exported sales line.
EXPORT_LINE_SCHEMA = "invoice_id bigint, line_no int, sale_date date, order_type string, amount decimal(18,2)"


def list_inbox(spark: SparkSession, area_dir: AreaOrPath) -> DataFrame:
    """List the top-level inbox files with their size and modification time, truncated to seconds."""
    files_df = file_manifest(spark, open_area(spark, area_dir), INBOX)
    truncated_time = substring_index(col("modified").cast("string"), ".", 1).cast(
        "timestamp_ntz"
    )
    return select_report_columns(
        files_df, *FILE_KEY, "length", file_time=truncated_time
    )


def load_latest_exports(
    spark: SparkSession, area_dir: AreaOrPath, output_dir: str | None = None
) -> DataFrame:
    """Append each folder's latest .jsonl file to `exported_lines`, routing malformed lines to `bad_lines`.

    Reloading a previously loaded file adds no rows.
    """
    area = open_area(spark, area_dir)
    database = open_database(spark, output_dir)
    exports_df = _list_files_with_suffix(spark, area, ".jsonl")
    tracking_table = f"{database}.read_exports"
    latest_df = get_latest_files(exports_df)
    if spark.catalog.tableExists(tracking_table):
        latest_df = latest_df.join(
            _quarantine_changed_files(
                exports_df, spark.table(tracking_table), database
            ),
            list(FILE_KEY),
            "anti",
        )
    append_idempotent(latest_df, tracking_table, FILE_KEY)
    with cached(records.read_json_lines(latest_df.drop("modified"), area)) as lines_df:
        append_idempotent(
            lines_df.where("NOT readable").select(*FILE_KEY, "text"),
            f"{database}.bad_lines",
            FILE_KEY,
        )
        parsed_df = records.parse_line_records(
            lines_df.where("readable"), StructType.fromDDL(EXPORT_LINE_SCHEMA)
        )
        return append_idempotent(parsed_df, f"{database}.exported_lines", FILE_KEY)


def load_documents(
    spark: SparkSession, area_dir: AreaOrPath, output_dir: str | None = None
) -> DataFrame:
    """Load the records of all .json files into `document_lines`, listing malformed files in `unreadable_documents`."""
    area = open_area(spark, area_dir)
    database = open_database(spark, output_dir)
    with cached(
        records.read_json_documents(_list_files_with_suffix(spark, area, ".json"), area)
    ) as documents_df:
        save_table(
            documents_df.where("NOT readable").select(*FILE_KEY),
            f"{database}.unreadable_documents",
        )
        parsed_df = records.parse_document_records(
            documents_df, StructType.fromDDL(EXPORT_LINE_SCHEMA)
        )
        return save_table(parsed_df, f"{database}.document_lines")


def load_with_inferred_schema(
    spark: SparkSession, area_dir: AreaOrPath, output_dir: str | None = None
) -> DataFrame:
    """Load all .json and .jsonl files into `discovered_records`, inferring a column for every field found.

    Malformed JSON is written to `unreadable_json`.
    """
    area = open_area(spark, area_dir)
    database = open_database(spark, output_dir)
    files_df = file_manifest(spark, area, recursive=True).drop("modified")
    file_name = col("name")
    lines_df = records.read_json_lines(
        files_df.where(file_name.endswith(".jsonl")), area
    ).drop("length", "place")
    documents_df = records.read_json_documents(
        files_df.where(file_name.endswith(".json")), area
    )
    parsed_df, malformed_df = records.infer_records(lines_df.unionByName(documents_df))
    save_table(malformed_df, f"{database}.unreadable_json")
    return save_table(parsed_df, f"{database}.discovered_records")


def load_xml_files(
    spark: SparkSession,
    area_dir: AreaOrPath,
    output_dir: str | None = None,
    object_type: str = "vendor",
    fields: str = "RECORDNO bigint, VENDORID string, NAME string, STATUS string",
    row_filter: str = "STATUS = 'active'",
) -> DataFrame:
    """Load the `object_type` elements of all .xml files into `xml_records`, regardless of file encoding.

    `fields` is a DDL schema of the child tags to read. `row_filter` is a SQL predicate on those fields; an empty one
    keeps all records. Files that cannot be fully parsed yield no records and are listed in `unreadable_xml`.
    """
    area = open_area(spark, area_dir)
    database = open_database(spark, output_dir)
    files_df = _list_files_with_suffix(spark, area, ".xml")
    with cached(
        records.read_xml_documents(
            files_df, area, object_type, StructType.fromDDL(fields)
        )
    ) as documents_df:
        save_table(filter_malformed(documents_df), f"{database}.unreadable_xml")
        filtered_df = records.explode_xml_records(
            documents_df, row_filter.strip() or None
        )
        return save_table(
            filtered_df.toDF(*map(str.lower, filtered_df.columns)),
            f"{database}.xml_records",
        )


def load_inbox_sales(
    spark: SparkSession,
    area_dir: AreaOrPath,
    target_table: str,
    inbox: str = INBOX,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge JSON exports from the inbox and its subfolders into a sales table, then copy them to `loaded/<yyyyMMdd>`.

    If a sales line has several records, the latest is kept, ordered by modification time, path and position in the
    file. Each line stores its origin, so a run that stopped before archiving can be safely retried. In the target's
    database, `unreadable_exports` receives malformed JSON and `loaded_exports` tracks processed files. The inbox is
    not modified.
    """
    area = open_area(spark, area_dir)
    sales_table = SalesTable(spark, target_table)
    file_name = col("name")
    database = target_table.rpartition(".")[0] or spark.catalog.currentDatabase()
    tracking_table = f"{database}.loaded_exports"
    schema = StructType.fromDDL(EXPORT_LINE_SCHEMA)
    lineage_cols = (*FILE_KEY, "place")
    pending_df = file_manifest(spark, area, inbox, recursive=True).where(
        file_name.rlike(r"\.jsonl?\z")
    )
    if spark.catalog.tableExists(tracking_table):
        _quarantine_changed_files(pending_df, spark.table(tracking_table), database)
        pending_df = pending_df.join(
            spark.table(tracking_table), list(FILE_KEY), "anti"
        )

    lines_df = records.read_json_lines(
        pending_df.where(file_name.endswith(".jsonl")).drop("modified"), area
    ).drop("length")
    documents_df = records.read_json_documents(
        pending_df.where(file_name.endswith(".json")), area
    )
    with staged(lines_df.unionByName(documents_df, allowMissingColumns=True)) as raw_df:
        append_idempotent(
            raw_df.where("NOT readable").select(*FILE_KEY, "text"),
            f"{database}.unreadable_exports",
            FILE_KEY,
        )
        parsed_df = records.parse_line_records(
            raw_df.where("readable AND place IS NOT NULL"), schema, lineage_cols
        )
        parsed_df = parsed_df.union(
            records.parse_document_records(
                raw_df.where("place IS NULL"), schema, lineage_cols
            )
        )
        origin = struct(
            col("modified").alias("landed"),
            concat_ws("/", *FILE_KEY).alias("path"),
            "place",
        )
        versioned_df = parsed_df.join(pending_df, list(FILE_KEY)).withColumn(
            EXPORT_ORIGIN, origin
        )
        merged_df = sales_table.merge(
            sales_table.changes(versioned_df, loaded_at, EXPORT_ORIGIN),
            version=EXPORT_ORIGIN,
        )

    copied_df = copy_files(
        pending_df,
        area,
        inbox,
        f"{LOADED}/{loaded_at:%Y%m%d}",
        staging_folder=f"{LOADED}/.copying",
    )
    create_table(spark, tracking_table, copied_df.schema)
    append_table(copied_df, tracking_table)
    return merged_df


def encode_files(
    spark: SparkSession,
    area_dir: AreaOrPath,
    output_dir: str | None = None,
    part_bytes: int = records.BASE64_PART_BYTES,
) -> DataFrame:
    """Store every file in the area as Base64 in `encoded_files`, for systems that accept only text.

    The table has one row per chunk of `part_bytes`, so it can hold files of any size. The returned DataFrame
    concatenates each file's chunks lazily; a file's text only has to fit in a single value when that result is read.
    """
    area = open_area(spark, area_dir)
    parts_df = records.read_base64_parts(
        file_manifest(spark, area, recursive=True), area, part_bytes
    )
    return records.concat_base64_parts(
        save_table(parts_df, f"{open_database(spark, output_dir)}.encoded_files")
    )


def archive_inbox(
    spark: SparkSession,
    area_dir: AreaOrPath,
    output_dir: str | None = None,
    load_date: date = REPORT_DATE,
) -> DataFrame:
    """Copy the top-level inbox files to `inbox/archive/<yyyyMMdd>` and return the files archived for that date.

    The inbox is not modified. Each file is recorded in the `filed` table once its copy is complete, so a rerun
    or restart processes only new or changed files.
    """
    area = open_area(spark, area_dir)
    tracking_table = f"{open_database(spark, output_dir)}.filed"
    target_folder = f"{ARCHIVE}/{load_date:%Y%m%d}"
    pending_df = file_manifest(spark, area, INBOX)
    if spark.catalog.tableExists(tracking_table):
        pending_df = pending_df.join(
            spark.table(tracking_table), pending_df.columns, "anti"
        )
    copied_df = copy_files(
        pending_df, area, INBOX, target_folder, staging_folder=f"{ARCHIVE}/.copying"
    )
    with staged(
        copied_df.withColumns(
            {"target_folder": lit(target_folder), "filed_at": current_timestamp()}
        )
    ) as archived_df:
        create_table(spark, tracking_table, archived_df.schema)
        append_table(archived_df, tracking_table)
        log.info("filed %d files in %s", archived_df.count(), target_folder)

    archive_log_df = spark.table(tracking_table).where(
        col("target_folder") == target_folder
    )
    return archive_log_df.groupBy("name", "target_folder").agg(
        max_by("copied_length", "filed_at").alias("length"),
        max_by("sha256", "filed_at").alias("sha256"),
    )


def stream_exports(
    spark: SparkSession, area_dir: AreaOrPath, output_dir: str | None = None
) -> DataFrame:
    """Ingest each .jsonl file exactly once into `landed_lines`, partitioned by landing date, and return all records."""
    area = open_area(spark, area_dir)
    output_dir = output_dir or scratch_folder(spark)
    schema = StructType.fromDDL(EXPORT_LINE_SCHEMA)
    arrivals_dir = f"{output_dir}/arrivals"
    exports_df = _list_files_with_suffix(spark, area, ".jsonl")
    has_previous_run = exists(spark, arrivals_dir)
    registered_df = register_new_files(exports_df, arrivals_dir)
    if has_previous_run:
        _quarantine_changed_files(
            exports_df, registered_df, open_database(spark, output_dir)
        )
    lines_df = ingest_json_lines(
        spark,
        area,
        arrivals_dir,
        schema,
        f"{output_dir}/landed_lines",
        f"{output_dir}/checkpoints/landed_lines",
    )
    return lines_df.where(col("outcome") == "loaded").select(
        *FILE_KEY, *schema.names, "load_date"
    )


def _quarantine_changed_files(
    files_df: DataFrame, loaded_df: DataFrame, database: str
) -> DataFrame:
    changed_df = save_table(
        changed_files(files_df, loaded_df), f"{database}.changed_files"
    )
    if count := changed_df.count():
        log.warning(
            "%d files changed after they were loaded; see %s.changed_files",
            count,
            database,
        )
    return changed_df


def _list_files_with_suffix(
    spark: SparkSession, area: FileArea, suffix: str
) -> DataFrame:
    return file_manifest(spark, area, recursive=True).where(
        col("name").endswith(suffix)
    )
