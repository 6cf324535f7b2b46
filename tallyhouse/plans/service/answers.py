"""Parse accounting service responses. Malformed ones never fail a job; they are quarantined in `malformed_answers`."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.functions.json import is_json_object, get_json_string_field
from tallyhouse.operators import payloads
from tallyhouse.operators.joins import LookupTable
from tallyhouse.operators.merge import key_range_partition, get_latest_versions
from tallyhouse.plans.conventions import select_report_columns
from tallyhouse.runtime.scratch import cached
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.tables import (
    append_idempotent,
    create_table,
    merge_into,
    open_database,
    save_table,
)

# DDL schema of the fields to extract per record type. Field names match the service's XML tags.
RECORD_FIELDS = {
    "vendor": "RECORDNO bigint, VENDORID string, NAME string",
    "customer": "RECORDNO bigint, CUSTOMERID string, NAME string",
}


def session_id_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the session ID from each login response and flag whether the XML is well-formed."""
    logins = LookupTable(
        read_dataset(spark, data_dir, "api_calls").where(col("kind") == "login"),
        ["call_id"],
    )
    responses = read_dataset(spark, data_dir, "api_responses").select(
        "response_id", "call_id", "body"
    )
    parsed = payloads.xml_first_text(
        logins.join(responses, "semi"), "body", "sessionid"
    )
    return select_report_columns(
        parsed,
        "response_id",
        "call_id",
        well_formed=col(payloads.XML_ERROR).isNull(),
        session_id="text",
    )


def auth_key_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the authentication key from each JSON response and flag whether the body is a valid JSON object."""
    return select_report_columns(
        _read_responses(spark, data_dir, "application/json"),
        "response_id",
        "call_id",
        valid_json=is_json_object("body"),
        auth_key=get_json_string_field("body", "AuthKey"),
    )


def xml_root_children(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the tag and attributes of each child of the root element in every XML response."""
    database = open_database(spark, output_dir)
    with _extract_valid_items(
        payloads.xml_children(_read_xml_responses(spark, data_dir), "body"), database
    ) as children:
        return save_table(children.drop("received_at"), f"{database}.answer_sections")


def xml_element_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the tag of every element in every XML response, for schema discovery."""
    database = open_database(spark, output_dir)
    with _extract_valid_items(
        payloads.xml_tags(_read_xml_responses(spark, data_dir), "body"), database
    ) as tags:
        return save_table(tags.drop("received_at"), f"{database}.answer_elements")


def vendor_records_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every vendor record in the XML responses into `vendor_records`."""
    return _load_records(spark, data_dir, output_dir, "vendor")


def customer_records_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every customer record in the XML responses into `customer_records`."""
    return _load_records(spark, data_dir, output_dir, "customer")


def vendor_master_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each vendor's latest record into `vendor_master` and quarantine records with a null `recordno`.

    The table stores each row's source version, so loads are idempotent and responses may arrive out of order.
    """
    database = open_database(spark, output_dir)
    key_cols = ["recordno"]
    version_cols = ["received_at", "response_id", "position"]
    master_table = f"{database}.vendor_master"
    has_key = col("recordno").isNotNull()
    with _extract_valid_items(_records(spark, data_dir, "vendor"), database) as vendors:
        append_idempotent(
            vendors.where(~has_key), f"{database}.unnumbered_vendors", ["response_id"]
        )
        latest = get_latest_versions(
            vendors.where(has_key), key_cols, version_cols
        ).withColumn("record_block", key_range_partition("recordno"))
        create_table(spark, master_table, latest.schema, partition_by=["record_block"])
        merged = merge_into(
            spark,
            master_table,
            latest,
            key_cols,
            version=version_cols,
            keyed_partitions=["record_block"],
        )
    return merged.select("recordno", "vendorid", "name", "response_id", "received_at")


def _read_responses(spark: SparkSession, data_dir: str, content_type: str) -> DataFrame:
    return read_dataset(spark, data_dir, "api_responses").where(
        col("content_type") == content_type
    )


def _read_xml_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_responses(spark, data_dir, "application/xml").select(
        "response_id", "received_at", "body"
    )


def _records(spark: SparkSession, data_dir: str, record_type: str) -> DataFrame:
    return payloads.xml_records(
        _read_xml_responses(spark, data_dir),
        "body",
        record_type,
        StructType.fromDDL(RECORD_FIELDS[record_type]),
    )


def _load_records(
    spark: SparkSession, data_dir: str, output_dir: str | None, record_type: str
) -> DataFrame:
    database = open_database(spark, output_dir)
    with _extract_valid_items(
        _records(spark, data_dir, record_type), database
    ) as records:
        return save_table(
            records.drop("received_at"), f"{database}.{record_type}_records"
        )


@contextmanager
def _extract_valid_items(parsed: DataFrame, database: str) -> Iterator[DataFrame]:
    """Quarantine malformed responses and yield the items of the valid ones, caching so each is parsed only once."""
    with cached(parsed):
        append_idempotent(
            payloads.filter_malformed(parsed),
            f"{database}.malformed_answers",
            ["response_id"],
        )
        items = payloads.explode_items(parsed, "response_id", "received_at")
        yield items.toDF(*map(str.lower, items.columns))
