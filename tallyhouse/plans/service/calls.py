"""Build XML requests for the accounting service. The caller is responsible for sending them.

The requests contain plaintext credentials, so these jobs do not persist their output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import concat_columns, format_iso_timestamp
from tallyhouse.functions.xml import Layout, name_based_uuid
from tallyhouse.operators.payloads import rows_to_xml
from tallyhouse.sources.datasets import read_dataset

# Protocol settings that the service expects in the control block of every request.
PROTOCOL_FIELDS = {
    "uniqueid": "false",
    "dtdversion": "3.0",
    "includewhitespace": "false",
}


def login_request_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a `getAPISession` request for each login call."""
    login = {
        "userid": col("user_name"),
        "companyid": concat_columns(["company_code", "slide_in"], ""),
        "password": col("user_secret"),
    }
    return _build_requests(
        spark,
        data_dir,
        "login",
        format_iso_timestamp("sent_at"),
        {"login": login},
        {"getAPISession": {}},
    )


def query_request_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a `readByQuery` request for each query call, selecting the given fields of one object type."""
    session = {"sessionid": col("session_token")}
    query = {
        "object": col("object_name"),
        "fields": col("field_list"),
        "query": col("query_text"),
    }
    return _build_requests(
        spark,
        data_dir,
        "query",
        col("call_id").cast("string"),
        session,
        {"readByQuery": query},
    )


def _build_requests(
    spark: SparkSession,
    data_dir: str,
    call_type: str,
    control_id: Column,
    authentication: Layout,
    api_function: Layout,
) -> DataFrame:
    envelope = {
        "control": {
            "senderid": col("sender_name"),
            "password": col("sender_secret"),
            "controlid": col("control_id"),
            **PROTOCOL_FIELDS,
        },
        "operation": {
            "authentication": authentication,
            "content": {
                "function": {"@controlid": name_based_uuid("call_id"), **api_function}
            },
        },
    }
    calls = (
        read_dataset(spark, data_dir, "api_calls")
        .where(col("kind") == call_type)
        .withColumn("control_id", control_id)
    )
    return rows_to_xml(calls, envelope, "request", "request_xml").select(
        "call_id", "control_id", "request_xml"
    )
