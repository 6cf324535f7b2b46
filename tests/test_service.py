"""Test that API requests round-trip through an XML parser and that response parsing matches a DOM parser."""

import re
import uuid
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions.xml import build_xml_document
from tallyhouse.plans.service import answers, calls
from tallyhouse.sources.tables import open_database
from tests.awkward import build_edge_case_datasets
from tests.by_hand import (
    parse_strict_json,
    xml_children,
    xml_elements,
    parse_xml_root,
    xml_text,
)
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    evaluate,
    rows_of,
    write_dataset,
)


def strip_invalid_xml_chars(text):
    return re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\U0000fffe\U0000ffff]", "", text or "")


def get_leaf_nodes(element, path=""):
    path = f"{path}/{element.tag}"
    return [leaf for child in element for leaf in get_leaf_nodes(child, path)] or [
        (path, element.text or "")
    ]


def expected_leaf_nodes(call, control_id, operation):
    control = {
        "senderid": call["sender_name"],
        "password": call["sender_secret"],
        "controlid": control_id,
    }
    control |= {"uniqueid": "false", "dtdversion": "3.0", "includewhitespace": "false"}
    parts = {"control": control, "operation": operation}
    return [
        (f"/request/{part}/{path}", strip_invalid_xml_chars(text))
        for part in parts
        for path, text in parts[part].items()
    ]


def login_request(call):
    operation = {
        "authentication/login/userid": call["user_name"],
        "authentication/login/companyid": (call["company_code"] or "")
        + (call["slide_in"] or ""),
        "authentication/login/password": call["user_secret"],
        "content/function/getAPISession": "",
    }
    return call["sent_at"].isoformat(), operation


def query_request(call):
    operation = {
        "authentication/sessionid": call["session_token"],
        "content/function/readByQuery/object": call["object_name"],
        "content/function/readByQuery/fields": call["field_list"],
        "content/function/readByQuery/query": call["query_text"],
    }
    return str(call["call_id"]), operation


def parse_xml_responses(data_dir):
    rows = [
        row
        for row in read_dataset_rows(data_dir, "api_responses")
        if row["content_type"] == "application/xml"
    ]
    return [(row, parse_xml_root(row["body"])) for row in rows]


def enumerate_response_items(data_dir, extract_items):
    return [
        (row["response_id"], position, *item)
        for row, root in parse_xml_responses(data_dir)
        if root
        for position, item in enumerate(extract_items(root), 1)
    ]


def make_record_extractor(record_tag):
    def get_field(record, tag):
        texts = [
            xml_text(child).strip(" \t\r\n")
            for child in xml_children(record)
            if child.tagName == tag
        ]
        return texts[0] or None if texts else None

    def extract_records(root):
        for record in xml_elements(root):
            if record.tagName == record_tag:
                digits = re.fullmatch("[0-9]+", get_field(record, "RECORDNO") or "")
                record_no = (
                    int(digits[0]) if digits and int(digits[0]) < 2**63 else None
                )
                yield record_no, get_field(
                    record, f"{record_tag.upper()}ID"
                ), get_field(record, "NAME")

    return extract_records


def vendor_master(data_dir):
    received_at = {
        row["response_id"]: row["received_at"]
        for row, _ in parse_xml_responses(data_dir)
    }
    sorted_records = sorted(
        enumerate_response_items(data_dir, make_record_extractor("vendor")),
        key=lambda record: (received_at[record[0]], *record[:2]),
    )
    latest = {
        fields[0]: (*fields, response_id, received_at[response_id])
        for response_id, _, *fields in sorted_records
    }
    return [row for record_no, row in latest.items() if record_no is not None]


@pytest.mark.parametrize(
    ("job", "kind", "describe"),
    [
        (calls.login_request_xml, "login", login_request),
        (calls.query_request_xml, "query", query_request),
    ],
)
def test_request_xml_round_trips(spark, data_dir, job, kind, describe):
    calls_by_id = {
        call["call_id"]: call
        for call in read_dataset_rows(data_dir, "api_calls")
        if call["kind"] == kind
    }
    rendered_rows = rows_of(job(spark, data_dir))
    function_ids = set()
    assert sorted(row[0] for row in rendered_rows) == sorted(calls_by_id)
    for call_id, control_id, document in rendered_rows:
        request, (expected_id, operation) = ElementTree.fromstring(document), describe(
            calls_by_id[call_id]
        )
        assert (
            document.startswith('<?xml version="1.0" encoding="UTF-8"?>')
            and control_id == expected_id
        )
        assert get_leaf_nodes(request) == expected_leaf_nodes(
            calls_by_id[call_id], expected_id, operation
        )
        function_ids.add(uuid.UUID(request.find(".//function").attrib["controlid"]))
    assert len(function_ids) == len(calls_by_id) and all(
        function_id.version == 3 for function_id in function_ids
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text() | st.text("&<>\"' \t\r\n]"), min_size=10))
def test_arbitrary_text_round_trips_as_element_and_attribute(spark, texts):
    layout = {"@a": col("x"), "text": col("x"), "fixed": "<&>"}
    for text, document in zip(
        texts, evaluate(spark, build_xml_document("r", layout), "string", texts)
    ):
        root = ElementTree.fromstring(document)
        assert (root.get("a"), root.findtext("text"), root.findtext("fixed")) == (
            strip_invalid_xml_chars(text),
            strip_invalid_xml_chars(text),
            "<&>",
        )


def test_extracts_session_ids(spark, data_dir):
    login_ids = {
        call["call_id"]
        for call in read_dataset_rows(data_dir, "api_calls")
        if call["kind"] == "login"
    }
    expected = []
    for row in read_dataset_rows(data_dir, "api_responses"):
        if row["call_id"] in login_ids:
            root = parse_xml_root(row["body"])
            session_elements = root.getElementsByTagName("sessionid") if root else []
            session_id = xml_text(session_elements[0]) if session_elements else ""
            expected.append(
                (row["response_id"], row["call_id"], bool(root), session_id or None)
            )
    assert_same_rows(answers.session_id_extract(spark, data_dir), expected)


def test_extracts_auth_keys(spark, data_dir):
    expected = []
    for row in read_dataset_rows(data_dir, "api_responses"):
        if row["content_type"] == "application/json":
            is_valid = isinstance(payload := parse_strict_json(row["body"]), dict)
            key = payload.get("AuthKey") if is_valid else None
            expected.append(
                (
                    row["response_id"],
                    row["call_id"],
                    is_valid,
                    key if isinstance(key, str) else None,
                )
            )
    assert_same_rows(answers.auth_key_extract(spark, data_dir), expected)


def tags(root):
    return [(element.tagName,) for element in xml_elements(root)]


def sections(root):
    return [
        (
            child.tagName,
            [
                {"name": name, "value": value}
                for name, value in sorted(child.attributes.items())
            ],
        )
        for child in xml_children(root)
    ]


@pytest.mark.parametrize(
    ("job", "items"),
    [
        (answers.xml_element_tags, tags),
        (answers.xml_root_children, sections),
        (answers.vendor_records_load, make_record_extractor("vendor")),
        (answers.customer_records_load, make_record_extractor("customer")),
    ],
)
def test_loads_items_and_quarantines_malformed_responses(
    spark, data_dir, tmp_path, job, items
):
    assert_same_rows(
        job(spark, data_dir, str(tmp_path)), enumerate_response_items(data_dir, items)
    )
    quarantine_df = spark.table(
        f"{open_database(spark, str(tmp_path))}.malformed_answers"
    )
    malformed_rows = [
        (row["response_id"], row["body"])
        for row, root in parse_xml_responses(data_dir)
        if not root
    ]
    assert_same_rows(quarantine_df.select("response_id", "body"), malformed_rows)


def test_vendor_master_sync_keeps_latest_records(spark, data_dir):
    assert_same_rows(
        answers.vendor_master_sync(spark, data_dir), vendor_master(data_dir)
    )


def test_vendor_master_sync_handles_out_of_order_and_duplicate_responses(
    spark, awkward_dir, tmp_path
):
    responses = build_edge_case_datasets()["api_responses"]
    for batch_id, batch in enumerate(
        [responses[:13], responses[10:12], responses[13:]]
    ):
        write_dataset(tmp_path / str(batch_id), "api_responses", batch)
        master_df = answers.vendor_master_sync(
            spark, f"{tmp_path}/{batch_id}", f"{tmp_path}/out"
        )
    assert_same_rows(master_df, vendor_master(awkward_dir))
    null_key_df = spark.table(
        f"{open_database(spark, f'{tmp_path}/out')}.unnumbered_vendors"
    ).drop("received_at")
    assert_same_rows(
        null_key_df,
        [
            row
            for row in enumerate_response_items(
                awkward_dir, make_record_extractor("vendor")
            )
            if row[2] is None
        ],
    )
