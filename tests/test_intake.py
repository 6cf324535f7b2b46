"""Test the file ingestion jobs on real directory trees against a file-by-file reference implementation."""

import base64
import hashlib
import json
import logging
import os
from datetime import date, datetime, timedelta
from itertools import groupby
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.sql.functions import col, explode, lit, parse_json, raise_error, when

from tallyhouse.operators.inference import flatten_variants
from tallyhouse.plans.conventions import LOAD_TIME
from tallyhouse.plans.landing import intake
from tallyhouse.plans.loads.sales_table import SalesTable
from tallyhouse.sources import files, records
from tallyhouse.sources.tables import open_database
from tests.awkward import JSON_RECORD
from tests.by_hand import (
    document_records,
    to_date_key,
    line_records,
    parse_json_lines,
    expected_merged_exports,
    xml_fields,
    parse_xml_root,
)
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    rows_of,
    stopping_at_overwrite,
    without_catalog,
)


class LandingZone:
    """A directory tree built from rows with the `landed_files` schema, plus an output directory for job tables."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.root = base_dir / "the area"
        self.output = str(base_dir / "out")
        self.files = []
        self.root.mkdir()

    def add(
        self,
        folder,
        name,
        content=b"",
        created_at=datetime(2025, 1, 1),
        is_dir=False,
        file_id=None,
    ):
        path = self.root / folder / name
        (path if is_dir else path.parent).mkdir(parents=True, exist_ok=True)
        if not is_dir:
            path.write_bytes(content or b"")
            os.utime(
                path,
                ns=(
                    (created_at - datetime(1970, 1, 1))
                    // timedelta(microseconds=1)
                    * 1000,
                )
                * 2,
            )
            self.files.append((folder, name, created_at, content or b""))

    def ending(self, suffix):
        return [file for file in self.files if file[1].endswith(suffix)]

    def run(self, job, **options):
        return job(self.spark, str(self.root), self.output, **options)

    def table(self, name):
        return self.spark.table(f"{open_database(self.spark, self.output)}.{name}")

    def opened(self):
        return files.open_area(self.spark, str(self.root))


@pytest.fixture
def area(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture
def landed(area, data_dir):
    for row in read_dataset_rows(data_dir, "landed_files"):
        area.add(**row)
    return area


def bad_lines(jsonl_files):
    return [
        file[:2]
        for file in jsonl_files
        for value in parse_json_lines(file[3])
        if not isinstance(value, dict)
    ]


def expected_stream_records(area):
    return [
        (folder, name, *record, to_date_key(created_at))
        for folder, name, created_at, content in area.ending(".jsonl")
        for record in line_records(content)
    ]


def test_list_inbox_returns_file_metadata(spark, landed):
    inbox_files = [file for file in landed.files if file[0] == "inbox"]
    expected = [
        (folder, name, len(content), created_at.replace(microsecond=0))
        for folder, name, created_at, content in inbox_files
    ]
    assert_same_rows(intake.list_inbox(spark, str(landed.root)), expected)


@pytest.mark.parametrize("part_bytes", [records.BASE64_PART_BYTES, 99])
def test_base64_encoding_round_trips(landed, part_bytes):
    encoded = rows_of(landed.run(intake.encode_files, part_bytes=part_bytes))
    decoded = [(*row[:3], base64.b64decode(row[3], validate=True)) for row in encoded]
    assert_same_rows(
        decoded,
        [
            (folder, name, len(content), content)
            for folder, name, _, content in landed.files
        ],
    )
    assert landed.table("encoded_files").where(col("length") > part_bytes).isEmpty()


def test_rejects_part_size_that_requires_base64_padding(spark, tmp_path):
    with pytest.raises(ValueError, match="three bytes"):
        LandingZone(spark, tmp_path).run(intake.encode_files, part_bytes=100)


def test_loads_latest_export_per_folder_idempotently(landed):
    sorted_files = sorted(
        landed.ending(".jsonl"),
        key=lambda file: (file[0], datetime.max - file[2], file[1]),
    )
    latest_files = [
        next(candidates)
        for _, candidates in groupby(sorted_files, key=lambda file: file[0])
    ]
    landed.run(intake.load_latest_exports)
    loaded_df = landed.run(intake.load_latest_exports)
    assert_same_rows(
        loaded_df,
        [
            (*file[:2], *record)
            for file in latest_files
            for record in line_records(file[3])
        ],
    )
    assert_same_rows(landed.table("bad_lines").drop("text"), bad_lines(latest_files))


def test_each_document_loads_atomically(landed):
    records_by_file = {
        file[:2]: document_records(file[3]) for file in landed.ending(".json")
    }
    loaded_df = landed.run(intake.load_documents)
    assert_same_rows(
        loaded_df,
        [
            (*file, *record)
            for file, parsed in records_by_file.items()
            for record in parsed or []
        ],
    )
    assert_same_rows(
        landed.table("unreadable_documents"),
        [file for file, parsed in records_by_file.items() if parsed is None],
    )


def test_schema_inference_preserves_all_records(landed):
    expected = [
        file[:2] for file in landed.ending(".jsonl") for _ in line_records(file[3])
    ]
    expected += [
        file[:2]
        for file in landed.ending(".json")
        for _ in document_records(file[3]) or []
    ]
    assert_same_rows(
        landed.run(intake.load_with_inferred_schema).select("folder", "name"), expected
    )


def test_schema_inference_handles_new_nested_mixed_type_and_colliding_fields(area):
    area.add(
        "inbox",
        "a.jsonl",
        b'{"id": 1, "mixed": 5, "name": "member"}\n{"ID": 2, "tender": {"kind": "cash"}}',
    )
    area.add(
        "inbox", "b.json", b'[\n {"mixed": "n/a", "tags": ["x"], "a.b c": true}\n]'
    )
    inferred_df = area.run(intake.load_with_inferred_schema)
    assert inferred_df.columns == [
        "folder",
        "name",
        "ID",
        "a.b c",
        "id_2",
        "mixed",
        "name_2",
        "tags",
        "tender",
    ]
    expected = [
        ("inbox", "a.jsonl", None, None, 1, "5", "member", None, None),
        ("inbox", "a.jsonl", 2, None, None, None, None, None, {"kind": "cash"}),
        ("inbox", "b.json", None, True, None, "n/a", None, ["x"], None),
    ]
    assert_same_rows(inferred_df, expected)


def test_stream_partitions_records_by_load_date_and_quarantines_bad_lines(
    spark, landed
):
    expected = expected_stream_records(landed)
    assert_same_rows(landed.run(intake.stream_exports), expected)
    partition_dirs = Path(landed.output).glob("landed_lines/outcome=loaded/*")
    assert {path.name for path in partition_dirs} == {
        f"load_date={row[-1]}" for row in expected
    }
    lines_df = spark.read.schema("folder string, name string, outcome string").parquet(
        f"{landed.output}/landed_lines"
    )
    quarantined_df = lines_df.where("outcome = 'quarantined'").select("folder", "name")
    assert_same_rows(quarantined_df, bad_lines(landed.ending(".jsonl")))


def test_stream_resumes_after_failure_and_loads_only_new_files(area, monkeypatch):
    area.add("inbox", "first.jsonl", JSON_RECORD)
    area.run(intake.stream_exports)
    area.add("inbox", "late.jsonl", JSON_RECORD, datetime(2020, 1, 1))
    area.add("inbox/till", "second.jsonl", JSON_RECORD + b"\n" + JSON_RECORD)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        failing_expr = when(
            col("name") == "late.jsonl", raise_error("stopped for the test")
        ).otherwise(True)
        patch.setattr(records, "is_json_object", lambda _: failing_expr)
        area.run(intake.stream_exports)
    area.add("inbox", "third.jsonl", JSON_RECORD)
    for _ in range(2):
        assert_same_rows(area.run(intake.stream_exports), expected_stream_records(area))


def test_archive_contains_exact_copies(landed):
    content_by_name = {
        name: content for folder, name, _, content in landed.files if folder == "inbox"
    }
    archive_dir = "inbox/archive/20250115"
    expected = [
        (name, archive_dir, len(content), hashlib.sha256(content).hexdigest())
        for name, content in content_by_name.items()
    ]
    assert_same_rows(landed.run(intake.archive_inbox), expected)
    assert {
        file.name: file.read_bytes() for file in (landed.root / archive_dir).iterdir()
    } == content_by_name
    assert all((landed.root / "inbox" / name).exists() for name in content_by_name)


def test_archiving_is_resumable_and_idempotent(spark, area, caplog):
    caplog.set_level(logging.INFO, "tallyhouse")
    area.add("inbox", "a", b"whole")
    area.add("inbox/archive/20250115", "a", b"left by a stopped run")
    assert_same_rows(
        area.run(intake.archive_inbox).select("name", "length"), [("a", 5)]
    )
    area.output = without_catalog(area.output)
    assert_same_rows(
        area.run(intake.archive_inbox).select("name", "length"), [("a", 5)]
    )
    area.add("inbox", "a", b"sent again")
    assert_same_rows(
        area.run(intake.archive_inbox).select("name", "length"), [("a", 10)]
    )
    area.add("inbox", "b")
    assert_same_rows(
        area.run(intake.archive_inbox, load_date=date(2025, 1, 16)).select("name"),
        [("b",)],
    )
    assert [
        record.args[0] for record in caplog.records if record.name == intake.__name__
    ] == [1, 0, 1, 1]


@pytest.mark.parametrize("walk_budget", [0, 30, 1000])
@pytest.mark.parametrize("mounted", [True, False])
def test_recursive_listing_is_complete_for_any_walk_budget(
    spark, area, walk_budget, mounted
):
    for folder in ("", "a", "a/b", "a/b/c", "a/d", "e", "f"):
        area.add(folder, "file")
    fake_object_store = files.FileArea(
        fs.SubTreeFileSystem(str(area.root), fs.LocalFileSystem()), ""
    )
    file_area = area.opened() if mounted else fake_object_store
    listing_df = files.list_area(
        spark, file_area, recursive=True, walk_budget=walk_budget
    )
    paths = [
        (str(Path(folder, name)), is_dir)
        for folder, name, is_dir, *_ in rows_of(listing_df)
    ]
    assert_same_rows(
        paths,
        [
            (str(path.relative_to(area.root)), path.is_dir())
            for path in area.root.rglob("*")
        ],
    )


@pytest.mark.parametrize("split_bytes", [1, 2, 5, 1000])
def test_reads_each_line_exactly_once_for_any_split_size(spark, area, split_bytes):
    lines = [b"", b"one", b"", b"", "é漢\r".encode(), b"\xff\x85", b"x" * 40, b"last"]
    area.add("in", "open", b"\n".join(lines))
    area.add("in", "closed", b"\n".join(lines) + b"\n")
    lines_df = files.read_lines(
        files.file_manifest(spark, area.opened(), "in"),
        area.opened(),
        split_bytes=split_bytes,
    )
    assert_same_rows(
        lines_df.select("name", "line"),
        [(name, line) for name in ("open", "closed") for line in lines],
    )


def test_missing_landing_zone_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        intake.load_documents(spark, str(tmp_path / "mistyped"))


def test_read_json_handles_json_lines_and_multiline_documents(spark, area):
    area.add("lines", "a.json", b'{"a": 1}\n{"a": 2}')
    area.add("document", "a.json", b'[\n{"a":\n3}\n]')
    assert_same_rows(records.read_json(spark, f"{area.root}/lines"), [(1,), (2,)])
    assert_same_rows(
        records.read_json(
            spark, f"{area.root}/document", multiline=True, schema="a int"
        ),
        [(3,)],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        records.read_json(spark, f"{area.root}/document", schema="a int").collect()


def test_xml_load_matches_dom_parser(area, data_dir):
    for row in read_dataset_rows(data_dir, "xml_files"):
        area.add(**row)
    documents = {file[:2]: file[3] for file in area.ending(".xml")}

    def expected_records(row_tag, *tags):
        return [
            (*file, *record)
            for file, content in documents.items()
            for record in xml_fields(content, row_tag, tags)
        ]

    active_vendors = [
        vendor
        for vendor in expected_records("vendor", "VENDORID", "NAME", "STATUS")
        if vendor[-1] == "active"
    ]
    assert_same_rows(area.run(intake.load_xml_files).drop("position"), active_vendors)
    malformed_files = [
        file for file, content in documents.items() if not parse_xml_root(content)
    ]
    assert_same_rows(area.table("unreadable_xml").drop("xml_error"), malformed_files)
    customers_df = area.run(
        intake.load_xml_files,
        object_type="customer",
        fields="RECORDNO bigint",
        row_filter="",
    )
    assert_same_rows(customers_df.drop("position"), expected_records("customer"))


def test_inbox_sales_load_exactly_once_after_failure(spark, landed, data_dir, database):
    sales_table = SalesTable.open(spark, data_dir, database)
    archive_dir = landed.root / "loaded" / "20250115"
    with stopping_at_overwrite(1):
        intake.load_inbox_sales(spark, str(landed.root), sales_table.name)
    assert not archive_dir.exists()
    expected = expected_merged_exports(
        read_dataset_rows(data_dir, "invoice_lines"), landed.files, LOAD_TIME
    )
    for _ in range(2):
        assert_same_rows(
            intake.load_inbox_sales(spark, str(landed.root), sales_table.name), expected
        )

    exports, documents = (
        [file for file in landed.ending(suffix) if file[0].startswith("inbox")]
        for suffix in (".jsonl", ".json")
    )
    archived_files = {
        f"inbox/{path.relative_to(archive_dir)}": path.read_bytes()
        for path in archive_dir.rglob("*")
        if path.is_file()
    }
    assert archived_files == {
        f"{folder}/{name}": content for folder, name, _, content in exports + documents
    }
    expected_malformed = bad_lines(exports) + [
        file[:2] for file in documents if document_records(file[3]) is None
    ]
    assert_same_rows(
        spark.table(f"{database}.unreadable_exports").drop("text"), expected_malformed
    )


@pytest.mark.parametrize("job", [intake.stream_exports, intake.load_latest_exports])
def test_quarantines_file_appended_to_after_load(area, caplog, job):
    area.add("inbox", "a.jsonl", JSON_RECORD + b"\n")
    area.run(job)
    area.add("inbox", "a.jsonl", (JSON_RECORD + b"\n") * 3)
    assert area.run(job).count() == 1 and "1 files changed" in caplog.text
    changed_df = area.table("changed_files").select("name", "known_length", "length")
    assert_same_rows(
        changed_df, [("a.jsonl", len(JSON_RECORD) + 1, 3 * len(JSON_RECORD) + 3)]
    )


def test_field_names_are_not_subject_to_variable_substitution(area):
    area.add("inbox", "a.jsonl", b'{"${env:PATH}": 5}')
    for _ in range(2):
        assert (
            area.run(intake.load_with_inferred_schema).first().asDict()["${env:PATH}"]
            == 5
        )


def test_schema_inference_preserves_objects_with_dynamic_keys(area):
    area.add(
        "inbox",
        "a.jsonl",
        "\n".join(f'{{"by_id": {{"k{i}": 1}}}}' for i in range(3000)).encode(),
    )
    area.add("inbox", "deep.json", b'{"a": ' + b"[" * 1100 + b"]" * 1100 + b"}")
    json_df = area.run(intake.load_with_inferred_schema).selectExpr(
        "to_json(struct(by_id))"
    )
    assert_same_rows(json_df, [(f'{{"by_id":{{"k{i}":1}}}}',) for i in range(3000)])
    assert_same_rows(area.table("unreadable_json").select("name"), [("deep.json",)])


def test_object_with_dynamic_keys_does_not_affect_other_field_types(area, caplog):
    by_id = {f"k{i}": i for i in range(3000)}
    area.add("inbox", "a.jsonl", b'{"invoice_id": 7, "tills": [{"open": true}]}')
    area.add(
        "inbox",
        "b.json",
        json.dumps({"tills": [{"open": False, "by_id": by_id}]}).encode(),
    )
    inferred_df = area.run(intake.load_with_inferred_schema)
    assert inferred_df.dtypes[2:] == [
        ("invoice_id", "bigint"),
        ("tills", "array<struct<by_id:variant,open:boolean>>"),
    ]
    plain_row, keyed_row = (
        inferred_df.orderBy("name")
        .selectExpr("invoice_id", "tills[0].open", "to_json(tills[0].by_id)")
        .collect()
    )
    assert (
        plain_row == (7, True, None)
        and keyed_row[:2] == (None, False)
        and json.loads(keyed_row[2]) == by_id
    )
    assert "$.`tills`[].`by_id`" in caplog.text


def test_top_level_dynamic_keys_are_collected_into_map_column(area):
    area.add("inbox", "a.jsonl", b'{"sale_no": 7, "other_members": "own"}')
    area.add(
        "inbox", "b.json", json.dumps([{f"k{i}": i for i in range(3000)}] * 2).encode()
    )
    inferred_df = area.run(intake.load_with_inferred_schema).drop("folder", "name")
    assert_same_rows(inferred_df.where("sale_no = 7"), [("own", 7, [])])
    entries_df = inferred_df.select(explode("other_members_2")).selectExpr(
        "key", "int(value)"
    )
    assert_same_rows(entries_df, [(f"k{i}", i) for i in range(3000)] * 2)


def test_member_limit_applies_per_path_and_nested_dynamic_keys_are_preserved(spark):
    users = {user: {f"{user}{i}": i for i in range(3)} for user in "uv"}
    record = {"till": {"a": 1, "b": 2, "c": 3}, "users": users}
    df = spark.range(1).select(parse_json(lit(json.dumps(record))).alias("record"))
    assert (
        "variant"
        not in flatten_variants(df, "record", max_members=3).schema.simpleString()
    )
    capped_df = flatten_variants(df, "record", max_members=3, max_fields=5)
    assert dict(capped_df.dtypes) == {
        "till": "struct<a:bigint,b:bigint,c:bigint>",
        "users": "struct<u:struct<u0:bigint,u1:bigint,u2:bigint>,v:variant>",
    }
    assert json.loads(capped_df.selectExpr("to_json(struct(*))").first()[0]) == record
