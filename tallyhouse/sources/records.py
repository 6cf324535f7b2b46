"""Read records from landed JSON and XML files. Executors read the bytes; Spark expressions parse and cast them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode_outer,
    is_valid_utf8,
    make_valid_utf8,
    octet_length,
    posexplode,
    sort_array,
    struct,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.json import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    is_json_records,
    parse_json_record,
    parse_json_records,
    cast_json_fields,
)
from tallyhouse.functions.text import base64_text, strip_whitespace
from tallyhouse.operators.inference import flatten_variants
from tallyhouse.operators.payloads import explode_items, xml_records
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import temporary_settings
from tallyhouse.sources.files import FileArea, read_files, read_lines, read_parts

FILE_KEY = ("folder", "name")
BASE64_PART_BYTES = 6 << 20


def read_json(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read line-delimited or multiline JSON with Spark's built-in reader, failing on malformed input."""
    return spark.read.options(
        **STRICT_JSON_OPTIONS, multiLine=multiline, mode="FAILFAST"
    ).json(path, schema)


def read_json_lines(
    files: DataFrame, area: FileArea, bundle_by: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Return one row per non-blank line, with the columns of `files` plus `place`, `text` and a `readable` flag."""
    lines = _decode_utf8(
        read_lines(files, area, bundle_by), "line", is_json_object("text")
    )
    return lines.where(strip_whitespace("text") != "")


def read_json_documents(files: DataFrame, area: FileArea) -> DataFrame:
    """Return each file's `text`, flagged as `readable` if it is a JSON object or an array of objects."""
    return _decode_utf8(read_files(files, area), "content", is_json_records("text"))


def parse_line_records(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Parse `read_json_lines` output into the `keep` columns plus typed fields, which are null for unreadable lines."""
    parsed = lines.withColumn(
        "_record", when(col("readable"), parse_json_record("text", schema))
    )
    return parsed.select(*keep, *cast_json_fields("_record", schema))


def parse_document_records(
    documents: DataFrame, schema: StructType, keep: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Explode readable `read_json_documents` rows into typed records. `keep` may include the record index, `place`."""
    exploded = posexplode(parse_json_records("text", schema)).alias("place", "_record")
    return (
        documents.where("readable")
        .select(*FILE_KEY, exploded)
        .select(*keep, *cast_json_fields("_record", schema))
    )


def infer_records(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse `read_json_lines` or `read_json_documents` output with an inferred schema, scanning the input once.

    Return the records and the `text` of unreadable rows. Records have the file key and a column for every field found.
    """
    # Valid JSON also counts as unreadable if it exceeds the variant limits on nesting depth or number length.
    variant = when(col("readable"), try_parse_json("text"))
    value = col("value")
    records = when(
        strip_whitespace("text").startswith("["), value.cast("array<variant>")
    ).otherwise(array(value))
    output_cols = when(value.isNull(), col("text")).alias("text"), explode_outer(
        records
    ).alias("record")
    # Without this setting, a single record with a duplicate key would fail the load.
    with temporary_settings(
        raw_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        parsed = materialize(
            raw_df.withColumn("value", variant).select(*FILE_KEY, *output_cols)
        )
    flattened = flatten_variants(
        parsed.where("record IS NOT NULL").drop("text"), "record"
    )
    return flattened, parsed.where("text IS NOT NULL").drop("record")


def read_xml_documents(
    files: DataFrame, area: FileArea, row_tag: str, schema: StructType
) -> DataFrame:
    """Return each file's `folder` and `file_name` with its records (see `explode_xml_records`) or an `xml_error`."""
    contents = read_files(files, area).withColumnRenamed("name", "file_name")
    return xml_records(contents, "content", row_tag, schema).drop("content")


def explode_xml_records(
    documents: DataFrame, condition: Column | str | None = None
) -> DataFrame:
    """Explode `read_xml_documents` output into each record's file, `position` and fields, with an optional filter."""
    records = explode_items(documents, "folder", "file_name")
    return records if condition is None else records.where(condition)


def read_base64_parts(
    files: DataFrame, area: FileArea, part_bytes: int = BASE64_PART_BYTES
) -> DataFrame:
    """Return the `length` and `base64_text` of each file `part`. Concatenated in order, they encode the whole file."""
    if part_bytes < 3 or part_bytes % 3:
        raise ValueError(
            f"Base64 encodes three bytes at a time, so a part cannot have {part_bytes}"
        )
    encoded_cols = {
        "length": octet_length("content").cast("long"),
        "base64_text": base64_text("content"),
    }
    return read_parts(files, area, part_bytes).withColumns(encoded_cols).drop("content")


def concat_base64_parts(parts: DataFrame) -> DataFrame:
    """Combine `read_base64_parts` output into each file's `length` and `base64_text`. Single parts skip the shuffle."""
    sorted_parts = sort_array(collect_list(struct("part", "base64_text")))[
        "base64_text"
    ]
    multipart_df = (
        parts.where("parts > 1")
        .groupBy(*FILE_KEY)
        .agg(F.sum("length"), array_join(sorted_parts, ""))
    )
    return (
        parts.where("parts = 1")
        .select(*FILE_KEY, "length", "base64_text")
        .union(multipart_df)
    )


def _decode_utf8(df: DataFrame, content: str, is_valid: Column) -> DataFrame:
    text = col(content).cast("string")
    decoded = df.withColumn("text", make_valid_utf8(text))
    return decoded.withColumn("readable", is_valid_utf8(text) & is_valid).drop(content)
