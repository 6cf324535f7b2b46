"""Parse XML payloads stored in a table column, and serialize rows to XML.

Spark's XPath functions fail the whole job on a single malformed document and cannot list element names, so each
payload is parsed once with Python's expat parser, in Arrow batches. Readers return every input row: well-formed
payloads get a result, while malformed ones keep the payload and get an `xml_error` so they can be quarantined.
"""

import codecs
import re
from collections.abc import Callable, Iterator
from typing import Any
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, struct, transform, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, IntegralType, StructType

from tallyhouse.functions.columns import ColumnOrName, columns
from tallyhouse.functions.text import matches, parse_text, strip_whitespace
from tallyhouse.functions.xml import Layout, build_xml_document
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

XML_ERROR = "xml_error"

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_DECLARED_ENCODING = re.compile(rb"""<\?xml\s[^>]*?\bencoding\s*=\s*["']([^"']*)""")


def xml_first_text(
    df: DataFrame, payload_col: str, tag: str, output_col: str = "text"
) -> DataFrame:
    """Extract the text of the first `tag` element below the root, up to its first child; null if missing or empty."""

    def extract_first_text(root: Element) -> str | None:
        return next(
            (element.text or None for element in root.iter(tag) if element is not root),
            None,
        )

    return _parse_xml_column(df, payload_col, extract_first_text, output_col, "string")


def xml_tags(df: DataFrame, payload_col: str) -> DataFrame:
    """Add an `items` array with the `tag` of every element, including the root, in document order."""

    def extract_tags(root: Element) -> list[tuple]:
        return [(element.tag,) for element in root.iter()]

    return _parse_xml_column(
        df, payload_col, extract_tags, "items", "array<struct<tag: string>>"
    )


def xml_children(df: DataFrame, payload_col: str) -> DataFrame:
    """Add an `items` array with the `tag` and `attributes` (sorted by name) of each child of the root."""

    def extract_children(root: Element) -> list[tuple]:
        return [(child.tag, sorted(child.attrib.items())) for child in root]

    result_ddl = "array<struct<tag: string, attributes: array<struct<name: string, value: string>>>>"
    return _parse_xml_column(df, payload_col, extract_children, "items", result_ddl)


def xml_records(
    df: DataFrame, payload_col: str, row_tag: str, schema: StructType
) -> DataFrame:
    """Add an `items` array with one record per `row_tag` element, at any depth, typed according to `schema`.

    Each field is the trimmed text of the first direct child whose tag matches the field name. It is null if
    missing, empty or invalid for its type. Integers must be unsigned digits.
    """
    tags = schema.names

    def extract_records(root: Element) -> list[list[str | None]]:
        records = (
            {child.tag: child.text for child in reversed(element)}
            for element in root.iter(row_tag)
        )
        return [[record.get(tag) for tag in tags] for record in records]

    def apply_schema(values: Column) -> Column:
        return struct(
            *[
                _parse_field(values[index], field.dataType).alias(field.name)
                for index, field in enumerate(schema)
            ]
        )

    return _parse_xml_column(
        df, payload_col, extract_records, "items", "array<array<string>>"
    ).withColumn("items", transform("items", apply_schema))


def explode_items(parsed_df: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Explode a reader's `items` into one row per item, with `keep_cols`, a 1-based `position` and the item's fields."""
    exploded_df = parsed_df.select(
        *columns(keep_cols), posexplode("items").alias("_index", "_item")
    )
    return exploded_df.select(
        *columns(exploded_df.columns[:-2]),
        (col("_index") + 1).alias("position"),
        "_item.*"
    )


def filter_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the rows of a reader's output whose payload is not a single well-formed document."""
    return parsed_df.where(col(XML_ERROR).isNotNull()).drop("items")


def rows_to_xml(
    df: DataFrame, layout: Layout, root: str, output_col: str = "xml"
) -> DataFrame:
    """Add a column with each row serialized as an XML document. See `build_xml_document` for the layout."""
    return df.withColumn(output_col, build_xml_document(root, layout))


def _parse_xml_column(
    df: DataFrame,
    payload_col: str,
    extract: Callable[[Element], Any],
    output_col: str,
    result_ddl: str,
) -> DataFrame:
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def try_parse(document: str | bytes | None) -> tuple[Any, str | None]:
        try:
            return extract(_parse_xml_tree(document or "")), None
        except (expat.ExpatError, LookupError, ValueError) as error:
            return None, str(error)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            documents = batch[payload_col].to_pylist()
            results, errors = zip(*map(try_parse, documents))
            malformed = pa.array(
                [text if error else None for text, error in zip(documents, errors)],
                batch[payload_col].type,
            )
            yield (
                batch.set_column(
                    batch.schema.get_field_index(payload_col), payload_col, malformed
                )
                .append_column(XML_ERROR, pa.array(errors, pa.string()))
                .append_column(output_col, pa.array(results, arrow_type))
            )

    return df.mapInArrow(
        parse_batches,
        df.schema.toNullable().add(XML_ERROR, "string").add(output_col, result_type),
    )


def _parse_xml_tree(document: str | bytes) -> Element:
    """Parse without namespace processing, so that names stay as written. External entities are not fetched."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(
        _decode_xml(document) if isinstance(document, bytes) else document, True
    )
    return builder.close()


def _decode_xml(document: bytes) -> str:
    """Decode a document using its byte order mark, falling back to its declared encoding and then to UTF-8."""
    bom = next((bom for bom in _BYTE_ORDER_MARKS if document.startswith(bom)), b"")
    encoding_match = _DECLARED_ENCODING.match(document)
    text = document[len(bom) :].decode(
        _BYTE_ORDER_MARKS.get(bom)
        or (encoding_match[1].decode() if encoding_match else "utf-8")
    )
    # NUL is invalid in XML, but the parser would treat it as an indication of UTF-16.
    if "\0" in text:
        raise ValueError("the document holds a NUL character")
    return text


def _parse_field(text: Column, data_type: DataType) -> Column:
    text = strip_whitespace(text)
    return when(
        matches(text, "[0-9]+") if isinstance(data_type, IntegralType) else text != "",
        parse_text(text, data_type),
    )
