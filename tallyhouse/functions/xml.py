"""Render XML documents from the columns of a row."""

from collections.abc import Iterator, Mapping
from itertools import groupby
from xml.sax.saxutils import escape

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, md5, regexp_replace, replace

from tallyhouse.functions.columns import ColumnOrName, column

Layout = Mapping[str, "Layout | Column | str"]

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

# Escapes for markup characters, and for characters that a parser would normalize or that would end an attribute.
_MARKUP_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_VALUE_ESCAPES = {'"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"}
# Characters that are invalid in XML 1.0, even when escaped.
_INVALID_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def build_xml_document(root: str, layout: Layout, declaration: bool = True) -> Column:
    """Build one XML document per row, escaping values so they round-trip through a parser.

    Each key in `layout` is a child tag, or an attribute name prefixed with '@'. Each value is a nested layout,
    a column or a string literal. Null is rendered as empty text, so its element is still emitted.
    """
    fragments = [XML_DECLARATION if declaration else "", *_render_element(root, layout)]
    parts = []
    for is_literal, group in groupby(
        fragments, key=lambda fragment: isinstance(fragment, str)
    ):
        parts += [lit("".join(group))] if is_literal else group
    return concat(*parts)


def xml_escape(value: ColumnOrName) -> Column:
    """Escape a value for use as element or attribute text, dropping characters that are invalid in XML."""
    text = regexp_replace(
        coalesce(column(value).cast("string"), lit("")), _INVALID_CHARS_PATTERN, ""
    )
    for character, entity in (_MARKUP_ESCAPES | _VALUE_ESCAPES).items():
        text = replace(text, lit(character), lit(entity))
    return text


def name_based_uuid(name: ColumnOrName) -> Column:
    """Generate a version 3 UUID from `name`. Unlike a random UUID, it is stable across task retries and job reruns."""
    digest = md5(column(name).cast("string"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def _render_element(tag: str, content: Layout | Column | str) -> Iterator[Column | str]:
    if not isinstance(content, Mapping):
        yield from (f"<{tag}>", _text(content), f"</{tag}>")
        return
    yield f"<{tag}"
    for key, value in content.items():
        if key.startswith("@"):
            yield from (f' {key[1:]}="', _text(value), '"')
    yield ">"
    for key, value in content.items():
        if not key.startswith("@"):
            yield from _render_element(key, value)
    yield f"</{tag}>"


def _text(value: Column | str) -> Column | str:
    return (
        escape(value, _VALUE_ESCAPES) if isinstance(value, str) else xml_escape(value)
    )
