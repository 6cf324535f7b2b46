"""Recoding, concatenation, splitting, encoding and strict parsing of string columns."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    concat_ws,
    lit,
    replace,
    rpad,
    split,
    substring_index,
    translate,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
)

from tallyhouse.functions.columns import ColumnOrName, column, columns
from tallyhouse.functions.numbers import finite_or_null

# Formats accepted by strict parsing. A plain cast would also accept 'NaN', '30d' or '2024-1'.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
INTEGER_PATTERN = r"[+-]?[0-9]+"
FLOAT_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Whitespace characters as defined by JSON and XML.
WHITESPACE = " \t\r\n"


def recode_other(
    value: ColumnOrName, allowed_values: Iterable[str], default: str
) -> Column:
    """Keep `allowed_values` and empty strings, and replace everything else, including null, with `default`."""
    value = column(value)
    return when(value.isin(*allowed_values, ""), value).otherwise(default)


def recode_map(value: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map codes to their labels, leaving unmapped values unchanged."""
    value = column(value)
    return coalesce(
        *[when(value == code, label) for code, label in labels.items()], value
    )


def concat_columns(values: Iterable[ColumnOrName], separator: str = " ") -> Column:
    """Concatenate values with `separator`, skipping nulls but keeping empty strings."""
    return concat_ws(separator, *columns(values))


def split_column(value: ColumnOrName, separator: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty parts."""
    if not separator:
        raise ValueError("separator must not be empty")
    return split(column(value), re.escape(separator))


def file_extension(file_name: ColumnOrName) -> Column:
    """Return the text after the last dot in a file name, or null if there is no dot."""
    file_name = column(file_name)
    return when(file_name.contains("."), substring_index(file_name, ".", -1))


def strip_whitespace(text: ColumnOrName) -> Column:
    return trim(column(text), lit(WHITESPACE))


def base64_text(content: ColumnOrName) -> Column:
    """Encode as standard Base64, removing the line breaks that Spark inserts every 76 characters."""
    return replace(base64(column(content)), lit("\r\n"), lit(""))


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as yyyy-MM-ddTHH:mm:ss, followed by six fractional digits unless they are all zero."""
    text = translate(column(timestamp).cast("string"), " ", "T")
    return when(
        text.contains("."), rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches `pattern`. A trailing newline is not ignored."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def parse_text(text: ColumnOrName, data_type: DataType) -> Column:
    """Strictly parse text as `data_type`, ignoring spaces around numbers and dates. Invalid values become null.

    Dates must be yyyy-MM-dd, floats must be finite, and decimals must fit without rounding.
    """
    pattern = _get_pattern_for_type(data_type)
    if pattern is None:
        return column(text).try_cast(data_type)
    trimmed = trim(column(text))
    value = when(matches(trimmed, pattern), trimmed.try_cast(data_type))
    return finite_or_null(value).cast(data_type) if pattern == FLOAT_PATTERN else value


def _get_pattern_for_type(data_type: DataType) -> str | None:
    match data_type:
        case DateType():
            return DATE_PATTERN
        case IntegralType():
            return INTEGER_PATTERN
        case DoubleType() | FloatType():
            return FLOAT_PATTERN
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
            return rf"[+-]?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
    return None
