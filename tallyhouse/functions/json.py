"""Strict JSON parsing on top of Spark's permissive parser.

`from_json` ignores trailing content after the first value and coerces numbers to strings if the schema asks for it.
Ingestion must distinguish malformed records from valid ones and "42" from 42, so validity and field types are checked
here. Numbers are cast directly from their source text, never through an intermediate double.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    forall,
    from_json,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    substr,
    substring,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.functions.text import DATE_PATTERN, matches, strip_whitespace

_NO_LIMIT = str(2**31 - 1)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}

_END_SENTINEL = "__end_of_text__"

# Capture everything up to the next string or numeric field value, then the string's content or the number.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_SCALAR_PATTERN = rf'\G((?:[^":]++|"{_STRING_BODY_PATTERN}"|:(?!\s*+["\d-]))*+:\s*+)(?:"({_STRING_BODY_PATTERN})"|([-+.eE\d]++))'


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null."""
    return _contains_only_objects(column(text), several=False)


def is_json_records(text: ColumnOrName) -> Column:
    """Check whether the text is a single JSON object or an array containing only objects. Never returns null."""
    text = strip_whitespace(text)
    elements = strip_whitespace(substring(text, 2, length(text) - 2))
    is_array = text.startswith("[") & text.endswith("]")
    has_only_objects = (elements == "") | _contains_only_objects(elements, several=True)
    return when(is_array, has_only_objects).otherwise(is_json_object(text))


def parse_json_record(text: ColumnOrName, schema: StructType) -> Column:
    """Parse the top-level fields in `schema` for use with `cast_json_fields`. Duplicate keys keep the last value."""
    return from_json(
        _tag_scalar_types(text), _to_string_schema(schema), STRICT_JSON_OPTIONS
    )


def parse_json_records(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a JSON array of objects, or a single object, into an array of `parse_json_record` structs."""
    return from_json(
        _tag_scalar_types(text),
        ArrayType(_to_string_schema(schema)),
        STRICT_JSON_OPTIONS,
    )


def cast_json_fields(record: ColumnOrName, schema: StructType) -> list[Column]:
    """Cast a `parse_json_record` struct to one column per field in `schema`. Incompatible values become null."""
    return [
        _cast_tagged_value(column(record)[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def get_json_string_field(text: ColumnOrName, name: str) -> Column:
    """Extract a top-level string field, or null if the value is not a string or the object is invalid."""
    schema = StructType([StructField(name, StringType())])
    return when(
        is_json_object(text),
        _cast_tagged_value(parse_json_record(text, schema)[name], StringType()),
    )


def _contains_only_objects(text: Column, several: bool) -> Column:
    """Validate by parsing `[<text>, <sentinel>]`. The parser reaches the sentinel only if the text is well-formed.

    The sentinel contains a hash of the text, so the input cannot spoof it.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{_END_SENTINEL}":"'), checksum, lit('"}]')
    )
    parsed = from_json(
        wrapped, f"array<struct<{_END_SENTINEL}: string>>", STRICT_JSON_OPTIONS
    )

    def is_valid(objects: Column) -> Column:
        has_valid_size = size(objects) >= 2 if several else size(objects) == 2
        return (
            has_valid_size
            & (try_element_at(objects, lit(-1))[_END_SENTINEL] == checksum)
            & forall(objects, isnotnull)
        )

    return exists(array(parsed), is_valid).eqNullSafe(True)


def _tag_scalar_types(text: ColumnOrName) -> Column:
    """Tag field values in valid JSON to preserve their type and digits: "a" becomes "|a" and 1.50 becomes "1.50|"."""
    return regexp_replace(column(text), _NEXT_SCALAR_PATTERN, '$1"$3|$2"')


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _cast_tagged_value(tagged_value: Column, data_type: DataType) -> Column:
    string_value = when(tagged_value.startswith("|"), substr(tagged_value, lit(2)))
    raw_number = when(
        tagged_value.endswith("|") & ~tagged_value.startswith("|"),
        rtrim(tagged_value, lit("|")),
    )
    # Cap the exponent at 9999. A larger one gives the same result and could take arbitrarily long to evaluate.
    number = regexp_replace(raw_number, r"([eE][+-]?)0*+\d{5,}", "$19999")
    match data_type:
        case DateType():
            return when(
                matches(string_value, DATE_PATTERN), string_value.try_cast(data_type)
            )
        case IntegralType():
            return coalesce(
                raw_number.try_cast(data_type),
                when(_is_integral(number), _to_decimal(number, 0).try_cast(data_type)),
            )
        case DecimalType():
            return _to_decimal(number, data_type.scale).try_cast(data_type)
        case NumericType():
            return number.try_cast(data_type)
        case BooleanType():
            return tagged_value.try_cast(data_type)
    return string_value.try_cast(data_type)


def _is_zero(number: Column) -> Column:
    return ~number.rlike(r"\A[-0.]*+[1-9]")


def _to_decimal(number: Column, scale: int) -> Column:
    return (
        when(_is_zero(number), "0").otherwise(number).try_cast(DecimalType(38, scale))
    )


def _is_integral(number: Column) -> Column:
    """Check whether the number has no fractional part once its exponent is applied."""
    integer_part, fraction_part, exponent = (
        regexp_extract(number, r"(\d+)\.?(\d*)[eE]?(.*)", group) for group in (1, 2, 3)
    )
    decimal_places = length(
        rtrim(concat(integer_part, fraction_part), lit("0"))
    ) - length(integer_part)
    return _is_zero(number) | (
        decimal_places <= coalesce(exponent.try_cast("int"), lit(0))
    )
