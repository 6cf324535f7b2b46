"""Conform DataFrames to the schema of a target table."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    current_timestamp,
    length,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import column

# The field metadata key under which Spark stores the declared type of a CHAR or VARCHAR column.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    audit_column: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Conform `df` to `schema` by name: cast matching columns, fill missing ones with null and drop extra ones.

    `audit_column` is set to `loaded_at`, which defaults to the current timestamp.
    """
    if audit_column and audit_column not in schema.names:
        raise ValueError(f"the schema has no column {audit_column!r}")
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column:
        if field.name == audit_column:
            source = lit(loaded_at.isoformat()) if loaded_at else current_timestamp()
        elif source_types.get(field.name) == field.dataType:
            return column(field.name)
        else:
            source = column(field.name) if field.name in source_types else lit(None)
        return source.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))


def get_length_limits(schema: StructType) -> dict[str, int]:
    """Return the maximum length in characters of each CHAR or VARCHAR column."""
    declared_types = {
        field.name: field.metadata.get(_CHAR_VARCHAR_METADATA_KEY, "")
        for field in schema
    }
    matches = {
        name: re.fullmatch(r"(?:var)?char\((\d+)\)", type_string)
        for name, type_string in declared_types.items()
    }
    return {name: int(match[1]) for name, match in matches.items() if match}


def overlong_columns(schema: StructType) -> Column:
    """Return a per-row array of the column names whose values exceed their length limit in `schema`."""
    names = [
        when(length(column(name)) > limit, name)
        for name, limit in get_length_limits(schema).items()
    ]
    return array_compact(array(*names).cast("array<string>"))


def enforce_lengths(df: DataFrame, schema: StructType) -> DataFrame:
    """Fail on strings that exceed their length limit in `schema`. Spark's built-in check would trim trailing spaces."""
    for name, limit in get_length_limits(schema).items():
        length_error = raise_error(f"{name} takes at most {limit} characters")
        validated_col = when(length(column(name)) > limit, length_error).otherwise(
            column(name)
        )
        df = df.withColumn(name, validated_col)
    return df
