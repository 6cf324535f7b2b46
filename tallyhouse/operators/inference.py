"""Flatten semi-structured records into columns, using a schema inferred from the full dataset."""

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    desc,
    inline,
    lit,
    map_entries,
    map_filter,
    regexp_replace,
    replace,
    schema_of_variant_agg,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallyhouse.functions.columns import column, columns
from tallyhouse.runtime.scratch import materialize

log = logging.getLogger(__name__)

MAX_OBJECT_KEYS = 2000
MAX_FIELDS = 10_000
OVERFLOW_COLUMN = "other_members"

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_ROOT, _ELEMENT = "$", "[]"

# Materialize the remaining nested values every this many levels, so one deep record does not force repeated full scans.
_LEVELS_PER_COPY = 4


def flatten_variants(
    df: DataFrame,
    name: str,
    max_members: int = MAX_OBJECT_KEYS,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Expand a variant column of objects into one column per key. Schema inference takes two passes per nesting level.

    Nested fields become structs and arrays, and fields with mixed types become strings. Names that differ
    only in case, or that collide with an existing column, get a numeric suffix.

    Objects keyed by IDs have an unbounded schema. Their values are preserved as follows, and a warning is logged:

    - A nested object with more than `max_members` distinct keys at its path stays a variant.
    - If the top-level records exceed that limit, ID-like keys go to the `other_members` map, along with the
      least frequent remaining keys beyond `max_members`.
    - Nested IDs multiply the field count. If the objects at one depth have more than `max_fields` fields in total,
      those under the parent with the most fields stay variants, widest first, until the rest fit.
    """
    other_cols = [col_name for col_name in df.columns if col_name != name]
    level_df = _explode_children(
        df.select(lit(_ROOT).alias("path"), column(name).alias("value"))
    ).where("name IS NOT NULL")
    overflow = None
    if _count_keys_by_path(level_df).get(_ROOT, 0) > max_members:
        top_keys = _get_frequent_non_id_keys(level_df, max_members)
        log.warning(
            "Records have over %d names: all but %d are kept in %s",
            max_members,
            len(top_keys),
            OVERFLOW_COLUMN,
        )
        level_df = level_df.where(col("name").isin(top_keys))
        overflow = map_filter(
            _try_cast_variant(column(name), _OBJECT), lambda key, _: ~key.isin(top_keys)
        )
    schema = _infer_schema(level_df, max_members, max_fields)
    output_schema = _disambiguate_field_names(
        StructType([*schema, StructField(OVERFLOW_COLUMN, VariantType())]), other_cols
    )
    record = column(name).cast(schema).cast(output_schema[:-1])
    overflow_cols = [] if overflow is None else [overflow.alias(output_schema[-1].name)]
    return df.withColumn("_record", record).select(
        *columns(other_cols), "_record.*", *overflow_cols
    )


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def _explode_children(df: DataFrame) -> DataFrame:
    """Return the `parent` path, `name`, `path` and `value` of each object field or array element (null `name`)."""
    value = col("value")
    null_key = lit(None).cast("string").alias("key")
    elements = transform(
        _try_cast_variant(value, _ARRAY),
        lambda element: struct(null_key, element.alias("value")),
    )
    entries = inline(
        coalesce(map_entries(_try_cast_variant(value, _OBJECT)), elements)
    ).alias("name", "value")
    path_segment = concat(lit(".`"), replace("name", lit("`"), lit("``")), lit("`"))
    children_df = df.select(col("path").alias("parent"), entries)
    return children_df.withColumn(
        "path", concat("parent", coalesce(path_segment, lit(_ELEMENT)))
    )


def _count_keys_by_path(level_df: DataFrame) -> dict[str, int]:
    """Return the exact number of distinct keys at each path."""
    return dict(level_df.groupBy("parent").agg(count_distinct("name")).collect())


def _get_frequent_non_id_keys(level_df: DataFrame, limit: int) -> list[str]:
    """Return the most frequent keys, excluding IDs: sets of over `limit` keys differing only in decimal or hex numbers."""
    name = col("name")
    pattern = when(
        name.rlike("[0-9]"), regexp_replace(name, "[0-9a-fA-F]{4,}|[0-9]+", "0")
    ).otherwise(name)
    key_counts_df = level_df.groupBy("name").count().withColumn("shape", pattern)
    id_patterns_df = (
        key_counts_df.groupBy("shape")
        .count()
        .where(col("count") > limit)
        .select("shape")
    )
    non_id_keys_df = key_counts_df.join(broadcast(id_patterns_df), "shape", "anti")
    return [
        row.name
        for row in non_id_keys_df.orderBy(
            desc("count"), name.rlike("[0-9]"), name
        ).take(limit)
    ]


def _infer_schema(level_df: DataFrame, max_members: int, max_fields: int) -> StructType:
    """Infer the record schema from the exploded top-level fields, without descending into ID-keyed objects."""
    value = col("value")
    is_object = _try_cast_variant(value, _OBJECT).isNotNull()
    is_array = _try_cast_variant(value, _ARRAY).isNotNull()
    children = defaultdict(list)
    id_keyed_paths = set()
    for depth in count(1):
        typed_df = level_df.withColumn(
            "kind", when(is_object, _OBJECT).when(is_array, _ARRAY)
        )
        scalar_type = schema_of_variant_agg(when(col("kind").isNull(), value)).alias(
            "scalar"
        )
        level_fields = (
            typed_df.groupBy("parent", "name", "path")
            .agg(collect_set("kind").alias("kinds"), scalar_type)
            .collect()
        )
        for field in level_fields:
            children[field.parent].append(field)
        parents = {
            field.path: field.parent for field in level_fields if _is_nested(field)
        }
        if not parents:
            break
        nested_df = level_df.where(col("path").isin(list(parents))).select(
            "path", "value"
        )
        level_df = _explode_children(
            nested_df if depth % _LEVELS_PER_COPY else materialize(nested_df)
        )
        if variant_paths := _find_id_keyed_paths(
            _count_keys_by_path(level_df), parents, max_members, max_fields
        ):
            log.warning(
                "%d objects are keyed by ids and kept as variants, such as %s",
                len(variant_paths),
                variant_paths[0],
            )
            level_df = level_df.where(~col("parent").isin(variant_paths))
            id_keyed_paths.update(variant_paths)
    scalar_ddls = {field.scalar for fields in children.values() for field in fields} - {
        "VOID",
        "VARIANT",
    }
    scalar_types = {ddl: DataType.fromDDL(ddl) for ddl in scalar_ddls}

    def build_struct(path: str) -> StructType:
        fields = sorted(children[path], key=lambda field: field.name)
        return StructType(
            [StructField(field.name, resolve_type(field)) for field in fields]
        )

    def resolve_type(field: Row) -> DataType:
        if field.path in id_keyed_paths:
            return VariantType()
        if not _is_nested(field):
            return (
                StringType()
                if field.kinds
                else scalar_types.get(field.scalar, StringType())
            )
        child_fields = children[field.path]
        if field.kinds == [_ARRAY]:
            return ArrayType(
                resolve_type(child_fields[0]) if child_fields else StringType()
            )
        return build_struct(field.path) if child_fields else StringType()

    return build_struct(_ROOT)


def _is_nested(field: Row) -> bool:
    """Return whether the field's non-null values are all objects or all arrays."""
    return len(field.kinds) == 1 and field.scalar == "VOID"


def _find_id_keyed_paths(
    key_counts: dict[str, int],
    parents: dict[str, str],
    max_members: int,
    max_fields: int,
) -> list[str]:
    id_keyed_paths = sorted(
        path for path, key_count in key_counts.items() if key_count > max_members
    )
    struct_paths = [
        path for path, key_count in key_counts.items() if 0 < key_count <= max_members
    ]
    fields_per_parent = Counter()
    for path in struct_paths:
        fields_per_parent[parents[path]] += key_counts[path]
    struct_paths.sort(
        key=lambda path: (fields_per_parent[parents[path]], key_counts[path], path)
    )
    total_fields = fields_per_parent.total()
    while total_fields > max_fields:
        id_keyed_paths.append(struct_paths.pop())
        total_fields -= key_counts[id_keyed_paths[-1]]
    return id_keyed_paths


def _disambiguate_field_names(
    data_type: DataType, reserved: Iterable[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    fields = []
    used_names = {"", *map(str.lower, reserved)}
    for field in data_type:
        name, suffix = field.name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{field.name}_{suffix}"
        used_names.add(name.lower())
        fields.append(StructField(name, _disambiguate_field_names(field.dataType)))
    return StructType(fields)
