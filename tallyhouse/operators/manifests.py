"""Select files from a manifest: a table with one row per file, such as the listings from `sources.files`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    min_by,
    nullif,
    struct,
    translate,
    when,
)

from tallyhouse.functions.columns import column

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def filter_files(
    manifest: DataFrame, folder: str, prefix: str = "", contains: str = ""
) -> DataFrame:
    """Return the files directly in `folder` whose name matches a prefix and a substring, ignoring ASCII case."""
    name = _ascii_lower(col("name"))
    name_matches = name.startswith(_ascii_lower(lit(prefix))) & name.contains(
        _ascii_lower(lit(contains))
    )
    return manifest.where((col("folder") == folder) & name_matches)


def changed_files(manifest: DataFrame, known: DataFrame) -> DataFrame:
    """Return the files whose `length` or modification time differs from `known`, with their `known_length`."""
    previous_df = known.select(
        "folder",
        "name",
        col("length").alias("known_length"),
        col("modified").alias("_then"),
    )
    joined_df = manifest.join(previous_df, ["folder", "name"])
    return joined_df.where("length <> known_length OR modified <> _then").drop("_then")


def get_latest_files(manifest: DataFrame, time_col: str = "modified") -> DataFrame:
    """Return the latest file in each non-empty folder. Ties go to the first name in code point order."""
    age = lit("1970-01-01").cast(manifest.schema[time_col].dataType) - column(time_col)
    latest_file = min_by(struct("*"), struct(age.isNull(), age, "name"))
    return manifest.groupBy("folder").agg(latest_file.alias("_file")).select("_file.*")


def get_latest_file_per_folder(
    entries: DataFrame, time_col: str = "modified"
) -> DataFrame:
    """Return `folder`, `name` and time from `get_latest_files` for a listing with directories; '' means no file."""
    is_dir = col("is_dir")
    entry_path = concat_ws("/", nullif("folder", lit("")), "name")
    folders = when(is_dir, array("folder", entry_path)).otherwise(array("folder"))
    # Each directory adds a placeholder row named '' for itself and its parent, which ranks below any file.
    candidates_df = entries.select(
        explode(folders).alias("folder"),
        when(is_dir, "").otherwise(col("name")).alias("name"),
        when(~is_dir, column(time_col)).alias(time_col),
    )
    return get_latest_files(candidates_df, time_col)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _LOWER)
