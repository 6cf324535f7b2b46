"""Exactly-once ingestion of landed line-delimited JSON files.

New files are first registered in an arrivals table. The stream reads that table, and its tasks read the files.
Spark's file source would skip hidden files and track every path it has seen in a single process.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, when, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import date_key
from tallyhouse.runtime import folders
from tallyhouse.sources.files import FileArea, estimated_task_count
from tallyhouse.sources.records import FILE_KEY, read_json_lines, parse_line_records
from tallyhouse.streaming.sinks import run_available_now

ARRIVAL_SCHEMA = "folder string, name string, length bigint, modified timestamp_ntz, load_date int, bundle bigint"


def register_new_files(files: DataFrame, arrivals_path: str) -> DataFrame:
    """Append a manifest's unregistered files to the arrivals table, and return the full table.

    Each load date's files are hashed into task-sized bundles, so that each bundle produces one reasonably sized
    output file without shuffling the records.
    """
    spark = files.sparkSession
    if folders.exists(spark, arrivals_path):
        files = files.join(
            spark.read.schema(ARRIVAL_SCHEMA).parquet(arrivals_path),
            list(FILE_KEY),
            "anti",
        )
    dated_files = files.withColumn("load_date", date_key("modified"))
    # Safe to broadcast: there is only one row per calendar day.
    bundle_counts = broadcast(
        dated_files.groupBy("load_date").agg(estimated_task_count().alias("bundles"))
    )
    bundled_files = dated_files.join(bundle_counts, "load_date").withColumn(
        "bundle", pmod(xxhash64(*FILE_KEY), col("bundles"))
    )
    bundled_files.select(*StructType.fromDDL(ARRIVAL_SCHEMA).names).write.mode(
        "append"
    ).parquet(arrivals_path)
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(arrivals_path)


def ingest_json_lines(
    spark: SparkSession,
    area: FileArea,
    arrivals_path: str,
    schema: StructType,
    target_path: str,
    checkpoint: str,
) -> DataFrame:
    """Ingest registered files that have not been loaded yet, and return all lines ingested so far.

    Records are written to `<target_path>/outcome=loaded/load_date=<yyyyMMdd>`, and malformed lines (`bad_line`) to
    `outcome=quarantined` with the same layout. One commit covers both, so a restart cannot lose or duplicate rows.
    """
    is_readable = col("readable")
    files = spark.readStream.schema(ARRIVAL_SCHEMA).parquet(arrivals_path)
    lines = read_json_lines(files, area, bundle_by=("load_date", "bundle")).withColumns(
        {
            "outcome": when(is_readable, "loaded").otherwise("quarantined"),
            "bad_line": when(~is_readable, col("text")),
        }
    )
    records = parse_line_records(
        lines, schema, keep=(*FILE_KEY, "outcome", "load_date", "bad_line")
    )
    writer = (
        records.writeStream.format("parquet")
        .partitionBy("outcome", "load_date")
        .option("path", target_path)
    )
    run_available_now(spark, writer, checkpoint)
    return spark.read.schema(records.schema).parquet(target_path)
