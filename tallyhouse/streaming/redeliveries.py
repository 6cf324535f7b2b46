"""Deduplicate a stream across micro-batches, regardless of how often or how late rows are redelivered."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.runtime.scratch import staged
from tallyhouse.sources.tables import replace_partitions, save_table


@contextmanager
def first_deliveries(
    spark: SparkSession, batch: DataFrame, number: int, key: str, seen: str
) -> Iterator[DataFrame]:
    """Yield one row per key not seen in an earlier batch. Rows with the same key must be exact duplicates.

    The `seen` table stores keys partitioned by batch number, so a batch replayed after a restart yields the same
    rows. Duplicates within a batch are reduced map-side, so a heavily redelivered row does not cause skew.
    """
    seen_table_exists = spark.catalog.tableExists(seen)
    new_rows = batch.distinct()
    if seen_table_exists:
        batch.sparkSession.catalog.refreshTable(seen)
        # Keys mostly increase over time, so a range filter lets the scan skip nearly all earlier files.
        in_key_range = col(key).between(*batch.agg(F.min(key), F.max(key)).first())
        new_rows = new_rows.join(
            batch.sparkSession.table(seen).where(
                (col("batch") < number) & in_key_range
            ),
            key,
            "anti",
        )
    with staged(new_rows, spark) as staged_df:
        new_keys = staged_df.select(key, lit(number).alias("batch"))
        if seen_table_exists:
            replace_partitions(new_keys, seen)
        else:
            save_table(new_keys, seen, ["batch"], shuffle=False)
        yield staged_df
