"""Run streams with the `availableNow` trigger and write the results to tables that persist across restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.runtime.session import temporary_settings
from tallyhouse.sources.tables import create_table, merge_into

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Rows can arrive arbitrarily late, so state is never evicted. RocksDB keeps it off the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    with temporary_settings(
        spark,
        {} if spark.conf.get(_STATE_STORE_SETTING, None) else _ROCKSDB_STATE_SETTINGS,
    ):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint: str,
) -> None:
    """Call `batch_handler` with each batch of new or updated rows and its ID. A restart may replay the last batch."""
    run_available_now(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(batch_handler),
        checkpoint,
    )


def sync_aggregate_to_table(
    aggregate: DataFrame,
    name: str,
    keys: Sequence[str],
    partition_by: str,
    checkpoint: str,
) -> DataFrame:
    """Upsert a streaming aggregate into a table, and return that table.

    Each batch contains the full aggregate values of the groups it updated, so replaying a batch is idempotent.
    Only the partitions containing those groups are rewritten.
    """
    spark = aggregate.sparkSession

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        merge_into(
            spark,
            name,
            batch_df,
            keys,
            null_is_key=True,
            keyed_partitions=[partition_by],
        )

    create_table(spark, name, aggregate.schema, [partition_by])
    process_batches(aggregate, upsert_batch, checkpoint)
    return spark.table(name)
