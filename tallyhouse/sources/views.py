"""Manage named views that expose a query's current result to downstream SQL."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a view and return it as a DataFrame.

    A view is stored as SQL text and resolved on every read, so it reflects later changes to its source tables.
    """
    ddl_command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{ddl_command} VIEW {name} AS {query}")
    if (
        ddl_command == "CREATE"
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        log.warning("the session has no metastore, so the view %s ends with it", name)
    return spark.table(name)


def drop_view(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {name}")


@contextmanager
def temporary_view(df: DataFrame, name: str) -> Iterator[str]:
    """Register `df` as a temporary view and drop it on exit."""
    df.createTempView(name)
    try:
        yield name
    finally:
        df.sparkSession.catalog.dropTempView(name)
