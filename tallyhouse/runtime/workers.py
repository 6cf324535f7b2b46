"""Helpers for running Python code on executors."""

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_ROWS = 10_000
MAX_BATCH_BYTES = 32 << 20


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value with each task, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over each row's values, emitting the output rows in size-limited Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(values) for values in zip(*rows)], schema=arrow_schema
        )

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for args in zip(*batch.to_pydict().values()):
                for row in func(*args):
                    rows.append(row)
                    buffered_bytes += sum(
                        len(value) for value in row if isinstance(value, str | bytes)
                    )
                    if len(rows) >= MAX_BATCH_ROWS or buffered_bytes >= MAX_BATCH_BYTES:
                        yield to_batch(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield to_batch(rows)

    return df.mapInArrow(flat_map_batches, spark_schema)
