"""Test helpers for building small inputs, comparing rows regardless of order, and inspecting query plans."""

import math
import re
import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import tables
from tallyhouse.sources.datasets import SCHEMAS, dataset_path

# Spark settings that disable automatic broadcast joins.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate an expression over a column `x` holding the given values and return the results in order."""
    return [
        row[0]
        for row in rows_of(
            make_df(spark, f"x {data_type}", zip(values)).select(expression)
        )
    ]


def write_dataset(folder: Path, name: str, rows: Iterable[Sequence | dict]) -> None:
    """Append one Parquet file to a dataset, simulating a newly arrived batch."""
    path = Path(dataset_path(str(folder), name))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[name], rows),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def read_dataset_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(dataset_path(folder, name)).to_pylist()


def query_duckdb(folder: str | Path, sql: str) -> list[tuple]:
    return connect_duckdb(folder).execute(sql).fetchall()


def connect_duckdb(folder: str | Path):
    """Open a DuckDB connection with each dataset in the folder registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def rows_of(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a tolerance; all other values must match exactly.
    """
    actual, expected = (
        sorted(
            rows_of(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row) and all(
                map(_values_match, actual_row, expected_row)
            ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def check_concurrently(check: Callable[[str], None], cases: Iterable[str]) -> None:
    """Run a check on several cases concurrently, since a small Spark job leaves most cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = {case: pool.submit(check, case) for case in cases}
    for case, future in futures.items():
        if error := future.exception():
            error.add_note(f"failed for {case}")
            raise error


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n)*",
        "",
        execution.executedPlan().toString(),
    )


def without_catalog(folder: str | Path) -> str:
    """Copy an output folder to a path with no catalog entries, simulating a new process without a metastore."""
    return shutil.copytree(str(folder), f"{folder}-copy")


@contextmanager
def stopping_at_overwrite(number: int, when: str = "after") -> Iterator[None]:
    """Inject a failure 'before', 'during' or 'after' a job's n-th table or partition overwrite."""
    original_overwrite = tables._insert_overwrite
    call_counter = count(1)

    def overwrite_or_fail(df: DataFrame, table_name: str, mode: str) -> DataFrame:
        if next(call_counter) != number:
            return original_overwrite(df, table_name, mode)
        if when != "before":
            # Spark truncates a table before writing new rows, so an empty write simulates a mid-write failure.
            original_overwrite(
                df.limit(0) if when == "during" else df, table_name, mode
            )
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(tables, "_insert_overwrite", overwrite_or_fail)
        yield


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final plans of all queries run inside the block."""

    def get_recent_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(0, store.executionsCount() - 200), 200)
        return [recent.apply(index) for index in range(recent.size())]

    plans = []
    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_execution_id
    ]


def get_shuffle_row_counts(plans: Iterable[str]) -> list[float]:
    """Return the row count of each shuffle in plans from `recorded_plans`, to three significant digits."""
    return [
        float(row_count)
        for row_count in re.findall(
            r"ShuffleQueryStage \(\d+\), .*rowCount=([\d.E+]+)", "\n".join(plans)
        )
    ]


def get_total_shuffle_bytes(plans: Iterable[str]) -> float:
    """Return the total uncompressed size in bytes of all shuffles in plans from `recorded_plans`."""
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w)",
        "\n".join(plans),
    )
    return sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so float rounding cannot change which rows are paired."""
    exact_values, float_values = [], []
    for index, value in enumerate(row):
        if isinstance(value, float):
            float_values.append(
                (index, math.isnan(value), 0 if math.isnan(value) else value)
            )
        elif value is not None:
            exact_values.append(
                (index, repr(value) if isinstance(value, list | dict) else value)
            )
    return exact_values, float_values


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
