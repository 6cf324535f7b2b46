"""Batched shuffle for small records, such as one per word of a corpus.

Storing each record as a Spark row would cost several times its size. Instead, all records in a chunk that share a key
are packed into a single row (a parcel) with one array per field. Spark then groups those rows as usual.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.words import to_list_array, find_runs
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Spark has no unsigned integer types, so hashes are reinterpreted as signed integers with the same bits.
_SIGNED_DTYPES = {"<i4": "<i4", "<u4": "<i4", "<i8": "<i8", "<u8": "<i8"}
_SQL_TYPES = {"<i4": "int", "<i8": "bigint"}


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to equal-width buckets using their high bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


@dataclass(frozen=True)
class RecordShuffler:
    """Groups records by key through a batched shuffle. Keys should have similar record counts to avoid skew."""

    fields: dict[str, str]

    @property
    def schema(self) -> str:
        """The DDL schema of the packed rows."""
        array_columns = [
            f"{name} array<{_SQL_TYPES[_SIGNED_DTYPES[dtype]]}>"
            for name, dtype in self.fields.items()
        ]
        return ", ".join(["key bigint", *array_columns])

    def send(self, key: np.ndarray, **values: np.ndarray | int) -> pa.RecordBatch:
        """Pack columnar records into one row per key, matching `schema`."""
        # Small dictionary indices sort several times faster than the keys themselves.
        encoded_keys = pa.array(key).dictionary_encode()
        order = np.argsort(
            encoded_keys.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded_keys.dictionary))
            ),
            kind="stable",
        )
        run_starts, run_lengths = find_runs(key[order])
        columns = {"key": key[order[run_starts]]}
        for name, dtype in self.fields.items():
            field_values = np.broadcast_to(values[name], len(key))[order].astype(
                dtype, copy=False
            )
            columns[name] = to_list_array(
                run_lengths, field_values.view(_SIGNED_DTYPES[dtype])
            )
        return pa.record_batch(columns)

    def receive(
        self,
        packed_df: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Group by key and apply `func` to each group's records, passed as an unordered structured array."""
        return packed_df.groupBy("key").applyInArrow(
            lambda group: pa.table(func(self._records(group))), schema
        )

    def _records(self, group: pa.Table) -> np.ndarray:
        columns = {name: pc.list_flatten(group[name]) for name in self.fields}
        records = np.empty(
            len(next(iter(columns.values()))), [("key", "<i8"), *self.fields.items()]
        )
        records["key"] = group["key"][0].as_py()
        for name, dtype in self.fields.items():
            records[name] = columns[name].to_numpy().view(dtype)
        return records
