"""Limit the memory use of Python workers, which share executor memory with a JVM heap that may be full."""

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def with_memory_cleanup(func: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap a function over Arrow batches so that it releases memory when it finishes, since workers are reused.

    Texts can be long, so this also sets a small Arrow batch size limit unless the session already has one.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_SIZE)

    @wraps(func)
    def wrapper(batches):
        yield from func(batches)
        gc.collect()
        _release_memory()

    return wrapper


def _release_memory() -> None:
    """Return unused memory to the OS from the Arrow memory pool and, on glibc, from malloc."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
