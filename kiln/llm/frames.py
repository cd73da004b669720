"""Helpers shared by the operators: saved intermediate tables and let-bindings."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.session import checkpoint_root, run_id


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts lineage: later steps don't recompute the table, and losing an
    executor doesn't lose it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


_KEPT: dict[tuple, object] = {}  # in each Python worker: what the operator that runs there keeps between tasks


def kept_in_worker(make: Callable) -> Callable:
    """``make`` with its last result kept for later tasks of the worker, until another operator's tasks run there."""
    @functools.wraps(make)
    def get(*args):
        key = (make.__module__, make.__qualname__, *args)
        if key not in _KEPT:
            _KEPT.clear()
            _KEPT[key] = make(*args)
        return _KEPT[key]
    return get


def drop_kept_by_others(module: str | None) -> None:
    """Free what operators of other modules keep in this worker."""
    for key in [k for k in _KEPT if k[0] != module]:
        del _KEPT[key]


def tidy(task: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that at its end gives the memory it no longer uses back to the system.

    Python workers wait for further tasks, and would keep it from later stages that need no Python.
    """
    @functools.wraps(task)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept_by_others(getattr(task, "__module__", None))
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc alone has it
        if trim:
            trim(0)
    return run
