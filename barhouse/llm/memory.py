"""Memory of Python workers, which Spark reuses from job to job."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa

from barhouse.llm import hashing


def release_memory() -> None:
    """Give memory that this process has freed back to the machine, so that the next job's tasks find it."""
    hashing._POWERS.__init__()  # grows with the longest text of a job
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, so that what is made from them stays small; freed memory is given back at both ends."""
    release_memory()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
    release_memory()
