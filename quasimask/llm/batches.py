"""Bounded pieces of what a task reads."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS_AT_ONCE = 500


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``ROWS_AT_ONCE`` rows, so that few texts are Python strings at a time.

    Memory that Arrow holds for later use goes back at the end, as workers outlive their tasks.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)
    pa.default_memory_pool().release_unused()
