"""Smaller Arrow batches, for work that needs many times the memory of its input."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 2000


def smaller(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``; an empty batch stays."""
    for batch in batches:
        for at in range(0, max(1, len(batch)), rows):
            yield batch.slice(at, rows)
