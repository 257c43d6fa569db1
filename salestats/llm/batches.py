"""Handling the texts of an Arrow batch in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def byte_slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices whose texts in ``column`` take about ``most`` bytes; one longer text is a slice alone."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
    start = size = 0
    for row, length in enumerate(lengths):
        if row > start and size + length > most:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < len(batch):
        yield batch.slice(start)
