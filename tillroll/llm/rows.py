"""Rows of Arrow batches as Python tuples, and back, a few at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa

MOST_ROWS, MOST_CHARACTERS = 5_000, 1 << 22


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        yield from zip(*[c.to_pylist() for c in b.columns])


def with_key_type(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[pa.RecordBatch]]:
    """The type of the first column, and all batches."""
    first = next(batches, None)
    return (pa.null(), iter(())) if first is None else (first.schema.types[0], chain([first], batches))


def batches_of(rows: Iterable[tuple], schema: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size, so that long texts don't add up."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*held), schema)], [n for n, _ in schema])

    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) >= MOST_ROWS or size >= MOST_CHARACTERS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()
