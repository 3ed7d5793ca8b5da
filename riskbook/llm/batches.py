"""Arrow batches of bounded size for Python tasks over long texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: A batch is handed on when its texts and bytes reach this size, or its rows this number.
BATCH_BYTES = 8 << 20
BATCH_ROWS = 10_000


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into batches as they come, so that few long texts are held at once."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if size >= BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield _pack(held, schema)
            held, size = [], 0
    if held:
        yield _pack(held, schema)


def _pack(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, converted to Python one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)
