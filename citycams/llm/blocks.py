"""Walk Arrow record batches in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task.  A longer single text is one block.
BLOCK_BYTES = 1 << 20


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut each batch into runs of rows that hold at most ``max_bytes`` of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        first = held = 0
        for row, length in enumerate(lengths):
            if row > first and held + length > max_bytes:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += length
        if len(lengths) > first:
            yield batch.slice(first)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch as Python strings, null as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]
