"""Rechunk a task's Arrow batches to a size that is independent of the session's Arrow settings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def iter_chunks(
    batches: Iterable[pa.RecordBatch], get_chunk_size: Callable[[], int]
) -> Iterator[pa.Table]:
    """Yield all rows in order, in chunks of up to `get_chunk_size()` rows. The size is re-evaluated for each chunk."""
    buffer, remaining = [], get_chunk_size()
    for batch in batches:
        while len(batch):
            buffer.append(batch[:remaining])
            batch = batch[remaining:]
            remaining = remaining - len(buffer[-1])
            if not remaining:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], get_chunk_size()
    if buffer:
        yield pa.Table.from_batches(buffer)
