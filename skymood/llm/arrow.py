"""Helpers for tasks that read Arrow batches: text as bytes, and whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and the offsets of its rows.

    Row ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null reads as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from rows sorted by ``keys``, with the start row of each group.

    The starts end with the number of rows. A group is never cut, so callers
    bound the size of groups before they shuffle.
    """
    def starts_of(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        starts = starts_of(table)
        if len(starts) > 2:  # the last group may go on in the next batch
            yield table.slice(0, int(starts[-2])), starts[:-1]
        held = table.slice(int(starts[-2])).to_batches()
        count = sum(b.num_rows for b in held)
    if count:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, starts_of(table)


def slices_by_bytes(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut a text array into parts of about ``size`` bytes, or of one longer text.

    Working arrays are several times as large as the text, so this bounds memory.
    """
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield texts.slice(start, stop - start)
        start = stop
