"""Reading sorted Arrow batches group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in pieces that never split a group, with the place where each group begins and the end."""
    held: list[pa.RecordBatch] = []

    def piece(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        columns = [table.column(k).to_numpy() for k in keys]
        new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        return table, np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if all(held[0].column(k)[0] == batch.column(k)[-1] for k in keys):
            continue
        table, begins = piece(pa.Table.from_batches(held))
        yield table.slice(0, begins[-2]), begins[:-1]
        held = table.slice(begins[-2]).combine_chunks().to_batches()
    if held:
        yield piece(pa.Table.from_batches(held))
