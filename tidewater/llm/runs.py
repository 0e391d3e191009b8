"""Reading sorted partitions group by group without holding more than one group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of the batches in which the integer column ``key`` has one value.

    A value's rows may come in several slices when they span batches.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:]):
            yield int(keys[start]), batch.slice(start, end - start)
