"""Arrow batches in small pieces, so that what a task makes of them stays small too."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

PIECE_BYTES = 1 << 20


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, about ``PIECE_BYTES`` at a time.

    Spark cuts batches by rows alone. A whole batch of long texts, once more as Python strings and as
    results, takes hundreds of megabytes, which a worker then keeps from task to task.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * PIECE_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
