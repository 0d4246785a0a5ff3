"""Small helpers for steps that run numpy over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, which bounds a Python worker's memory.
SLICE_BYTES = 8 << 20
#: Most rows handled at once, so that a row's place fits in two bytes.
SLICE_ROWS = 1 << 16


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text and at most ``SLICE_ROWS``; a longer text stands alone."""
    for batch in batches:
        column = batch.column(text)
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            start = sizes[at - 1] if at else 0
            end = max(at + 1, min(at + SLICE_ROWS, int(np.searchsorted(sizes, start + size, side="right"))))
            yield batch.slice(at, end - at)
            at = end


def pack(array: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(array, dtype=kind).tobytes()


def unpack(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """One array from all binary values of a column."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def deal(keys: np.ndarray, buckets: int, **columns: np.ndarray) -> Iterator[dict]:
    """Rows of packed arrays, one per bucket of keys; equal keys always meet in the same bucket."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    for b, part in zip(found.tolist(), np.split(order, starts[1:]), strict=False):
        yield {"bucket": b, "keys": keys[part].tobytes(), **{k: v[part].tobytes() for k, v in columns.items()}}
