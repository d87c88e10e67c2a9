"""Compact binary serialization of integer columns, so one Spark row can hold thousands of tokens in a shuffle."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard

from shotlake.llm.arrays import Ragged, lengths_to_offsets, run_offsets


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length columns of 64-bit integers, splitting each into byte planes by significance."""
    columns = [np.ascontiguousarray(column, "<i8") for column in columns]
    widths = [
        max(1, (int(column.view("<u8").max(initial=0)).bit_length() + 7) // 8)
        for column in columns
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(columns[0])
    )
    chunks = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            chunks += [
                stream.compress(plane.copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into a matrix with one row per packed column."""
    widths = packed[1 : 1 + packed[0]]
    planes = np.frombuffer(
        zstandard.decompress(packed[1 + len(widths) :]), np.uint8
    ).reshape(sum(widths), -1)
    columns = np.empty((len(widths), planes.shape[1]), np.uint64)
    for column, width, end in zip(columns, widths, accumulate(widths)):
        values = planes[end - 1].astype(np.uint32 if width <= 4 else np.uint64)
        for plane in planes[end - width : end - 1][::-1]:
            values <<= 8
            values |= plane
        column[:] = values
    return columns.view(np.int64)


def unpack_each(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Unpack every value of an Arrow column."""
    return [unpack(value) for value in packed.to_pylist()]


def row_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode non-negative columns as one composite integer key per row, preserving sort order and equality."""
    keys = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = _ranks(keys)
        keys = keys * radix + column
    return keys


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row index and the total count for each distinct key, in ascending key order."""
    order = stable_argsort(keys)
    offsets = run_offsets(keys.take(order))
    return order.take(offsets[:-1]), np.diff(
        lengths_to_offsets(counts.take(order)).take(offsets)
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of 64-bit integers.

    NumPy's sort is several times faster than its argsort, so each value's index is packed into its low bits.
    Keys too wide for that are radix sorted in multiple passes, least significant bits first.
    """
    index_bits = len(keys).bit_length()
    indices = np.arange(len(keys), dtype=np.uint64)
    keys = (keys - keys.min(initial=0)).view(np.uint64)
    order = None
    for shift in range(
        0, max(1, int(keys.max(initial=0)).bit_length()), 64 - index_bits
    ):
        tagged = keys.copy() if order is None else keys.take(order)
        tagged >>= np.uint64(shift)
        tagged <<= np.uint64(index_bits)
        tagged |= indices
        tagged.sort()
        tagged &= np.uint64((1 << index_bits) - 1)
        order = (
            tagged.view(np.int64)
            if order is None
            else order.take(tagged.view(np.int64))
        )
    return order


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = stable_argsort(keys)
    ranks = np.empty_like(keys)
    ranks[order] = Ragged(order, run_offsets(keys[order])).owners()
    return ranks
