"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# Text is worked on in slices of this size, whose temporary arrays fit a processor's cache.
SLICE_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """Rows of different lengths in one array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each value, the number of its row."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def positions(self) -> np.ndarray:
        """For each value, its place in its row."""
        return np.arange(len(self.values)) - np.repeat(
            self.offsets[:-1], self.lengths()
        )

    def rows(self) -> list[np.ndarray]:
        """A view of each row."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def sums(self) -> np.ndarray:
        """The sum of each row, in the type of the values; 0 for an empty row."""
        filled = self.lengths() > 0
        sums = np.zeros(len(filled), self.values.dtype)
        sums[filled] = np.add.reduceat(self.values, self.offsets[:-1][filled])
        return sums

    def to_arrow(self) -> pa.ListArray:
        """The rows as Arrow lists."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def from_lists(lists: pa.ListArray) -> Ragged:
    """Arrow lists of numbers, none of them null, as ragged rows."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return Ragged(lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0])


def take_values(rows: Ragged, indices: np.ndarray) -> Ragged:
    """The same rows with only the values at these ascending indices."""
    return Ragged(rows.values[indices], np.searchsorted(indices, rows.offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix(values: np.ndarray) -> np.ndarray:
    """A permutation of the unsigned 64-bit integers under which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class HashIndex:
    """Finds many well-mixed 64-bit hashes at once among distinct ones.

    A hash's leading bits name its one slot, so a batch of lookups is two gathers that need not wait for each other's
    cache misses. The few hashes that lose their slot are kept in an ordinary index.
    """

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 1
        places = np.arange(len(hashes), dtype=np.int32)
        self._hashes = np.append(hashes, 0)
        self._shift = 64 - bits
        self._slots = np.full(1 << bits, -1, np.int32)
        slots = self._slot_of(hashes)
        self._slots[slots] = places
        losers = np.flatnonzero(self._slots[slots] != places)
        self._losers = pd.Index(hashes[losers])
        self._loser_places = np.append(losers, -1)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands among the indexed ones; -1 if it is not there."""
        places = self._slots[self._slot_of(hashes)].astype(np.intp)
        others = np.flatnonzero((self._hashes[places] != hashes) & (places >= 0))
        places[others] = self._loser_places[self._losers.get_indexer(hashes[others])]
        return places

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) >> np.uint64(self._shift)).view(np.int64)


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Random 64-bit integers that depend on the seed alone, whatever the version of NumPy."""
    return mix(
        mix(np.array([seed], np.uint64))
        + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )


def cut(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows between each two neighbouring offsets."""
    return (
        batch.slice(start, end - start) for start, end in pairwise(offsets.tolist())
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    *texts: str,
    limit: int = SLICE_BYTES,
    row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``limit`` bytes plus one row.

    A row counts as the bytes of the named text columns plus ``row_bytes``.
    """
    for batch in batches:
        sizes = sum(text_bytes(batch[name]).lengths() for name in texts) + row_bytes
        yield from cut(batch, run_offsets(lengths_to_offsets(sizes)[:-1] // limit))


def map_slices(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array, **sizes: int
) -> pa.Array:
    """Apply a function of texts to one slice of them at a time."""
    results = [
        function(part["text"])
        for part in slice_batches([pa.record_batch({"text": texts})], "text", **sizes)
    ]
    return pa.concat_arrays(results) if results else function(texts)


def text_bytes(texts: pa.Array) -> Ragged:
    """The UTF-8 bytes of Arrow strings. A null has none."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
