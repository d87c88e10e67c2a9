"""Compute MinHash signatures and cluster near-duplicate documents by Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
)

from shotlake.llm.arrays import Ragged, map_slices, mix, random_uint64
from shotlake.llm.linking import cluster_by_similarity
from shotlake.llm.text import shingles

_VALUE_BYTES = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for the Jaccard similarity of word shingle sets, using ``bands * band_rows`` hash permutations.

    A pair with similarity ``s`` collides in some band with probability ``1 - (1 - s ** band_rows) ** bands``. With the
    defaults, the false negative rate at the threshold is 1 in 20,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    seed: int = 0

    def sequences(self, texts: pa.Array) -> Ragged:
        """Return the shingles of each text."""
        return shingles(texts, self.shingle_words)

    def signatures(self, shingle_hashes: Ragged) -> np.ndarray:
        """Return each text's minimum shingle hash under every permutation ``a * x + b`` modulo 2**64, for odd ``a``."""
        num_perm = self.bands * self.band_rows
        multipliers, increments = random_uint64(2 * num_perm, self.seed).reshape(
            2, num_perm
        )
        non_empty = shingle_hashes.lengths() > 0
        starts = shingle_hashes.offsets[:-1][non_empty]
        permuted = np.empty_like(shingle_hashes.values)
        min_hashes = np.empty((num_perm, len(starts)), np.uint64)
        for row, multiplier, increment in zip(
            min_hashes, multipliers | np.uint64(1), increments
        ):
            np.add(
                np.multiply(shingle_hashes.values, multiplier, out=permuted),
                increment,
                out=permuted,
            )
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.full(
            (len(non_empty), num_perm), np.iinfo(np.uint64).max, np.uint64
        )
        signatures[non_empty] = min_hashes.T
        return signatures

    def buckets(self, shingle_hashes: Ragged) -> np.ndarray:
        """Return the LSH bucket hash for each band of each signature."""
        return (
            mix(self.signatures(shingle_hashes))
            .reshape(-1, self.bands, self.band_rows)
            .sum(axis=2)
        )

    def elements(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """Return the distinct shingles."""
        return np.unique_counts(shingle_hashes).values

    def upper_bound(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the Jaccard similarity of sets of the given sizes that share ``overlap`` shingles."""
        return overlap / (left_sizes + right_sizes - overlap)

    def is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity meets the threshold."""
        counts = np.unique_counts(
            np.concatenate([self.elements(left), self.elements(right)])
        ).counts
        return bool(np.count_nonzero(counts == 2) / len(counts) >= self.threshold)


def minhash_signature(text: Column | str, method: MinHash = MinHash()) -> Column:
    """Return the text's MinHash signature as bytes, using the low 32 bits of each permutation's minimum.

    Case and punctuation are ignored. A text shorter than the shingle size forms a single shingle. Null texts, empty
    texts and texts without words get a signature with all bits set. Long texts are not truncated. The result depends
    only on the text, so other columns, duplicate rows and empty tables need no special handling.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = method.signatures(method.sequences(texts))
        return pa.array(
            [row.tobytes() for row in signatures.astype(">u4")], pa.binary()
        )

    @arrow_udf("binary")
    def minhash(texts: pa.Array) -> pa.Array:
        return map_slices(compute_signatures, texts)

    return minhash(text)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of permutations on which two signatures match."""

    def match_fraction(pair: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            return substring(pair[0], pos, _VALUE_BYTES) == substring(
                pair[1], pos, _VALUE_BYTES
            )

        starts = sequence(lit(1), octet_length(pair[0]), lit(_VALUE_BYTES))
        return (
            array_size(F.filter(starts, matches_at))
            * _VALUE_BYTES
            / octet_length(pair[1])
        )

    # Spark does not allow Python UDFs inside a lambda, so pass the signatures in as the lambda's argument.
    return transform(array(array(left, right)), match_fraction)[0]


def jaccard_classes(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Join documents on their LSH bands, verify the Jaccard similarity, and assign each document to a cluster.

    See :func:`~shotlake.llm.linking.cluster_by_similarity` for the output columns and edge cases.
    """
    return cluster_by_similarity(docs, method)
