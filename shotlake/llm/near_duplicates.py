"""Near-duplicate detection by edit similarity, using Order MinHash (Marçais et al., 2019).

Standard MinHash treats a text as a set, so it cannot distinguish a duplicate from the same passages reordered or
repeated many times. Order MinHash labels each k-mer with its occurrence number, samples those with the smallest
hashes, and keeps them in text order. Here a k-mer is a five-word shingle. K-mers are only used to generate
candidate pairs: one changed word affects five of them, so candidates are verified by word-level alignment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shotlake.llm.alignment import banded_distance
from shotlake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix,
    take_values,
    random_uint64,
    run_offsets,
)
from shotlake.llm.linking import deduplicate_by_cluster, cluster_by_similarity
from shotlake.llm.text import circular_ngrams, words


@dataclass(frozen=True)
class OrderMinHash:
    """Locality-sensitive hashing for word-level edit similarity, ``1 - edit_distance / max_length``.

    Each of ``tables`` hash functions samples ``sampled`` k-mers, and texts with a matching sample are aligned.
    A pair whose k-mers have Jaccard similarity ``j`` is missed with probability ``(1 - j ** sampled) ** tables``.
    With the defaults and randomly placed edits, the false negative rate is 1 in 12 at the threshold and 1 in 200,000
    at a similarity of 0.9. Texts that differ in every fifth word share no k-mer and are never matched.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tables: int = 64
    sampled: int = 2
    seed: int = 0

    def sequences(self, texts: pa.Array) -> Ragged:
        """Return the word hashes of each text."""
        return words(texts)

    def buckets(self, tokens: Ragged) -> np.ndarray:
        """Return each text's LSH bucket keys. K-mers wrap around, so even a short text has one per word."""
        return self.sketches(circular_ngrams(tokens, self.shingle_words))

    def sketches(self, kmers: Ragged) -> np.ndarray:
        """Compute an order-sensitive hash of the sampled k-mers for each row and hash table."""
        labelled = hash_kmer_occurrences(kmers)
        lengths = kmers.lengths()
        # Sort only the hashes below a cutoff, chosen so that a few times the sample size is expected to pass.
        fraction = np.minimum(4 * self.sampled / lengths, 1)
        cutoffs = np.repeat(
            (fraction * (2**32 - 1)).astype(np.uint64) << np.uint64(32)
            | np.uint64(2**32 - 1),
            lengths,
        )
        keys = np.empty((len(lengths), self.tables), np.uint64)
        for table, (multiplier, increment) in enumerate(
            random_uint64(2 * self.tables, self.seed).reshape(-1, 2)
        ):
            hashes = Ragged(
                labelled * (multiplier | np.uint64(1)) + increment, kmers.offsets
            )
            sample = take_values(
                kmers, _bottom_k_indices(hashes, hashes.values <= cutoffs, self.sampled)
            )
            positional_hashes = mix(
                sample.values
                + sample.positions().astype(np.uint64) * GOLDEN_GAMMA
                + increment
            )
            keys[:, table] = Ragged(positional_hashes, sample.offsets).sums()
        return keys

    def elements(self, tokens: np.ndarray) -> np.ndarray:
        """Hash each word together with its occurrence number."""
        return hash_kmer_occurrences(Ragged(tokens, np.array([0, len(tokens)])))

    def upper_bound(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on edit similarity: an alignment can only match words present in both texts."""
        return overlap / np.maximum(left_sizes, right_sizes)

    def is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the edit distance between two texts is within the limit set by the threshold."""
        max_length = max(len(left), len(right))
        max_edits = int(max_length * (1 - self.threshold) + 1e-9)
        overlap = len(
            np.intersect1d(
                self.elements(left), self.elements(right), assume_unique=True
            )
        )
        return (
            max_length - overlap <= max_edits
            and banded_distance(left, right, max_edits) is not None
        )


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, ignoring case and punctuation.

    See :func:`~shotlake.llm.linking.cluster_by_similarity` for the columns and edge cases.
    """
    return cluster_by_similarity(docs, method)


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, preserving all columns.

    Null and empty texts form one cluster, and identical rows are deduplicated. Empty input gives empty output.
    """
    return deduplicate_by_cluster(docs, near_duplicate_classes(docs, method))


def hash_kmer_occurrences(kmers: Ragged) -> np.ndarray:
    """Hash each k-mer together with its number of previous occurrences in the same text."""
    doc_kmer_keys = kmers.values + kmers.owners().astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(doc_kmer_keys, kind="stable")
    occurrences = np.empty(len(order), np.uint64)
    occurrences[order] = Ragged(order, run_offsets(doc_kmer_keys[order])).positions()
    return mix(kmers.values + occurrences * GOLDEN_GAMMA)


def _bottom_k_indices(hashes: Ragged, candidate_mask: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of each row's ``k`` smallest values.

    ``candidate_mask`` marks the values up to a per-row cutoff, and may select fewer than ``k``.
    """
    indices = np.flatnonzero(candidate_mask)
    needs_fallback = take_values(hashes, indices).lengths() < np.minimum(
        hashes.lengths(), k
    )
    if needs_fallback.any():
        indices = np.flatnonzero(
            candidate_mask | np.repeat(needs_fallback, hashes.lengths())
        )
    candidates = take_values(hashes, indices)
    by_value = np.argsort(candidates.values)
    row_ids = candidates.owners().astype(np.min_scalar_type(len(hashes.offsets)))
    by_row = by_value[np.argsort(row_ids[by_value], kind="stable")]
    return np.sort(indices[by_row[candidates.positions() < k]])
