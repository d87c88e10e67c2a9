"""An n-gram language model with Katz backoff (Katz, 1987), trained on a full corpus without count cutoffs.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context's total. The
leftover mass is redistributed to words never observed after that context, in proportion to their lower-order
probability. Leftover unigram mass goes to the unknown word, so every context's probabilities sum to exactly 1.

The model is sharded and never broadcast. N-grams are partitioned by their last two words, which co-locates all
orders in a token's backoff chain. Most contexts therefore fall within one shard and are normalised locally. To
avoid skew, n-grams that follow a frequent word are salted across multiple shards by the predicted word. Such a
*shared* context is aggregated in its *owner* shard and stored only there and alongside its n-grams, so stored
contexts never greatly outnumber n-grams, regardless of the shard count.

See :mod:`~shotlake.llm.katz_scoring` for scoring text with a fitted model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shotlake.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    Ragged,
    index_ranges,
    mix,
    run_offsets,
)
from shotlake.llm.packing import pack, row_keys, sum_by_key, unpack, unpack_each
from shotlake.llm.routing import PARCELS, ShuffleRoute, unpack_messages, records
from shotlake.llm.staging import get_shuffle_partitions, stage
from shotlake.llm.vocabulary import (
    EncodedCorpus,
    Vocabulary,
    WordCounts,
    unpack_block_tokens,
)

_CONTEXTS_SCHEMA = "shard long, contexts binary, backoffs binary"

# Number of n-grams hashed per batch, chosen so the temporary arrays fit in the CPU cache.
_NGRAM_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class ShardLayout:
    """Maps n-grams to shards. Each n-gram is a matrix column: the predicted word, then its context in reverse order."""

    order: int
    shards: int
    words: WordCounts

    def spread(self, previous_ids: np.ndarray) -> np.ndarray:
        """Return the number of shards for the n-grams following each word, so they fill at most 1/8 of any shard."""
        return self._spreads.take(previous_ids, mode="clip")

    def shard_of(self, previous_ids: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Pick a shard per previous word, salted by the predicted word (n-grams) or the word before it (owner shards)."""
        shards = np.empty(len(previous_ids), np.int64)
        salts = np.broadcast_to(salts, len(previous_ids))
        for batch in _batch_slices(len(previous_ids)):
            base_shards = _modulo(
                mix(previous_ids[batch].view(np.uint64)).view(np.int64), self.shards
            )
            shards[batch] = _modulo(
                base_shards + np.fmod(salts[batch], self.spread(previous_ids[batch])),
                self.shards,
            )
        return shards

    def grams(self, tokens: Ragged) -> np.ndarray:
        """Return the n-gram ending at each token, left-padding each document with end tokens."""
        ngrams = np.empty((self.order, len(tokens.values)), np.int64)
        starts = tokens.offsets[:-1][tokens.lengths() > 0]
        ngrams[0] = tokens.values
        for lag in range(1, self.order):
            ngrams[lag, 1:] = ngrams[lag - 1, :-1]
            ngrams[lag, starts] = self.words.end_id
        return ngrams

    @cached_property
    def _spreads(self) -> np.ndarray:
        """Shard counts indexed by word id: the unknown word, the frequent words, then one entry for all others."""
        frequencies = self.words.counts / max(self.words.tokens(), 1)
        shard_counts = np.minimum(
            1 + (8 * self.shards * frequencies).astype(np.int64), self.shards
        )
        return np.concatenate(
            [
                [1],
                np.repeat(
                    shard_counts, self.words.words_per_count() * (shard_counts > 1)
                ),
                [1],
            ]
        )


class Discounts(NamedTuple):
    """``ratios[n - 1, r]`` is the discount ratio for an n-gram with count ``r``. Higher counts use the last ratio, 1."""

    ratios: np.ndarray
    words: WordCounts

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of the given order."""
        return counts * self.ratios[order - 1].take(counts, mode="clip")

    def unigram(self, ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each word."""
        discounted = self.kept(1, self.words.counts)
        leftover = float(
            (self.words.counts - discounted) @ self.words.words_per_count()
        )
        discounted[0] = leftover or 1
        return (discounted / (self.words.tokens() + (leftover == 0)))[
            np.searchsorted(self.words.last_ids, ids)
        ]


@dataclass(frozen=True)
class KatzModel:
    """A model stored as two sharded tables: packed ``ngrams`` of each order, and ``contexts`` with backoff weights."""

    vocabulary: Vocabulary
    ngrams: DataFrame
    contexts: DataFrame
    layout: ShardLayout
    discounts: Discounts


def good_turing_ratios(count_of_counts: np.ndarray) -> np.ndarray:
    """Compute the Katz discount ratio for each count from 0 to ``k + 1``, given the number of n-grams per count.

    Counts above ``k`` are not discounted, nor are counts for which sparse data gives no ratio in (0, 1].
    """
    ratios = np.ones(len(count_of_counts))
    mass = count_of_counts * np.arange(len(ratios), dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = mass[-1] / mass[1]
        ratios[1:-1] = (mass[2:] / mass[1:-1] - correction) / (1 - correction)
    return np.where((ratios > 0) & (ratios <= 1) & (correction < 1), ratios, 1)


def fit_katz(
    corpus: EncodedCorpus,
    order: int = 3,
    discount_up_to: int = 5,
    shard_tokens: int = 1 << 21,
) -> KatzModel:
    """Fit a Katz model on all training n-grams of up to ``order`` words, with about ``shard_tokens`` tokens per shard.

    A context with no discounted counts would give unseen words zero probability, so it gets one pseudocount to
    redistribute. Without training documents, every token is the unknown word and has probability 1.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of at least 2.")
    spark = corpus.blocks.sparkSession
    word_counts = corpus.vocabulary.counts
    layout = ShardLayout(
        order,
        max(
            get_shuffle_partitions(spark),
            math.ceil(word_counts.tokens() / shard_tokens),
        ),
        word_counts,
    )
    route = ShuffleRoute(corpus.blocks.count(), layout.shards)
    partial_counts = route.deliver(
        corpus.blocks.mapInArrow(partial(_count_block_ngrams, layout, route), PARCELS)
    )
    ngrams = stage(
        partial_counts.groupBy("address").applyInArrow(
            _merge_counts, "shard long, ngrams array<binary>"
        )
    )

    bins = discount_up_to + 2
    count_of_counts = np.zeros((order, bins))
    count_of_counts[0] = np.bincount(
        np.minimum(word_counts.counts, bins), word_counts.words_per_count(), bins
    )[:bins]
    histograms = ngrams.mapInArrow(
        partial(_compute_count_of_counts, bins), "size long, count long, ngrams long"
    )
    for ngram_order, count, num_ngrams in (
        histograms.groupBy("size", "count").sum("ngrams").collect()
    ):
        count_of_counts[ngram_order - 1, count] = num_ngrams
    discounts = Discounts(
        np.array([good_turing_ratios(row) for row in count_of_counts]), word_counts
    )
    return KatzModel(
        corpus.vocabulary,
        ngrams,
        stage(_contexts(ngrams, layout, discounts)),
        layout,
        discounts,
    )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram (one per column)."""
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for batch in _batch_slices(len(hashes)):
        for ids in ngrams[:, batch]:
            hashes[batch] = mix(hashes[batch] + ids.view(np.uint64) + GOLDEN_GAMMA)
    return hashes.view(np.int64)


def stored_contexts(
    contexts: bytes, backoffs: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode one row of a model's ``contexts`` into each context's hash, total count and backoff weight."""
    table = unpack(contexts)
    return (
        _hash_contexts(table[0], table[1:-2]),
        table[-2].copy(),
        unpack(backoffs)[0].view(np.float64)[table[-1]],
    )


def _batch_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _NGRAM_BATCH_SIZE)
        for start in range(0, length, _NGRAM_BATCH_SIZE)
    )


def _modulo(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is much faster in NumPy for a scalar divisor."""
    return values - values // divisor * divisor


class _ContextSums(NamedTuple):
    """Per-context sums: ``total`` count, count ``freed`` by discounting, and lower-order mass ``covered`` by seen words.

    ``keys`` has a row for the context length, then its words, most recent first and zero-padded. ``covered`` is
    a probability for single-word contexts, and a discounted count under the shorter context for longer ones.
    """

    keys: np.ndarray
    total: np.ndarray
    freed: np.ndarray
    covered: np.ndarray

    def as_integers(self) -> np.ndarray:
        return np.vstack(
            [
                self.keys,
                self.total,
                self.freed.view(np.int64),
                self.covered.view(np.int64),
            ]
        )


def _decode_context_sums(encoded: np.ndarray) -> _ContextSums:
    return _ContextSums(
        encoded[:-3],
        encoded[-3],
        encoded[-2].view(np.float64),
        encoded[-1].view(np.float64),
    )


def _contexts(
    ngrams: DataFrame, layout: ShardLayout, discounts: Discounts
) -> DataFrame:
    """Normalise single-shard contexts locally, shuffling only shared contexts' sums to their owner shards and back."""
    route = ShuffleRoute(layout.shards, layout.shards)
    local_contexts = ngrams.mapInArrow(
        partial(_build_local_contexts, layout, discounts), _CONTEXTS_SCHEMA
    )
    partial_sums = route.deliver(
        ngrams.mapInArrow(
            partial(_send_partial_sums, layout, discounts, route), PARCELS
        )
    )
    sums = route.deliver(
        partial_sums.groupBy("address").applyInArrow(
            lambda group: _merge_partial_sums(layout, route, group), PARCELS
        )
    )
    return local_contexts.union(
        sums.groupBy("address").applyInArrow(_build_shared_contexts, _CONTEXTS_SCHEMA)
    )


def _count_block_ngrams(
    layout: ShardLayout, route: ShuffleRoute, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in records(batches):
        tokens = unpack_block_tokens(block)
        is_training = np.repeat(
            block["training"].values.to_numpy(zero_copy_only=False), tokens.lengths()
        )
        ngrams = layout.grams(tokens).compress(is_training, axis=1)
        rows, counts = sum_by_key(
            row_keys(ngrams[::-1]), np.ones(ngrams.shape[1], np.int64)
        )
        ngrams = ngrams.take(rows, axis=1)
        messages = route.send(
            block["block"].as_py(),
            layout.shard_of(ngrams[1], ngrams[0]),
            [*ngrams, counts],
        )
        yield from messages.to_batches()


def _merge_counts(counted: pa.Table) -> pa.Table:
    """Merge a shard's counts into one table per order from bigrams up, sorted by context with counts as the last column."""
    table = unpack_messages(counted)
    packed_tables = []
    ngrams, counts = table[:-1], table[-1]
    while len(ngrams) > 1:
        rows, counts = sum_by_key(row_keys([*ngrams[1:], ngrams[0]]), counts)
        ngrams = ngrams.take(rows, axis=1)
        packed_tables.insert(0, pack([*ngrams, counts]))
        ngrams = ngrams[:-1]
    return pa.table({"shard": counted["address"][:1], "ngrams": [packed_tables]})


def _compute_count_of_counts(
    bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in records(batches):
        for table in unpack_each(shard["ngrams"].values):
            histogram = np.bincount(np.minimum(table[-1], bins), minlength=bins)[:bins]
            yield pa.record_batch(
                {
                    "size": np.full(bins, len(table) - 1),
                    "count": np.arange(bins),
                    "ngrams": histogram,
                }
            )


def _compute_context_sums(
    layout: ShardLayout, discounts: Discounts, shard: dict[str, pa.Scalar], shared: bool
) -> _ContextSums:
    """Aggregate a shard's n-grams by context, for either its shared or its local contexts."""
    sums_by_order, lower_order_table = [], None
    for table in unpack_each(shard["ngrams"].values):
        table = table.compress((layout.spread(table[1]) > 1) == shared, axis=1)
        ngrams, counts = table[:-1], table[-1]
        if lower_order_table is None:
            covered = discounts.unigram(ngrams[0])
        else:
            indices = HashIndex(hash_ngrams(lower_order_table[:-1])).places(
                hash_ngrams(ngrams[:-1])
            )
            covered = discounts.kept(len(ngrams) - 1, lower_order_table[-1, indices])
        starts, lower_order_table = run_offsets(hash_ngrams(ngrams[1:]))[:-1], table
        keys = np.zeros((layout.order, len(starts)), np.int64)
        keys[0], keys[1 : len(ngrams)] = len(ngrams) - 1, ngrams[1:, starts]
        leftover = counts - discounts.kept(len(ngrams), counts)
        sums_by_order.append(
            [
                keys,
                *(
                    np.add.reduceat(values, starts)
                    for values in (counts, leftover, covered)
                ),
            ]
        )
    return _ContextSums(*map(np.hstack, zip(*sums_by_order)))


def _build_local_contexts(
    layout: ShardLayout, discounts: Discounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in records(batches):
        yield from _compute_backoff_weights(
            shard["shard"],
            _compute_context_sums(layout, discounts, shard, shared=False),
        ).to_batches()


def _send_partial_sums(
    layout: ShardLayout,
    discounts: Discounts,
    route: ShuffleRoute,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in records(batches):
        shard_id = shard["shard"].as_py()
        sums = _compute_context_sums(layout, discounts, shard, shared=True)
        owner_shards = layout.shard_of(
            sums.keys[1], sums.keys[2] if layout.order > 2 else 0
        )
        yield from route.send(
            shard_id,
            owner_shards,
            [*sums.as_integers(), np.full(len(owner_shards), shard_id)],
        ).to_batches()


def _merge_partial_sums(
    layout: ShardLayout, route: ShuffleRoute, parcels: pa.Table
) -> pa.Table:
    """Merge partial sums and send the totals to the contributing shards and the owner shard.

    Single-word contexts are replicated to all shards for that word, since each owns longer contexts that need the total.
    """
    owner_shard = parcels["address"][0].as_py()
    table = unpack_messages(parcels)
    context_keys = row_keys(table[: layout.order])
    sort_order = np.lexsort((table[-1], context_keys))
    partial_sums = _decode_context_sums(table[:-1].take(sort_order, axis=1))
    source_shards = table[-1, sort_order]
    offsets = run_offsets(context_keys[sort_order])
    sums = _ContextSums(
        partial_sums.keys[:, offsets[:-1]],
        *(np.add.reduceat(values, offsets[:-1]) for values in partial_sums[1:])
    )

    single_word_rows = np.flatnonzero(sums.keys[0] == 1)
    shard_counts = layout.spread(sums.keys[1, single_word_rows])
    replica_rows = np.repeat(single_word_rows, shard_counts)
    replica_shards = layout.shard_of(
        sums.keys[1, replica_rows],
        index_ranges(np.zeros_like(shard_counts), shard_counts),
    )
    is_remote = source_shards != owner_shard
    rows = np.concatenate(
        [
            replica_rows,
            Ragged(source_shards, offsets).owners()[is_remote],
            np.arange(len(sums.total)),
        ]
    )
    target_shards = np.concatenate(
        [
            replica_shards,
            source_shards[is_remote],
            np.full(len(sums.total), owner_shard),
        ]
    )
    return route.send(owner_shard, target_shards, sums.as_integers().take(rows, axis=1))


def _build_shared_contexts(parcels: pa.Table) -> pa.Table:
    table = unpack_messages(parcels)
    _, unique_indices = np.unique(
        row_keys(_decode_context_sums(table).keys), return_index=True
    )
    return _compute_backoff_weights(
        parcels["address"][0], _decode_context_sums(table.take(unique_indices, axis=1))
    )


def _compute_backoff_weights(shard: pa.Scalar, sums: _ContextSums) -> pa.Table:
    """Build a ``_CONTEXTS_SCHEMA`` row. Weights are dictionary-encoded because rare contexts have few distinct values."""
    lengths = sums.keys[0]
    words = sums.keys[1:]
    needs_pseudocount = sums.freed == 0
    total = sums.total + needs_pseudocount
    lower_order_rows = np.flatnonzero(lengths < len(words))
    backoff_indices = HashIndex(
        _hash_contexts(lengths[lower_order_rows], words[:, lower_order_rows])
    ).places(_hash_contexts(lengths - 1, words))
    unseen_mass = (
        1 - sums.covered / np.append(total[lower_order_rows], 1)[backoff_indices]
    )
    weight_indices, weights = pd.factorize(
        (sums.freed + needs_pseudocount) / total / unseen_mass, use_na_sentinel=False
    )
    contexts = pack([*sums.keys, total, weight_indices])
    backoffs = pack([weights.view(np.int64)])
    return pa.table({"shard": [shard], "contexts": [contexts], "backoffs": [backoffs]})


def _hash_contexts(lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(lengths), np.int64)
    for length in range(1, len(words) + 1):
        hashes[lengths == length] = hash_ngrams(
            words[:length].compress(lengths == length, axis=1)
        )
    return hashes
