"""Score a corpus with a sharded Katz backoff model, using one shuffle for lookups and one for partial scores.

Each token's n-gram is routed to its shard, which backs off recursively through its local contexts. A shared
context can exist in the model but be missing from a shard that received none of its n-grams. In that case its
backoff weight always applies. So for a token that follows a frequent word, a second lookup goes to the context's
home shard, which always adds the log backoff weights, while the n-gram's shard subtracts those it stores locally.
Partial scores are summed per document, so token order never has to be restored.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, pmod, xxhash64

from shotlake.functions.common import union_by_name
from shotlake.llm.arrays import HashIndex, Ragged
from shotlake.llm.katz import (
    Discounts,
    KatzModel,
    ShardLayout,
    hash_ngrams,
    stored_contexts,
)
from shotlake.llm.packing import (
    pack,
    row_keys,
    stable_argsort,
    sum_by_key,
    unpack,
    unpack_each,
)
from shotlake.llm.routing import PARCELS, ShuffleRoute, unpack_messages, records
from shotlake.llm.staging import Scratch, with_join_hint, stage
from shotlake.llm.vocabulary import EncodedCorpus, WordCounts, unpack_block_tokens

# Fixed-point unit for log probabilities. Summing integers makes the result independent of summation order.
_LOG_UNIT = -1e-10

# Sentinel word id that marks a lookup sent to a context's home shard.
_NO_WORD = -1


def score_corpus(
    model: KatzModel,
    corpus: EncodedCorpus,
    base_smoothing: float = 0.1,
    task_tokens: int = 1 << 22,
    waves: int = 3,
) -> DataFrame:
    """Return one row per document with the log10 probability of its text as ``score``.

    The corpus must be encoded with the model's vocabulary. The other columns are ``doc_id``, ``training``,
    ``n_tokens``, ``n_known`` and ``base_score``, a unigram baseline that adds ``base_smoothing`` to every count.

    To handle skew, such as from a very frequent phrase, a shard with more than ``task_tokens`` lookups is
    replicated across as many tasks as needed. Shards are processed in ``waves`` to reduce the shuffle data on
    disk at any one time. Neither setting affects the scores.

    A null or empty text is scored on its end token alone, and long texts are not truncated. Null and duplicate ids
    each keep their own row. An empty corpus returns no rows.
    """
    if corpus.vocabulary is not model.vocabulary:
        raise ValueError("Encode the corpus with the model's vocabulary.")
    blocks = corpus.blocks
    with Scratch(blocks.sparkSession) as scratch:
        loads = blocks.mapInArrow(
            partial(_count_shard_loads, model.layout), "shard long, tokens long"
        ).groupBy("shard")
        salt_counts = with_join_hint(
            scratch.stage(loads.agg(ceil(F.sum("tokens") / task_tokens).alias("lanes")))
        )
        wave_scores = [
            stage(
                _score_wave(
                    model, blocks, salt_counts, range(wave, model.layout.shards, waves)
                )
            )
            for wave in range(waves)
        ]

    fields = f"doc_id {blocks.schema['doc_ids'].dataType.elementType.simpleString()}, training boolean"
    fields += ", n_tokens long, n_known long, base_score double"
    doc_stats = blocks.mapInArrow(
        partial(_compute_document_stats, model.layout.words, base_smoothing),
        f"block long, documents array<struct<{fields}>>",
    )
    cogrouped = doc_stats.groupBy("block").cogroup(
        union_by_name(wave_scores).groupBy("address")
    )
    return cogrouped.applyInArrow(_add_scores, f"{fields}, score double")


def _score_wave(
    model: KatzModel, blocks: DataFrame, salt_counts: DataFrame, shards: range
) -> DataFrame:
    """Return one row per block with its documents' packed partial scores from the given shards."""
    layout = model.layout
    discounts = model.discounts
    num_blocks = blocks.count()
    request_route = ShuffleRoute(num_blocks, len(shards))
    response_route = ShuffleRoute(len(shards), num_blocks)
    lookups = request_route.deliver(
        blocks.mapInArrow(
            partial(_send_lookups, layout, request_route, shards), PARCELS
        )
    )
    lookups = lookups.withColumnRenamed("address", "shard").join(salt_counts, "shard")
    lookups = lookups.select(
        "shard", pmod(xxhash64("sender"), col("lanes")).alias("lane"), "parcel"
    )
    shard_tables = (
        model.ngrams.unionByName(model.contexts, allowMissingColumns=True)
        .filter(col("shard") % shards.step == shards.start)
        .join(salt_counts, "shard")
        .withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
    )
    cogrouped = lookups.groupBy("shard", "lane").cogroup(
        shard_tables.groupBy("shard", "lane")
    )
    responses = cogrouped.applyInArrow(
        lambda requests, table: _score_lookups(
            layout, discounts, response_route, requests, table
        ),
        PARCELS,
    )
    return (
        response_route.deliver(responses)
        .groupBy("address")
        .applyInArrow(_merge_partial_scores, "address long, parcel binary")
    )


def _locate_shards(
    layout: ShardLayout, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's shard, the indices of n-grams with a shared context, and those contexts' home shards."""
    shared_idx = np.flatnonzero((layout.spread(ngrams[1]) > 1) & (layout.order > 2))
    home_shards = layout.shard_of(
        ngrams[1].take(shared_idx),
        ngrams[2].take(shared_idx) if layout.order > 2 else 0,
    )
    return layout.shard_of(ngrams[1], ngrams[0]), shared_idx, home_shards


def _build_lookups(
    layout: ShardLayout, tokens: Ragged, wave: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the target shard, n-gram and document index of each lookup a block sends in one wave."""
    ngrams = layout.grams(tokens)
    in_wave = np.arange(layout.shards) % wave.step == wave.start
    shards, shared_idx, home_shards = _locate_shards(layout, ngrams)
    token_idx = np.flatnonzero(in_wave.take(shards))
    home_idx = np.flatnonzero(in_wave.take(home_shards))
    indices = np.append(token_idx, shared_idx[home_idx])
    lookups = ngrams.take(indices, axis=1)
    lookups[0, len(token_idx) :] = _NO_WORD
    return (
        np.append(shards[token_idx], home_shards[home_idx]),
        lookups,
        tokens.owners()[indices],
    )


def _count_shard_loads(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    loads = np.zeros(layout.shards, np.int64)
    for block in records(batches):
        shards, _, home_shards = _locate_shards(
            layout, layout.grams(unpack_block_tokens(block))
        )
        loads += np.bincount(shards, minlength=layout.shards) + np.bincount(
            home_shards, minlength=layout.shards
        )
    yield pa.record_batch({"shard": np.flatnonzero(loads), "tokens": loads[loads > 0]})


def _send_lookups(
    layout: ShardLayout,
    route: ShuffleRoute,
    wave: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in records(batches):
        block_id, (shards, ngrams, doc_idx) = block["block"].as_py(), _build_lookups(
            layout, unpack_block_tokens(block), wave
        )
        # Sorted, non-negative columns compress best.
        ngrams[0] -= _NO_WORD
        sort_idx = stable_argsort(row_keys([ngrams[1], ngrams[0]]))
        columns = [
            *ngrams.take(sort_idx, axis=1),
            np.full(len(sort_idx), block_id),
            doc_idx[sort_idx],
        ]
        yield from route.send(block_id, shards[sort_idx], columns).to_batches()


class _ModelShard:
    """An in-memory model shard. The last element of each array is the default value for missing keys."""

    def __init__(
        self, layout: ShardLayout, discounts: Discounts, shard_table: pa.Table
    ):
        self._layout = layout
        self._discounts = discounts
        self._ngrams = {}
        for table in map(
            unpack, shard_table["ngrams"].combine_chunks().flatten().to_pylist()
        ):
            order = len(table) - 1
            self._ngrams[order] = HashIndex(hash_ngrams(table[:-1])), np.append(
                discounts.kept(order, table[-1]), 0
            )
        parts = map(
            stored_contexts,
            *(
                shard_table[name].drop_null().to_pylist()
                for name in ("contexts", "backoffs")
            ),
        )
        contexts, self._totals, self._backoffs = map(
            np.concatenate, zip(*parts, (np.empty(0, np.int64), [1], [1.0]))
        )
        self._contexts = HashIndex(contexts)

    def answers(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each lookup's contribution to its document's score, in multiples of ``_LOG_UNIT``."""
        is_token = ngrams[0] != _NO_WORD
        is_shared = self._layout.spread(ngrams[1]) > 1
        log_units = np.zeros(len(is_token), np.int64)
        log_units[is_token] = _to_log_units(
            self._probabilities(ngrams.compress(is_token, axis=1))
        )
        for length in range(2, len(ngrams)):
            context_idx = self._contexts.places(
                hash_ngrams(ngrams[1 : 1 + length].compress(is_shared, axis=1))
            )
            log_units[is_shared] += np.where(
                is_token[is_shared], -1, 1
            ) * _to_log_units(self._backoffs[context_idx])
        return log_units

    def _probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's word given its context."""
        if len(ngrams) == 1:
            return self._discounts.unigram(ngrams[0])
        hash_index, discounted_counts = self._ngrams.get(len(ngrams)) or (
            HashIndex(np.empty(0, np.int64)),
            np.zeros(1),
        )
        context_idx = self._contexts.places(hash_ngrams(ngrams[1:]))
        probabilities = (
            discounted_counts[hash_index.places(hash_ngrams(ngrams))]
            / self._totals[context_idx]
        )
        unseen = np.flatnonzero(probabilities == 0)
        probabilities[unseen] = self._backoffs[
            context_idx[unseen]
        ] * self._probabilities(ngrams[:-1].take(unseen, axis=1))
        return probabilities


def _to_log_units(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(factors) / _LOG_UNIT).astype(np.int64)


def _score_lookups(
    layout: ShardLayout,
    discounts: Discounts,
    route: ShuffleRoute,
    requests: pa.Table,
    shard_table: pa.Table,
) -> pa.Table:
    """Score a shard's lookups and send each block its per-document sums, as separate sign and magnitude columns."""
    shard = _ModelShard(layout, discounts, shard_table)
    partial_scores = [np.empty((3, 0), np.int64)]
    for lookups in map(unpack, requests["parcel"].to_pylist()):
        lookups[0] += _NO_WORD
        rows, sums = sum_by_key(row_keys(lookups[-2:]), shard.answers(lookups[:-2]))
        partial_scores.append(np.vstack([lookups[-2:, rows], sums]))
    block_ids, doc_idx, sums = np.hstack(partial_scores)
    return route.send(
        (requests or shard_table)["shard"][0].as_py(),
        block_ids,
        [doc_idx, sums < 0, np.abs(sums)],
    )


def _merge_partial_scores(parcels: pa.Table) -> pa.Table:
    doc_idx, is_negative, magnitudes = unpack_messages(parcels)
    rows, sums = sum_by_key(doc_idx, np.where(is_negative, -magnitudes, magnitudes))
    return pa.table(
        {"address": parcels["address"][:1], "parcel": [pack([doc_idx[rows], sums])]}
    )


def _compute_document_stats(
    words: WordCounts, smoothing: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    log_probs = np.log10(
        (words.counts + smoothing)
        / (words.tokens() + smoothing * (words.last_ids[-1] + 1))
    )
    for block in records(batches):
        token_ids, offsets = unpack_block_tokens(block)
        fields = {
            "doc_id": block["doc_ids"].values,
            "training": block["training"].values,
            "n_tokens": np.diff(offsets),
            "n_known": Ragged((token_ids > 0).astype(np.int64), offsets).sums(),
            "base_score": Ragged(
                log_probs[np.searchsorted(words.last_ids, token_ids)], offsets
            ).sums(),
        }
        documents = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        documents = pa.ListArray.from_arrays([0, len(documents)], documents)
        yield pa.record_batch({"block": [block["block"]], "documents": documents})


def _add_scores(block: pa.Table, waves: pa.Table) -> pa.Table:
    documents = pa.Table.from_struct_array(block["documents"][0].values)
    log_units = np.zeros(documents.num_rows, np.int64)
    for doc_idx, sums in unpack_each(waves["parcel"]):
        log_units[doc_idx] += sums
    return documents.append_column("score", pa.array(log_units * _LOG_UNIT + 0.0))
