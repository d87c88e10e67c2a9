"""Encode a corpus as blocks of word ids, using a sharded vocabulary that is never collected to one node.

Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended to each document.
Words are identified by a 64-bit hash. Ids start at 1 in descending order of frequency, and 0 is reserved for
unknown words. Frequent words thus have small ids that compress well, and a word's count follows from its id.

Each block looks up the ids of its distinct words by sending requests to the vocabulary shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
)

from shotlake.llm.arrays import Ragged, lengths_to_offsets, run_offsets, slice_batches
from shotlake.llm.packing import pack, sum_by_key, unpack
from shotlake.llm.routing import PARCELS, ShuffleRoute, unpack_messages, records
from shotlake.llm.staging import Scratch, get_shuffle_partitions, with_join_hint, stage
from shotlake.llm.text import unspaced, words

BLOCK_BYTES = 8 << 20

_END_HASH = 0
_TEXT_BYTES_PER_SHARD = 64 << 20


class WordCounts(NamedTuple):
    """Run-length encoded training counts: ``counts[i]`` applies to ids in ``(last_ids[i - 1], last_ids[i]]``.

    The first entry is the unknown word. ``N`` tokens have fewer than ``sqrt(2 * N)`` distinct counts, which
    bounds the size of the arrays.
    """

    last_ids: np.ndarray
    counts: np.ndarray
    end_id: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each id."""
        return self.counts[np.searchsorted(self.last_ids, ids)]

    def words_per_count(self) -> np.ndarray:
        """Return the number of distinct words for each entry of ``counts``."""
        return np.diff(self.last_ids, prepend=0)

    def tokens(self) -> int:
        """Return the total number of training tokens."""
        return int(self.counts @ self.words_per_count())


@dataclass(frozen=True)
class Vocabulary:
    """A staged table mapping each ``word`` hash to its ``id``, and the training counts by id."""

    table: DataFrame
    counts: WordCounts


@dataclass(frozen=True)
class EncodedCorpus:
    """Staged blocks: ``block``, packed ``tokens``, and lists of ``doc_ids``, ``training`` flags and ``lengths``."""

    blocks: DataFrame
    vocabulary: Vocabulary


def encode_corpus(
    docs: DataFrame,
    training: Column | bool = True,
    vocabulary: Vocabulary | None = None,
) -> EncodedCorpus:
    """Encode each full text as word ids, using the given vocabulary or one built from all ``training`` rows.

    A null text is treated as empty and has only the end token. A null ``training`` is false. Duplicate rows are
    all counted, and other columns are ignored. Texts are never split, so a very long one yields an oversized block.
    """
    spark = docs.sparkSession
    input_df = docs.select(
        "doc_id", "text", coalesce(lit(training), lit(False)).alias("training")
    )
    text_bytes = input_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    vocab_size = int(vocabulary.counts.last_ids[-1]) if vocabulary else 0
    shards = max(
        get_shuffle_partitions(spark),
        math.ceil((text_bytes + 32 * vocab_size) / _TEXT_BYTES_PER_SHARD),
    )
    doc_schema = f"doc_ids array<{input_df.dtypes[0][1]}>, training array<boolean>, lengths array<long>, tokens binary"
    with Scratch(spark) as scratch:
        blocks = input_df.mapInArrow(_split_into_blocks, f"{doc_schema}, words binary")
        blocks = scratch.stage(
            blocks.withColumn("block", monotonically_increasing_id())
        )
        num_blocks = blocks.count()
        request_route = ShuffleRoute(num_blocks, shards)
        reply_route = ShuffleRoute(shards, num_blocks)
        messages = blocks.select("block", "words").mapInArrow(
            partial(_build_lookup_requests, request_route, shards), PARCELS
        )
        requests = request_route.deliver(messages).groupBy("address")
        if vocabulary is None:
            word_counts = requests.applyInArrow(
                _count_words, "shard long, word long, count long, place long"
            )
            vocabulary = _assign_word_ids(scratch.stage(word_counts), scratch)
        entries = vocabulary.table.withColumn(
            "shard", pmod("word", lit(shards))
        ).groupBy("shard")
        replies = requests.cogroup(entries).applyInArrow(
            lambda shard_requests, shard_entries: _lookup_word_ids(
                reply_route, shard_requests, shard_entries
            ),
            PARCELS,
        )
        cogrouped = (
            blocks.drop("words")
            .groupBy("block")
            .cogroup(reply_route.deliver(replies).groupBy("address"))
        )
        return EncodedCorpus(
            stage(
                cogrouped.applyInArrow(_remap_block_tokens, f"{doc_schema}, block long")
            ),
            vocabulary,
        )


def unpack_block_tokens(block: dict[str, pa.Scalar]) -> Ragged:
    """Return the word ids of each document in one row of an encoded corpus."""
    return Ragged(
        unpack(block["tokens"].as_py())[0],
        lengths_to_offsets(block["lengths"].values.to_numpy()),
    )


def _assign_word_ids(word_counts: DataFrame, scratch: Scratch) -> Vocabulary:
    """Assign ids by descending count, then shard and ``place``. Only one row per count and shard is shuffled."""
    runs = scratch.stage(
        word_counts.groupBy("count", "shard").agg(count("*").alias("words"))
    )
    histogram = (
        runs.groupBy("count")
        .agg(F.sum("words").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts = np.append(0, histogram["count"].to_numpy())
    last_ids = np.append(0, histogram["words"].to_numpy()).cumsum()
    first_ids = word_counts.sparkSession.createDataFrame(
        pa.table({"count": counts[1:], "first_id": last_ids[:-1] + 1})
    )
    shard_offset = F.sum("words").over(
        Window.partitionBy("count").orderBy("shard")
    ) - col("words")
    starts = runs.join(first_ids, "count").select(
        "count", "shard", (col("first_id") + shard_offset).alias("start")
    )
    joined = word_counts.join(with_join_hint(scratch.stage(starts)), ["count", "shard"])
    table = stage(joined.selectExpr("word", "start + place AS id"))
    end_id = table.where(col("word") == _END_HASH).agg(F.max("id")).first()[0] or 0
    return Vocabulary(table, WordCounts(last_ids, counts, end_id))


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into blocks, with tokens dictionary-encoded as indices into the block's distinct ``words``."""
    for block in slice_batches(batches, "text", limit=BLOCK_BYTES):
        chunks = [
            words(chunk["text"], unspaced) for chunk in slice_batches([block], "text")
        ]
        lengths = np.concatenate([chunk.lengths() + 1 for chunk in chunks])
        hashes = np.concatenate(
            [np.insert(chunk.values, chunk.offsets[1:], _END_HASH) for chunk in chunks]
        )
        codes, distinct = pd.factorize(hashes.view(np.int64))
        is_training = np.repeat(
            block["training"].to_numpy(zero_copy_only=False), lengths
        )
        list_offsets = pa.array([0, block.num_rows], pa.int32())
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(list_offsets, block["doc_id"]),
                "training": pa.ListArray.from_arrays(list_offsets, block["training"]),
                "lengths": pa.ListArray.from_arrays(list_offsets, lengths),
                "tokens": [pack([codes])],
                "words": [
                    pack(
                        [
                            distinct,
                            np.bincount(codes[is_training], minlength=len(distinct)),
                        ]
                    )
                ],
            }
        )


def _build_lookup_requests(
    route: ShuffleRoute, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in records(batches):
        block_id, (hashes, counts) = block["block"].as_py(), unpack(
            block["words"].as_py()
        )
        columns = [
            hashes,
            counts,
            np.full(len(hashes), block_id),
            np.arange(len(hashes)),
        ]
        yield from route.send(block_id, hashes % shards, columns).to_batches()


def _count_words(requests: pa.Table) -> pa.Table:
    """Count a shard's training words. ``place`` is a word's index among the words with the same count."""
    hashes, counts, *_ = unpack_messages(requests)
    rows, sums = sum_by_key(hashes, counts)
    order = np.argsort(sums, kind="stable")[np.count_nonzero(sums == 0) :]
    positions = Ragged(order, run_offsets(sums[order])).positions()
    shards = pa.repeat(requests["address"][0], len(order))
    return pa.table(
        {
            "shard": shards,
            "word": hashes[rows[order]],
            "count": sums[order],
            "place": positions,
        }
    )


def _lookup_word_ids(
    route: ShuffleRoute, requests: pa.Table, entries: pa.Table
) -> pa.Table:
    if not requests.num_rows:
        return requests
    word_index = pd.Index(entries["word"].to_numpy())
    ids = np.append(entries["id"].to_numpy(), 0)
    hashes, _, block_ids, positions = unpack_messages(requests)
    return route.send(
        requests["address"][0].as_py(),
        block_ids,
        [positions, ids[word_index.get_indexer(hashes)]],
    )


def _remap_block_tokens(block: pa.Table, replies: pa.Table) -> pa.Table:
    positions, ids = unpack_messages(replies)
    tokens = pa.array(
        [pack(ids[np.argsort(positions)][unpack(block["tokens"][0].as_py())])]
    )
    return block.set_column(block.column_names.index("tokens"), "tokens", tokens)
