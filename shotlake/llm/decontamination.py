"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend matching.

Seeds are the items' word trigrams, plus gapped n-grams for copies edited too heavily to preserve a trigram.
A *rare* seed, shared by few items, is used directly as the join key between document passages and items. Joining on
a frequent seed, such as a boilerplate prefix, would pair every passage with every item, so the join key also includes
the items' rarer words, some of which must appear in any copy. This pruning is lossless. Candidates are then verified
with a word-level Smith-Waterman alignment. Passages are deduplicated before alignment, and the results are joined
back to every document that contains them.

Documents are only scanned: each task uses a bounded-size bitmap to find the n-grams that may be seeds, and only
the passages around them are shuffled. Case and punctuation are ignored. Chinese and Japanese have no spaces, so
each character is treated as a word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from shotlake.llm.alignment import MATCH, score_upper_bounds, smith_waterman
from shotlake.llm.arrays import (
    Ragged,
    from_lists,
    index_ranges,
    lengths_to_offsets,
    run_offsets,
    slice_batches,
)
from shotlake.llm.linking import text_key
from shotlake.llm.staging import Scratch, with_join_hint, stage
from shotlake.llm.text import spaced_ngrams, words

# Word offsets within each seed. The last two shapes tolerate edits to every third and every second word, respectively.
SEED_SHAPES = ((0, 1, 2), (0, 1, 3, 4), (0, 2, 4, 6))
PIECE_WORDS = 64

_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}]"

# A passage is a document window containing a seed, plus margins wide enough for a copy of a chunk with insertions.
_STRETCH_WORDS, _MARGIN_WORDS = 32, 96
_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 1 << 27


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds that determine whether an alignment is a match.

    An alignment scores 2 per matching word and -1 per substitution, insertion or deletion. A match must reach the
    score of ``share`` of the item's words, with a minimum of ``fewest_words`` words (or the whole item if it is
    shorter). The required score is capped at that of ``enough_words`` words.
    """

    share: float = 0.5
    fewest_words: int = 8
    enough_words: int = 13

    def bar(self, length: Column) -> Column:
        """Return the minimum alignment score for an item of ``length`` words."""
        required_words = greatest(
            length * self.share, least(length, lit(self.fewest_words))
        )
        return ceil(MATCH * least(required_words, lit(self.enough_words)))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    rare_pieces: int = 4,
) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) in documents, returning the best alignment of each per passage.

    The output columns are ``doc_id``, ``text_key``, ``item_id``, the alignment ``score``, its ``similarity`` (the
    fraction of the maximum score), and the zero-based word span in the document from ``start_word`` up to
    ``end_word``. Items longer than 64 words are aligned in chunks (``pieces``) with 50% overlap.
    A seed is rare if it occurs in at most ``rare_pieces`` chunks; this affects performance but not the result.

    A copy is detected if it preserves at least one seed, regardless of its position, the text length or how many
    documents contain it. A one- or two-word item is its own seed and matches every occurrence, so exclude items
    that are just common words. Null texts, texts without words and empty tables produce no matches. Items with
    identical words are reported under their smallest id. Duplicate rows yield one match, and other columns are ignored.
    """
    keyed_docs = docs.select("doc_id", text_key().alias("text_key"), "text")
    with Scratch(docs.sparkSession) as scratch:
        pieces = scratch.stage(_build_item_chunks(benchmark, thresholds))
        seeds = scratch.stage(
            pieces.select("piece", explode(array_distinct("seeds")).alias("seed"))
        )
        short_lengths = (
            pieces.filter(col("length") < len(SEED_SHAPES[0]))
            .select("length")
            .distinct()
            .collect()
        )
        shapes = [*SEED_SHAPES, *(range(row.length) for row in short_lengths)]

        schema = f"doc_id {keyed_docs.dtypes[0][1]}, text_key long, first_word long, words array<int>, seeds array<long>"
        passages = keyed_docs.mapInArrow(
            partial(_extract_passages, _broadcast_seed_filter(seeds), shapes), schema
        )
        passages = scratch.stage(
            passages.withColumn("passage", xxhash64("words", "seeds"))
        )
        # Force a sort-merge join: staged passages compress so well that their on-disk size could trigger a broadcast.
        unique_passages = (
            passages.select("passage", "words")
            .dropDuplicates(["passage"])
            .hint("merge")
        )
        candidates = (
            _seeded_pairs(passages, pieces, seeds, rare_pieces, scratch)
            .join(unique_passages, "passage")
            .join(with_join_hint(pieces.drop("seeds")), "piece")
            .select("passage", "item_id", "length", "bar", "words", "item_words")
        )
        base_schema = ", ".join(" ".join(column) for column in candidates.dtypes[:4])
        aligned = candidates.mapInArrow(
            _align_candidates,
            f"{base_schema}, score int, start_word long, end_word long",
        )
        similarity = col("score") / (MATCH * col("length"))
        verified = scratch.stage(
            aligned.filter("score >= bar").withColumn("similarity", similarity)
        )
        matches = passages.drop("words", "seeds").join(
            with_join_hint(verified), "passage"
        )
        span_cols = (
            (col("first_word") + col(name)).alias(name)
            for name in ("start_word", "end_word")
        )
        return stage(
            matches.select(
                "doc_id", "text_key", "item_id", "score", *span_cols, "similarity"
            ).distinct()
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the best match's columns (null if none) for each row of ``docs``.

    Matches are ranked by highest similarity, then highest score, smallest item id and earliest span.
    """
    match_cols = ["item_id", "score", "similarity", "start_word", "end_word"]
    sort_key = struct(-col("similarity"), -col("score"), *match_cols)
    best = (
        find_benchmark_matches(docs, benchmark, thresholds)
        .groupBy("text_key")
        .agg(F.min(sort_key).alias("best"))
    )
    best = stage(best.select("text_key", *(f"best.{name}" for name in match_cols)))
    joined = docs.select("doc_id", text_key().alias("text_key")).join(
        with_join_hint(best), "text_key", "left"
    )
    return joined.select(
        "doc_id", col("score").isNotNull().alias("contaminated"), *match_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns. Matching depends only on the text."""
    matched_keys = stage(
        find_benchmark_matches(docs, benchmark, thresholds)
        .select("text_key")
        .distinct()
    )
    return docs.join(
        with_join_hint(matched_keys),
        text_key(docs["text"]) == matched_keys["text_key"],
        "left_anti",
    )


def _build_item_chunks(benchmark: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    items = benchmark.select("item_id", "text")
    pieces = items.mapInArrow(
        _chunk_items,
        f"item_id {items.dtypes[0][1]}, item_words array<int>, seeds array<long>",
    )
    deduplicated = pieces.groupBy("item_words", "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    piece_id = monotonically_increasing_id()
    length = array_size("item_words")
    return deduplicated.withColumns(
        {"piece": piece_id, "length": length, "bar": thresholds.bar(length)}
    )


def _seeded_pairs(
    passages: DataFrame,
    pieces: DataFrame,
    seeds: DataFrame,
    rare: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the (``passage``, ``piece``) pairs that share a rare seed, or a frequent seed and enough filter words."""
    seed_counts = seeds.groupBy("seed").agg(count("*").alias("holders"))
    frequent_seeds = with_join_hint(
        scratch.stage(seed_counts.filter(col("holders") > rare))
    )
    hits = passages.select(
        "passage", "words", explode(array_distinct("seeds")).alias("seed")
    )
    pairs = hits.join(
        with_join_hint(seeds.join(frequent_seeds, "seed", "left_anti")), "seed"
    ).select("passage", "piece")
    if not frequent_seeds.isEmpty():
        filter_words = scratch.stage(
            _select_filter_words(pieces, seeds.join(frequent_seeds, "seed"))
        )
        passage_words = hits.join(frequent_seeds, "seed", "left_semi").withColumn(
            "word", explode(array_distinct("words"))
        )
        matched_words = (
            passage_words.join(with_join_hint(filter_words), ["seed", "word"])
            .select("passage", *filter_words.columns)
            .distinct()
        )
        overlap_counts = matched_words.groupBy(
            "passage", "piece", "seed", "required"
        ).agg(F.sum("times").alias("votes"))
        pairs = pairs.union(
            overlap_counts.filter("votes >= required").select("passage", "piece")
        )
    return pairs.distinct()


def _select_filter_words(pieces: DataFrame, frequent_seeds: DataFrame) -> DataFrame:
    """Select the words used to prune candidates for each frequent ``seed`` and ``piece``.

    A match can omit at most ``spare`` of a chunk's words, so the occurrence counts (``times``) of the selected words
    it contains must sum to at least ``required``. Words are selected rarest first until at least one is required.
    Any word that occurs in fewer than half as many chunks as the seed is also selected.
    """
    max_missing = (col("length") - ceil(col("bar") / MATCH)).alias("spare")
    piece_words = pieces.select(
        "piece", max_missing, explode("item_words").alias("word")
    )
    piece_words = piece_words.groupBy("piece", "spare", "word").agg(
        count("*").alias("times")
    )
    rarer_count = F.sum("times").over(
        Window.partitionBy("piece").orderBy("count", "word")
    ) - col("times")
    ranked = piece_words.join(
        piece_words.groupBy("word").count().hint("rebalance"), "word"
    ).withColumn("rarer", rarer_count)
    selected = ranked.join(frequent_seeds, "piece").filter(
        "rarer <= spare OR 2 * count < holders"
    )
    min_overlap = F.sum("times").over(Window.partitionBy("piece", "seed")) - col(
        "spare"
    )
    return selected.select(
        "seed", "word", "piece", "times", min_overlap.alias("required")
    )


def _broadcast_seed_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a bitmap of at most 16 MB with each seed's bit set. Later joins remove false positives."""
    num_bits = min(
        max(64, 1 << (seeds.count() * _FILTER_BITS_PER_SEED).bit_length()),
        _MAX_FILTER_BITS,
    )
    cell_index = shiftright(pmod("seed", lit(num_bits)), 6).alias("cell")
    cell_masks = (
        seeds.groupBy(cell_index)
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _words(texts: pa.Array) -> Ragged:
    return words(pc.replace_substring_regex(texts, _UNSPACED, r" \0 "))


def _extract_seeds(
    tokens: Ragged, shapes: Sequence[Sequence[int]], table: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return n-gram hashes and their start indices in token order, filtered by the bitmap ``table`` if given."""
    seeds, starts = [], []
    for shape in shapes:
        ngrams = spaced_ngrams(tokens, shape)
        # Add the shape's span so that the same words with different spacing hash differently.
        hashes = ngrams.values.view(np.int64) + shape[-1]
        indices = (
            np.arange(len(hashes))
            if table is None
            else _probe_seed_filter(hashes, table)
        )
        rows = np.searchsorted(ngrams.offsets, indices, side="right") - 1
        seeds.append(hashes[indices])
        starts.append(tokens.offsets[rows] + indices - ngrams.offsets[rows])
    order = np.argsort(np.concatenate(starts), kind="stable")
    return np.concatenate(seeds)[order], np.concatenate(starts)[order]


def _probe_seed_filter(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    bit_indices = hashes & (8 * len(table) - 1)
    return np.flatnonzero(
        table[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
    )


def _extract_token_spans(
    tokens: Ragged, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Ragged:
    lengths = np.minimum(ends, tokens.lengths()[rows]) - starts
    return Ragged(
        tokens.values[index_ranges(tokens.offsets[rows] + starts, lengths)],
        lengths_to_offsets(lengths),
    )


def _short_hashes(tokens: Ragged) -> pa.ListArray:
    """Truncate word hashes to 31 bits, which is enough for one alignment and reserves negative values for padding."""
    return Ragged(
        (tokens.values >> np.uint64(33)).astype(np.int32), tokens.offsets
    ).to_arrow()


def _chunk_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stride = PIECE_WORDS // 2
    for batch in slice_batches(batches, "text"):
        tokens = _words(batch["text"])
        last_starts = np.maximum(tokens.lengths() - PIECE_WORDS, 0)
        counts = (tokens.lengths() > 0) * (1 + (last_starts + stride - 1) // stride)
        rows = np.repeat(np.arange(batch.num_rows), counts)
        starts = np.minimum(
            index_ranges(np.zeros_like(counts), counts) * stride, last_starts[rows]
        )
        for length, shapes in {1: [range(1)], 2: [range(2)], 3: SEED_SHAPES}.items():
            mask = np.minimum(tokens.lengths()[rows], 3) == length
            pieces = _extract_token_spans(
                tokens, rows[mask], starts[mask], starts[mask] + PIECE_WORDS
            )
            seeds, positions = _extract_seeds(pieces, shapes)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(rows[mask]),
                    "item_words": _short_hashes(pieces),
                    "seeds": Ragged(
                        seeds, np.searchsorted(positions, pieces.offsets)
                    ).to_arrow(),
                }
            )


def _extract_passages(
    table: Broadcast, shapes: Sequence[Sequence[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        tokens = _words(batch["text"])
        hits, positions = _extract_seeds(tokens, shapes, table.value)
        rows = np.searchsorted(tokens.offsets, positions, side="right") - 1
        window_starts = (
            (positions - tokens.offsets[rows]) // _STRETCH_WORDS * _STRETCH_WORDS
        )
        seeds = Ragged(hits, run_offsets(tokens.offsets[rows] + window_starts))
        rows = rows[seeds.offsets[:-1]]
        window_starts = window_starts[seeds.offsets[:-1]]
        starts = np.maximum(window_starts - _MARGIN_WORDS, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "text_key": batch["text_key"].take(rows),
                "first_word": starts,
                "words": _short_hashes(
                    _extract_token_spans(
                        tokens,
                        rows,
                        starts,
                        window_starts + _STRETCH_WORDS + _MARGIN_WORDS,
                    )
                ),
                "seeds": seeds.to_arrow(),
            }
        )


def _pad_rows(rows: Ragged, fill_value: int) -> np.ndarray:
    matrix = np.full((len(rows.lengths()), rows.lengths().max()), fill_value, np.int32)
    matrix[rows.owners(), rows.positions()] = rows.values
    return matrix


def _align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the candidate pairs whose score upper bound meets their threshold."""
    for batch in (
        full_batch.slice(start, 1024)
        for full_batch in batches
        for start in range(0, full_batch.num_rows, 1024)
    ):
        items = _pad_rows(from_lists(batch["item_words"]), -1)
        passages = _pad_rows(from_lists(batch["words"]), -2)
        can_match = score_upper_bounds(items, passages) >= batch["bar"].to_numpy()
        scores, starts, ends = smith_waterman(items[can_match], passages[can_match])
        pairs = batch.drop_columns(["words", "item_words"]).filter(can_match)
        alignment_cols = {
            "score": scores,
            "start_word": starts.astype(np.int64),
            "end_word": ends,
        }
        yield pa.record_batch(
            {**dict(zip(pairs.column_names, pairs.columns)), **alignment_cols}
        )
