"""Cluster near-duplicate texts: hash buckets generate candidate pairs, and a full-text comparison verifies them.

The clusters (``class`` in column names) are exactly the connected components of the similar pairs that share a
bucket, computed without materialising all pairs in a bucket:

1. Exact duplicates collapse into one node.
2. Each text is compared with the most central text in its buckets. This links most of a near-duplicate group
   with one comparison per member, regardless of group size.
3. In buckets that still span several clusters, members outside the largest cluster are searched for matches.
   Each bucket is split into tiles of bounded size, where parity bitmaps prune nearly all dissimilar pairs with
   no false negatives (Sandes et al., "Bitmap filter", 2020). A pair that shares several buckets is considered
   only in the one with the smallest key. Each text's top candidates are verified. If any candidate list may have
   been truncated, this step repeats with a higher limit.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from shotlake.llm.arrays import Ragged, from_lists, lengths_to_offsets, slice_batches
from shotlake.llm.components import connected_components
from shotlake.llm.staging import Scratch, with_join_hint, stage

TILE_SIDE = 256

_FIRST_PARTNERS, _PARTNER_GROWTH = 8, 128
_BITS_PER_ELEMENT = 8


class Similarity(Protocol):
    """Interface for generating and verifying candidate pairs of texts, each represented as a hash sequence."""

    threshold: float

    def sequences(self, texts: pa.Array) -> Ragged:
        """Convert each text to the hash sequence that the other methods expect."""

    def buckets(self, texts: Ragged) -> np.ndarray:
        """Return a row of 64-bit bucket keys per text. Texts must be non-empty."""

    def elements(self, text: np.ndarray) -> np.ndarray:
        """Return the set representation of the text."""

    def upper_bound(
        self, shared: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the maximum similarity of sets of the given sizes with at most ``shared`` elements in common."""

    def is_similar(self, text: np.ndarray, other: np.ndarray) -> bool:
        """Return whether the similarity of two texts meets the threshold."""


def text_key(text: Column | str = "text") -> Column:
    """Return a 64-bit hash of the text for use as a join key. Null is hashed as the empty string."""
    return xxhash64(coalesce(text, lit("")))


def cluster_by_similarity(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``class_id``, ``class_size`` and ``is_duplicate`` for each row of ``docs``.

    A cluster's id is its smallest ``doc_id``, and its other documents are flagged as duplicates. Null ids sort
    last, so ``class_id`` is null only if every id in the cluster is null. Identical rows get identical results.
    Null text is treated as empty, and a text with no words matches only its exact duplicates. Texts are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    keyed_docs = docs.select("doc_id", text_key().alias("text_key"), "text")
    with Scratch(docs.sparkSession) as scratch:
        schema = f"doc_id {keyed_docs.dtypes[0][1]}, text_key long, buckets array<long>"
        sketches = scratch.stage(
            keyed_docs.mapInArrow(partial(_compute_sketches, similarity), schema)
        )
        num_rows = sketches.count()
        classes = _cluster_texts(
            keyed_docs, _build_nodes(sketches, scratch, num_rows), similarity, scratch
        )
        members = sketches.join(classes, "text_key", "left")
        members = members.select(
            "doc_id", "text_key", coalesce("class_key", "text_key").alias("class_key")
        )
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
        representatives = members.groupBy("class_key").agg(
            F.min(sort_key).alias("head"), F.count("*").alias("class_size")
        )
        members = members.join(
            with_join_hint(
                scratch.stage(representatives.filter("class_size > 1"), num_rows)
            ),
            "class_key",
            "left",
        )
        return stage(
            members.select(
                "doc_id",
                "text_key",
                coalesce("head.doc_id", "doc_id").alias("class_id"),
                coalesce("class_size", lit(1)).alias("class_size"),
                coalesce(col("head") != sort_key, lit(False)).alias("is_duplicate"),
            )
        )


def deduplicate_by_cluster(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep each cluster's representative row with all its columns. If that row is repeated, keep one copy.

    Only rows with the same id and text are shuffled, unless the duplicate list is too large to broadcast.
    """
    duplicates = stage(
        classes.groupBy("doc_id", "text_key", "is_duplicate")
        .count()
        .filter("is_duplicate OR count > 1")
    )
    join_condition = docs["doc_id"].eqNullSafe(duplicates["doc_id"]) & (
        text_key(docs["text"]) == duplicates["text_key"]
    )
    unique_docs = docs.join(with_join_hint(duplicates), join_condition, "left_anti")
    repeated_keys = duplicates.filter("NOT is_duplicate")
    if repeated_keys.isEmpty():
        return unique_docs
    copies = docs.join(
        with_join_hint(repeated_keys), join_condition, "left_semi"
    ).select(text_key().alias("key"), struct("*").alias("row"))
    return unique_docs.union(copies.dropDuplicates(["key"]).select("row.*"))


def _cluster_texts(
    keyed_docs: DataFrame, nodes: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Assign a ``class_key`` to every ``text_key`` that shares a bucket with another text."""
    count = nodes.count()
    entries = nodes.select("text_key", "centrality", explode("buckets").alias("bucket"))
    texts = (
        keyed_docs.select("text_key", "text")
        .join(with_join_hint(nodes.select("text_key")), "text_key", "left_semi")
        .distinct()
    )
    schema = "text_key long, text string, size long, bitmap binary"
    texts = scratch.stage(texts.mapInArrow(partial(_with_bitmaps, similarity), schema))

    # Materialise per-bucket aggregates before joining, because Spark cannot split a skewed key against an aggregate.
    centres = entries.groupBy("bucket").agg(
        F.max(struct("centrality", "text_key")).alias("centre")
    )
    pairs = _pair_with_centres(
        entries.join(with_join_hint(scratch.stage(centres, count)), "bucket")
    )
    classes = _resolve_roots(nodes, _verified(pairs, texts, similarity), scratch, count)
    limit = _FIRST_PARTNERS
    signatures = texts.drop("text").join(nodes.drop("centrality"), "text_key")
    while True:
        members = entries.join(classes, "text_key")
        members = members.join(
            with_join_hint(scratch.stage(_find_multi_cluster_buckets(members), count)),
            "bucket",
        )
        pairs = scratch.stage(
            _find_candidate_pairs(members, signatures, similarity, limit), count
        )
        max_rank = pairs.agg(F.max("place")).first()[0] or 0
        if max_rank:
            edges = _verified(pairs, texts, similarity).join(classes, "text_key")
            edges = edges.join(
                classes.toDF("partner", "partner_class"), "partner"
            ).select("class_key", "partner_class")
            classes = _relabel_clusters(
                classes, connected_components(edges, scratch, count), scratch, count
            )
        if max_rank < limit:
            return classes
        pending_buckets = entries.join(
            with_join_hint(pairs.filter(col("place") == limit)), "text_key"
        ).select("bucket")
        entries = entries.join(
            with_join_hint(scratch.stage(pending_buckets.distinct(), count)),
            "bucket",
            "left_semi",
        )
        limit *= _PARTNER_GROWTH


def _build_nodes(sketches: DataFrame, scratch: Scratch, num_rows: int) -> DataFrame:
    """Return texts that share ``buckets``, with those buckets and their total document count as ``centrality``."""
    entries = sketches.select("text_key", explode("buckets").alias("bucket"))
    is_shared = F.min("text_key") < F.max("text_key")
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(when(is_shared, F.count("*")).alias("size"))
        .dropna()
    )
    shared_entries = entries.join(
        with_join_hint(scratch.stage(bucket_sizes, num_rows)), "bucket"
    )
    buckets_by_text = shared_entries.groupBy("text_key").agg(
        collect_set(struct("bucket", "size")).alias("own")
    )
    centrality = "aggregate(own.size, 0L, (total, size) -> total + size) AS centrality"
    return scratch.stage(
        buckets_by_text.selectExpr("text_key", "own.bucket AS buckets", centrality),
        num_rows,
    )


def _pair_with_centres(entries: DataFrame) -> DataFrame:
    """Pair each text with the most central of its buckets' centres, excluding self-pairs."""
    pairs = entries.groupBy("text_key").agg(
        F.max("centre")["text_key"].alias("partner")
    )
    return pairs.filter("text_key != partner")


def _resolve_roots(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch, count: int
) -> DataFrame:
    """Label each node with its root by pointer jumping, which halves the tree depth on each pass.

    Every edge points to a more central text, so the edges form a forest.
    """
    parents = (
        nodes.select("text_key")
        .unionByName(edges, allowMissingColumns=True)
        .groupBy("text_key")
    )
    classes = with_join_hint(
        scratch.stage(
            parents.agg(coalesce(F.max("partner"), "text_key").alias("class_key")),
            count,
        )
    )
    while True:
        non_roots = classes.filter("text_key != class_key").toDF("node", "root")
        if (
            classes.join(
                non_roots, col("class_key") == col("node"), "left_semi"
            ).count()
            == 0
        ):
            return classes
        classes = _relabel_clusters(classes, non_roots, scratch, count)


def _find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span several clusters, with their largest cluster and tile grid dimensions."""
    return (
        members.groupBy("bucket", "class_key")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("total"),
            F.max(struct("count", "class_key")).alias("largest"),
        )
        .filter("total > largest.count")
        .selectExpr(
            "bucket",
            "largest.class_key AS largest_class",
            f"ceil((total - largest.count) / {TILE_SIDE}) AS height",
            f"ceil(total / {TILE_SIDE}) AS width",
        )
    )


def _find_candidate_pairs(
    members: DataFrame, signatures: DataFrame, similarity: Similarity, limit: int
) -> DataFrame:
    """Return each text's top ``limit`` candidates from the other clusters in its multi-cluster buckets."""
    # Every member is a candidate in one column of tiles. Those outside the largest cluster are also queries in one row.
    tile_expr = """inline(concat(
        transform(sequence(0, height - 1), i -> struct(i AS down, pmod(text_key, width) AS across, false AS seeks)),
        transform(
            if(class_key = largest_class, array(), sequence(0, width - 1)),
            j -> struct(pmod(text_key, height) AS down, j AS across, true AS seeks))))"""
    member_expr = "struct(text_key, class_key, size, bitmap, filter(buckets, other -> other < bucket) AS smaller) AS member"
    tiles = (
        members.join(signatures, "text_key")
        .selectExpr(
            "bucket",
            member_expr,
            "text_key",
            "class_key",
            "largest_class",
            "height",
            "width",
        )
        .selectExpr("bucket", "member", tile_expr)
        .groupBy("bucket", "down", "across")
        .agg(collect_list(struct("seeks", "member.*")).alias("members"))
    )
    pairs = tiles.select("members").mapInArrow(
        partial(_search_tiles, similarity, limit),
        "text_key long, partner long, bound double",
    )
    rank = row_number().over(
        Window.partitionBy("text_key").orderBy(desc("bound"), "partner")
    )
    return (
        pairs.repartition("text_key")
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= limit)
    )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep the pairs whose full texts are similar. Join on ``partner`` last so Spark can detect and split hot keys."""
    left_texts = texts.select("text_key", "text")
    right_texts = texts.selectExpr("text_key AS partner", "text AS other")
    text_pairs = (
        pairs.select("text_key", "partner")
        .join(left_texts, "text_key")
        .join(right_texts, "partner")
    )
    return text_pairs.mapInArrow(
        partial(_verify_pairs, similarity), "text_key long, partner long"
    )


def _relabel_clusters(
    classes: DataFrame, roots: DataFrame, scratch: Scratch, count: int
) -> DataFrame:
    joined = classes.join(
        with_join_hint(roots), col("class_key") == col("node"), "left"
    )
    return with_join_hint(
        scratch.stage(
            joined.select("text_key", coalesce("root", "class_key").alias("class_key")),
            count,
        )
    )


def _compute_sketches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        texts = similarity.sequences(batch["text"])
        keys = similarity.buckets(Ragged(texts.values, np.unique(texts.offsets)))
        buckets = Ragged(
            keys.ravel().view(np.int64),
            lengths_to_offsets((texts.lengths() > 0) * keys.shape[1]),
        )
        yield batch.drop_columns("text").append_column("buckets", buckets.to_arrow())


def _with_bitmaps(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each text's set size and parity bitmap.

    Each element flips one bit, so the Hamming distance never exceeds the size of the sets' symmetric difference.
    """
    for batch in slice_batches(batches, "text"):
        sizes, bitmaps = [], []
        for elements in map(
            similarity.elements, similarity.sequences(batch["text"]).rows()
        ):
            num_bits = max(
                64, 1 << (len(elements) * _BITS_PER_ELEMENT - 1).bit_length()
            )
            sizes.append(len(elements))
            bitmaps.append(
                np.packbits(
                    np.bincount(elements.view(np.int64) % num_bits, minlength=num_bits)
                    & 1
                ).tobytes()
            )
        yield batch.append_column("size", pa.array(sizes)).append_column(
            "bitmap", pa.array(bitmaps)
        )


class _TileMembers(NamedTuple):
    """Tile members with the same bitmap width. ``smaller`` holds each member's bucket keys below the tile's own."""

    keys: np.ndarray
    classes: np.ndarray
    sizes: np.ndarray
    bitmaps: np.ndarray
    smaller: list[np.ndarray]

    def folded(self, width: int) -> np.ndarray:
        return np.bitwise_xor.reduce(
            self.bitmaps.reshape(len(self.keys), -1, width), axis=1
        )


def _iter_tiles(
    batch: pa.RecordBatch,
) -> Iterator[tuple[list[_TileMembers], list[_TileMembers]]]:
    """Yield each tile's queries and candidates, grouped by bitmap width."""
    is_query, *numeric_cols, bitmaps, smaller = batch["members"].flatten().flatten()
    is_query, numeric_cols, smaller = (
        is_query.to_pylist(),
        [column.to_numpy() for column in numeric_cols],
        from_lists(smaller).rows(),
    )
    bitmaps = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps.to_pylist()]
    for start, end in pairwise(
        lengths_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
    ):
        groups = defaultdict(list)
        sides = {True: [], False: []}
        for i in range(start, end):
            groups[is_query[i], len(bitmaps[i])].append(i)
        for (side, _), rows in groups.items():
            group_bitmaps = np.array([bitmaps[i] for i in rows])
            group_smaller = [smaller[i] for i in rows]
            sides[side].append(
                _TileMembers(
                    *(column[rows] for column in numeric_cols),
                    group_bitmaps,
                    group_smaller,
                )
            )
        yield sides[True], sides[False]


def _share_smaller_bucket(
    queries: _TileMembers, candidates: _TileMembers
) -> np.ndarray:
    """Return a mask of the query-candidate pairs that also share a bucket with a smaller key."""
    bucket_lists = [*queries.smaller, *candidates.smaller]
    buckets, columns = np.unique(np.concatenate(bucket_lists), return_inverse=True)
    membership = np.zeros((len(bucket_lists), len(buckets)), bool)
    membership[
        np.repeat(np.arange(len(bucket_lists)), list(map(len, bucket_lists))), columns
    ] = True
    query_buckets, candidate_buckets = np.split(membership, [len(queries.keys)])
    is_shared = query_buckets.any(axis=0) & candidate_buckets.any(axis=0)
    return (
        query_buckets[:, is_shared].astype(np.float32)
        @ candidate_buckets[:, is_shared].T.astype(np.float32)
        > 0
    )


def _search_tiles(
    similarity: Similarity, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = []
        for queries, candidates in _iter_tiles(batch):
            pairs += [
                _top_candidates(similarity, limit, *sides)
                for sides in product(queries, candidates)
            ]
        if pairs:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*pairs))),
                names=["text_key", "partner", "bound"],
            )


def _top_candidates(
    similarity: Similarity, limit: int, queries: _TileMembers, candidates: _TileMembers
) -> tuple[np.ndarray, ...]:
    width = min(queries.bitmaps.shape[1], candidates.bitmaps.shape[1])
    sizes = queries.sizes[:, None]
    bitmaps = candidates.folded(width)
    hamming_distances = np.array(
        [
            np.bitwise_count(bitmaps ^ query).sum(axis=1, dtype=int)
            for query in queries.folded(width)
        ]
    )
    max_overlap = np.minimum(
        (sizes + candidates.sizes - hamming_distances) // 2,
        np.minimum(sizes, candidates.sizes),
    )
    bounds = similarity.upper_bound(max_overlap, sizes, candidates.sizes)
    bounds[queries.classes[:, None] == candidates.classes] = -1
    if (bounds >= similarity.threshold).any():
        bounds[_share_smaller_bucket(queries, candidates)] = -1
    top_idx = np.argsort(-bounds, axis=1)[:, :limit]
    rows, ranks = np.nonzero(
        np.take_along_axis(bounds, top_idx, axis=1) >= similarity.threshold
    )
    columns = top_idx[rows, ranks]
    return queries.keys[rows], candidates.keys[columns], bounds[rows, columns]


def _verify_pairs(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", "other"):
        left_texts, right_texts = (
            similarity.sequences(batch[name]).rows() for name in ("text", "other")
        )
        yield batch.select(["text_key", "partner"]).filter(
            list(map(similarity.is_similar, left_texts, right_texts))
        )
