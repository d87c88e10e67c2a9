"""Tests for MinHash signatures and near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from shotlake.llm import linking
from shotlake.llm.components import connected_components
from shotlake.llm.fingerprints import (
    MinHash,
    minhash_signature,
    jaccard_classes,
    estimate_jaccard,
)
from shotlake.llm.near_duplicates import near_duplicate_classes
from shotlake.llm.staging import Scratch
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    reference_connected_components,
    documents,
    edit_distance,
    apply_random_edits,
    plain_shingles,
    plain_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def jaccard(one: list, other: list) -> float:
    return len(set(one) & set(other)) / len(set(one) | set(other))


def shares_shingles(one: list, other: list) -> bool:
    return jaccard(one, other) >= 0.8


def aligns(one: list, other: list) -> bool:
    """Return whether two word lists pass a Jaccard prefilter and have an edit similarity of at least 0.8."""
    return jaccard(one, other) > 0.3 and 5 * edit_distance(one, other) <= max(
        len(one), len(other)
    )


def make_near_duplicate_groups(step: int = 1) -> dict[int, str]:
    """Generate copies above and below the similarity threshold, an edit chain, and texts sharing only a passage."""
    texts = [
        apply_random_edits(generate_words(group, 90), group * 50 + i, i % 6 * step)
        for group in range(3)
        for i in range(24)
    ]
    texts.append(generate_words(9, 90))
    for revision in range(15):
        texts.append(apply_random_edits(texts[-1], 1000 + revision, step))
    texts += [
        generate_words(10, 60) + generate_words(100 + seed, 30) for seed in range(20)
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    ("classify", "split", "is_linked", "step"),
    [
        (jaccard_classes, plain_shingles, shares_shingles, 1),
        (near_duplicate_classes, plain_words, aligns, 12),
    ],
)
def test_clusters_match_all_pairs_reference(spark, classify, split, is_linked, step):
    texts = make_near_duplicate_groups(step)
    clusters = reference_connected_components(
        {doc_id: split(text) for doc_id, text in texts.items()}, is_linked
    )
    get_cluster_size = list(clusters.values()).count
    assert 25 < len(set(clusters.values())) < 80
    assert_same_rows(
        classify(documents(spark, texts.items())).drop("text_key"),
        [
            (doc_id, label, get_cluster_size(label), doc_id != label)
            for doc_id, label in clusters.items()
        ],
    )


def test_recall_against_word_edit_distance_on_short_and_long_texts(spark):
    scenarios = [
        (length, edit_rate)
        for length in (10, 25, 80, 300)
        for edit_rate in (0.02, 0.05, 0.1, 0.15)
    ]
    scenarios += [(2000, 0.1), (80, 0.3)]
    cases = [
        scenario
        for scenario in scenarios
        for _ in range(40 if scenario[0] < 1000 else 1)
    ]
    originals = [generate_words(i, length) for i, (length, _) in enumerate(cases)]
    copies = [
        apply_random_edits(originals[i], i, max(1, int(length * edit_rate)))
        for i, (length, edit_rate) in enumerate(cases)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, originals + copies)))
    clusters = dict(
        collect_rows(near_duplicate_classes(docs_df).select("doc_id", "class_id"))
    )
    detections = defaultdict(list)
    for i, scenario in enumerate(cases):
        is_similar = aligns(originals[i], copies[i])
        assert clusters[i] == i and clusters[len(cases) + i] in (
            len(cases) + i,
            i if is_similar else None,
        )
        detections[scenario] += [clusters[len(cases) + i] == i] * is_similar
    assert all(sum(outcomes) >= 0.9 * len(outcomes) for outcomes in detections.values())


def test_clusters_match_reference_with_single_bucket_and_no_bitmap_pruning(
    spark, many_partitions, monkeypatch
):
    @dataclass(frozen=True)
    class SingleBucketMinHash(MinHash):
        def buckets(self, texts):
            return np.zeros((len(texts.lengths()), 1), np.uint64)

        def upper_bound(self, shared, sizes, other_sizes):
            return np.ones(shared.shape)

    monkeypatch.setattr(linking, "TILE_SIDE", 16)
    texts = make_near_duplicate_groups()
    expected = reference_connected_components(
        {doc_id: plain_shingles(text) for doc_id, text in texts.items()},
        shares_shingles,
    )
    clusters_df = linking.cluster_by_similarity(
        documents(spark, texts.items()), SingleBucketMinHash()
    )
    assert_same_rows(clusters_df.select("doc_id", "class_id"), expected.items())


def test_candidate_pair_is_emitted_only_by_smallest_shared_bucket():
    buckets = {1: [10, 20, 30], 2: [10, 20, 30], 3: [5, 20, 30]}
    tiles = []
    for bucket in 10, 20, 30:
        members = [
            (key, [other for other in ids if other < bucket])
            for key, ids in buckets.items()
            if bucket in ids
        ]
        tiles.append(
            [
                (is_probe, key, key, 9, bytes(8), smaller)
                for key, smaller in members
                for is_probe in (True, False)
            ]
        )
    field_types = [pa.bool_(), *[pa.int64()] * 3, pa.binary(), pa.list_(pa.int64())]
    member_type = pa.struct(
        dict(
            zip(
                ["seeks", "text_key", "class_key", "size", "bitmap", "smaller"],
                field_types,
            )
        )
    )
    candidates = linking._search_tiles(
        MinHash(),
        8,
        [pa.record_batch({"members": pa.array(tiles, pa.list_(member_type))})],
    )
    assert_same_rows(
        pa.Table.from_batches(candidates).drop_columns("bound"),
        permutations(buckets, 2),
    )


def test_large_near_duplicate_cluster_needs_one_comparison_per_member(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = linking._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", count_and_verify)
    first = generate_words(1, 150)
    second = generate_words(2, 150)
    texts = [first + second] * 500 + [
        apply_random_edits(first + second, seed, 1) for seed in range(1500)
    ]
    texts += [second + first, (first + second) * 2]
    clusters_df = near_duplicate_classes(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_same_rows(
        clusters_df.groupBy("class_id").count(), [(0, 2000), (2000, 1), (2001, 1)]
    )
    # The reordered text shares its shingles with every copy, so it is the only one that must be aligned with them all.
    assert pair_counts[0] <= 1502 and sum(pair_counts) < 3500


@pytest.mark.parametrize("classify", [jaccard_classes, near_duplicate_classes])
def test_clusters_and_deduplicates_edge_case_rows(spark, classify):
    duplicates = [
        (20, "changed " + LONG_TEXT.upper()),
        (21, "A text, whose row lacks an ID!"),
        (22, "one"),
    ]
    partial_duplicate = (23, LONG_TEXT[:400_000] + " ".join(generate_words(5, 50_000)))
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *duplicates, partial_duplicate])
    )
    clusters_df = classify(docs_df)
    assert clusters_df.count() == docs_df.count()
    assert_same_rows(
        clusters_df.filter("is_duplicate").select("doc_id", "class_id"),
        [(2, 1), (None, 1), (20, 7), (None, 21), (22, 5)],
    )
    deduplicated_df = linking.deduplicate_by_cluster(docs_df, clusters_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.drop("text", "lang", "source", "n_chars"),
        [
            (doc_id, *["theirs"] * len(CONFLICTING_COLUMNS))
            for doc_id in (1, 3, 4, 5, 6, 7, 8, 9, 10, 10, -(2**63), 21, 23)
        ],
    )


def test_empty_input_yields_no_clusters_or_signatures(no_docs):
    assert (
        jaccard_classes(no_docs).isEmpty()
        and no_docs.select(minhash_signature("text")).isEmpty()
    )


def test_minhash_estimates_jaccard_similarity(spark):
    pairs = [
        (
            " ".join(generate_words(seed, 300)),
            " ".join(apply_random_edits(generate_words(seed, 300), seed, seed)),
        )
        for seed in range(100)
    ]
    pairs_df = make_df(spark, pairs, "one string, other string")
    pairs_df = pairs_df.select(
        "*", estimate_jaccard(minhash_signature("one"), minhash_signature("other"))
    )
    errors = [
        estimate - jaccard(*map(plain_shingles, texts))
        for *texts, estimate in collect_rows(pairs_df)
    ]
    assert abs(np.mean(errors)) < 0.015 and np.abs(errors).max() < 0.16


def test_only_identical_or_blank_texts_share_a_signature(odd_docs):
    signatures = dict(
        collect_rows(odd_docs.select("text", minhash_signature("text")).distinct())
    )
    assert (
        signatures[None]
        == signatures[""]
        == signatures[" \t\n\v\f\r "]
        == b"\xff" * 500
    )
    assert (
        len(set(signatures.values()))
        == len({text for _, text, *_ in EDGE_CASE_ROWS}) - 2
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (9000, 9000),
        *[(7000, 7001)] * 2,
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 1000) for node in [*range(1001, 3000), 5000]),
    ]
    with Scratch(spark) as scratch:
        roots_df = connected_components(
            make_df(spark, edges, "one bigint, other bigint"), scratch
        )
        assert_same_rows(roots_df, [*expected, (7001, 7000)])
