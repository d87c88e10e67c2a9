"""The array code that runs inside tasks, against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shotlake.llm.alignment import banded_distance, score_upper_bounds, smith_waterman
from shotlake.llm.arrays import Ragged, lengths_to_offsets, random_uint64, slice_batches
from shotlake.llm.fingerprints import MinHash
from shotlake.llm.near_duplicates import OrderMinHash, hash_kmer_occurrences
from shotlake.llm.packing import pack, row_keys, unpack
from shotlake.llm.text import circular_ngrams, shingles, unspaced, words
from tests.llm.corpus import edit_distance, local_alignment_score, plain_shingles

repeatable = settings(deadline=None, derandomize=True)
sequences = st.lists(st.integers(0, 2), max_size=14)


def assert_one_to_one(hashed: Ragged, plain: list[list]) -> None:
    assert hashed.lengths().tolist() == list(map(len, plain))
    pairs = set(zip(hashed.values.tolist(), (item for row in plain for item in row)))
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({item for _, item in pairs})
    )


def make_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged(
        random_uint64(1000, 1)[np.concatenate(rows).astype(int)],
        lengths_to_offsets(list(map(len, rows))),
    )


@repeatable
@given(st.lists(st.none() | st.text("aAbÉé😀\0  \t\n\v", max_size=20), max_size=6))
def test_equal_words_and_only_they_hash_alike(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    assert_one_to_one(words(pa.array(texts, pa.string()), unspaced), expected)


@repeatable
@given(st.lists(st.none() | st.text("aAÉé ,—", max_size=30), max_size=6))
def test_shingles_ignore_case_and_punctuation_and_their_batch(texts):
    together = shingles(pa.array(texts, pa.string()), 5)
    assert_one_to_one(together, list(map(plain_shingles, texts)))
    for text, row in zip(texts, together.rows()):
        assert (
            shingles(pa.array([text], pa.string()), 5).values.tolist() == row.tolist()
        )


def test_slices_are_bounded_and_lose_no_row():
    texts = ["x" * 500, None, "", "y" * 5000, *["z" * 100] * 50]
    parts = [
        part["text"].to_pylist()
        for part in slice_batches(
            [pa.record_batch({"text": texts})], "text", limit=1000
        )
    ]
    assert sum(parts, []) == texts
    assert all(sum(len(text or "") for text in part[:-1]) <= 1000 for part in parts)


@repeatable
@given(sequences, sequences, st.integers(0, 15), st.sampled_from([0, 200]))
def test_banded_distance_is_the_edit_distance_within_its_limit(
    one, other, limit, shared
):
    distance = edit_distance(one, other)
    padded = (np.array([1] * shared + sequence, np.uint64) for sequence in (one, other))
    assert banded_distance(*padded, limit) == (distance if distance <= limit else None)


@repeatable
@given(sequences, sequences)
def test_smith_waterman_finds_the_best_score_and_its_span(query, passage):
    (score,), (start,), (end,) = smith_waterman(
        np.array([query + [-1]]), np.array([passage + [-2]])
    )
    assert (
        score
        == local_alignment_score(query, passage)
        == local_alignment_score(query, passage[start:end])
    )
    for shorter in passage[start + 1 : end], passage[: end - 1]:
        assert not score or local_alignment_score(query, shorter) < score
    assert (
        score_upper_bounds(np.array([query + [-1]]), np.array([passage + [-2]]))[0]
        >= score
    )


@repeatable
@given(st.lists(sequences, min_size=1, max_size=5))
def test_circular_ngrams_run_on_into_the_start(rows):
    expected = [
        [tuple((row * 6)[at : at + 5]) for at in range(len(row))] for row in rows
    ]
    assert_one_to_one(circular_ngrams(make_ragged(rows), 5), expected)


def test_signature_is_the_least_value_of_each_permutation():
    texts = make_ragged([[1, 2, 3], [], [3]])
    permutations = random_uint64(12, 0).reshape(2, 6).T.tolist()
    expected = [
        [
            min((((a | 1) * x + b) % 2**64 for x in row.tolist()), default=2**64 - 1)
            for a, b in permutations
        ]
        for row in texts.rows()
    ]
    assert MinHash(bands=2, band_rows=3).signatures(texts).tolist() == expected


@repeatable
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=60), min_size=2, max_size=8
    )
)
def test_order_sketches_are_equal_when_the_ordered_samples_are(rows):
    texts = make_ragged(rows)
    method = OrderMinHash(tables=8, sampled=2)
    labelled = Ragged(hash_kmer_occurrences(texts), texts.offsets)
    assert_one_to_one(
        labelled,
        [[(kmer, row[:at].count(kmer)) for at, kmer in enumerate(row)] for row in rows],
    )
    samples = []
    for row, labels in zip(rows, labelled.rows()):
        for table, (a, b) in enumerate(random_uint64(16, 0).reshape(-1, 2).tolist()):
            least = sorted(
                range(len(row)), key=lambda at: ((a | 1) * int(labels[at]) + b) % 2**64
            )[:2]
            samples.append((table, *(row[at] for at in sorted(least))))
    assert_one_to_one(
        Ragged(method.sketches(texts).ravel(), np.array([0, len(samples)])), [samples]
    )


@repeatable
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))))
def test_packing_round_trips(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert unpack(pack(columns)).tolist() == columns.tolist()


@repeatable
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**40])] * 3), min_size=1))
def test_row_keys_sort_as_rows_do_even_when_they_would_overflow(rows):
    assert [rows[at] for at in np.argsort(row_keys(np.array(rows).T))] == sorted(rows)
