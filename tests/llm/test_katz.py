"""Tests for the Katz backoff model against a recursive, dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from shotlake.llm import jobs, routing, vocabulary
from shotlake.llm.katz import fit_katz, good_turing_ratios
from shotlake.llm.katz_scoring import score_corpus
from shotlake.llm.packing import unpack
from shotlake.llm.vocabulary import encode_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, read_table_records, collect_rows

END = "end"


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatz:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.following = defaultdict(Counter)
        self.backoffs = {}
        for text in texts:
            for context, word in self.grams(text):
                for start in range(order):
                    self.following[context[start:]][word] += 1
        self.tally = Counter(
            (len(context), n)
            for context, words in self.following.items()
            for n in words.values()
        )
        self.freed = {
            context: sum(count - self.kept(context, count) for count in words.values())
            for context, words in self.following.items()
        }
        self.totals = {
            context: words.total() + (not self.freed[context])
            for context, words in self.following.items()
        }
        self.words = self.following[()]
        self.tokens = self.words.total()

    def grams(self, text: str | None) -> list[tuple]:
        padded = [END] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def kept(self, context: tuple, count: int) -> float:
        n_1, n_r, n_r_plus_1, n_6 = (
            self.tally[len(context), r] for r in (1, count, count + 1, 6)
        )
        if count > 5 or 6 * n_6 >= n_1:
            return count
        ratio = ((count + 1) * n_r_plus_1 / (count * n_r) - 6 * n_6 / n_1) / (
            1 - 6 * n_6 / n_1
        )
        return count * ratio if 0 < ratio <= 1 else count

    def probability(self, context: tuple, word) -> float:
        if context not in self.totals:
            return self.probability(context[1:], word)
        seen = self.following[context]
        total = self.totals[context]
        if word in seen:
            return self.kept(context, seen[word]) / total
        unseen_mass = (self.freed[context] or 1) / total
        if not context:
            return unseen_mass
        if context not in self.backoffs:
            self.backoffs[context] = unseen_mass / (
                1 - sum(self.probability(context[1:], seen_word) for seen_word in seen)
            )
        return self.backoffs[context] * self.probability(context[1:], word)

    def describe(self, text: str | None) -> tuple:
        counts = [self.words[word] for word in tokens(text)]
        baseline = sum(
            math.log10((count + 0.1) / (self.tokens + 0.1 * (len(self.words) + 1)))
            for count in counts
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.grams(text))
        return len(counts), np.count_nonzero(counts), baseline, score


def zipfian_texts(count: int) -> list[str]:
    """Generate Zipf-distributed texts in which one word accounts for about a third of all tokens."""
    rng = random.Random(2)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(("order", "direct"), [(2, 256), (3, 256), (3, 3), (4, 256)])
def test_scores_match_normalised_reference_model(
    spark, many_partitions, monkeypatch, order, direct
):
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(routing, "DIRECT_RECEIVERS", direct)
    texts = zipfian_texts(400)
    reference = ReferenceKatz([text for i, text in enumerate(texts) if i % 4], order)
    for context in list(reference.totals)[:40]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)
    corpus = encode_corpus(documents(spark, enumerate(texts)), col("doc_id") % 4 > 0)
    scores_df = score_corpus(
        fit_katz(corpus, order, shard_tokens=500), corpus, task_tokens=600
    )
    assert_same_rows(
        scores_df,
        [(i, i % 4 > 0, *reference.describe(text)) for i, text in enumerate(texts)],
    )


def test_context_replication_and_skew_stay_bounded_as_shard_count_grows(spark, lakes):
    corpus = encode_corpus(jobs.read_corpus_table(spark, lakes["sf0.001"]))
    word_counts = corpus.vocabulary.counts
    context_counts = {}
    for num_shards in 8, 512:
        model = fit_katz(corpus, shard_tokens=word_counts.tokens() // num_shards + 1)
        lengths_by_shard = [
            unpack(packed)[0]
            for (packed,) in collect_rows(model.contexts.select("contexts"))
        ]
        context_counts[num_shards] = sum(map(len, lengths_by_shard))
        assert (
            max(np.count_nonzero(lengths == 1) for lengths in lengths_by_shard)
            < 3 * word_counts.last_ids[-1] / num_shards
        )
        assert (
            max(map(len, lengths_by_shard))
            < 3 * context_counts[num_shards] / num_shards
        )
    assert context_counts[512] < 1.6 * context_counts[8]


def test_routing_batches_messages_for_many_receivers_and_spreads_hot_key():
    addresses = np.random.default_rng(0).integers(70_000, size=300_000) * (
        np.arange(300_000) % 3 > 0
    )
    batches = routing.ShuffleRoute(1, 70_000).send(0, addresses, [np.arange(300_000)])
    sizes = [unpack(batch).shape[1] for batch in batches["parcel"].to_pylist()]
    assert len(sizes) < 300 and max(sizes) < 2 * np.mean(sizes)
    rows, receivers = routing.unpack_messages(batches)
    assert receivers[np.argsort(rows)].tolist() == addresses.tolist()


def test_model_scores_another_corpus(spark, odd_docs):
    texts = zipfian_texts(100) + ["the same row", "ÉTÉ one"]
    model = fit_katz(encode_corpus(documents(spark, enumerate(texts))))
    reference = ReferenceKatz(texts, 3)
    scores_df = score_corpus(model, encode_corpus(odd_docs, False, model.vocabulary))
    assert_same_rows(
        scores_df,
        [
            (doc_id, False, *reference.describe(text))
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )


def test_total_discount_equals_singleton_mass():
    count_of_counts = np.array([0, 1000, 300, 120, 60, 35, 22])
    assert (1 - good_turing_ratios(count_of_counts)) @ (
        count_of_counts * np.arange(7)
    ) == pytest.approx(1000)
    assert good_turing_ratios(np.zeros(7)).tolist() == [1] * 7


def test_fits_and_scores_edge_case_rows(odd_docs):
    reference = ReferenceKatz(
        [text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id not in (None, 5)], 3
    )
    corpus = encode_corpus(odd_docs, col("doc_id") != 5)
    expected = [
        (doc_id, doc_id not in (None, 5), *reference.describe(text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(score_corpus(fit_katz(corpus), corpus), expected)


def test_handles_empty_corpus_and_empty_training_set(spark, no_docs):
    corpus = encode_corpus(no_docs)
    model = fit_katz(corpus)
    assert collect_rows(score_corpus(model, corpus)) == []
    eval_corpus = encode_corpus(documents(spark, [(1, "a b")]), False, model.vocabulary)
    assert collect_rows(score_corpus(model, eval_corpus)) == [(1, False, 3, 0, 0, 0)]


def test_job_distinguishes_texts_with_same_bigrams(spark, tmp_path):
    texts = ["a x b c x d"] * 40 + ["a x d", "c x b", "a x b", "c x d"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores = dict(
        collect_rows(
            jobs.language_model_scores(spark, str(tmp_path)).select("doc_id", "score")
        )
    )
    assert scores[42] + scores[43] > scores[40] + scores[41] + 1


def test_job_trains_on_90_percent_and_beats_baseline_on_holdout(spark, lakes):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_records(lakes["sf0.001"], "documents")
    }
    holdout_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKatz(
        [text for doc_id, text in texts.items() if doc_id not in holdout_ids], 3
    )
    scores = jobs.language_model_scores(spark, lakes["sf0.001"]).toArrow()
    assert set(scores["train_tokens"].to_pylist()) == {reference.tokens}
    expected = [
        (doc_id, doc_id in holdout_ids, *reference.describe(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(scores.drop_columns("train_tokens"), expected)
    assert (
        sum(
            score - baseline
            for _, is_holdout, _, _, baseline, score in expected
            if is_holdout
        )
        > 0
    )
