"""Tests for the toxicity and language classifiers on held-out documents. The insults and languages are synthetic."""

import math
import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from shotlake.llm import jobs
from shotlake.llm.arrays import GOLDEN_GAMMA, mix
from shotlake.llm.language import (
    LanguageClassifier,
    fit_languages,
    presence_kernel,
    compute_spectra,
)
from shotlake.llm.sampling import sample_by_label
from shotlake.llm.text import words
from shotlake.llm.toxicity import Ftrl, ToxicityModel, drop_toxic, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    read_table_records,
    collect_rows,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(i // 2, f"text {i}") for i in range(600)])
    labels = docs.selectExpr("doc_id", "doc_id < 5 AS label")
    sample = sample_by_label(docs, labels, 20)
    label_counts = dict(collect_rows(sample.groupBy("label").count()))
    assert label_counts[True] == 5 and label_counts[False] in (19, 20)
    assert_same_rows(
        sample_by_label(docs.repartition(7), labels.repartition(2), 20), sample
    )


def test_ftrl_matches_published_update_rule():
    rng = random.Random(0)
    optimizer = Ftrl(alpha=0.3, l1=0.8, epochs=1)
    examples = [
        {feature: rng.random() for feature in rng.sample(range(12), 4)}
        for _ in range(60)
    ]
    labels = np.array([0 in example for example in examples])
    z, n = [0.0] * 12, [0.0] * 12

    def weight(i: int) -> float:
        return (
            0.0
            if abs(z[i]) <= 0.8
            else -(z[i] - math.copysign(0.8, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.3 + 0.1)
        )

    for row in range(60):
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x for i, x in examples[row].items())))
            - labels[row]
        )
        for i, x in examples[row].items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.3 * weight(i)
            n[i] += (error * x) ** 2
    stream = (
        (np.array(list(row)), np.array(list(row.values())), label)
        for row, label in zip(examples, labels)
    )
    fitted_weights = optimizer.fit(stream, 12)
    assert fitted_weights.tolist() == pytest.approx(list(map(weight, range(12))))
    assert 0 < np.count_nonzero(fitted_weights) < 12


def test_toxicity_precision_and_recall_on_held_out_documents(spark, lakes):
    result = jobs.toxicity_scores(spark, lakes["sf0.1"])
    assert "Exchange" not in get_executed_plan(result)
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_records(lakes["sf0.1"], "labels")
    }
    outcomes = []
    for doc_id, held_out, score, predicted in collect_rows(result):
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        )
        assert predicted == (score >= 0.3)
        outcomes += (
            [(labels[doc_id], predicted)] if held_out and doc_id in labels else []
        )
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.95
    )


def test_model_is_independent_of_partition_count(
    spark, lakes, settings, many_partitions
):
    docs, labels = (
        jobs.read_corpus_table(spark, lakes["sf0.01"], name)
        for name in ("documents", "labels")
    )
    models = []
    for num_partitions in 1, 4, 15:
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        model = fit_toxicity(docs.repartition(num_partitions), labels)
        models.append(
            (model.features.tolist(), model.weights.tolist(), model.intercept)
        )
    assert models[0] == models[1] == models[2] and models[0][0]


def test_scores_match_reference_feature_hashing_and_windowing(spark):
    vocabulary = [f"w{i}" for i in range(40)]
    hashes = dict(zip(vocabulary, words(pa.array(vocabulary)).values.tolist()))
    weights = np.random.default_rng(0).normal(0, 0.03, 1 << 22) * (
        np.arange(1 << 22) % 8 == 0
    )

    @cache
    def hash_feature(first: str, second: str, distance: int) -> int:
        pair_hash = (
            hashes[first] * int(GOLDEN_GAMMA) + hashes[second] + distance
        ) % 2**64
        return (int(mix(np.array([pair_hash], np.uint64))[0]) >> 43) + (
            2**21 if distance else 0
        )

    def score_window(window: list[str]) -> float:
        features = {
            hash_feature(*pair, distance)
            for distance in range(4)
            for pair in zip(window, window[distance:])
        }
        return 1 / (
            1
            + math.exp(
                1
                - sum(weights[i] for i in features)
                * math.sqrt(300 / (len(window) + 30))
            )
        )

    texts = [
        generate_words(length, length, 40)
        for length in (0, 1, 3, 399, 400, 401, 600, 601, 1500)
    ]
    window_starts = [
        [*range(0, len(text) - 400, 200), max(len(text) - 400, 0)] for text in texts
    ]
    expected = [
        max(score_window(text[i : i + 400]) for i in starts)
        for text, starts in zip(texts, window_starts)
    ]
    model = ToxicityModel(np.flatnonzero(weights), weights[weights != 0], -1.0)
    scored_df = documents(spark, enumerate(map(" ".join, texts))).select(
        "doc_id", model.score("text")
    )
    assert_same_rows(scored_df, enumerate(expected))


def test_learns_toxic_skip_gram_of_benign_words(spark):
    def make_text(doc_id: int) -> str:
        filler = generate_words(doc_id, 30)
        first, second = ("go", "away") if doc_id % 2 else ("away", "go")
        return " ".join([*filler[:10], first, filler[10], second, *filler[11:]])

    docs = documents(spark, [(i, make_text(i)) for i in range(500)])
    model = fit_toxicity(
        docs, make_df(spark, [(i, i % 2) for i in range(400)], LABEL_SCHEMA)
    )
    assert len(model.features) < 200
    assert_same_rows(
        drop_toxic(docs.filter("doc_id >= 400"), model).select("doc_id"),
        zip(range(400, 500, 2)),
    )


@pytest.mark.parametrize("length", [20_000, 200_000])
def test_toxicity_is_robust_to_document_length(spark, length):
    def make_text(seed: int, length: int, positions: range) -> str:
        # Place synthetic insults at the given word positions.
        return " ".join(
            f"grobnik{i % 3}" if i in positions else word
            for i, word in enumerate(generate_words(seed, length))
        )

    train_df = documents(
        spark,
        [
            (i, make_text(i, 100 + i * 2, range(0, 900 * (i % 8 == 0), 67)))
            for i in range(400)
        ],
    )
    model = fit_toxicity(
        train_df,
        make_df(spark, [(i, int(i % 8 == 0)) for i in range(400)], LABEL_SCHEMA),
    )
    passages = [
        range(start, start + 200, 67) for start in (0, length // 2 - 100, length - 135)
    ]
    insult_ranges = [range(0), range(0, length, 67), *passages]
    docs = documents(
        spark,
        [
            (i, make_text(1000 + i, length, positions))
            for i, positions in enumerate(insult_ranges)
        ],
    )
    assert_same_rows(drop_toxic(docs, model).select("doc_id"), [(0,)])


def test_toxicity_handles_edge_case_rows_and_labels(spark, odd_docs):
    train_rows = [
        (100 + i, " ".join(generate_words(i, 40) + ["grobnik"] * (i % 8 == 0)))
        for i in range(240)
    ]
    labels = [(doc_id, int("grobnik" in text)) for doc_id, text in train_rows] * 2
    labels += [(1, 0), (2, 0), (9, 0), (3, None), (None, 1), (4, 7), (99_999, 1)]
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, *train_rows]))
    model = fit_toxicity(
        docs, with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA))
    )
    assert_same_rows(
        drop_toxic(docs, model), docs.filter("text IS NULL OR text NOT LIKE '%grobnik'")
    )
    blank_text_scores = (
        odd_docs.filter("doc_id IN (1, 2, 3)").select(model.score("text")).distinct()
    )
    assert_same_rows(blank_text_scores, [(1 / (1 + math.exp(-model.intercept)),)])


def test_keeps_all_documents_unless_trained_on_both_classes(spark, odd_docs, no_docs):
    for docs, labels in (
        (odd_docs, []),
        (odd_docs, [(5, 1)]),
        (no_docs, [(5, 1), (6, 0)]),
    ):
        assert (
            drop_toxic(
                docs, fit_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA))
            ).count()
            == docs.count()
        )


def test_kernel_counts_shared_character_ngrams():
    texts = {"Ab, cab!": "ab cab ", "abc 12": "abc ", "Ça": "ça "}
    ngram_sets = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text))}
        for text in texts.values()
    ]
    bits = np.packbits(compute_spectra(pa.array(list(texts))), axis=1)
    expected = [
        [len(left & right) / math.sqrt(len(left) * len(right)) for right in ngram_sets]
        for left in ngram_sets
    ]
    assert presence_kernel(bits, bits) == pytest.approx(np.array(expected))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(0)
    alphabets = {"aa": "abcde ", "bb": "cdefg ", "cc": "aegxy "}
    rows = [
        (i, "".join(rng.choices(alphabets[lang], k=40)), lang)
        for i, lang in enumerate([*alphabets] * 12)
    ]
    bits = np.packbits(compute_spectra(pa.array([text for _, text, _ in rows])), axis=1)
    kernel = presence_kernel(bits, bits[:24])
    scores = kernel @ np.linalg.solve(
        kernel[:24] + 0.5 * np.eye(24), np.tile(np.eye(3), (8, 1))
    )
    docs = documents(spark, rows)
    predictions = docs.select(
        "doc_id",
        fit_languages(docs.filter("doc_id < 24"), ridge=0.5)
        .predict("text")
        .alias("as"),
    )
    expected = [
        (i, [*alphabets][row.argmax()], float(row.max()))
        for i, row in enumerate(scores)
    ]
    assert_same_rows(predictions.select("doc_id", "as.*"), expected, tolerance=1e-4)


def test_language_accuracy_on_held_out_documents(spark, lakes):
    languages = {
        row["doc_id"]: row["lang"]
        for row in read_table_records(lakes["sf0.01"], "documents")
    }
    rows = collect_rows(jobs.language_predictions(spark, lakes["sf0.01"]))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    assert (
        np.mean(
            [
                lang == languages[doc_id]
                for doc_id, held_out, lang, _ in rows
                if held_out
            ]
        )
        > 0.98
    )


def test_language_classifier_handles_edge_case_rows_and_empty_training_set(
    odd_docs, no_docs
):
    model = fit_languages(odd_docs)
    for text, prediction in collect_rows(
        odd_docs.select("text", model.predict("text"))
    ):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction["lang"] in ("de", "en", "fr")
                and 0 <= prediction["score"] <= 1
            )
        else:
            assert prediction == {"lang": "und", "score": 0}
    assert no_docs.select(model.predict("text")).isEmpty()
    untrained_predictions = odd_docs.select(
        fit_languages(no_docs).predict("text")
    ).distinct()
    assert collect_rows(untrained_predictions) == [({"lang": "und", "score": 0},)]


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    model = fit_languages(docs)
    uniform_model = LanguageClassifier(model.languages, np.ones_like(model.weights))
    assert (
        collect_rows(docs.select(uniform_model.predict("text")["lang"]))
        == [("aa",)] * 2
    )
