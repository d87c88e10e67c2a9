"""Tests that injected copies of benchmark items are detected without false positives. All items are synthetic."""

import random

from shotlake.llm import decontamination, jobs
from shotlake.llm.decontamination import (
    find_benchmark_matches,
    flag_contamination,
    drop_contaminated,
)
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    apply_random_edits,
    local_alignment_score,
    plain_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_table_records, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"


def test_detects_exact_edited_and_partial_copies(spark, many_partitions):
    item = generate_words(1, 40)
    long_item = generate_words(2, 300)
    passages = {
        1: item,
        2: [f"{word.upper()}," for word in item],
        3: apply_random_edits(item, 1, 8),
        4: [word if i % 4 else "reworded" for i, word in enumerate(item, 1)],
        5: item[20:] + item[:20],
        6: long_item[250:265],
        7: item[:7],
        8: item[::-1],
        9: [],
    }
    texts = [
        (
            i,
            " ".join(
                generate_words(10 + i, 100) + passage + generate_words(30 + i, 200)
            ),
        )
        for i, passage in passages.items()
    ]
    benchmark = make_df(
        spark, [(71, " ".join(item)), (72, " ".join(long_item))], ITEM_SCHEMA
    )
    matches = {
        doc_id: match
        for doc_id, *match in collect_rows(
            flag_contamination(documents(spark, texts), benchmark)
        )
    }
    assert [matches[doc_id][1] for doc_id in passages] == [
        71,
        71,
        71,
        71,
        71,
        72,
        None,
        None,
        None,
    ]
    assert matches[1] == matches[2] == [True, 71, 80, 1.0, 100, 140]
    assert matches[4] == [True, 71, 51, 51 / 80, 100, 139]
    assert matches[6][2:] == [30, 30 / 128, 100, 115]


def test_detects_frequently_leaked_item_and_ignores_common_phrase(spark):
    prefix = "which of the following is".split()
    items = [(i, " ".join(prefix + generate_words(i, 20))) for i in range(30)]
    texts = [
        (
            i,
            " ".join(
                generate_words(100 + i, 30) + (prefix if i % 3 else [items[4][1]])
            ),
        )
        for i in range(900)
    ]
    matches = find_benchmark_matches(
        documents(spark, texts), make_df(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(
        matches.filter("similarity = 1").select("doc_id", "item_id"),
        [(i, 4) for i in range(0, 900, 3)],
    )
    assert matches.filter("item_id != 4 OR doc_id % 3 > 0").isEmpty()


def test_detects_paraphrase_repeated_across_many_documents(spark):
    item = generate_words(1, 40)
    paraphrase = [word if i % 4 else "reworded" for i, word in enumerate(item, 1)]
    # Half of the documents are exact duplicates. The rest vary the paraphrase's offset and the preceding words.
    prefixes = [
        generate_words(2, 100) if i % 2 else generate_words(10 + i, i % 300)
        for i in range(1000)
    ]
    texts = [" ".join(prefix + paraphrase) for prefix in prefixes] + [
        " ".join(item[:7] + generate_words(3, 50))
    ]
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)),
        make_df(spark, [(71, " ".join(item))], ITEM_SCHEMA),
    )
    expected = [
        (i, True, 71, 51, 51 / 80, len(prefix), len(prefix) + 39)
        for i, prefix in enumerate(prefixes)
    ]
    assert_same_rows(
        flagged_df, [*expected, (1000, False, None, None, None, None, None)]
    )


def test_shared_prefix_does_not_inflate_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_seeded_pairs = decontamination._seeded_pairs

    def count_pairs(*args):
        pair_counts.append((pairs := original_seeded_pairs(*args)).count())
        return pairs

    monkeypatch.setattr(decontamination, "_seeded_pairs", count_pairs)
    prefix = "which of the following is".split()
    items = [(i, " ".join(prefix + generate_words(i, 20))) for i in range(400)]
    texts = [(i, " ".join(generate_words(1000 + i, 60) + prefix)) for i in range(1000)]
    # This copy has filler after every two words, so its only alignment seeds are in the shared prefix.
    padded = [
        word
        for i in range(0, 20, 2)
        for word in (*generate_words(7, 20)[i : i + 2], "um", "er")
    ]
    docs = documents(spark, [*texts, (-1, " ".join([*prefix, "um", "er", *padded]))])
    matches = find_benchmark_matches(docs, make_df(spark, items, ITEM_SCHEMA))
    assert (
        collect_rows(matches.select("doc_id", "item_id")) == [(-1, 7)]
        and pair_counts[0] < 400
    )


def test_recall_against_brute_force_alignment_for_rare_and_frequent_seeds(spark):
    rng = random.Random(3)
    items = [generate_words(i, rng.choice([9, 16, 30, 60])) for i in range(12)]
    copies = [
        apply_random_edits(
            items[i % 12], i, int(len(items[i % 12]) * rng.uniform(0, 0.6))
        )
        for i in range(150)
    ]
    copies += [
        [word if i % step else "new" for i, word in enumerate(item)]
        for item in items
        for step in (2, 3)
    ]
    texts = [
        generate_words(100 + i, 8) + copy + generate_words(400 + i, 8)
        for i, copy in enumerate(copies)
    ]
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := local_alignment_score(item, text)) >= min(max(len(item), 16), 26)
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    rare_seed_matches, frequent_seed_matches = (
        find_benchmark_matches(docs, benchmark, rare_pieces=limit) for limit in (100, 0)
    )
    assert_same_rows(rare_seed_matches, frequent_seed_matches)
    actual = set(collect_rows(rare_seed_matches.select("doc_id", "item_id", "score")))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 100


def test_handles_short_items_unsegmented_text_and_ties(spark):
    cjk_text = "".join(chr(0x4E00 + 7 * i) for i in range(80))
    items = [(5, cjk_text), (4, "Grobnik's"), (3, "zorp flim"), (2, "flim zorp")]
    texts = [
        f"序言{cjk_text}完",
        "so, zorp flim!",
        "zorp and flim",
        "a zorp flim zorp flim zorp",
        cjk_text[:9],
    ]
    assert_same_rows(
        flag_contamination(
            documents(spark, enumerate(texts)), make_df(spark, items, ITEM_SCHEMA)
        )
        .dropna()
        .drop("contaminated"),
        [(0, 5, 128, 1.0, 2, 66), (1, 3, 4, 1.0, 1, 3), (3, 2, 4, 1.0, 2, 4)],
    )


def test_handles_edge_case_rows_and_items(spark, odd_docs):
    duplicate = (4, "The same row comes three times over.")
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        duplicate,
        duplicate,
        (None, "whose row lacks"),
        (5, LONG_TEXT[-150:]),
    ]
    clean_df = drop_contaminated(
        odd_docs, with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA))
    )
    assert_same_rows(
        clean_df,
        odd_docs.filter(
            "doc_id NOT IN (5, 7, 9) AND text NOT LIKE 'one %' OR text IS NULL"
        ),
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert flag_contamination(
        no_docs, make_df(spark, [(1, "a b c d")], ITEM_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(odd_docs, make_df(spark, [], ITEM_SCHEMA)).count()
        == odd_docs.count()
    )


def test_job_flags_documents_containing_benchmark_items(spark, lakes):
    items, docs = (
        [
            (row.get("doc_id"), f" {' '.join(plain_words(row['text']))} ")
            for row in read_table_records(lakes["sf0.01"], name)
        ]
        for name in ("benchmark", "documents")
    )
    expected = [
        (doc_id, any(item in text for _, item in items)) for doc_id, text in docs
    ]
    assert any(flag for _, flag in expected)
    assert_same_rows(
        jobs.benchmark_contamination(spark, lakes["sf0.01"]).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
