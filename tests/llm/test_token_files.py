"""Tests that tokenizer output round-trips through token files. All file corruption is simulated."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shotlake.llm import jobs, tokenizing
from shotlake.llm.token_files import DICTIONARY, read_tokens, write_tokens
from shotlake.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words
from tests.support import assert_same_rows, read_table_records, collect_rows

if "TOKENIZER_DIR" not in os.environ:
    pytest.fail(
        "Set TOKENIZER_DIR to the folder that holds the vocabulary files.",
        pytrace=False,
    )

WORD_BPE, BYTE_BPE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in (jobs.TOKENIZER, "byte_bpe_50k.json")
)
TEXT_FRAGMENTS = [
    *"aZ1'sé.Σİ中😀́\0 \t\n\v\f\r\x1c\x85  ",
    "<|endoftext|>",
    "'ll",
    " Éß, ",
    "да.",
]


def reference_token_ids(
    tokenizer_file: Path, texts: list[str | None], end_id: int = 1
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    word_encoder, text_encoder = (
        Encoder(WORD_BPE.read_text(), 1, flag) for flag in (True, False)
    )

    @settings(deadline=None, derandomize=True, max_examples=400)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        actual, expected = (
            encoder.encode(pa.array(texts, pa.string())).to_arrow()
            for encoder in (word_encoder, text_encoder)
        )
        assert actual == expected

    assert_encodings_match()
    with pytest.raises(ValueError, match="keeps white space"):
        Encoder(BYTE_BPE.read_text(), 1, by_word=True)


def test_job_reads_back_all_documents_in_order_from_multiple_files(
    spark, lakes, tmp_path, many_partitions
):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_table_records(lakes["sf0.001"], "documents")
    )
    token_ids = reference_token_ids(WORD_BPE, [text for _, text in rows])
    offsets = [0, *accumulate(map(len, token_ids))]
    assert_same_rows(
        jobs.token_file_checksums(spark, lakes["sf0.001"], str(tmp_path / "a [b]")),
        [
            (row[0], offset, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
            for row, offset, tokens in zip(rows, offsets, token_ids)
        ],
    )
    assert len(list(tmp_path.rglob("*.tokens"))) > 1
    (tmp_path / "a [b]" / "00000000-lost.tokens").write_bytes(
        b"left by a task that was lost"
    )
    assert collect_rows(read_tokens(spark, str(tmp_path / "a [b]"), "doc_id = 77")) == [
        (77, offsets[77], token_ids[77])
    ]


@pytest.mark.parametrize(
    ("tokenizer_file", "end_id", "by_word"),
    [(WORD_BPE, 1, True), (BYTE_BPE, 70_000, False)],
)
def test_edge_case_rows_round_trip(
    spark, odd_docs, tmp_path, tokenizer_file, end_id, by_word
):
    write_tokens(odd_docs, str(tmp_path), tokenizer_file, end_id, by_word=by_word)
    doc_ids, offsets, token_ids = zip(
        *collect_rows(read_tokens(spark, str(tmp_path)).orderBy("start"))
    )
    assert list(doc_ids) == [
        None,
        None,
        *sorted(doc_id for doc_id, *_ in EDGE_CASE_ROWS if doc_id),
    ]
    assert list(offsets) == [0, *accumulate(map(len, token_ids[:-1]))]
    expected = reference_token_ids(
        tokenizer_file, [text for _, text, *_ in EDGE_CASE_ROWS], end_id
    )
    assert_same_rows(
        zip(doc_ids, map(tuple, token_ids)),
        [(row[0], tuple(tokens)) for row, tokens in zip(EDGE_CASE_ROWS, expected)],
    )


def test_empty_input_commits_empty_output(spark, no_docs, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
    write_tokens(no_docs, str(tmp_path), WORD_BPE, 1)
    assert collect_rows(read_tokens(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_tokens(no_docs, str(tmp_path), WORD_BPE, 1)


@pytest.mark.parametrize(
    ("rows", "length", "is_trained"), [(30, 4000, True), (16, 0, True), (3, 50, False)]
)
def test_skips_dictionary_training_only_when_corpus_is_too_small(
    spark, tmp_path, rows, length, is_trained
):
    texts = [" ".join(generate_words(seed, length)) for seed in range(rows)]
    write_tokens(documents(spark, enumerate(texts)), str(tmp_path), WORD_BPE, 1)
    assert bool((tmp_path / DICTIONARY).read_bytes()) == is_trained
    assert [
        ids for *_, ids in sorted(collect_rows(read_tokens(spark, str(tmp_path))))
    ] == reference_token_ids(WORD_BPE, texts)


def test_dictionary_improves_short_document_compression_and_corruption_is_detected(
    spark, tmp_path
):
    docs_df = documents(
        spark,
        [
            (i, f"thank you for your order {i}, which ships in two days")
            for i in range(900)
        ],
    )
    sizes = {}
    for name, dictionary_rows in ("with", 500), ("without", 0):
        write_tokens(
            docs_df,
            str(tmp_path / name),
            WORD_BPE,
            1,
            dictionary_bytes=2048,
            dictionary_rows=dictionary_rows,
        )
        sizes[name] = sum(
            file.stat().st_size for file in (tmp_path / name).glob("*.tokens")
        )
    assert sizes["with"] < 0.8 * sizes["without"]

    (tmp_path / "with" / DICTIONARY).write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="not written with this dictionary"):
        read_tokens(spark, str(tmp_path / "with")).collect()
    corrupt_file = next((tmp_path / "without").glob("*.tokens"))
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PythonException, match="ZstdError"):
        read_tokens(spark, str(tmp_path / "without")).collect()
