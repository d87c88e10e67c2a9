"""Tests for reading a single CSV file in parallel splits. The malformed files are synthetic."""

import csv
import io
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shotlake.operators.screening import accepted, quarantined
from shotlake.operators.shots import LOCATION_COLUMNS
from shotlake.sources import csv_splits, landing
from shotlake.sources.csv_splits import (
    find_quote_runs,
    plan_splits,
    read_records,
    find_record_ends,
    split_records,
)
from tests import plain_readers as plain
from tests.support import SHOT_HEADER, assert_same_rows, make_df, collect_rows, shot_csv

texts = st.text('"",\na', max_size=40)


def reference_record_ends(text: str) -> list[int]:
    """Return the end offset of each newline-terminated record according to ``csv.reader``."""
    stream = io.StringIO(text + "x", newline="")
    return [stream.tell() for _ in csv.reader(stream)][:-1]


def reference_records(text: str) -> list[str]:
    ends = reference_record_ends(text)
    return [
        text[start:end]
        for start, end in zip([0, *ends], [*ends, len(text)])
        if text[start:end].strip("\n")
    ]


@settings(deadline=None, derandomize=True, max_examples=500)
@given(texts)
def test_record_boundaries_match_stdlib_reader(text):
    data = np.frombuffer(text.encode(), np.uint8)
    assert find_record_ends(
        data, find_quote_runs(data)
    ).tolist() == reference_record_ends(text)


@settings(deadline=None, derandomize=True, max_examples=500)
@given(texts, st.integers(1, 12))
def test_only_oversized_records_are_truncated(text, max_bytes):
    batches = split_records(pa.BufferReader(text.encode()), 0, len(text), max_bytes)
    actual = [
        (record.decode(), is_truncated)
        for records, is_truncated in batches
        for record in records.to_pylist()
    ]
    full_records = reference_records(text)
    assert actual == [
        (
            (record[:max_bytes], True)
            if len(record) > max_bytes
            else (record.rstrip("\n"), False)
        )
        for record in full_records
    ]


@pytest.mark.parametrize("split_bytes", [1, 3, 16])
def test_prefix_scan_finds_records_regardless_of_split_boundaries(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    files = []
    expected = []
    for file_index in range(60):
        text = "".join(rng.choices('""",\n\na', k=rng.randrange(80)))
        (path := tmp_path / f"{file_index}.csv").write_text(text)
        files.append((path.as_uri(), 0, len(text)))
        expected += [
            (path.as_uri(), record.rstrip("\n"), None)
            for record in reference_records(text)
        ]
    splits = plan_splits(
        make_df(spark, files, "url string, first_record bigint, size bigint"),
        4,
        split_bytes,
    )
    assert_same_rows(read_records(splits, 4), expected)


def test_split_read_matches_unsplit_read_with_quoted_newlines(spark, tmp_path):
    # One quoted value looks like additional records, and another spans multiple splits.
    shot_types = [
        "a",
        '"b\r\nc"',
        '"\n1,2,3,4,1,1,1,100,x\n"',
        '"say ""é"",\n"',
        "6'7\"",
        '""',
        " ",
    ] * 40
    shot_types.append('"' + "long\n" * 900 + '"')
    endings = ["\n", "\r\n", "\n\r\n", ",more\n", "\n7\n"]
    rng = random.Random(0)
    lines = ["\ufeff" + SHOT_HEADER + "\r\n"]
    for event_id in range(1500):
        shot_type = rng.choice(shot_types)
        loc_x = rng.choice(["-12.7", '"5"', "n/a"])
        lines.append(
            f"1,{event_id},{loc_x},0,1,1,1,100,{shot_type}{rng.choice(endings)}"
        )
    (folder := tmp_path / "in [é] 5%").mkdir()
    (folder / "shotdetail_2014.csv").write_bytes((text := "".join(lines)).encode())

    unsplit_df, split_df = (
        landing.read_season_files(spark, folder, [2014], split_bytes=size)
        for size in (1 << 20, 1000)
    )
    assert [
        df.selectExpr("spark_partition_id()").distinct().count() > 1
        for df in (unsplit_df, split_df)
    ] == [False, True]
    assert_same_rows(split_df, unsplit_df)
    assert_same_rows(
        accepted(split_df).select(*LOCATION_COLUMNS),
        [row for _, row in plain.parse_valid_shots(text[1:], 2014)],
    )


@pytest.mark.parametrize("split_bytes", [1 << 20, 30])
def test_malformed_headers_are_quarantined_and_other_seasons_load(
    spark, tmp_path, split_bytes
):
    valid_csv = shot_csv("1,1,0,0,1,1,1,100,a")
    csv_by_season = {
        2014: valid_csv,
        2015: '"' + valid_csv * 3000,
        2016: 'A,"B\n1,2\n',
        2017: "A," * 30_000 + valid_csv,
        2018: valid_csv.replace("\n", "\r"),
        2019: '\r\n\n"TWO\nLINES",' + valid_csv.replace("\n1,", "\nx,1,"),
    }
    for season, text in csv_by_season.items():
        (tmp_path / f"shotdetail_{season}.csv").write_bytes(text.encode())
    records_df = landing.read_season_files(
        spark, tmp_path, list(csv_by_season), split_bytes=split_bytes
    )
    assert_same_rows(
        accepted(records_df).select("season", "shot_type"), [(2014, "a"), (2019, "a")]
    )
    assert dict(collect_rows(quarantined(records_df).select("season", "reason"))) == {
        2015: "header has an unclosed quote",
        2016: "header has an unclosed quote",
        2017: "header exceeds 16384 bytes",
        2018: "header has a stray carriage return",
    }


def test_unclosed_quote_produces_one_quarantined_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_splits, "MAX_RECORD_BYTES", 2000)
    lines = [
        f"1,{event_id},0,0,1,1,1,100,{chr(34) * (event_id == 100)}a"
        for event_id in range(1000)
    ]
    (tmp_path / "shotdetail_2014.csv").write_text(shot_csv(*lines))
    records_df = landing.read_season_files(spark, tmp_path, [2014], split_bytes=500)
    assert_same_rows(accepted(records_df).select("game_event_id"), zip(range(100)))
    assert collect_rows(quarantined(records_df).select("game_event_id", "reason")) == [
        (100, "record exceeds 2000 bytes")
    ]
