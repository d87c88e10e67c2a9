"""Test the archive, CSV and JSON ingestion jobs against reference readers built on the standard library."""

import hashlib
import json
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product

import pytest

from shotlake import Lake, Store
from shotlake.operators.screening import accepted, quarantined
from shotlake.plans import build, ingest
from shotlake.sources import csv_bodies
from shotlake.sources.deliveries import delivered_shots
from shotlake.sources.hustle_replies import reply_counts
from shotlake.sources.inputs import SCHEMAS
from shotlake.sources.manifest import DATASETS, ArchiveRequest
from tests import plain_readers as plain
from tests.support import (
    make_archive,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    land,
    read_table_records,
    collect_rows,
    write_lake,
)


def count_quarantine_reasons(spark, store_dir, table: str) -> Counter:
    return Counter(
        row.reason
        for row in quarantined(Store(spark, store_dir).table(table).read()).collect()
    )


@pytest.mark.parametrize(
    ("asked", "names"),
    [
        (ArchiveRequest("shotdetail", 2020), ["shotdetail_2020"]),
        (ArchiveRequest(["a", "a"], [2020, 2021], "po"), ["a_po_2020", "a_po_2021"]),
        (ArchiveRequest("a", 2020, "all", "WNBA"), ["wnba_a_2020", "wnba_a_po_2020"]),
    ],
)
def test_request_expands_to_archive_names(asked, names):
    assert [archive["name"] for archive in asked.archives()] == names


def test_extraction_writes_exactly_the_manifest_members(spark, data_dir, tmp_path):
    archives = list(
        plain.listed_archives(
            data_dir, {f"{name}_{year}" for name in DATASETS for year in plain.SEASONS}
        )
    )
    assert_same_rows(
        ingest.ingest_season_archives(spark, data_dir, tmp_path / "new folder"),
        [
            (
                (*row, None, None)
                if member is None
                else (*row, len(member), hashlib.sha256(member).hexdigest())
            )
            for *row, member in archives
        ],
    )
    csv_dir = tmp_path / "new folder" / "csv"
    assert {
        name: (csv_dir / name).read_bytes() for name in get_file_mtimes(csv_dir)
    } == {
        f"source_id={source}/{name}.csv": member
        for source, name, _, _, member in archives
        if member is not None
    }
    assert not get_file_mtimes(tmp_path / "new folder" / "_staging")


@pytest.mark.parametrize(
    ("job", "subfolder"),
    [
        (ingest.ingest_season_archives, "csv"),
        (ingest.mirror_season_archives, "archives"),
    ],
)
def test_rerun_restores_missing_and_truncated_files(
    spark, lakes, tmp_path, job, subfolder
):
    def read_output_files() -> dict[str, bytes]:
        return {
            name: (tmp_path / subfolder / name).read_bytes()
            for name in get_file_mtimes(tmp_path / subfolder)
        }

    job(spark, lakes["awkward"], tmp_path)
    expected = read_output_files()
    missing_file, truncated_file, *_ = sorted(expected)
    (tmp_path / subfolder / missing_file).unlink()
    (tmp_path / subfolder / truncated_file).write_bytes(b"cut")
    job(spark, lakes["awkward"], tmp_path)
    assert read_output_files() == expected
    malformed = Store(spark, tmp_path).report("malformed_manifest_lines").read()
    assert_same_rows(
        malformed.select("line_text"), [("\N{NO-BREAK SPACE}",), ("no separator",)]
    )


def test_archives_load_into_single_shot_table(spark, data_dir):
    assert_same_rows(
        ingest.archives_to_shot_table(spark, data_dir), plain.archived_shots(data_dir)
    )


def test_shot_table_load_is_idempotent_and_records_quarantine_reasons(
    spark, lakes, tmp_path
):
    first_run_rows = collect_rows(
        ingest.archives_to_shot_table(spark, lakes["awkward"], tmp_path)
    )
    assert_same_rows(
        ingest.archives_to_shot_table(spark, lakes["awkward"], tmp_path), first_run_rows
    )
    reason_counts = count_quarantine_reasons(spark, tmp_path, "archived_shots")
    expected = {
        "corrupt": 6,
        "no_member": 1,
        "not_found": 2,
        "header lacks SHOT_TYPE": 1,
        "no records": 1,
    }
    assert {reason: reason_counts[reason] for reason in expected} == expected
    assert reason_counts["no number in loc_x"] == 6


def test_event_archives_parse_into_typed_rows(spark, data_dir):
    metadata_by_name = {
        f"{dataset}{'_po' * playoffs}_{season}": (dataset, season, playoffs)
        for dataset, season, playoffs in product(
            ingest.EVENT_SCHEMAS, range(1996, 2025), [False, True]
        )
    }
    expected = [
        (
            source,
            *metadata_by_name[name],
            plain.number(record.get("GAME_ID"), 64, "(-?[0-9]+)"),
            plain.number(record.get("EVENT_NO"), 32, "(-?[0-9]+)"),
            record.get("DESCRIPTION"),
        )
        for source, name, _, _, member in plain.listed_archives(
            data_dir, metadata_by_name
        )
        for record in plain.csv_records((member or b"").decode())
    ]
    assert_same_rows(ingest.archives_to_event_tables(spark, data_dir), expected)


def test_writes_one_table_per_dataset_with_custom_schema(spark, tmp_path):
    members = {
        "datanba_2020": "CLOCK,NAME,RECORD\n1.5,Ann,3-1\n",
        "pbpstats_2020": "DAY\n2020-01-31\nnever\n",
    }
    archives = [
        (name, datetime(2025, 1, 1), make_archive({f"{name}.csv": text}))
        for name, text in members.items()
    ]
    lines = [
        (1, line_no, f"{name}={name}")
        for line_no, name in enumerate([*members, "pbpstats_2021"])
    ]
    data_dir = write_lake(
        tmp_path / "in", manifest_lines=lines, season_archives=archives
    )
    schemas = {
        "datanba": "clock double, name string, record string",
        "pbpstats": "day date",
    }

    events = ingest.archives_to_event_tables(spark, data_dir, tmp_path, schemas)

    assert_same_rows(
        events.selectExpr("clock", "name", "record", "string(day)"),
        [
            (1.5, "Ann", "3-1", None),
            (None, None, None, "2020-01-31"),
            (None, None, None, None),
        ],
    )
    store = Store(spark, tmp_path)
    assert "day" not in store.table("events/datanba").read().columns
    assert collect_rows(
        store.report("unreadable_event_archives").read().select("archive_url", "reason")
    ) == [("pbpstats_2021", "not_found")]


def test_season_files_are_unioned_reported_and_quarantined(spark, data_dir, tmp_path):
    files = plain.season_files(data_dir)
    valid_rows = [
        (file["file_id"], *row)
        for file in files
        for _, row in plain.parse_valid_shots(file["body"], file["season"])
    ]
    assert_same_rows(ingest.load_season_files(spark, data_dir, tmp_path), valid_rows)

    parsed_files = [
        (file["file_id"], plain.csv_rows(file["body"]) or [[]]) for file in files
    ]
    store = Store(spark, tmp_path)
    assert_same_rows(
        store.report("file_loads")
        .read()
        .select("file_id", "column_count", "row_count"),
        [(file_id, len(rows[0]), len(rows) - 1) for file_id, rows in parsed_files],
    )
    rejected = quarantined(store.table("delivered_shots").read()).filter(
        "raw_record IS NOT NULL"
    )
    assert rejected.count() + len(valid_rows) == sum(
        len(rows) - 1 for _, rows in parsed_files
    )


def test_chunking_large_bodies_preserves_records_and_numbering(
    spark, lakes, monkeypatch
):
    files = make_df(
        spark, read_table_records(lakes["awkward"], "season_files"), "season_files"
    )
    unchunked_rows = collect_rows(delivered_shots(files))
    monkeypatch.setattr(csv_bodies, "LONG_BODY_BYTES", 0)
    monkeypatch.setattr(csv_bodies, "CHUNK_RECORDS", 2)
    assert csv_bodies.split_into_chunks(files).count() > 1.5 * files.count()
    assert_same_rows(delivered_shots(files), unchunked_rows)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.archives_to_shot_table, "season_archives"),
        (ingest.archives_to_event_tables, "manifest_lines"),
        (ingest.load_season_files, "season_files"),
        (ingest.load_hustle_responses, "hustle_responses"),
    ],
)
def test_rerun_loads_only_if_the_input_has_changed(spark, lakes, tmp_path, job, table):
    tables = {name: read_table_records(lakes["awkward"], name) for name in SCHEMAS}
    output_dir = tmp_path / "out"
    data_dir = write_lake(tmp_path, **tables | {table: []})
    assert job(spark, data_dir, output_dir).isEmpty()
    land(data_dir, table, tables[table])
    loaded_rows = collect_rows(job(spark, data_dir, output_dir))
    mtimes = get_file_mtimes(output_dir)
    assert_same_rows(job(spark, data_dir, output_dir), loaded_rows)
    assert loaded_rows and get_file_mtimes(output_dir) == mtimes


def test_profile_describes_every_file(spark, data_dir):
    expected = []
    for file in read_table_records(data_dir, "season_files"):
        header, *rows = plain.csv_rows(file["body"]) or [[]]
        season = plain.number(file["file_name"], 32, r"shotdetail_([0-9]{4})\.csv")
        missing_columns = ",".join(
            name for name in [*plain.NUMBER_BITS, "SHOT_TYPE"] if name not in header
        )
        ragged_row_count = sum(len(row) != len(header) for row in rows)
        expected.append(
            (
                file["file_id"],
                season,
                len(header),
                len(rows),
                ragged_row_count,
                missing_columns,
            )
        )
    assert_same_rows(ingest.profile_season_files(spark, data_dir), expected)


def test_counts_use_latest_valid_response(spark, data_dir):
    assert_same_rows(
        ingest.load_hustle_responses(spark, data_dir), plain.reply_counts(data_dir)
    )


def make_response_json(count: int, parameters: str = "{}", name: str = '"Ann"') -> str:
    result_set = f'"headers": ["PLAYER_ID", "NAME", "CONTESTED_SHOTS_3PT"], "rowSet": [[1, {name}, {count}]]'
    return f'{{"parameters": {parameters}, "resultSets": [{{{result_set}}}]}}'


# Synthetic responses. Each arrives after a valid response with a count of 5.
NEWER_RESPONSES = {
    "repeated key": (
        lambda: make_response_json(9, '{"a": 1, "a": 2}', '{"b": 1, "b": 2}'),
        9,
    ),
    "escapes": (
        lambda: make_response_json(9, name=json.dumps("O'Neil \"\\")).replace(
            "R_ID", "R\\u005fID"
        ),
        9,
    ),
    "string of 21 MB": (lambda: make_response_json(9, name=f'"{"x" * 21_000_000}"'), 9),
    "reply of 136 MB": (
        lambda: make_response_json(9, "[" + f'"{"x" * 1000}",' * 136_000 + "0]"),
        9,
    ),
    "trailing value": (lambda: make_response_json(9) + ',"end of reply"', 5),
    "trailing bracket": (lambda: make_response_json(9) + "] and more", 5),
    "single quotes": (lambda: make_response_json(9, name="'Ann'"), 5),
    "bad escape": (lambda: make_response_json(9, name=r'"A\"\qnn"'), 5),
    "not a number": (lambda: make_response_json(9, "NaN"), 5),
    "forged end": (lambda: make_response_json(9) + ',{"?":true}]} and more', 5),
    "later result of another shape": (lambda: make_response_json(9)[:-2] + ", 7]}", 9),
    "line break in a string": (lambda: make_response_json(9, name='"A\nnn"'), 5),
}


@pytest.mark.parametrize("kind", NEWER_RESPONSES)
def test_accepts_valid_json_and_rejects_malformed_json(spark, tmp_path, kind):
    make_newer_response, expected_count = NEWER_RESPONSES[kind]
    bodies = enumerate([make_response_json(5), make_newer_response()], start=1)
    responses = [
        (day, 1, "player", "2014-15", datetime(2025, 1, day), body)
        for day, body in bodies
    ]
    land(tmp_path, "hustle_responses", responses)
    counts = accepted(
        reply_counts(Lake(spark, str(tmp_path)).table("hustle_responses"))
    )
    assert collect_rows(counts.select("x_id", "contested_shots_3pt")) == [
        (1, expected_count)
    ]


def test_fuzzed_responses_match_stdlib_parser(spark, tmp_path):
    # The corruption is synthetic.
    rng = random.Random(0)
    tokens = [*"{}[],:\"'\\ 0-.e\n", "", "null", "[]", '"rowSet":[[2]],', "{},"]
    bodies = []
    for _ in range(3000):
        body = make_response_json(9, '{"Season": "2014-15", "x": [1.5, {}]}')
        for i in rng.choices(range(len(body) + 1), k=rng.randint(1, 2)):
            body = body[:i] + rng.choice(tokens) + body[i + rng.randrange(2) :]
        bodies.append(body)
    responses = [
        (i, i, "player", "2014-15", datetime(2025, 1, 1), body)
        for i, body in enumerate(bodies)
    ]
    land(tmp_path, "hustle_responses", responses)
    assert_same_rows(
        ingest.load_hustle_responses(spark, str(tmp_path)),
        plain.reply_counts(str(tmp_path)),
    )


def test_quarantines_invalid_responses_and_reports_row_counts(spark, lakes, tmp_path):
    ingest.load_hustle_responses(spark, lakes["awkward"], tmp_path)
    assert count_quarantine_reasons(spark, tmp_path, "reply_counts") == {
        "not valid JSON": 4,
        "no result set": 4,
        "headers lack PLAYER_ID": 1,
        "headers lack CONTESTED_SHOTS_3PT": 1,
        "not a requested season": 4,
        "unknown feed": 1,
    }
    assert_same_rows(
        Store(spark, tmp_path).report("reply_rows").read(),
        [
            ("player", 2014, 12),
            ("team", 2014, 4),
            ("player", 2019, 1),
            ("team", 2019, 1),
        ],
    )


def test_cold_build_reconciles_within_each_source(spark, data_dir):
    totals = defaultdict(Counter)
    for (
        source,
        _,
        _,
        made,
        attempted,
        player,
        team,
        season,
        shot_type,
    ) in plain.archived_shots(data_dir):
        if shot_type == "3PT Field Goal":
            totals[source, "player", player, season].update(
                made=made, attempted=attempted
            )
            totals[source, "team", team, season].update(made=made, attempted=attempted)
    names = {
        row["id"]: row["full_name"]
        for table in ("teams", "players")
        for row in read_table_records(data_dir, table)
    }
    expected = [
        (*key, total["made"], total["attempted"], count, names.get(key[2]))
        for *key, count in plain.reply_counts(data_dir)
        if (total := totals.get(tuple(key)))
        and count is not None
        and count <= total["attempted"]
    ]
    assert_same_rows(build.cold_build_from_sources(spark, data_dir), expected)
