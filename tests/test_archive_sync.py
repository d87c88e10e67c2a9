"""Tests for incremental archive sync. The sources and their corrupt archives are synthetic."""

from datetime import datetime
from itertools import count

import pytest

from shotlake import Store
from shotlake.archived import ArchivedShots
from shotlake.operators.screening import quarantined
from shotlake.plans import ingest
from tests import plain_readers as plain
from tests.support import (
    make_archive,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    shot_csv,
    stopping_at,
    unreadable,
    write_lake,
)


def season(year: int, *made_flags: int | str) -> bytes:
    return make_archive(
        {
            f"shotdetail_{year}.csv": shot_csv(
                *(f"1,1,0,0,{flag},1,7,100,a" for flag in made_flags)
            )
        }
    )


INITIAL_ARCHIVES = {
    (1, 2014): ("a", season(2014, 1, 1, "n/a")),
    (1, 2015): ("b", season(2015, 1, 0)),
    (1, 2016): ("c", season(2016, 0)),
    (1, 2017): ("d", b"an error page"),
    (1, 2018): ("e", None),
    (2, 2014): ("a", season(2014, 1, 1, "n/a")),
}
UPDATED_ARCHIVES = {
    (1, 2014): ("moved", INITIAL_ARCHIVES[1, 2014][1]),
    (1, 2015): ("b", season(2015, 1, 1, 1)),
    (1, 2017): ("d", season(2017, 0)),
    (1, 2018): ("e", season(2018, 1)),
    (2, 2014): ("a", None),
}


@pytest.fixture
def sources(tmp_path):
    """Return a factory that writes a new data directory from a ``{(source_id, season): (url, payload)}`` mapping."""
    dir_counter = count()

    def write_sources(archives: dict) -> str:
        manifest_rows = [
            (source_id, year, f"shotdetail_{year}={url}")
            for (source_id, year), (url, _) in archives.items()
        ]
        archive_rows = [
            (url, datetime(2025, 1, 1), payload)
            for url, payload in dict(archives.values()).items()
        ]
        return write_lake(
            tmp_path / f"in{next(dir_counter)}",
            manifest_lines=manifest_rows,
            season_archives=archive_rows,
        )

    return write_sources


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out [é]"


def sync(spark, data_dir: str, output_dir) -> dict:
    changes_df = ingest.sync_changed_archives(spark, data_dir, output_dir).drop(
        "name", "old_sha256", "new_sha256"
    )
    assert_same_rows(
        ArchivedShots(Store(spark, output_dir)).shots(), plain.archived_shots(data_dir)
    )
    return {row[:2]: row[2:] for row in collect_rows(changes_df)}


def unpacked(spark, output_dir, batch_id: int) -> set[tuple]:
    return set(
        collect_rows(
            ArchivedShots(Store(spark, output_dir))
            .batches.read([batch_id])
            .select("source_id", "season")
        )
    )


def test_sync_detects_changes_by_content_and_skips_unchanged_archives(
    spark, sources, out, many_partitions
):
    assert {
        action for action, *_ in sync(spark, sources(INITIAL_ARCHIVES), out).values()
    } == {"added"}
    mtimes_before = get_file_mtimes(out)
    assert sync(spark, sources(UPDATED_ARCHIVES), out) == {
        (1, 2014): ("kept", 2, 2, 2),
        (1, 2015): ("replaced", 2, 3, 3),
        (1, 2016): ("removed", 1, 0, 0),
        (1, 2017): ("replaced", 0, 1, 0),
        (1, 2018): ("added", 0, 1, 1),
        (2, 2014): ("removed", 2, 0, 0),
    }
    assert mtimes_before.items() <= get_file_mtimes(out).items() and (
        1,
        2014,
    ) not in unpacked(spark, out, 1)
    quarantined_df = quarantined(ArchivedShots(Store(spark, out)).records()).select(
        "source_id", "season", "reason"
    )
    assert_same_rows(
        quarantined_df, [(1, 2014, "no number in shot_made_flag"), (2, 2014, "corrupt")]
    )


def test_sync_extracts_only_new_archives_and_is_idempotent(
    spark, sources, out, monkeypatch
):
    sync(spark, sources(INITIAL_ARCHIVES), out)
    extended_archives = INITIAL_ARCHIVES | {(3, 2020): ("f", season(2020, 1))}
    sync(spark, data_dir := sources(extended_archives), out)
    assert unpacked(spark, out, 1) == {(3, 2020)}

    mtimes_before = get_file_mtimes(out)
    monkeypatch.setattr(
        "shotlake.sources.archives.csv_chunks",
        lambda files: pytest.fail("unpacked again"),
    )
    assert {action for action, *_ in sync(spark, data_dir, out).values()} == {
        "kept"
    } and get_file_mtimes(out) == mtimes_before
    assert {
        action for action, *_ in sync(spark, sources(extended_archives), out).values()
    } == {"kept"}
    assert {action for action, *_ in sync(spark, sources({}), out).values()} == {
        "removed"
    }


def test_sync_after_compaction_does_not_read_superseded_batches(spark, sources, out):
    for archives in INITIAL_ARCHIVES, UPDATED_ARCHIVES:
        ingest.sync_changed_archives(spark, data_dir := sources(archives), out)
    (table := ArchivedShots(Store(spark, out))).compact()
    with unreadable((out / "archived_shots").glob("00000[01]-*/*/*.parquet")):
        assert {action for action, *_ in sync(spark, data_dir, out).values()} == {
            "kept"
        }
        assert sync(spark, sources(INITIAL_ARCHIVES), out)[1, 2014] == ("kept", 2, 2, 2)
    assert table.batches.numbers() == [0, 1, 2, 3]


@pytest.mark.parametrize("table", ["archived_shots", "archive_ledger"])
def test_failed_sync_preserves_existing_shots_and_retry_loads_latest_archives(
    spark, sources, out, table
):
    sync(spark, initial_dir := sources(INITIAL_ARCHIVES), out)
    with stopping_at(table):
        ingest.sync_changed_archives(spark, sources(UPDATED_ARCHIVES), out)
    assert_same_rows(
        ArchivedShots(Store(spark, out)).shots(), plain.archived_shots(initial_dir)
    )
    assert sync(
        spark, sources(UPDATED_ARCHIVES | {(1, 2015): ("b", season(2015, 0))}), out
    )[1, 2015] == ("replaced", 2, 1, 0)


@pytest.mark.parametrize(
    ("job", "subfolder"),
    [
        (ingest.ingest_season_archives, "csv"),
        (ingest.mirror_season_archives, "archives"),
    ],
)
def test_rewrites_files_only_for_changed_archives(spark, sources, out, job, subfolder):
    job(spark, sources(INITIAL_ARCHIVES), out)
    mtimes_before = get_file_mtimes(out / subfolder)
    data_dir = sources(
        INITIAL_ARCHIVES
        | {key: UPDATED_ARCHIVES[key] for key in [(1, 2014), (1, 2015), (1, 2018)]}
    )
    assert_same_rows(job(spark, data_dir, out), job(spark, data_dir))
    rewritten = {
        name.partition(".")[0]
        for name, _ in get_file_mtimes(out / subfolder).items() - mtimes_before.items()
    }
    assert rewritten == {"source_id=1/shotdetail_2015", "source_id=1/shotdetail_2018"}
