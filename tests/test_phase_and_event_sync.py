"""Tests for incremental playoff and play-by-play loads, using synthetic sources and corrupt archives."""

from datetime import datetime
from itertools import count

import pytest

from shotlake import Store
from shotlake.archived import ArchivedEvents, ArchivedPhases
from shotlake.plans.ingest import archives_to_event_tables, compare_playoff_shooting
from tests.support import (
    THREE,
    make_archive,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    shot_csv,
    stopping_at,
    unreadable,
    write_lake,
)
from tests.test_playoffs import reference_comparison


def threes(*made_flags: int) -> str:
    return shot_csv(*(f"1,1,0,260,{flag},1,7,100,{THREE}" for flag in made_flags))


SHOTS = {
    "shotdetail_2020": threes(1, 0),
    "shotdetail_po_2020": threes(0),
    "wnba_shotdetail_2020": threes(1),
}
LATER_SHOTS = {
    "shotdetail_2020": threes(1, 0),
    "shotdetail_po_2020": threes(1, 1),
    "shotdetail_2021": threes(0),
}

SCHEMAS = {"datanba": "batch int", "pbpstats": "batch int, name string"}
EVENTS = {
    "datanba_2020": "BATCH,CLOCK\n1,0.5\n",
    "datanba_2021": "BATCH\n2\n",
    "pbpstats_2020": "NAME,BATCH\nAnn,3\n",
}


@pytest.fixture
def source(tmp_path):
    """Return a factory that writes a new single-source lake with one archive per member (None makes it corrupt)."""
    dir_ids = count()

    def write_source(members: dict, host: str = "here") -> str:
        manifest_lines = [
            (1, line_no, f"{name}={host}/{name}")
            for line_no, name in enumerate(members)
        ]
        archives = [
            (
                f"{host}/{name}",
                datetime(2025, 1, 1),
                make_archive({f"{name}.csv": text}) if text else b"an error page",
            )
            for name, text in members.items()
        ]
        return write_lake(
            tmp_path / f"in{next(dir_ids)}",
            manifest_lines=manifest_lines,
            season_archives=archives,
        )

    return write_source


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_comparison_updates_incrementally_without_rereading_shots(spark, source, out):
    compare_playoff_shooting(spark, source(SHOTS), out)
    with unreadable((out / "phase_shots").rglob("*.parquet")):
        data_dir = source(LATER_SHOTS, host="moved")
        assert_same_rows(
            compare_playoff_shooting(spark, data_dir, out),
            reference_comparison(data_dir),
        )
    table = ArchivedPhases(Store(spark, out))
    assert set(collect_rows(table.batches.read([1]).select("name"))) == {
        ("shotdetail_po_2020",),
        ("shotdetail_2021",),
    }

    table.compact()
    with unreadable(out.glob("phase_[st]*/00000[01]-*/**/*.parquet")):
        assert_same_rows(table.comparison(), reference_comparison(data_dir))
        assert_same_rows(
            table.records().groupBy("phase").count(), [("regular", 3), ("playoff", 2)]
        )


def test_failure_between_shots_and_totals_preserves_previous_comparison(
    spark, source, out
):
    compare_playoff_shooting(spark, initial_dir := source(SHOTS), out)
    with stopping_at("phase_totals"):
        compare_playoff_shooting(
            spark, source(SHOTS | {"shotdetail_po_2020": threes(1, 0, 0)}), out
        )
    assert_same_rows(
        ArchivedPhases(Store(spark, out)).comparison(),
        reference_comparison(initial_dir),
    )
    assert_same_rows(
        compare_playoff_shooting(spark, updated_dir := source(LATER_SHOTS), out),
        reference_comparison(updated_dir),
    )


def test_only_changed_event_archive_is_extracted(spark, source, out):
    archives_to_event_tables(
        spark,
        source(EVENTS | {"pbpstats_2021": None, "datanba_2019": None}),
        out,
        SCHEMAS,
    )
    mtimes_before = get_file_mtimes(out / "events/pbpstats")
    updated_members = EVENTS | {"pbpstats_2021": None, "datanba_2021": "BATCH\n4\n4\n"}
    events_df = archives_to_event_tables(spark, source(updated_members), out, SCHEMAS)
    assert_same_rows(
        events_df.select("batch", "name"), [(1, None), (4, None), (4, None), (3, "Ann")]
    )
    extracted_df = (
        ArchivedEvents(Store(spark, out), SCHEMAS).batches["datanba"].read([1])
    )
    assert set(collect_rows(extracted_df.select("archive_name"))) == {("datanba_2021",)}
    assert get_file_mtimes(out / "events/pbpstats") == mtimes_before

    assert_same_rows(
        archives_to_event_tables(
            spark, source(updated_members, host="moved"), out, SCHEMAS
        ),
        events_df,
    )
    report_df = Store(spark, out).report("unreadable_event_archives").read()
    assert_same_rows(
        report_df.select("archive_url", "reason"), [("moved/pbpstats_2021", "corrupt")]
    )


def test_schema_change_reloads_only_affected_dataset(spark, source, out):
    archives_to_event_tables(spark, data_dir := source(EVENTS), out, SCHEMAS)
    mtimes_before = get_file_mtimes(out / "events/pbpstats")
    schemas = SCHEMAS | {"datanba": "clock double", "cdnnba": "period int"}
    events_df = archives_to_event_tables(spark, data_dir, out, schemas).select(
        "clock", "batch", "period"
    )
    assert_same_rows(
        events_df, [(0.5, None, None), (None, None, None), (None, 3, None)]
    )
    assert get_file_mtimes(out / "events/pbpstats") == mtimes_before


def test_event_tables_commit_atomically(spark, source, out):
    rows_before = collect_rows(
        archives_to_event_tables(spark, source(EVENTS), out, SCHEMAS)
    )
    updated_dir = source({"datanba_2020": "BATCH\n5\n", "pbpstats_2020": "BATCH\n6\n"})
    with stopping_at("events/pbpstats"):
        archives_to_event_tables(spark, updated_dir, out, SCHEMAS)
    assert_same_rows(ArchivedEvents(Store(spark, out), SCHEMAS).events(), rows_before)
    assert_same_rows(
        archives_to_event_tables(spark, updated_dir, out, SCHEMAS).select("batch"),
        [(5,), (6,)],
    )
