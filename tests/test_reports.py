"""Tests for incremental report publishing and the scatter axes shared by all selections."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from shotlake import Lake, Store
from shotlake.landed_totals import IncrementalTotals
from shotlake.operators.charts import AXIS_COLUMNS, Charts, build_all_selection_charts
from shotlake.operators.selections import Selection, aggregate_cells_by_selection
from shotlake.plans import publish
from shotlake.reports import PublishedReports
from tests import small_league
from tests.support import (
    TWO,
    assert_same_rows,
    get_file_mtimes,
    land,
    collect_rows,
    make_shot,
    stopping_at,
    unreadable,
)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, small_league.write_league_tables(tmp_path / "data"))


@pytest.fixture
def reports(lake, tmp_path) -> PublishedReports:
    published = PublishedReports(Store(lake.spark, tmp_path / "out"))
    assert {row.action for row in published.publish(lake.chart_tables()).collect()} == {
        "added"
    }
    return published


def land_a_new_season(lake: Lake) -> None:
    """Append player 6's first made three (for team 200), raising the accuracy axis maximum from 2/3 to 1."""
    land(
        lake.data_dir,
        "shot_detail",
        [make_shot(99, season=2016, player_id=6, team_id=200)],
    )
    hustle_record = {
        "player_id": 6,
        "season": 2016,
        "contested_shots_3pt": 1,
        "fetched_at": datetime(2017, 4, 15),
    }
    land(lake.data_dir, "hustle_player", [hustle_record])


def collect_changed_entries(changes_df) -> dict[tuple, tuple]:
    return {
        row[:2]: row[2:] for row in collect_rows(changes_df.filter("action != 'kept'"))
    }


def assert_same_charts(actual: Charts, expected) -> None:
    for actual_chart, expected_chart in zip(actual, expected, strict=True):
        assert_same_rows(actual_chart, expected_chart)


def test_only_changed_selections_are_rewritten(lake, reports, tmp_path):
    output_dir = tmp_path / "out"
    mtimes_before = get_file_mtimes(tmp_path / "out")
    land_a_new_season(lake)
    changes = collect_changed_entries(
        publish.republish_changed_selections(lake.spark, lake.data_dir, output_dir)
    )
    assert changes == {
        ("all", None): ("rewritten", 1, 1, 7, 12),
        ("team", 200): ("rewritten", 0, 1, 0, 6),
        ("season", 2016): ("added", 1, 1, 1, 1),
        ("player", 6): ("added", 1, 1, 1, 1),
    }
    mtimes_after = get_file_mtimes(output_dir)
    assert mtimes_before.items() <= mtimes_after.items()
    for table in reports.editions.values():
        assert {
            *collect_rows(table.read([1]).select("kind", "selected_id"))
        } <= changes.keys()
    assert_same_charts(
        reports.read(), build_all_selection_charts(lake.chart_tables(), with_all=True)
    )

    unchanged_charts = reports.read(Selection("player", 2))
    assert_same_rows(
        unchanged_charts.fit.select("points", *AXIS_COLUMNS), [(1, 1.0, 1.0)]
    )
    assert all(
        "/000000-" in file
        for file in unchanged_charts.cells.inputFiles()
        if "/cells/" in file
    )

    assert not collect_changed_entries(reports.publish(lake.chart_tables()))
    assert get_file_mtimes(output_dir) == mtimes_after


@pytest.mark.parametrize("table", ["cells", "catalogue"])
def test_failed_publish_preserves_reports_and_retry_uses_latest_data(
    lake, reports, table
):
    previous_charts = [collect_rows(chart) for chart in reports.read()]
    land_a_new_season(lake)
    with stopping_at(f"published/{table}"):
        reports.publish(lake.chart_tables())
    assert_same_charts(reports.read(), previous_charts)

    land(
        lake.data_dir,
        "shot_detail",
        [make_shot(100, season=2016, player_id=6, shot_made_flag=0)],
    )
    reports.publish(lake.chart_tables())
    assert_same_charts(
        reports.read(), build_all_selection_charts(lake.chart_tables(), with_all=True)
    )


def shot_files(lake: Lake) -> set[Path]:
    return set(Path(lake.data_dir, "shot_detail.parquet").iterdir())


def test_republish_reads_only_new_shot_files(spark, tmp_path):
    lake = Lake(spark, small_league.write_league_tables(tmp_path / "data [é] 5%"))
    output_dir = tmp_path / "out"
    publish.republish_changed_selections(spark, lake.data_dir, output_dir)
    with unreadable(shot_files(lake)):
        land_a_new_season(lake)
        assert collect_changed_entries(
            publish.republish_changed_selections(spark, lake.data_dir, output_dir)
        ) == {
            ("all", None): ("rewritten", 1, 1, 7, 12),
            ("team", 200): ("rewritten", 0, 1, 0, 6),
            ("season", 2016): ("added", 1, 1, 1, 1),
            ("player", 6): ("added", 1, 1, 1, 1),
        }
    reports = PublishedReports(Store(spark, output_dir))
    mtimes_before = get_file_mtimes(output_dir)
    assert_same_charts(
        reports.read(), build_all_selection_charts(lake.chart_tables(), with_all=True)
    )
    with unreadable(shot_files(lake)):
        assert (
            not collect_changed_entries(reports.follow(lake))
            and get_file_mtimes(output_dir) == mtimes_before
        )


def test_first_three_pointer_backfills_player_cells_after_failures(lake, tmp_path):
    reports = PublishedReports(Store(lake.spark, tmp_path / "out"))
    land(
        lake.data_dir,
        "shot_detail",
        [make_shot(98, player_id=6, loc_y=50, shot_type=TWO)],
    )
    reports.follow(lake)
    land_a_new_season(lake)
    with stopping_at("published/catalogue"):
        reports.follow(lake)
    land(lake.data_dir, "shot_detail", [make_shot(100, loc_x=90, shot_type=TWO)])
    with stopping_at("totals/files"):
        reports.follow(lake)
    assert collect_changed_entries(reports.follow(lake))["player", 6] == ("added", 1, 2)
    assert_same_charts(
        reports.read(), build_all_selection_charts(lake.chart_tables(), with_all=True)
    )


def test_totals_track_rewritten_and_deleted_files_across_compaction(lake, tmp_path):
    totals = IncrementalTotals(Store(lake.spark, tmp_path / "out"), compact_after=2)
    initial_files = shot_files(lake)

    def refresh_and_verify(unchanged_files: set[Path], batch_ids: set[int]) -> None:
        with unreadable(unchanged_files):
            totals.refresh(lake)
        assert totals.batches() == batch_ids
        assert_same_rows(totals.summary(batch_ids), lake.summary())
        assert_same_rows(
            totals.cells(batch_ids, totals.selections_in(batch_ids)),
            aggregate_cells_by_selection(lake.shots(), True),
        )

    totals.refresh(lake)
    for batch_ids in {0, 1}, {0, 1, 2}, {0, 3}:
        existing_files = shot_files(lake)
        land(
            lake.data_dir,
            "shot_detail",
            [make_shot(), make_shot(player_id=max(batch_ids) + 50)],
        )
        refresh_and_verify(existing_files, batch_ids)
    rewritten_file, deleted_file, _ = shot_files(lake) - initial_files
    pq.write_table(pq.read_table(rewritten_file)[:1], rewritten_file)
    deleted_file.unlink()
    refresh_and_verify(initial_files, {0, 4})


def test_player_renames_and_deletes_propagate_to_reports(
    lake, reports, many_partitions
):
    tables = lake.chart_tables()
    updated_name = when(col("id") == 2, "Bo Luca").otherwise(col("full_name"))
    tables = replace(
        tables,
        players=tables.players.filter("id != 3").withColumn("full_name", updated_name),
    )
    assert collect_changed_entries(
        reports.with_sizes(reports.publish(tables)).drop("points")
    ) == {
        ("all", None): ("rewritten", 0, 0, 11),
        ("season", 2015): ("rewritten", 0, 0, 6),
        ("player", 2): ("rewritten", 0, 0, 3),
        ("player", 3): ("removed", 0, 1, 0),
    }
    assert_same_charts(
        reports.read(), build_all_selection_charts(tables, with_all=True)
    )
    assert reports.read(Selection("player", 3)).cells.isEmpty()


def test_selections_without_points_use_shared_axes(lake, tmp_path):
    store = Store(lake.spark, tmp_path / "out")
    points_df = publish.selection_scatter_charts(
        lake.spark, lake.data_dir, store.folder
    )
    assert publish.selection_scatter_charts(
        lake.spark, lake.data_dir, store.folder, token="3"
    ).isEmpty()

    columns = ["kind", "selected_id", "x_id", "full_name"]
    assert_same_rows(
        store.table("scatter/selections/points").read().select(columns),
        points_df.select(columns),
    )
    all_fits_df, player_fit_df = (
        store.table(f"scatter/{folder}/fit").read()
        for folder in ("selections", "selection_player_3")
    )
    assert_same_rows(all_fits_df.select(*AXIS_COLUMNS), [(1.0, 2 / 3)] * 9)
    assert_same_rows(
        all_fits_df.filter("kind = 'all'").select("points", "slope"), [(6, 21 / 29)]
    )
    assert_same_rows(
        player_fit_df.select("points", "slope", *AXIS_COLUMNS), [(0, None, 1.0, 2 / 3)]
    )
    assert_same_rows(all_fits_df.filter("selected_id = 3"), player_fit_df)
