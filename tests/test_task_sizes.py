"""Test that sorts and aggregations stay near the target rows per task, and that the target does not affect results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shotlake import Lake, Store
from shotlake.jobs import JOBS
from shotlake.operators.charts import SelectionData
from shotlake.reports import PublishedReports
from shotlake.sources.buckets import BucketedTable
from shotlake.sources.formats import write_table
from shotlake.streaming.runner import TriggerConfig, StreamJob
from tests import support

TASK_ROWS = 500


@pytest.fixture
def league(tmp_path, monkeypatch) -> str:
    """Write a lake with one shot file: 10 * TASK_ROWS shots by 500 players, plus 2,000 duplicates of another shot."""
    monkeypatch.setattr("shotlake.operators.grouping.TASK_ROWS", TASK_ROWS)
    shots = [
        support.make_shot(
            event_id,
            player_id=1000 + event_id // 10,
            loc_x=event_id % 10 * 20,
            shot_made_flag=int(event_id % 7 > 0),
        )
        for event_id in range(5000)
    ]
    duplicates = [
        support.make_shot(-1, player_id=1000, shot_made_flag=i % 2) for i in range(2000)
    ]
    players = [(player_id, f"Player {player_id}") for player_id in range(1000, 1500)]
    return support.write_lake(
        tmp_path / "in",
        shot_detail=shots + duplicates,
        players=players,
        teams=[(100, "Team")],
    )


def max_rows_per_file(directory: Path) -> int:
    return max(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_selection_maps_are_distributed_across_tasks(spark, league, tmp_path):
    summary_df = JOBS["publish_selection_reports"](spark, league, tmp_path)
    support.assert_matches_sql(
        summary_df, league, support.get_job_sql("publish_selection_reports")
    )
    assert max_rows_per_file(tmp_path / "selections/cells") < 2 * TASK_ROWS


def test_maps_from_landed_files_are_distributed_across_tasks(spark, league, tmp_path):
    changes_df = JOBS["republish_changed_selections"](spark, league, tmp_path).filter(
        "kind = 'player'"
    )
    support.assert_same_rows(
        changes_df.groupBy("action").sum("changed_cells", "mapped_shots"),
        [("added", 5000, 7000)],
    )
    assert max_rows_per_file(tmp_path / "totals/cells") < 2 * TASK_ROWS
    assert max_rows_per_file(tmp_path / "published/cells") < 2 * TASK_ROWS


def test_full_build_sorts_shots_in_small_range_partitions(spark, league, tmp_path):
    totals_df = JOBS["build_all_tables"](spark, league, tmp_path)
    support.assert_matches_sql(
        totals_df, league, support.get_job_sql("build_all_tables")
    )
    assert max_rows_per_file(tmp_path / "shots_loc") < 2 * TASK_ROWS


def test_locations_are_sorted_in_small_range_partitions_despite_duplicates(
    spark, league, tmp_path
):
    result_df = JOBS["build_shot_locations"](spark, league, tmp_path)
    support.assert_matches_sql(
        result_df, league, support.get_job_sql("build_shot_locations")
    )
    assert max_rows_per_file(tmp_path / "shots_loc") < 2 * TASK_ROWS


def test_resumed_build_sorts_shots_in_small_range_partitions(spark, league, tmp_path):
    with support.stopping_at("shots_loc"):
        JOBS["build_all_tables"](spark, league, tmp_path)
    totals_df = JOBS["build_all_tables"](spark, league, tmp_path)
    support.assert_matches_sql(
        totals_df, league, support.get_job_sql("build_all_tables")
    )
    assert max_rows_per_file(tmp_path / "shots_loc/000000-1-full") < 2 * TASK_ROWS


def test_resumed_build_does_not_broadcast_large_totals_from_small_files(
    spark, league, tmp_path, monkeypatch
):
    monkeypatch.setattr("shotlake.session.MAX_BROADCAST_BYTES", 1000)
    hustle_rows = [
        {"player_id": player_id, "season": 2015, "contested_shots_3pt": 3}
        for player_id in range(1000, 1500)
    ]
    support.land(league, "hustle_player", hustle_rows)
    with support.stopping_at("summary"):
        JOBS["build_all_tables"](spark, league, tmp_path)
    plans = {}

    def capture_plan_and_write(df, path, *args):
        plans[Path(path).parent.name] = support.get_executed_plan(df)
        write_table(df, path, *args)

    monkeypatch.setattr("shotlake.sources.tables.write_table", capture_plan_and_write)
    totals_df = JOBS["build_all_tables"](spark, league, tmp_path)
    support.assert_matches_sql(
        totals_df, league, support.get_job_sql("build_all_tables")
    )
    assert "Broadcast" not in plans["shots_contested"] + plans["players"]


def test_stream_writes_rows_to_partition_directories_while_reading(spark, tmp_path):
    shots = [
        support.make_shot(event_id, season=2014 + event_id % 2)
        for event_id in range(100)
    ]
    job = StreamJob(
        spark,
        support.write_lake(tmp_path / "in", shot_detail=shots),
        tmp_path,
        TriggerConfig(),
    )
    event_expr = (
        "if(game_event_id < 99, game_event_id, raise_error('the last row')) AS event"
    )
    job.append(
        "live", job.read("shot_detail").selectExpr("season", event_expr), ["season"]
    )
    with pytest.raises(Exception, match="the last row"):
        job.run()
    assert {partition_dir.name for partition_dir in tmp_path.glob("live/season=*")} == {
        "season=2014",
        "season=2015",
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_maps_published_from_full_tables_are_distributed_across_tasks(
    spark, league, tmp_path
):
    changes_df = PublishedReports(Store(spark, tmp_path)).publish(
        Lake(spark, league).chart_tables()
    )
    support.assert_same_rows(
        changes_df.filter("kind = 'player'").groupBy("action").sum("changed_cells"),
        [("added", 5000)],
    )
    assert max_rows_per_file(tmp_path / "published/cells") < 2 * TASK_ROWS


def max_rows_per_partition(df) -> int:
    return max(
        row_count
        for _, row_count in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )


def test_stored_maps_are_not_sorted_when_selections_exceed_broadcast_threshold(
    spark, league, tmp_path, monkeypatch
):
    monkeypatch.setattr("shotlake.session.MAX_BROADCAST_BYTES", 1000)
    changes_df = JOBS["republish_changed_selections"](spark, league, tmp_path).filter(
        "kind = 'player'"
    )
    support.assert_same_rows(
        changes_df.groupBy("action").sum("changed_cells", "mapped_shots"),
        [("added", 5000, 7000)],
    )
    reports = PublishedReports(Store(spark, tmp_path))
    assert "Sort" not in support.get_executed_plan(reports.read().cells)
    assert "Sort" not in support.get_executed_plan(
        reports.totals.cells({0}, reports.catalogue.read())
    )


def test_filtering_pairs_avoids_skew_when_selections_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("shotlake.session.MAX_BROADCAST_BYTES", 1000)
    selection_expr = "stack(3, 'player', id, 'season', 2015 + id % 2, 'all', NULL) AS (kind, selected_id)"
    pairs_df = spark.range(2000, numPartitions=10).selectExpr(
        selection_expr, "id AS x_id"
    )
    keys = {
        ("all", None),
        ("season", 2015),
        *(("player", player_id) for player_id in range(100)),
    }
    selections_df = support.make_df(spark, keys, "kind string, selected_id bigint")
    filtered_df = (
        SelectionData(selections_df, pairs_df, pairs_df.limit(0))
        .narrowed(selections_df)
        .pairs
    )
    support.assert_same_rows(
        filtered_df,
        [pair for pair in support.collect_rows(pairs_df) if pair[:2] in keys],
    )
    assert max_rows_per_partition(filtered_df) < 2 * TASK_ROWS


def test_player_maps_are_distributed_across_tasks(spark, league):
    maps_df = JOBS["hex_accuracy_by_player"](spark, league)
    support.assert_matches_sql(
        maps_df, league, support.get_job_sql("hex_accuracy_by_player")
    )
    assert max_rows_per_partition(maps_df) < 2 * TASK_ROWS


def test_hot_zone_connected_components_are_computed_in_small_partitions(
    spark, league, monkeypatch
):
    tile_dfs = []
    monkeypatch.setattr(
        "shotlake.operators.regions.checkpoint", lambda df: tile_dfs.append(df) or df
    )
    regions_df = JOBS["hot_zone_regions"](spark, league)
    support.assert_matches_sql(
        regions_df, league, support.get_job_sql("hot_zone_regions")
    )
    assert (
        max_rows_per_partition(tile_dfs[0].selectExpr("explode(cell)")) < 2 * TASK_ROWS
    )


@pytest.mark.parametrize(
    "stray_spots", [(), range(450, 490, 4)], ids=["on_court", "across_tiles"]
)
def test_hot_zone_aggregation_reuses_connected_component_partitioning(
    spark, league, stray_spots
):
    support.land(
        league,
        "shot_detail",
        [support.make_shot(-x, player_id=1001, loc_x=x) for x in stray_spots],
    )
    regions_df = JOBS["hot_zone_regions"](spark, league)
    support.assert_matches_sql(
        regions_df, league, support.get_job_sql("hot_zone_regions")
    )
    assert max_rows_per_partition(regions_df) < 2 * TASK_ROWS


def test_version_deduplication_is_distributed_and_partially_aggregates_before_shuffle(
    spark, league
):
    latest_df = JOBS["latest_shot_versions"](spark, league)
    support.assert_matches_sql(
        latest_df, league, support.get_job_sql("latest_shot_versions")
    )
    assert max_rows_per_partition(latest_df) < 2 * TASK_ROWS
    assert (
        "partial_max" in support.get_executed_plan(latest_df).rpartition("Exchange")[2]
    )


def test_large_correction_batch_is_distributed_across_tasks(spark, league, monkeypatch):
    original_upsert = BucketedTable.upsert
    max_partition_sizes = []

    def measure_and_upsert(table, changes_df, batch_id):
        max_partition_sizes.append(max_rows_per_partition(changes_df))
        original_upsert(table, changes_df, batch_id)

    monkeypatch.setattr(BucketedTable, "upsert", measure_and_upsert)
    totals_df = JOBS["stream_corrected_totals"](spark, league)
    support.assert_matches_sql(
        totals_df, league, support.get_job_sql("stream_corrected_totals")
    )
    assert max(max_partition_sizes) < 2 * TASK_ROWS
