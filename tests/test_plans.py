"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from datetime import datetime

import pytest

from shotlake import Lake, Store
from shotlake.jobs import JOBS
from shotlake.operators.selections import Selection, cross_filter
from shotlake.plans import build, ingest, publish
from shotlake.session import broadcast_if_small
from shotlake.sources.deliveries import delivered_shots
from shotlake.sources.hustle_replies import reply_counts
from shotlake.warehouse import Warehouse
from tests.support import (
    get_executed_plan,
    query_views,
    collect_rows,
    make_shot,
    write_lake,
)

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


def test_summary_uses_one_pruned_scan_and_one_shuffle(spark, lakes, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(Lake(spark, lakes["sf0.001"]).summary())
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_sum" in plan and "EqualTo(shot_type,3PT Field Goal)" in plan
    assert "action_type" not in plan


def test_reconciliation_runs_as_an_inner_join(spark, lakes):
    plan = get_executed_plan(Lake(spark, lakes["sf0.001"]).contested())
    assert "Inner" in plan and "Outer" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "season_trend",
        "efficiency_fit",
        "efficiency_points",
        "hex_accuracy",
        "hex_zoom_levels",
        "hex_smoothed_accuracy",
        "three_point_hex_shift",
        "approx_shooters_per_hex",
        "shot_totals_cube",
        "shot_quality_profile",
    ],
)
def test_view_scans_shots_once_and_runs_in_jvm(spark, lakes, name):
    plan = get_executed_plan(JOBS[name](spark, lakes["sf0.001"]))
    assert len(re.findall(r"FileScan.*shot_made_flag", plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_csv_and_json_are_parsed_in_jvm(spark, lakes):
    lake = Lake(spark, lakes["sf0.001"])
    for parsed_df in delivered_shots(lake.table("season_files")), reply_counts(
        lake.table("hustle_responses")
    ):
        plan = get_executed_plan(parsed_df)
        assert plan.count("FileScan") == 1 and not re.search("Python|Arrow", plan)


def test_csv_parsing_codegen_is_within_jit_limit(spark, lakes, settings, capsys):
    settings({"spark.sql.adaptive.enabled": "false"})
    delivered_shots(Lake(spark, lakes["sf0.001"]).table("season_files")).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_only_tables_within_size_threshold_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr("shotlake.session.MAX_BROADCAST_BYTES", 1000)

    def get_join_plan(text_bytes: int) -> str:
        lookup_df = spark.range(10).selectExpr(
            "id", f"repeat('x', {text_bytes}) AS text"
        )
        return get_executed_plan(
            spark.range(100).join(broadcast_if_small(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(1)
    assert "Broadcast" not in get_join_plan(100)


def test_selection_filters_are_pushed_down_to_shot_scan(spark, lakes, tmp_path):
    build.build_all_tables(spark, lakes["awkward"], tmp_path)
    tables = Warehouse(Store(spark, tmp_path)).chart_tables()
    season_plan = get_executed_plan(
        cross_filter(tables, Selection("season", 2015)).shots
    )
    assert re.search(r"PartitionFilters: \[[^\]]*season#", season_plan)
    assert "EqualTo(player_id,1)" in get_executed_plan(
        cross_filter(tables, Selection("player", 1)).shots
    )


def test_bloom_filters_skip_row_groups_without_matching_player(
    spark, tmp_path, settings
):
    # Simulate a large dataset: many row groups per file, each with too many distinct players for dictionary encoding.
    settings({"parquet.block.size": "16384", "parquet.dictionary.page.size": "512"})
    shots = [
        make_shot(player_id=player_id, team_id=player_id % 200)
        for player_id in range(40_000)
    ]
    locations_df = build.build_shot_locations(
        spark, write_lake(tmp_path, shot_detail=shots), tmp_path / "out"
    )

    def count_scanned_rows() -> int:
        player_df = locations_df.filter("player_id = 20123")
        assert len(player_df.collect()) == 1
        return (
            player_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    scanned_with_bloom = count_scanned_rows()
    settings({"parquet.filter.bloom.enabled": "false"})
    assert 0 < scanned_with_bloom <= 4000 and count_scanned_rows() == 40_000


def test_selection_read_uses_partition_pruning(spark, lakes, tmp_path):
    publish.export_selection_shots(spark, lakes["awkward"], tmp_path)
    player_df = publish.read_selection_shots(
        Store(spark, tmp_path), Selection("player", 100)
    )
    assert [(player_df.count(),)] == query_views(
        lakes["awkward"], "SELECT count(*) FROM mapped WHERE player_id = 100"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*folder#.*EqualTo\(selected_id,100\)",
        get_executed_plan(player_df),
    )


def test_single_player_scan_stays_bounded_as_table_grows(
    spark, tmp_path, many_partitions, settings
):
    for num_players in 200, 2000:
        settings({"spark.sql.shuffle.partitions": str(num_players // 50)})
        shots = [
            make_shot(player_id=player_id)
            for player_id in [*range(num_players), *[77] * 9]
        ]
        store = Store(spark, tmp_path / str(num_players))
        publish.export_selection_shots(
            spark, write_lake(store.path("in"), shot_detail=shots), store.folder
        )
        player_df = publish.read_selection_shots(store, Selection("player", 77))
        partitions_df = (
            store.table("selection_index")
            .read()
            .filter("kind = 'player' AND 77 BETWEEN first_id AND last_id")
        )
        scanned_df = (
            store.table("selection_shots")
            .read()
            .join(partitions_df, ["kind", "folder"])
        )
        assert (
            player_df.count() == 10
            and partitions_df.count() <= 2
            and scanned_df.count() < 500
        )


def test_payloads_are_shuffled_once_and_skewed_url_spans_partitions(
    spark, tmp_path, many_partitions
):
    manifest_lines = [
        (source_id, 1, f"shotdetail_2014={'hot' if source_id % 3 else source_id}")
        for source_id in range(600)
    ]
    archive_rows = [
        (url, datetime(2025, 1, 1), url.encode()) for url in ("hot", "3", "unlisted")
    ]
    lake = Lake(
        spark,
        write_lake(
            tmp_path, manifest_lines=manifest_lines, season_archives=archive_rows
        ),
    )
    archives_df = ingest.get_requested_archives(lake, ingest.SHOT_ARCHIVES)
    plan = spark._jvm.PythonSQLUtils.explainString(
        archives_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"Exchange\nInput .*payload", plan)) == 1

    task_groups = archives_df.selectExpr(
        "string(payload) AS text", "spark_partition_id() AS task"
    ).groupBy("text", "task")
    group_sizes = collect_rows(task_groups.count())
    assert [
        sum(size for text, _, size in group_sizes if text == payload)
        for payload in ("hot", "3", None)
    ] == [400, 1, 199]
    assert max(size for _, _, size in group_sizes) < 200


def test_search_matches_span_partitions_without_global_sort(
    spark, lakes, many_partitions
):
    result_df = JOBS["search_suggestions"](spark, lakes["sf0.01"])
    assert "rangepartitioning" not in get_executed_plan(result_df)
    matches = collect_rows(
        result_df.selectExpr("search_text", "sort_position", "spark_partition_id()")
    )
    broadest_query, *_ = max(matches, key=lambda row: row[1])
    assert (
        len(
            {
                partition_id
                for query, _, partition_id in matches
                if query == broadest_query
            }
        )
        > 2
    )
