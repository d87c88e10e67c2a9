"""Tests that skew-aware operators split skewed groups and match the results of a standard window function."""

import random
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from shotlake import Lake
from shotlake.functions.common import record_id
from shotlake.jobs import JOBS
from shotlake.operators import ordering, timelines
from shotlake.operators.regions import find_connected_regions
from shotlake.plans import trends_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    land,
    make_shot,
    get_job_sql,
    write_lake,
)


@pytest.fixture
def skewed(spark):
    """Return a 3,000-row DataFrame with two thirds of its rows in group 0."""
    return spark.range(3000, numPartitions=12).select(
        when(col("id") % 3 > 0, 0).otherwise(col("id") % 7 + 1).alias("group"),
        (col("id") * 7919 % 3001).alias("value"),
    )


def values_by_group(df) -> dict[int, list]:
    groups = {}
    for group, value in sorted(df.collect()):
        groups.setdefault(group, []).append(value)
    return groups


def test_slices_are_balanced_when_all_rows_are_duplicates(
    spark, tmp_path, many_partitions
):
    duplicates_df = Lake(
        spark, write_lake(tmp_path, shot_detail=[make_shot()] * 3000)
    ).shots()
    sliced_df = ordering.sort_into_slices(
        duplicates_df.withColumn("row_id", record_id()), ["player_id", "row_id"]
    )
    assert (
        max(size for _, size in sliced_df.groupBy(ordering.SLICE).count().collect())
        < 700
    )


def test_row_numbers_are_consecutive_across_slices(skewed, many_partitions):
    groups = values_by_group(skewed)
    ranked_rows = [
        (group, value, rank)
        for group, values in groups.items()
        for rank, value in enumerate(values, 1)
    ]
    assert_same_rows(
        ordering.with_row_number(skewed, ["group"], ["value"], "n"), ranked_rows
    )
    assert_same_rows(
        ordering.top_k_per_group(skewed, ["group"], ["value"], 4),
        [row for row in ranked_rows if row[2] <= 4],
    )
    globally_ranked_rows = [(*row[:2], rank) for rank, row in enumerate(ranked_rows, 1)]
    assert_same_rows(
        ordering.with_global_row_number(skewed, ["group", "value"], "n"),
        globally_ranked_rows,
    )


@pytest.mark.parametrize(
    "ratio", ["value / 3000", "value % 2 / 1", "value / 1e9", "value / 500 - 3"]
)
def test_median_is_exact(skewed, ratio):
    ratios_df = skewed.selectExpr("`group`", f"{ratio} AS ratio")
    medians_df = ordering.exact_median(
        ratios_df.groupBy("group", "ratio").count(), ["group"], "ratio", "count"
    )
    assert_same_rows(
        medians_df,
        [
            (group, statistics.median(values))
            for group, values in values_by_group(ratios_df).items()
        ],
    )


def test_rolling_accuracy_matches_sql_across_block_boundaries(
    spark, lakes, many_partitions
):
    accuracy_df = timelines.compute_rolling_accuracy(
        Lake(spark, lakes["sf0.01"]).threes(), record_id(), block_rows=130
    )
    assert_matches_sql(
        accuracy_df, lakes["sf0.01"], trends_sql.ROLLING_THREE_POINT_FORM
    )


def test_team_stints_span_slice_boundaries(spark, tmp_path, many_partitions):
    teams = [100] * 150 + [200, 100] * 20 + [200] * 110
    dates = (date(2015, 10, 1) + timedelta(game // 2) for game in range(len(teams)))
    shots = [
        make_shot(game_id=game, team_id=team, game_date=day)
        for game, (team, day) in enumerate(zip(teams, dates))
    ]
    data_dir = write_lake(tmp_path, shot_detail=shots)
    assert_matches_sql(
        timelines.compute_team_stints(Lake(spark, data_dir).shots()),
        data_dir,
        trends_sql.PLAYER_TEAM_STINTS,
    )


def flood_fill_regions(cells: list[tuple]) -> list[tuple]:
    unvisited = {(player, j, 2 * i + j % 2) for player, i, j, _, _ in cells}
    regions = []
    for start in sorted(unvisited):
        region = [start] if start in unvisited else []
        unvisited -= {start}
        for player, j, doubled_i in region:
            offsets = [(0, 2), (0, -2), (1, 1), (1, -1), (-1, 1), (-1, -1)]
            neighbours = unvisited & {
                (player, j + dj, doubled_i + di) for dj, di in offsets
            }
            unvisited -= neighbours
            region += neighbours
        if region:
            regions.append(
                (
                    start[0],
                    start[2] // 2,
                    start[1],
                    len(region),
                    2 * len(region),
                    len(region),
                )
            )
    return regions


@pytest.mark.parametrize("tile_size", [128, 6])
def test_connected_regions_match_flood_fill(spark, tile_size):
    rng = random.Random(5)
    grid = [(i, j) for i in range(-12, 12) for j in range(-12, 12)]
    cells = [
        (player, i, j, 2, 1)
        for player in (3, 5, 7)
        for i, j in grid
        if rng.random() < player / 10
    ]
    cells += [(9, i, 0, 2, 1) for i in range(-200, 200)]
    cells_df = make_df(
        spark,
        cells,
        "player_id bigint, hex_i int, hex_j int, attempts bigint, made bigint",
    )
    assert_same_rows(
        find_connected_regions(cells_df, ["player_id"], tile_size),
        flood_fill_regions(cells),
    )


@pytest.fixture(scope="module")
def hot_lake(tmp_path_factory) -> str:
    """Write a skewed lake where one game, one feed key and one token dominate their tables across multiple files."""
    data_dir = write_lake(
        tmp_path_factory.mktemp("hot"),
        players=[(1, "Ann Zed")],
        teams=[(100, "Alpha Hawks")],
    )
    rng = random.Random(1)
    fetched_at = datetime(2016, 4, 15)
    for file_index in range(6):
        keys = [1 if i % 5 else i for i in range(1500)]
        shot_fields = (
            {"loc_x": rng.randrange(250), "team_id": rng.choice([100, 200])}
            for _ in keys
        )
        land(
            data_dir,
            "shot_detail",
            [
                make_shot(game_id=key, player_id=key, **fields)
                for key, fields in zip(keys, shot_fields)
            ],
        )
        hustle_fields = (
            {
                "season": 2015,
                "contested_shots_3pt": rng.randrange(5000),
                "fetched_at": fetched_at,
            }
            for _ in keys
        )
        land(
            data_dir,
            "hustle_player",
            [{"player_id": key, **fields} for key, fields in zip(keys, hustle_fields)],
        )
        land(
            data_dir,
            "page_selections",
            [
                (file_index * 1500 + i, fetched_at, str(key))
                for i, key in enumerate(keys)
            ],
        )
    return data_dir


@pytest.mark.parametrize(
    ("name", "hot_joins"),
    [
        ("season_trend", 1),
        ("reconciliation_audit", 1),
        ("efficiency_points", 2),
        ("opponent_hex_accuracy", 1),
        ("resolve_selections", 1),
        ("cross_filter_selections", 4),
        ("entity_trend_changes", 1),
    ],
)
def test_aqe_splits_skewed_join_partitions(
    spark, hot_lake, many_partitions, settings, name, hot_joins
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    result_df = JOBS[name](spark, hot_lake)
    assert get_executed_plan(result_df).count("skew=true") >= hot_joins
    assert_matches_sql(result_df, hot_lake, get_job_sql(name))
