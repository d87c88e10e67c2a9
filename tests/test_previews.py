"""Tests that compare approximate aggregates and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from shotlake.lake_sql import LOCATION_COLUMNS
from shotlake.plans import previews
from tests.support import (
    assert_same_rows,
    query_views,
    collect_rows,
    make_shot,
    write_lake,
)


def assert_shooter_estimates_are_close(spark, data_dir: str) -> None:
    query = """SELECT season, hex_i, hex_j, count(*), count(DISTINCT player_id) FROM mapped
        GROUP BY GROUPING SETS ((season, hex_i, hex_j), (hex_i, hex_j))"""
    exact_counts = {row[:4]: row[4] for row in query_views(data_dir, query)}
    estimates = collect_rows(previews.approx_shooters_per_hex(spark, data_dir))
    assert_same_rows([row[:4] for row in estimates], exact_counts)
    errors = [
        (abs(row[4] - exact_counts[row[:4]]), exact_counts[row[:4]])
        for row in estimates
    ]
    assert all(row[4] >= 1 for row in estimates)
    assert all(error <= max(0.2 * exact, 3) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 1) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_shooter_estimates_are_close(spark, data_dir):
    assert_shooter_estimates_are_close(spark, data_dir)


def test_shooter_estimates_are_close_in_high_cardinality_cells(spark, lakes):
    assert_shooter_estimates_are_close(spark, lakes["sf0.1"])


def test_distance_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = "SELECT team_id, season, list_sort(list(sqrt(loc_x ** 2 + loc_y ** 2) / 10)) FROM shots GROUP BY ALL"
    distances_by_group = {
        (team_id, season): distances
        for team_id, season, distances in query_views(data_dir, query)
    }
    for team_id, season, shot_count, *quantiles in collect_rows(
        previews.approx_shot_distance_quantiles(spark, data_dir)
    ):
        distances = distances_by_group.pop((team_id, season))
        assert shot_count == len(distances) and quantiles == sorted(quantiles)
        for probability, value in zip([0.25, 0.5, 0.75, 0.95], quantiles):
            lower_rank = bisect_left(distances, value)
            upper_rank = bisect_right(distances, value)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (probability + 0.01) * shot_count
                and upper_rank >= (probability - 0.01) * shot_count
            )
    assert not distances_by_group


def test_sample_draws_up_to_100_source_rows_per_stratum(spark, data_dir):
    sample_df = previews.stratified_shot_sample(spark, data_dir)
    shots = query_views(
        data_dir, f"SELECT game_id, game_event_id, {LOCATION_COLUMNS} FROM shots"
    )
    assert Counter(collect_rows(sample_df.drop("weight"))) <= Counter(shots)
    strata_query = "SELECT team_id, season, greatest(count(*) / 100, 1), least(count(*), 100) FROM shots GROUP BY ALL"
    assert_same_rows(
        sample_df.groupBy("team_id", "season", "weight").count(),
        query_views(data_dir, strata_query),
    )


def test_sample_is_representative_and_deterministic(spark, lakes, settings):
    sample_pdf = previews.stratified_shot_sample(spark, lakes["sf0.1"]).toPandas()
    tolerance = 2 * np.linalg.norm(sample_pdf.weight) / sample_pdf.weight.sum()
    for condition in ("shot_made_flag > 0", "loc_x > 0", "game_event_id < 100"):
        ((proportion,),) = query_views(
            lakes["sf0.1"], f"SELECT avg(({condition})::INTEGER) FROM shots"
        )
        assert np.average(
            sample_pdf.eval(condition), weights=sample_pdf.weight
        ) == pytest.approx(proportion, abs=tolerance)

    settings({"spark.sql.files.maxPartitionBytes": "500k"})
    assert_same_rows(
        previews.stratified_shot_sample(spark, lakes["sf0.1"]),
        sample_pdf.itertuples(index=False),
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    data_dir = write_lake(
        tmp_path,
        shot_detail=[make_shot(0)] * 1000
        + [make_shot(event_id) for event_id in range(1, 2001)],
    )
    assert (
        15
        <= previews.stratified_shot_sample(spark, data_dir)
        .where("game_event_id = 0")
        .count()
        <= 52
    )
