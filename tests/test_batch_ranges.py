"""Tests for the range filter that lets a batch avoid a full table scan."""

import pytest

from shotlake.streaming.runner import build_range_filter
from tests.support import assert_same_rows, get_executed_plan, make_df


def games(spark, game_ids):
    return make_df(spark, zip(game_ids), "game_id bigint")


def test_outlier_game_id_does_not_widen_scan_range(spark, tmp_path):
    games(spark, range(100_000)).write.parquet(str(tmp_path / "stored"))
    game_ids = [3, *range(99_000, 100_000)]
    filtered_df = spark.read.parquet(str(tmp_path / "stored")).filter(
        build_range_filter(games(spark, game_ids), "game_id")
    )
    assert_same_rows(filtered_df, zip(game_ids))
    assert "PushedFilters: [Or(" in get_executed_plan(filtered_df)


@pytest.mark.parametrize(
    "ids",
    [[], [None], [5], [-(2**63), 0, None, 2**63 - 1], [n**3 for n in range(-99, 99)]],
)
def test_range_filter_matches_all_non_null_game_ids_in_batch(spark, ids):
    batch_df = games(spark, ids)
    assert_same_rows(
        batch_df.filter(build_range_filter(batch_df, "game_id")), batch_df.dropna()
    )
