"""Test that large directories are listed and read on the executors. The corrupt files are synthetic."""

import pytest

from shotlake.plans import build, build_sql
from shotlake.sources import landing, listing
from tests import small_league
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, shot_csv


def test_large_file_listing_is_not_collected_to_driver(spark, tmp_path):
    for source in range(100):
        (source_dir := tmp_path / f"source_id={source}").mkdir()
        (source_dir / "shotdetail_2014.csv").write_text(
            shot_csv(f"1,{source},0,0,1,1,1,100,a")
        )
        (source_dir / "team_2014-15.json").write_text(str(source))
    shots = landing.read_season_files(spark, tmp_path, [2014])
    responses = landing.read_hustle_responses(spark, tmp_path)
    assert shots.inputFiles() == responses.inputFiles() == []
    assert_same_rows(
        shots.select("source_id", "game_event_id"),
        [(source, source) for source in range(100)],
    )
    assert_same_rows(
        responses.select("source_id", "body"),
        [(source, str(source)) for source in range(100)],
    )
    with pytest.raises(FileNotFoundError, match=r"\[2015\]"):
        landing.read_season_files(spark, tmp_path, [2014, 2015])


def test_distributed_listing_matches_native_spark_readers(spark, tmp_path, monkeypatch):
    file_contents = {
        "shotdetail_2014.csv": shot_csv(
            "1,1,0,0,1,1,1,100,a\r\n\r", '1,2,0,0,1,1,1,100,"b\r\nc"\r', "1,3,n/a,0"
        ),
        "shotdetail_2015.csv": "\ufeffSHOT_TYPE,TEAM_ID,LOC_Y,LOC_X\r\n e,1,5,-7.9\nf",
        "shotdetail_2016.csv": shot_csv(
            *(f'1,{event},0,0,1,1,1,100,"x\ny"' for event in range(99))
        ),
        "shotdetail_2017.csv": shot_csv(),
        "source_id=3/shotdetail_2018.csv": "",
        "source_id=3/shotdetail_2019.csv": shot_csv(
            "1,4,0,0,1,1,1,100,6'7\",more", ",,", '1,5,0,0,1,1,1,100,""'
        ),
        "_hidden/shotdetail_2014.csv": shot_csv("1,9,0,0,1,1,1,100,a"),
        "source_id=3/team_2014-15.json": "{}",
        "player_2014-15@20250211T093000.5@7.json": "[é",
        "team_2015-16.json": "",
        ".team_2016-17.json": "{}",
    }
    input_dir = tmp_path / "in [é] 5%"
    for name, text in file_contents.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(text.encode())

    def read_inputs() -> list[list[tuple]]:
        shots = landing.read_season_files(
            spark, input_dir, require_all=False, split_bytes=500
        )
        return [
            collect_rows(shots),
            collect_rows(landing.read_hustle_responses(spark, input_dir)),
        ]

    expected = read_inputs()
    monkeypatch.setattr(listing, "FEW_ENTRIES", 0)
    for actual_rows, expected_rows in zip(read_inputs(), expected):
        assert_same_rows(actual_rows, expected_rows)


def test_build_with_distributed_listing_matches_lake_build(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "FEW_ENTRIES", 0)
    totals = build.build_from_files(
        spark, small_league.write_league_files(tmp_path / "files"), seasons=[2014, 2015]
    )
    assert_matches_sql(
        totals,
        small_league.write_league_tables(tmp_path / "lake"),
        build_sql.BUILD_ALL_TABLES,
    )
