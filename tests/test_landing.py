"""Test reading raw files from the landing directory. The URLs and corrupt files are synthetic."""

import re

import pytest

from shotlake.operators.screening import accepted, quarantined
from shotlake.operators.shots import LOCATION_COLUMNS
from shotlake.plans import build, build_sql, ingest
from shotlake.sources import landing
from shotlake.sources.archives import csv_chunks
from shotlake.sources.csv_bodies import parse_shot_records
from tests import plain_readers as plain
from tests import small_league
from tests.support import (
    make_archive,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_rows,
    shot_csv,
)


def test_manifest_reader_preserves_line_order_and_source_id(spark, tmp_path):
    (tmp_path / "source_id=7").mkdir()
    (tmp_path / "source_id=7" / "manifest.txt").write_bytes(
        b"a=https://files.example/a?b=c\r\n\r\nb=2\r\n"
    )
    (tmp_path / "manifest.txt").write_text("c=3")
    assert_same_rows(
        landing.read_manifests(spark, tmp_path),
        [
            (7, 1, "a=https://files.example/a?b=c"),
            (7, 2, ""),
            (7, 3, "b=2"),
            (0, 1, "c=3"),
        ],
    )


def test_mirrored_and_extracted_files_match_archived_shots(spark, lakes, tmp_path):
    ingest.mirror_season_archives(
        spark, lakes["awkward"], tmp_path, ingest.SHOT_ARCHIVES
    )
    ingest.ingest_season_archives(spark, lakes["awkward"], tmp_path)
    archive_records = parse_shot_records(
        landing.read_archives(spark, tmp_path, ingest.SHOT_ARCHIVES)
    )
    for records in archive_records, landing.read_season_files(
        spark, tmp_path, require_all=False
    ):
        shots = accepted(records).select("source_id", *LOCATION_COLUMNS)
        assert_same_rows(shots, plain.archived_shots(lakes["awkward"]))


def test_archive_over_binary_file_limit_is_streamed_and_parsed_in_parallel(
    spark, tmp_path, settings
):
    settings({"spark.sql.sources.binaryFile.maxLength": "10"})
    member = shot_csv(
        *(f"1,{event},0,0,1,1,1,100,{'a' * 1000}" for event in range(5000))
    )
    (input_dir := tmp_path / "in [é] 5%").mkdir()
    (input_dir / "shotdetail_2014.tar.xz").write_bytes(
        make_archive({"shotdetail_2014.csv": member})
    )
    (input_dir / "shotdetail_2015.tar.xz").write_bytes(
        make_archive({"shotdetail_2015.csv": member})[:-5]
    )
    (input_dir / "shotdetail_2016.tar.xz").touch()
    records = parse_shot_records(
        landing.read_archives(spark, input_dir, ingest.SHOT_ARCHIVES)
    )
    expected = [(2014, None, 5000), (2015, "corrupt", 1), (2016, "corrupt", 1)]
    assert_same_rows(records.groupBy("season", "reason").count(), expected)
    assert accepted(records).selectExpr("spark_partition_id()").distinct().count() > 1


def test_falls_back_to_spark_reader_when_pyarrow_cannot_access_archive(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "reachable_by_arrow", lambda uri: False)
    members = {"shotdetail_2014.csv": shot_csv("1,5,0,0,1,1,1,100,a")}
    (tmp_path / "shotdetail_2014.tar.xz").write_bytes(make_archive(members))
    records = parse_shot_records(
        landing.read_archives(spark, tmp_path, ingest.SHOT_ARCHIVES)
    )
    assert collect_rows(records.select("season", "game_event_id")) == [
        (2014, 5)
    ] and "binaryFile" in get_executed_plan(records)


def test_missing_season_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"\[2016\]"):
        landing.read_season_files(
            spark, small_league.write_league_files(tmp_path), [2014, 2015, 2016]
        )


def test_raw_files_are_scanned_natively_and_quarantined_with_reasons(spark, tmp_path):
    csv_by_season = {
        2014: shot_csv(
            "1,1,0,0,1,1,1,100,a\r\n\r",
            '1,2,0,0,1,1,1,100,"b\r\nc"\r',
            "1,3,n/a,0,1,1,1,100,d",
        ),
        2015: "SHOT_TYPE,TEAM_ID,PLAYER_ID,SHOT_ATTEMPTED_FLAG,SHOT_MADE_FLAG,LOC_Y,LOC_X\r\n e,1,2,1,0,5,-7.9\nf",
        2016: "LOC_X\n5\n",
        2017: shot_csv(),
        2018: "",
    }
    (input_dir := tmp_path / "in [a] 5%").mkdir()
    for season, text in csv_by_season.items():
        (input_dir / f"shotdetail_{season}.csv").write_bytes(text.encode())
    records = landing.read_season_files(spark, input_dir, list(csv_by_season))
    assert not re.search("binaryFile|Python|Arrow|Exchange", get_executed_plan(records))
    assert_same_rows(
        accepted(records).select("season", "loc_x", "shot_type"),
        [(2014, 0, "a"), (2014, 0, "b\r\nc"), (2015, -7, " e")],
    )
    assert_same_rows(
        quarantined(records).selectExpr(
            "season", "substring_index(reason, ',', 1)", "raw_record"
        ),
        [
            (2014, "no number in loc_x", "1,3,n/a,0,1,1,1,100,d"),
            (2015, "no number in loc_x", "f,,,,,,"),
            (2016, "header lacks LOC_Y", "5"),
            (2017, "no records", None),
            (2018, "empty file", None),
        ],
    )


def test_file_without_multiline_records_is_split_across_partitions(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "shotdetail_2014.csv").write_text(
        shot_csv(*(f"1,{event},0,0,1,1,1,100,a" for event in range(1000)))
    )
    records = landing.read_season_files(
        spark, tmp_path, [2014], quoted_line_breaks=False
    )
    assert records.selectExpr("spark_partition_id()").distinct().count() > 4
    assert_same_rows(
        records.select("game_event_id", "reason"),
        [(event, None) for event in range(1000)],
    )


def test_large_member_is_read_in_chunks_without_data_loss(spark):
    member = shot_csv(
        *(f'1,{event},0,0,1,1,1,100,"two\nlines"' for event in range(5000))
    )
    archive = make_df(
        spark,
        [("a", True, make_archive({"a.csv": member}))],
        "name string, found boolean, payload binary",
    )
    records = parse_shot_records(csv_chunks(archive, chunk_bytes=4096))
    assert (
        records.select("chunk_no").distinct().count() > 30
        and quarantined(records).isEmpty()
    )
    assert_same_rows(
        records.select("game_event_id", "shot_type"),
        [(event, "two\nlines") for event in range(5000)],
    )


def test_reads_reference_data_from_records_or_json(spark, tmp_path):
    (tmp_path / "teams.json").write_text('{"id": "7", "city": "Alpha"}\n{"id": "8"}\n')
    teams_from_records = landing.read_reference_data(
        spark, [{"id": 8}, {"id": 7, "city": "Alpha"}]
    )
    for teams in teams_from_records, landing.read_reference_data(
        spark, str(tmp_path / "teams.json"), "json"
    ):
        assert sorted(collect_rows(teams.select("id", "city"))) == [
            (7, "Alpha"),
            (8, None),
        ]


def test_build_from_files_matches_lake_build(spark, tmp_path):
    totals = build.build_from_files(
        spark, small_league.write_league_files(tmp_path / "files"), seasons=[2014, 2015]
    )
    assert_matches_sql(
        totals,
        small_league.write_league_tables(tmp_path / "lake"),
        build_sql.BUILD_ALL_TABLES,
    )
