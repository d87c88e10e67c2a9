"""Test corrections, redelivered files and incremental batches against a sequential replay in plain Python."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shotlake import Lake, Store
from shotlake.lake_sql import LOCATION_COLUMNS
from shotlake.operators.screening import quarantined
from shotlake.plans import maintenance, maintenance_sql
from tests import plain_readers as plain
from tests.support import (
    THREE,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    land,
    query_views,
    read_table_records,
    make_shot,
    shot_csv,
    stopping_at,
    unreadable,
    write_lake,
)


def replay_corrections(data_dir: str) -> list[tuple]:
    existing_rows = query_views(
        data_dir,
        f"SELECT game_id, game_event_id, {LOCATION_COLUMNS} FROM current_shots",
    )
    shots = {row[:2]: (*row, "untouched", None) for row in existing_rows}
    existing_keys = set(shots)
    for file in plain.season_files(data_dir):
        for key, values in plain.parse_valid_shots(file["body"], file["season"]):
            if None not in key:
                shots[key] = (
                    *key,
                    *values,
                    "replaced" if key in existing_keys else "inserted",
                    file["file_id"],
                )
    return list(shots.values())


def replay_seasons(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Replay the season files and return the expected season summaries and shot rows."""
    loads, latest = Counter(), {}
    for file in plain.season_files(data_dir):
        if shots := [
            values
            for _, values in plain.parse_valid_shots(file["body"], file["season"])
        ]:
            loads[file["delivery_id"], file["season"]] += 1
            latest[file["delivery_id"], file["season"]] = file["file_id"], shots
    return (
        [
            (*key, file, loads[key], len(shots), sum(row[2] for row in shots))
            for key, (file, shots) in latest.items()
        ],
        [
            (delivery, file, *row)
            for (delivery, _), (file, shots) in latest.items()
            for row in shots
        ],
    )


def test_corrections_are_upserted(spark, data_dir):
    assert_same_rows(
        maintenance.upsert_shot_corrections(spark, data_dir),
        replay_corrections(data_dir),
    )


def test_upsert_handles_out_of_order_files_failure_and_rerun(spark, lakes, tmp_path):
    files = plain.season_files(lakes["awkward"])
    output_dir = tmp_path / "out"
    data_dir = write_lake(
        tmp_path,
        shot_detail=read_table_records(lakes["awkward"], "shot_detail"),
        season_files=files[1::2],
    )
    maintenance.upsert_shot_corrections(spark, data_dir, output_dir)
    rows_before_failure = replay_corrections(data_dir)

    land(data_dir, "season_files", files[::2])
    with stopping_at("current_shots"):
        maintenance.upsert_shot_corrections(spark, data_dir, output_dir)
    assert_same_rows(
        maintenance.CurrentShotsTable(Store(spark, output_dir)).read(),
        rows_before_failure,
    )

    assert_same_rows(
        maintenance.upsert_shot_corrections(spark, data_dir, output_dir),
        replay_corrections(data_dir),
    )
    mtimes = get_file_mtimes(output_dir)
    assert_same_rows(
        maintenance.upsert_shot_corrections(spark, data_dir, output_dir),
        replay_corrections(data_dir),
    )
    assert get_file_mtimes(output_dir) == mtimes
    rejected = quarantined(
        maintenance.CurrentShotsTable(Store(spark, output_dir)).deliveries.read()
    )
    assert (
        rejected.filter("reason = 'no number in game_id or game_event_id'").count() == 4
    )


def test_upsert_reads_only_the_affected_game_bucket(spark, tmp_path):
    def make_correction(game_id: int) -> dict:
        file = {
            "file_id": game_id,
            "delivery_id": 1,
            "file_name": "shotdetail_2015.csv",
        }
        return file | {
            "landed_at": datetime(2025, 6, 1),
            "body": shot_csv(f"{game_id},1,5,5,0,1,7,100,a"),
        }

    shots = [make_shot(game_id=game_id) for game_id in range(100)]
    output_dir = tmp_path / "out"
    data_dir = write_lake(
        tmp_path, shot_detail=shots, season_files=map(make_correction, range(50))
    )
    maintenance.upsert_shot_corrections(spark, data_dir, output_dir)
    land(data_dir, "season_files", [make_correction(77)])
    data_files = list((output_dir / "current_shots").rglob("*.parquet"))
    (target_bucket,) = {
        file.parent.name
        for file in data_files
        if 77 in pq.ParquetFile(file).read()["game_id"].to_pylist()
    }
    with unreadable(file for file in data_files if file.parent.name != target_bucket):
        merged = maintenance.upsert_shot_corrections(spark, data_dir, output_dir)
    assert_same_rows(merged, replay_corrections(data_dir))


def test_fully_superseded_batches_are_not_scanned(spark, tmp_path):
    data_dir = write_lake(tmp_path)
    seasons_table = maintenance.DeliveredSeasonsTable(Store(spark, tmp_path / "out"))
    for day in 1, 2:
        file = {"file_id": day, "delivery_id": 1, "file_name": "shotdetail_2015.csv"}
        file |= {
            "landed_at": datetime(2025, 6, day),
            "body": shot_csv(f"1,1,0,260,1,1,7,100,{THREE}"),
        }
        land(data_dir, "season_files", [file])
        seasons_table.load(Lake(spark, data_dir).table("season_files"))
    shots = seasons_table.shots()
    assert_same_rows(shots.select("file_id"), [(2,)])
    assert {
        file.partition("season_records/")[2][:6] for file in shots.inputFiles()
    } == {"000001"}


def test_redelivered_files_replace_their_season(spark, data_dir, tmp_path):
    expected_seasons, expected_shots = replay_seasons(data_dir)
    assert_same_rows(
        maintenance.replace_resent_season_files(spark, data_dir, tmp_path),
        expected_seasons,
    )
    assert_same_rows(
        maintenance.DeliveredSeasonsTable(Store(spark, tmp_path)).shots(),
        expected_shots,
    )


def test_redelivery_is_append_only_and_recovers_from_failure(spark, lakes, tmp_path):
    files = plain.season_files(lakes["awkward"])
    output_dir = tmp_path / "out"
    data_dir = write_lake(tmp_path, season_files=files[0::3])
    maintenance.replace_resent_season_files(spark, data_dir, output_dir)
    initial_mtimes = get_file_mtimes(output_dir)

    land(data_dir, "season_files", files[1::3])
    with stopping_at("season_ledger"):
        maintenance.replace_resent_season_files(spark, data_dir, output_dir)
    land(data_dir, "season_files", files[2::3])
    expected_seasons, expected_shots = replay_seasons(data_dir)
    assert_same_rows(
        maintenance.replace_resent_season_files(spark, data_dir, output_dir),
        expected_seasons,
    )
    assert_same_rows(
        maintenance.DeliveredSeasonsTable(Store(spark, output_dir)).shots(),
        expected_shots,
    )
    assert initial_mtimes.items() <= get_file_mtimes(output_dir).items()

    final_mtimes = get_file_mtimes(output_dir)
    assert_same_rows(
        maintenance.replace_resent_season_files(spark, data_dir, output_dir),
        expected_seasons,
    )
    assert get_file_mtimes(output_dir) == final_mtimes


def test_incremental_summary_resumes_and_applies_each_batch_exactly_once(
    spark, lakes, tmp_path
):
    data_dir = lakes["awkward"]
    with stopping_at("running_summary/000003"):
        maintenance.incremental_summary_merge(spark, data_dir, tmp_path)
    assert sorted(
        maintenance.IncrementalSummary(Store(spark, tmp_path)).applied_batches()
    ) == [2014, 2015, 2016]
    initial_mtimes = get_file_mtimes(tmp_path)

    for _ in range(2):
        merged = maintenance.incremental_summary_merge(spark, data_dir, tmp_path)
        assert_matches_sql(merged, data_dir, maintenance_sql.INCREMENTAL_SUMMARY_MERGE)
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_late_arriving_rows_are_added_to_already_merged_year(spark, lakes, tmp_path):
    rows = read_table_records(lakes["awkward"], "shot_detail")
    output_dir = tmp_path / "out"
    cutoff = datetime(2019, 1, 3)
    data_dir = write_lake(
        tmp_path, shot_detail=[row for row in rows if row["landed_at"] < cutoff]
    )
    summary = maintenance.IncrementalSummary(Store(spark, output_dir))

    def merge_and_compare() -> None:
        merged = maintenance.incremental_summary_merge(spark, data_dir, output_dir)
        assert_matches_sql(merged, data_dir, maintenance_sql.INCREMENTAL_SUMMARY_MERGE)

    merge_and_compare()
    initial_batches = summary.applied_batches()
    land(
        data_dir,
        "shot_detail",
        [row for row in rows if row["landed_at"] >= cutoff]
        + [make_shot(player_id=4242)],
    )
    with stopping_at("running_summary"):
        merge_and_compare()
    assert summary.applied_batches() == initial_batches

    merge_and_compare()
    assert (
        summary.applied_batches()[2015] == initial_batches[2015] + 1
        and summary.applied_batches()[2019] > initial_batches[2019]
    )
    mtimes = get_file_mtimes(output_dir)
    merge_and_compare()
    assert get_file_mtimes(output_dir) == mtimes
    with pytest.raises(ValueError, match="fewer threes"):
        summary.merge(Lake(spark, data_dir).threes().filter("player_id = 4242"))
