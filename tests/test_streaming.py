"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from shotlake import Store
from shotlake.jobs import JOBS
from shotlake.operators.screening import accepted, quarantined
from shotlake.sources import tables
from shotlake.sources.inputs import SCHEMAS
from shotlake.sources.tables import COMPACT_AFTER
from shotlake.streaming import corrections, feeds, searches, shots, shots_sql
from shotlake.streaming.runner import TriggerConfig
from tests import plain_readers as plain
from tests.support import (
    TWO,
    assert_matches_sql,
    assert_same_rows,
    land,
    query_views,
    read_table_records,
    collect_rows,
    make_shot,
    get_job_sql,
    stopping_at,
    write_lake,
)

FILE_BY_FILE = TriggerConfig(files_per_batch=1)


class IncrementalSource:
    """Test source that writes the given tables' shuffled rows in three batches.

    The hustle feeds are written in full up front unless they are among the given tables.
    """

    def __init__(self, source_dir: str, folder, *names: str):
        self.rows = {name: read_table_records(source_dir, name) for name in names}
        for rows in self.rows.values():
            random.Random(3).shuffle(rows)
        static_tables = {
            name: read_table_records(source_dir, name)
            for name in ("hustle_player", "hustle_team")
        }
        self.data_dir = write_lake(
            folder,
            **static_tables | {name: rows[0::3] for name, rows in self.rows.items()},
        )

    def land(self, batch_index: int) -> None:
        for name, rows in self.rows.items():
            land(self.data_dir, name, rows[batch_index::3])


def delete_last_commit(output_dir) -> None:
    """Simulate each stream failing after writing a batch's output but before committing it to the checkpoint."""
    for commits_dir in output_dir.glob("_progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "inputs", "last_table_written"),
    [
        ("stream_three_point_summary", ["shot_detail"], "live_summary"),
        ("stream_season_trend", ["shot_detail"], "live_trend/"),
        ("stream_hex_accuracy", ["shot_detail"], "live_court_map"),
        ("stream_weekly_team_accuracy", ["shot_detail"], "live_team_weeks"),
        ("stream_corrected_totals", ["shot_detail"], "live_shot_versions"),
        ("stream_corrected_totals", ["shot_detail"], "live_corrected_totals"),
        ("stream_hustle_upsert", ["hustle_player", "hustle_team"], "live_feed_counts"),
        ("stream_hustle_upsert", ["hustle_player", "hustle_team"], "live_feed_fetches"),
        ("stream_settled_searches", ["page_searches"], "live_bursts"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, lakes, tmp_path, name, inputs, last_table_written
):
    source = IncrementalSource(lakes["awkward"], tmp_path / "in [a]", *inputs)
    output_dir = tmp_path / "out"

    def run_stream():
        return JOBS[name](spark, source.data_dir, output_dir, FILE_BY_FILE)

    run_stream()
    source.land(1)
    with stopping_at(last_table_written):
        run_stream()
    run_stream()
    delete_last_commit(output_dir)
    source.land(2)
    assert_matches_sql(run_stream(), lakes["awkward"], get_job_sql(name))


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_starts_with_empty_source(spark, tmp_path, name):
    for table in SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    assert JOBS[name](spark, str(tmp_path)).isEmpty()


def test_long_running_stream_compacts_output_table(spark, tmp_path, settings):
    rocksdb_provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    settings(
        {
            "spark.sql.streaming.stateStore.providerClass": rocksdb_provider,
            "spark.sql.shuffle.partitions": "2",
        }
    )
    for batch_id in range(COMPACT_AFTER + 3):
        land(tmp_path, "shot_detail", [make_shot(player_id=batch_id % 2)])
    summary_df = shots.stream_three_point_summary(
        spark, str(tmp_path), tmp_path / "out", FILE_BY_FILE
    )
    assert_same_rows(
        summary_df.select("x_id", "made_3pt"), [(0, 10), (1, 9), (100, 19)]
    )
    assert (
        len(
            Store(spark, tmp_path / "out")
            .keyed_table("live_summary", [])
            .current_folders()
        )
        == 2
    )


def test_hustle_upsert_reads_bounded_history_and_quarantines_null_ids(
    spark, tmp_path, monkeypatch
):
    folder_counts = []
    original_read_table = tables.read_table
    monkeypatch.setattr(
        tables,
        "read_table",
        lambda *args: folder_counts.append(len(args[1])) or original_read_table(*args),
    )
    monkeypatch.setitem(tables.KeyedTable.__init__.__kwdefaults__, "compact_after", 2)
    land(
        tmp_path,
        "hustle_team",
        [
            {
                "season": 2015,
                "contested_shots_3pt": 8,
                "fetched_at": datetime(2016, 1, 1),
            }
        ],
    )
    for day in 3, 1, 3, 4, 2, 1:
        record = {
            "player_id": 1,
            "season": 2015,
            "contested_shots_3pt": 10 - day,
            "fetched_at": datetime(2016, 1, day),
        }
        land(tmp_path, "hustle_player", [record])
    counts_df = feeds.stream_hustle_upsert(
        spark, str(tmp_path), tmp_path / "out", FILE_BY_FILE
    )
    assert (
        collect_rows(counts_df) == [("player", 1, 2015, 6, 4)]
        and max(folder_counts) == 2
    )
    quarantined_df = quarantined(
        Store(spark, tmp_path / "out").append_table("live_feed_rows").read()
    )
    assert collect_rows(
        quarantined_df.select("entity_type", "contested_shots_3pt", "reason")
    ) == [("team", 8, "no id")]


def test_locations_are_appended_exactly_once(spark, lakes, tmp_path):
    source = IncrementalSource(lakes["awkward"], tmp_path, "shot_detail")
    output_dir = tmp_path / "out"
    shots.stream_shot_locations(spark, source.data_dir, output_dir)
    delete_last_commit(output_dir)
    source.land(1)
    source.land(2)
    locations_df = shots.stream_shot_locations(
        spark, source.data_dir, output_dir, FILE_BY_FILE
    )
    assert_matches_sql(locations_df, lakes["awkward"], shots_sql.STREAM_SHOT_LOCATIONS)
    quarantined_df = quarantined(
        spark.read.parquet(str(output_dir / "live_shot_locations"))
    )
    assert locations_df.count() + quarantined_df.count() == len(
        source.rows["shot_detail"]
    )


def test_late_arriving_threes_are_written_to_side_table(spark, lakes, tmp_path):
    shots.stream_weekly_team_accuracy(spark, lakes["awkward"], tmp_path)
    late_rows = query_views(
        lakes["awkward"], "SELECT * FROM threes WHERE landed_at::DATE - game_date > 7"
    )
    assert late_rows
    assert_same_rows(spark.read.parquet(str(tmp_path / "late_threes")), late_rows)


def running_counts(data_dir: str) -> list[tuple]:
    counts_by_season = defaultdict(Counter)
    for file in plain.season_files(data_dir):
        valid_rows = [
            values
            for _, values in plain.parse_valid_shots(file["body"], file["season"])
        ]
        rejected_count = len(plain.csv_records(file["body"])) - len(valid_rows)
        counts_by_season[file["season"]].update(
            files=1,
            accepted=len(valid_rows),
            rejected=rejected_count,
            made=sum(row[2] for row in valid_rows),
        )
    return [(season, *counts.values()) for season, counts in counts_by_season.items()]


def test_season_file_counts_match_reference_implementation(spark, data_dir):
    assert_same_rows(
        feeds.stream_season_files(spark, data_dir), running_counts(data_dir)
    )


def test_season_files_are_loaded_exactly_once(spark, lakes, tmp_path):
    source = IncrementalSource(lakes["awkward"], tmp_path, "season_files")
    output_dir = tmp_path / "out"
    with stopping_at("live_delivery_counts"):
        feeds.stream_season_files(spark, source.data_dir, output_dir)
    source.land(1)
    source.land(2)
    expected = running_counts(lakes["awkward"])
    assert_same_rows(
        feeds.stream_season_files(spark, source.data_dir, output_dir, FILE_BY_FILE),
        expected,
    )
    records_df = Store(spark, output_dir).append_table("live_delivered_shots").read()
    assert accepted(records_df).count() == sum(row[2] for row in expected)


def test_total_is_deleted_when_its_only_three_is_corrected_to_a_two(spark, tmp_path):
    def ingest_and_get_totals(*records: dict) -> list[tuple]:
        land(tmp_path, "shot_detail", records)
        return collect_rows(
            corrections.stream_corrected_totals(spark, str(tmp_path), tmp_path / "out")
        )

    (tmp_path / "shot_detail.parquet").mkdir()
    corrections.stream_corrected_totals(spark, str(tmp_path), tmp_path / "out")
    assert ingest_and_get_totals(make_shot(), make_shot()) == [(1, 2015, 1, 1, 1)]
    assert (
        ingest_and_get_totals(make_shot(shot_type=TWO, landed_at=datetime(2016, 1, 1)))
        == []
    )
    assert ingest_and_get_totals(make_shot()) == []
    assert ingest_and_get_totals(
        make_shot(player_id=2, landed_at=datetime(2030, 1, 1))
    ) == [(2, 2015, 1, 1, 1)]


def test_late_keystroke_merges_two_session_windows(spark, tmp_path):
    def ingest_and_get_sessions(*keystrokes: tuple[int, str]) -> list[tuple]:
        start_time = datetime(2025, 3, 1, 11, 59, 59, 700_000)
        land(
            tmp_path,
            "page_searches",
            [
                (offset_ms, 1, start_time + timedelta(milliseconds=offset_ms), text)
                for offset_ms, text in keystrokes
            ],
        )
        return sorted(
            collect_rows(
                searches.stream_settled_searches(spark, str(tmp_path), tmp_path / "out")
            )
        )

    assert ingest_and_get_sessions((0, "a"), (300, " ")) == [
        (0, 1, "a", 1, False),
        (300, 1, " ", 1, True),
    ]
    assert ingest_and_get_sessions((100, "an")) == [(300, 1, " ", 3, True)]
