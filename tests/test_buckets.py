"""Tests for bucketed keyed tables and bucket pruning."""

import random
import re
from pathlib import Path

import pytest

from shotlake import Store
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    stopping_at,
    unreadable,
)

TABLE_SCHEMA = "game bigint, event int, value string"
KEY_COLUMNS = ["game", "event"]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "tables, [new]")


def games(store: Store, **options):
    return store.bucketed_table(
        "games", KEY_COLUMNS, bucket_by=["game"], keep="value IS NOT NULL", **options
    )


def extract_bucket_ids(files) -> set[str]:
    return {re.search(r"key_bucket=(\d+)", str(file))[1] for file in files}


def test_upserts_match_dict_semantics_with_per_bucket_compaction(spark, store):
    rng, expected = random.Random(2), {}
    for batch_id in range(9):
        # The bucket count is fixed by the first write; later values are ignored.
        table = games(store, buckets=3 + batch_id, compact_after=2)
        keys = [divmod(key, 2) for key in rng.sample(range(12), batch_id % 4 * 2)]
        changes = {key: rng.choice(["a", "b", None]) for key in keys}
        table.upsert(
            make_df(
                spark, [(*key, value) for key, value in changes.items()], TABLE_SCHEMA
            ),
            batch_id,
        )
        table.upsert(make_df(spark, [(0, 0, "repeated")], TABLE_SCHEMA), batch_id)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(
            table.read(), [(*key, value) for key, value in expected.items()]
        )
        assert_same_rows(
            table.changed_by(batch_id),
            [(*key, value) for key, value in changes.items() if value],
        )
        assert len(table.read().inputFiles()) <= 3 * 3
    stale_folders = (
        path
        for path in Path(table.path).iterdir()
        if str(path) not in table.current_folders()
    )
    with unreadable(
        file for folder in stale_folders for file in folder.rglob("*.parquet")
    ):
        assert table.read().count() == len(expected)


def test_lookups_upserts_and_compactions_prune_unrelated_buckets(spark, store):
    table = games(store, buckets=16, compact_after=1)
    table.upsert(
        make_df(spark, [(*divmod(key, 5), "old") for key in range(1000)], TABLE_SCHEMA),
        0,
    )
    keys_df = make_df(spark, [(7, 1), (7, 99)], "game int, event int")
    matched_df = table.lookup(keys_df)
    bucket_ids = extract_bucket_ids(matched_df.inputFiles())
    assert (
        collect_rows(matched_df) == [(7, 1, "old")]
        and len(bucket_ids) == 1
        and len(extract_bucket_ids(table.read().inputFiles())) == 16
    )

    with unreadable(
        file
        for file in Path(table.path).rglob("*.parquet")
        if extract_bucket_ids([file]) != bucket_ids
    ):
        for batch_id in 1, 2, 3:
            assert (
                table.with_stored(
                    make_df(spark, [(7, batch_id, "new")], TABLE_SCHEMA)
                ).count()
                == 2
            )
            table.upsert(make_df(spark, [(7, batch_id, "new")], TABLE_SCHEMA), batch_id)
        game_df = table.lookup(keys_df, on=["game"])
        assert_same_rows(
            game_df.select("event", "value"),
            enumerate(["old", "new", "new", "new", "old"]),
        )
        assert not any("/000000-" in file for file in game_df.inputFiles())
    assert (
        table.read().count() == 1000
        and table.lookup(keys_df, on=["event"]).count() == 200
    )


def test_failed_compaction_causes_no_data_loss(spark, store):
    table = games(store, buckets=2, compact_after=0)
    table.upsert(
        make_df(
            spark, rows := [(game_id, 0, "a") for game_id in range(6)], TABLE_SCHEMA
        ),
        0,
    )
    with stopping_at("games"):
        table.upsert(make_df(spark, [(1, 0, "lost")], TABLE_SCHEMA), 1)
    assert_same_rows(table.read(), rows)
    table.upsert(
        make_df(spark, [(game_id, 0, None) for game_id in range(6)], TABLE_SCHEMA), 1
    )
    assert collect_rows(table.read()) == []


def test_skewed_bucket_is_written_by_multiple_tasks(spark, store, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    table = games(store)
    events_df = spark.range(60_000, numPartitions=6)
    table.upsert(
        events_df.selectExpr(
            "if(id % 3 = 0, 1, id) AS game", "int(id) AS event", "string(id) AS value"
        ),
        0,
    )
    assert (
        len(
            table.lookup(
                make_df(spark, [(1, 3)], "game bigint, event int")
            ).inputFiles()
        )
        > 2
    )


def test_bucket_columns_must_be_subset_of_key_and_immutable(spark, store):
    with pytest.raises(ValueError, match="follow from the key"):
        store.bucketed_table("games", KEY_COLUMNS, bucket_by=["value"])
    games(store).upsert(make_df(spark, [], TABLE_SCHEMA), 0)
    with pytest.raises(ValueError, match="is bucketed by"):
        store.bucketed_table("games", KEY_COLUMNS).read()
