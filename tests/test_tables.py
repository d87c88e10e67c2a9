"""Tests for stored tables: versioning, batch appends, upserts and CSV handling."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shotlake import Store
from shotlake.sources.formats import read_table
from shotlake.sources.inputs import SchemaError
from tests.support import assert_same_rows, make_df, collect_rows, stopping_at

TABLE_SCHEMA = "key int, value string"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "tables, [new]")


def test_interrupted_write_leaves_previous_version_readable(spark, store):
    table = store.table("letters", partition_by=["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(make_df(spark, [(1, "a")], TABLE_SCHEMA))
    with stopping_at("letters"):
        table.write(make_df(spark, [(2, "b")], TABLE_SCHEMA))
    assert collect_rows(table.read()) == [(1, "a")] and not table.is_complete()
    assert collect_rows(
        table.materialize(lambda: make_df(spark, [(3, "c")], TABLE_SCHEMA))
    ) == [(3, "c")]


def test_complete_table_is_reused_until_refreshed(spark, store):
    table = store.table("letters")
    original_df = table.materialize(lambda: make_df(spark, [(1, "a")], TABLE_SCHEMA))
    assert not table.ensure(lambda: pytest.fail("built again"))
    assert (
        collect_rows(
            table.materialize(lambda: make_df(spark, [], TABLE_SCHEMA), refresh=True)
        )
        == []
    )
    assert collect_rows(original_df) == [(1, "a")]
    with pytest.raises(ValueError, match="already at version 1"):
        table.write(original_df, version=1)


def test_files_are_sorted_within_their_partition(spark, store):
    table = store.table("numbers", partition_by=["parity"], sort_by=["number"])
    table.write(
        spark.range(1000, numPartitions=1).selectExpr(
            "string(id % 2) AS parity", "id * 7919 % 1009 AS number"
        )
    )
    numbers_per_file = [
        pq.ParquetFile(path).read()["number"].to_pylist()
        for path in Path(table.path).rglob("*.parquet")
    ]
    assert len(numbers_per_file) == 2 and all(
        numbers == sorted(numbers) for numbers in numbers_per_file
    )


def test_append_is_idempotent_per_batch_id(spark, store):
    table = store.append_table("letters", partition_by=["key"])
    for batch_id, rows in [
        (0, [(1, "a")]),
        (0, [(9, "z")]),
        (1, []),
        (2, [(1, "a"), (2, "b")]),
    ]:
        table.append(make_df(spark, rows, TABLE_SCHEMA), batch_id)
    assert_same_rows(table.read(), [(1, "a"), (1, "a"), (2, "b")])


def test_upserts_match_dict_semantics_across_compactions(spark, store):
    table = store.keyed_table(
        "letters", ["key"], keep="value IS NOT NULL", compact_after=2
    )
    rng, expected = random.Random(2), {}
    for batch_id in range(8):
        changes = {key: rng.choice(["a", "b", None]) for key in rng.sample(range(8), 4)}
        table.upsert(make_df(spark, changes.items(), TABLE_SCHEMA), batch_id)
        table.upsert(make_df(spark, [(0, "repeated")], TABLE_SCHEMA), batch_id)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.changed_by(batch_id), changes.items() & expected.items())
        assert len(table.current_folders()) <= 3


def test_out_of_order_batch_is_rejected(spark, store):
    table = store.keyed_table("letters", ["key"])
    table.upsert(make_df(spark, [(1, "a")], TABLE_SCHEMA), 5)
    with pytest.raises(ValueError, match="too late"):
        table.upsert(make_df(spark, [(1, "b")], TABLE_SCHEMA), 4)


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, store):
    texts = [
        "",
        None,
        " a ",
        "a,b",
        'a"b',
        '"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "a\\",
        '\\"x',
        "#x",
        "é Ц 🏀",
        "\t",
        "null",
    ]
    table = store.table("texts", file_format="csv")
    table.write(make_df(spark, enumerate(texts), TABLE_SCHEMA))
    assert_same_rows(table.read(), enumerate(texts))
    assert {
        file.read_text().split("\n")[0]
        for file in Path(table.current_folders()[0]).glob("*.csv")
    } == {"key,value"}


@pytest.mark.parametrize("header", ["value,key", "KEY,VALUE", "key", ",key,value"])
def test_csv_header_mismatch_is_rejected(spark, tmp_path, header):
    (tmp_path / "export.csv").write_text(f"{header}\n")
    with pytest.raises(SchemaError):
        read_table(spark, str(tmp_path), make_df(spark, [], TABLE_SCHEMA).schema, "csv")


def test_csv_header_mismatch_in_later_file_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key,value\n1,2\n1,2\n")
    (tmp_path / "b.csv").write_text("value,key\n1,2\n")
    with pytest.raises(Exception, match="has the header|header does not conform"):
        collect_rows(
            read_table(
                spark, str(tmp_path), make_df(spark, [], TABLE_SCHEMA).schema, "csv"
            )
        )
