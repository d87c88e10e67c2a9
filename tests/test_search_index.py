"""Tests that the persisted search index matches a full scan and is rebuilt only when names may have changed."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from shotlake import Lake, Store
from shotlake.operators.search import search
from shotlake.plans import page, page_sql
from shotlake.search_index import SearchIndex
from tests import small_league
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    get_executed_plan,
    land,
    collect_rows,
    make_shot,
    stopping_at,
    unreadable,
)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, small_league.write_league_tables(tmp_path / "data"))


def test_index_is_reused_for_new_queries_and_rebuilt_for_new_names(lake, tmp_path):
    output_dir = tmp_path / "out"

    def run_searches(*queries: str):
        land(
            lake.data_dir,
            "page_searches",
            [(i, 1, datetime(2025, 3, 1), query) for i, query in enumerate(queries)],
        )
        return page.indexed_search_suggestions(lake.spark, lake.data_dir, output_dir)

    assert_matches_sql(
        run_searches("a", "SEA"), lake.data_dir, page_sql.SEARCH_SUGGESTIONS
    )
    mtimes_before = get_file_mtimes(output_dir)
    with unreadable(
        file
        for file in Path(lake.data_dir).glob("*/*")
        if "page_searches" not in file.parent.name
    ):
        (suggestions_df := run_searches("e", "season 201", "quill", " ")).collect()
    assert_matches_sql(suggestions_df, lake.data_dir, page_sql.SEARCH_SUGGESTIONS)
    assert get_file_mtimes(output_dir) == mtimes_before

    land(lake.data_dir, "players", [(77, "Ivo Quill", "Ivo", "Quill")])
    land(lake.data_dir, "shot_detail", [make_shot(player_id=77)])
    assert collect_rows(
        run_searches().filter("search_text = 'quill'").select("token")
    ) == [("77",)]


def test_search_uses_rarest_ngram_and_failed_build_preserves_index(
    lake, tmp_path, many_partitions
):
    index = SearchIndex(Store(lake.spark, tmp_path / "out"))
    tables = lake.chart_tables()
    assert index.follow("first", lambda: tables) and not index.follow(
        "first", lambda: pytest.fail("built again")
    )
    with stopping_at("search_index/holders"):
        index.follow("second", lambda: replace(tables, teams=tables.teams.limit(0)))
    for query in "a", "Sea", "beta seals", "beta sealz", " ", None:
        assert collect_rows(index.search(query)) == collect_rows(search(tables, query))
    assert "EqualTo(gram,se)" in get_executed_plan(index.search("se"))
    assert index.follow("second", lambda: replace(tables, teams=tables.teams.limit(0)))
    assert index.search("beta seals").isEmpty()
