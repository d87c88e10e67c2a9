"""Tests for the dashboard views, using a small league with hand-computed expected results."""

import pytest

from shotlake import Lake, Store
from shotlake.operators import entities, reconcile
from shotlake.operators.charts import Charts, build_selection_charts
from shotlake.operators.search import search
from shotlake.operators.selections import Selection, cross_filter, resolve_token
from shotlake.plans import court, publish
from tests import small_league
from tests.support import assert_same_rows, collect_rows, make_shot, write_lake


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Lake:
    return Lake(
        spark, small_league.write_league_tables(tmp_path_factory.mktemp("league"))
    )


def test_reconciliation_covers_all_outcomes(lake):
    expected = [
        (1, 2014, 1, 2, 1, "kept"),
        (2, 2014, 1, 1, 3, "exceeds_attempts"),
        (3, 2014, 0, 1, None, "no_feed_row"),
        (5, 2014, None, None, 4, "no_threes"),
        (100, 2014, 2, 3, 2, "kept"),
        (200, 2014, 0, 1, None, "null_count"),
        (1, 2015, 2, 3, 3, "kept"),
        (2, 2015, 1, 2, 1, "kept"),
        (4, 2015, 0, 1, 0, "kept"),
        (100, 2015, 2, 3, 2, "kept"),
        (200, 2015, 1, 3, 4, "exceeds_attempts"),
    ]
    sources = lake.summary(), lake.hustle()
    assert_same_rows(
        reconcile.audit_reconciliation(*sources).drop("entity_type"), expected
    )
    assert_same_rows(
        reconcile.outer_join_sources(*sources).drop("entity_type"),
        [row[:-1] for row in expected],
    )
    assert_same_rows(
        lake.contested().drop("entity_type"),
        [row[:-1] for row in expected if row[-1] == "kept"],
    )


def test_player_sort_ignores_case_and_accents(lake):
    players_df = entities.with_player_sort_position(lake.shooters()).select(
        "sort_position", "last_name"
    )
    assert_same_rows(
        players_df, enumerate(["Ábel", "de Luca", "O'Neil", "Zed"], start=1)
    )


def test_unfiltered_charts(lake):
    charts = build_selection_charts(lake.chart_tables())
    rates_df = charts.trend.select("season", "shot_pct", "contest_pct")
    assert_same_rows(rates_df, [(2014, 3 / 5, 3 / 5), (2015, 5 / 9, 6 / 9)])
    assert (
        charts.trend.filter("season = 2015").first().shot_label
        == "Year: 2015\n3PT Shooting Percentage: 55.56%"
    )
    assert_same_rows(
        charts.fit.select(
            "points",
            "slope",
            "intercept",
            "r_squared",
            "min_x",
            "max_x",
            "max_y",
            "caption",
        ),
        [
            (
                6,
                21 / 29,
                17 / 174,
                49 / 58,
                0.0,
                1.0,
                2 / 3,
                "Slope: 0.72, R-squared: 0.84",
            )
        ],
    )
    assert charts.points.filter("x_id = 2").first().label == (
        "Player: Bo de Luca\nSeason: 2015\n3PT Shooting Efficiency: 50.00%\nContest Percentage: 50.00%"
    )
    assert_same_rows(
        charts.cells.select("hex_i", "hex_j", "attempts", "made"),
        [
            (0, 0, 1, 0),
            (2, 9, 2, 2),
            (3, 10, 1, 0),
            (33, 8, 2, 1),
            (33, 48, 3, 2),
            (63, 9, 1, 1),
            (66, 71, 1, 0),
        ],
    )


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("SEA", ["Beta Seals", "Sean O'Neil", "Season 2014", "Season 2015"]),
        ("ÁB", ["Cy Ábel"]),
        *((text, []) for text in ("%", "abel", "zed ", " ", None, "twos")),
    ],
)
def test_search_lists_teams_then_players_then_seasons(lake, text, names):
    assert [
        row.full_name for row in search(lake.chart_tables(), text).collect()
    ] == names


@pytest.mark.parametrize(
    ("token", "selection", "pairs", "shots"),
    [
        ("year-2014", Selection("season", 2014), 2, 5),
        ("year-1990", Selection("season", 1990), 0, 0),
        ("year-", Selection("season"), 0, 0),
        ("100", Selection("team", 100), 2, 6),
        ("1", Selection("player", 1), 2, 5),
        ("3", Selection("player", 3), 0, 1),
        *((token, Selection("all"), 6, 12) for token in ("5", "999", None)),
    ],
)
def test_selection_filters_both_fact_tables(lake, token, selection, pairs, shots):
    assert resolve_token(lake.chart_tables(), token) == selection
    filtered_tables = cross_filter(lake.chart_tables(), selection)
    assert (filtered_tables.contested.count(), filtered_tables.shots.count()) == (
        pairs,
        shots,
    )


@pytest.mark.parametrize(
    ("token", "description"),
    [
        ("3", ("player", 3, 0, 0, None, 1, 1, 0.0, 1.0)),
        ("year-1990", ("season", 1990, 0, 0, None, 0, 0, 0.0, 1.0)),
        ("nobody", ("all", None, 2, 6, 21 / 29, 11, 7, 0.0, 1.0)),
    ],
)
def test_publishes_single_selection(lake, token, description):
    assert_same_rows(
        publish.publish_selection_reports(lake.spark, lake.data_dir, token=token),
        [description],
    )


def test_all_publish_modes_write_complete_charts(lake, tmp_path):
    for token in None, "1", "all":
        publish.publish_selection_reports(lake.spark, lake.data_dir, tmp_path, token)
    publish.publish_overview_report(lake.spark, lake.data_dir, tmp_path)
    assert {folder.name for folder in (tmp_path / "overview").iterdir()} == set(
        Charts._fields
    )

    def read_chart(folder: str, chart: str):
        return Store(lake.spark, tmp_path).table(f"{folder}/{chart}").read()

    for chart in Charts._fields:
        bulk_df = read_chart("selections", chart).filter("selected_id = 1")
        single_df = read_chart("selection_player_1", chart)
        assert collect_rows(bulk_df) and bulk_df.dtypes == single_df.dtypes
        assert_same_rows(bulk_df, single_df)
        label_columns = ["named_as", "full_name", "label"] if chart == "points" else []
        unfiltered_df = read_chart("selection_all", chart).drop(
            "kind", "selected_id", *label_columns
        )
        assert read_chart("overview", chart).dtypes == unfiltered_df.dtypes
        assert_same_rows(read_chart("overview", chart), unfiltered_df)

    scale_columns = ["min_pct", "max_pct", "min_label", "max_label", "scale_position"]
    assert_same_rows(
        read_chart("overview", "cells").filter("hex_j = 48").select(scale_columns),
        [(0, 1, "0.0%", "100.0%", 2 / 3)],
    )
    assert (
        "66.67%" in read_chart("overview", "cells").filter("hex_j = 48").first().label
    )
    extent_df = (
        read_chart("selections", "fit")
        .filter("selected_id = 2")
        .select("max_x", "max_y", "axis_max_x", "axis_max_y")
    )
    assert_same_rows(extent_df, [(0.5, 0.5, 1.0, 2 / 3)])


def test_exported_csv_headers_match_dashboard_schema(lake, tmp_path):
    def read_headers(folder: str) -> set[tuple[str, str]]:
        files = (tmp_path / folder).glob("page_csv/*/*/*.csv")
        return {(file.parts[-3], file.read_text().partition("\n")[0]) for file in files}

    publish.export_and_reload_shot_csv(lake.spark, lake.data_dir, tmp_path / "shots")
    publish.export_page_tables(lake.spark, lake.data_dir, tmp_path / "all")
    shots_header = (
        "shots_loc",
        "LOC_X,LOC_Y,SHOT_MADE_FLAG,SHOT_ATTEMPTED_FLAG,PLAYER_ID,TEAM_ID,SEASON,SHOT_TYPE",
    )
    assert read_headers("shots") == {shots_header}
    assert read_headers("all") == {
        shots_header,
        ("summary", "SHOT_MADE_FLAG,SHOT_ATTEMPTED_FLAG,SEASON,X_ID"),
        ("hustle", "CONTESTED_SHOTS_3PT,X_ID,SEASON"),
        ("shots_contested", "MADE_3PT,ATTEMPTED_3PT,SEASON,X_ID,CONTESTED_3PT"),
        ("players", "id,full_name,first_name,last_name,is_active"),
        ("teams", "id,full_name,abbreviation,nickname,city,state_name,year_founded"),
    }


def test_games_without_two_teams_are_reported(spark, tmp_path):
    teams_by_game = {1: [100, 200], 2: [100, 100], 3: [100, 200, 300]}
    shots = [
        make_shot(game_id=game_id, team_id=team_id)
        for game_id, team_ids in teams_by_game.items()
        for team_id in team_ids
    ]
    assert (
        court.opponent_hex_accuracy(
            spark, write_lake(tmp_path, shot_detail=shots), tmp_path
        ).count()
        == 2
    )
    report_df = Store(spark, tmp_path).report("games_without_two_teams").read()
    assert_same_rows(report_df.select("game_id", "teams"), [(2, 1), (3, 3)])
