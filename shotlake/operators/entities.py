"""Filtering, sorting and name lookups for the player and team dimension tables.

The player table grows with the data, so no join here forces a broadcast. Spark broadcasts a
table if its measured size is small enough, and otherwise falls back to a shuffle join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collate, lit

from shotlake.operators.ordering import with_global_row_number
from shotlake.operators.totals import ENTITY_KEY, PLAYER, TEAM


def name_order(col_name: str) -> Column:
    """Return an ascending sort key with Unicode collation (letters, then accents, then case) and nulls last."""
    return collate(col(col_name), "UNICODE").asc_nulls_last()


def filter_players_with_threes(players: DataFrame, summary: DataFrame) -> DataFrame:
    """Keep players whose id matches an ``x_id`` in the summary, whether or not they appear in the hustle feed."""
    return players.join(summary.select(col("x_id").alias("id")), "id", "left_semi")


def with_player_sort_position(players: DataFrame) -> DataFrame:
    """Add ``sort_position`` by last name, then id."""
    return with_global_row_number(
        players, [name_order("last_name"), "id"], "sort_position"
    )


def with_team_sort_position(teams: DataFrame) -> DataFrame:
    """Add ``sort_position`` by full name, then id."""
    return with_global_row_number(
        teams, [name_order("full_name"), "id"], "sort_position"
    )


def union_entities(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Union players and teams into one table of ``entity_type``, ``x_id`` and ``full_name``."""
    player_names = players.select(lit(PLAYER), "id", "full_name")
    return player_names.union(teams.select(lit(TEAM), "id", "full_name")).toDF(
        *ENTITY_KEY, "full_name"
    )


def deduplicate_entities(
    players: DataFrame, teams: DataFrame, winner: str
) -> DataFrame:
    """Union players and teams, keeping only the ``winner`` entity type for ids that appear in both."""
    if winner == TEAM:
        return union_entities(players.join(teams, "id", "left_anti"), teams)
    return union_entities(players, teams.join(players, "id", "left_anti"))


def label_entities(df: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Look up names by ``x_id`` alone, preferring players over teams as the scatter chart does.

    Adds ``named_as`` and ``full_name``, which are null for ids found in neither table.
    """
    names = deduplicate_entities(players, teams, winner=PLAYER).withColumnRenamed(
        "entity_type", "named_as"
    )
    return df.join(names, "x_id", "left").select(*df.columns, "named_as", "full_name")


def with_names_by_entity_type(
    df: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Add ``full_name`` from the dimension table matching each row's ``entity_type``."""
    return df.join(union_entities(players, teams), list(ENTITY_KEY), "left")
