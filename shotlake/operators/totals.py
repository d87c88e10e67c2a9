"""Shot totals per player, team and season.

Players and teams share one table: ``x_id`` holds the id and ``entity_type`` marks it as a player or team.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    try_divide,
    when,
)

from shotlake.functions.common import sum_if, sums
from shotlake.operators.ordering import top_k_per_group
from shotlake.operators.shots import is_three

PLAYER, TEAM = "player", "team"
ENTITY_KEY = ("entity_type", "x_id")
ENTITY_SEASON_KEY = (*ENTITY_KEY, "season")


def three_point_sums() -> list[Column]:
    """Return the ``made_3pt`` and ``attempted_3pt`` aggregates, assuming all input rows are three-pointers."""
    return [
        F.sum("shot_made_flag").alias("made_3pt"),
        F.sum("shot_attempted_flag").alias("attempted_3pt"),
    ]


def three_point_sums_if(condition: Column) -> list[Column]:
    """Return the ``made_3pt`` and ``attempted_3pt`` aggregates over rows matching ``condition``; 0 if none match."""
    return [
        sum_if(condition, "shot_made_flag").alias("made_3pt"),
        sum_if(condition, "shot_attempted_flag").alias("attempted_3pt"),
    ]


def shot_pct() -> Column:
    """Return the ratio of made to attempted threes, or null if there are no attempts."""
    return try_divide("made_3pt", "attempted_3pt")


def explode_shot_entities(shots: DataFrame) -> DataFrame:
    """Unpivot each shot into two ``(entity_type, x_id)`` rows, one for the player and one for the team."""
    return shots.unpivot(
        [],
        [col(f"{entity_type}_id").alias(entity_type) for entity_type in (PLAYER, TEAM)],
        *ENTITY_KEY,
    )


def aggregate_by_entity(
    shots: DataFrame, aggregates: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute aliased aggregates per ``by`` and season for every player and team, in one scan and one shuffle."""
    group_columns = [*by, "season"]
    id_columns = ["player_id", "team_id"]
    entity_type = (
        when(grouping("team_id") == 1, PLAYER).otherwise(TEAM).alias("entity_type")
    )
    totals = shots.groupingSets(
        [[*group_columns, name] for name in id_columns], *group_columns, *id_columns
    ).agg(entity_type, *aggregates)
    measures = totals.drop(*group_columns, *id_columns, "entity_type").columns
    return totals.select(
        *by, "entity_type", coalesce(*id_columns).alias("x_id"), "season", *measures
    )


def compute_entity_totals(threes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum made and attempted threes per season for every player and team.

    A player who changed teams still has a single row for the season.
    """
    return aggregate_by_entity(threes, three_point_sums(), by)


def compute_player_totals(threes: DataFrame) -> DataFrame:
    """Sum made and attempted threes per player and season."""
    return threes.groupBy("player_id", "season").agg(*three_point_sums())


def compute_team_totals(threes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum made and attempted threes per team, season and ``by``."""
    return threes.groupBy("team_id", "season", *by).agg(*three_point_sums())


def get_distinct_entity_ids(shots: DataFrame) -> DataFrame:
    """Return the distinct player and team ids in ``shots`` as ``x_id``."""
    return explode_shot_entities(shots).select("x_id").distinct()


def rank_season_leaders(summary: DataFrame, top_k: int = 10) -> DataFrame:
    """Rank each season's top players and teams by threes made, breaking ties by fewest attempts."""
    sort_order = [desc("made_3pt"), "attempted_3pt", "x_id"]
    return top_k_per_group(
        summary, ["season", "entity_type"], sort_order, top_k
    ).withColumn("shot_pct", shot_pct())


def compute_lineup_totals(shots: DataFrame) -> DataFrame:
    """Compute shot and three-point totals per season, team and player, the finest grain any filter needs."""
    return shots.groupBy("season", "team_id", "player_id").agg(
        count("*").alias("shots"),
        F.sum("shot_made_flag").alias("made"),
        count_if(is_three()).alias("threes"),
        *three_point_sums_if(is_three()),
    )


def roll_up_lineup_totals(lineups: DataFrame) -> DataFrame:
    """Roll up the output of :func:`compute_lineup_totals` to the same result as :func:`compute_entity_totals`."""
    column_mapping = {
        "made_3pt": "shot_made_flag",
        "attempted_3pt": "shot_attempted_flag",
    }
    return compute_entity_totals(
        lineups.filter(col("threes") > 0).withColumnsRenamed(column_mapping)
    )


def build_totals_cube(shots: DataFrame) -> DataFrame:
    """Compute totals for every combination of season, team and player; a null key means "all".

    The cube expands each input row into eight, so the shots are pre-aggregated.
    """
    return (
        compute_lineup_totals(shots)
        .cube("season", "team_id", "player_id")
        .agg(*sums("shots", "made", "made_3pt", "attempted_3pt"))
        .withColumns(
            {"shot_pct": shot_pct(), "three_rate": col("attempted_3pt") / col("shots")}
        )
    )
