"""Jobs that compute three-point shooting trends over time."""

from pyspark.sql import DataFrame, SparkSession

from shotlake.functions.common import record_id
from shotlake.functions.labels import trend_labels
from shotlake.lake import Lake
from shotlake.operators import entities, timelines, totals, trends
from shotlake.session import checkpoint


def season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-point accuracy and contest rate per season, pooling players and teams, with chart labels."""
    return (
        trends.season_trend(Lake(spark, data_dir).contested())
        .drop("pairs")
        .withColumns(trend_labels())
    )


def season_trend_by_entity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season trend per entity type, with the share of attempts retained after reconciliation."""
    lake = Lake(spark, data_dir)
    return trends.compute_trend_with_coverage(checkpoint(lake.summary()), lake.hustle())


def entity_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season trend for each player and team, with the change from their previous season."""
    return trends.entity_trend_changes(Lake(spark, data_dir).contested())


def three_point_leaders(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each season's top players and top teams by three-pointers made, with names and accuracy."""
    lake = Lake(spark, data_dir)
    leaders_df = totals.rank_season_leaders(lake.summary(), places)
    return entities.with_names_by_entity_type(
        leaders_df, lake.table("players"), lake.table("teams")
    ).select(
        "season",
        "entity_type",
        "place",
        "x_id",
        "full_name",
        "made_3pt",
        "attempted_3pt",
        "shot_pct",
    )


def season_to_date_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's cumulative season-to-date three-point accuracy by game date."""
    return timelines.compute_season_to_date(Lake(spark, data_dir).threes())


def rolling_three_point_form(
    spark: SparkSession, data_dir: str, span: int = 100
) -> DataFrame:
    """Compute rolling accuracy over a player's last ``span`` three-point attempts, at each career attempt."""
    return timelines.compute_rolling_accuracy(
        Lake(spark, data_dir).threes(), record_id(), span
    )


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each player's season into stints at team changes, with three-point totals per stint."""
    return timelines.compute_team_stints(Lake(spark, data_dir).shots())
