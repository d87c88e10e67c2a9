"""Reconciliation of three-point totals with contested counts from the hustle feeds.

The two sources are collected separately and disagree, so a row is kept only where both exist and
the count does not exceed the attempts. Values are never zero-filled or clamped. The feeds count the
shots an entity contested as a defender, so the contest rate is a proxy for pressure rather than a
true share of the entity's own attempts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shotlake.functions.common import all_not_null
from shotlake.operators.totals import ENTITY_SEASON_KEY, PLAYER, TEAM

MEASURES = ("made_3pt", "attempted_3pt", "contested_3pt")


def normalize_hustle_feed(feed: DataFrame, entity_type: str) -> DataFrame:
    """Normalize a player or team feed to use the same key columns as the summary."""
    return feed.select(
        lit(entity_type).alias("entity_type"),
        col(f"{entity_type}_id").alias("x_id"),
        "season",
        "contested_shots_3pt",
        "fetched_at",
    )


def union_hustle_feeds(player_feed: DataFrame, team_feed: DataFrame) -> DataFrame:
    """Union the player and team feeds, preserving null ids, null counts and duplicates."""
    return normalize_hustle_feed(player_feed, PLAYER).unionByName(
        normalize_hustle_feed(team_feed, TEAM)
    )


def outer_join_sources(
    summary: DataFrame, hustle: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Full outer join totals with feed rows. Each duplicate feed row produces its own output row."""
    join_key = [*by, *ENTITY_SEASON_KEY]
    counts = hustle.select(*join_key, col("contested_shots_3pt").alias("contested_3pt"))
    return summary.join(counts, join_key, "full").select(*join_key, *MEASURES)


def is_consistent() -> Column:
    """Check that contested threes do not exceed attempted threes."""
    return col("contested_3pt") <= col("attempted_3pt")


def drop_incomplete(merged: DataFrame) -> DataFrame:
    """Drop rows with any null measure, effectively turning the outer join into an inner join."""
    return merged.filter(all_not_null(MEASURES))


def filter_consistent(merged: DataFrame) -> DataFrame:
    """Keep rows whose contested count does not exceed their attempts."""
    return merged.filter(is_consistent())


def reconcile(
    summary: DataFrame, hustle: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join totals with feed rows on entity, season and ``by``, keeping every complete and consistent match."""
    return filter_consistent(drop_incomplete(outer_join_sources(summary, hustle, by)))


def audit_reconciliation(summary: DataFrame, hustle: DataFrame) -> DataFrame:
    """Label every merged row with an ``outcome``: ``kept``, or the reason reconciliation drops it."""
    counts = hustle.select(
        *ENTITY_SEASON_KEY,
        col("contested_shots_3pt").alias("contested_3pt"),
        lit(True).alias("in_feed"),
    )
    # Spark cannot split skewed keys in a full outer join, so use a left join plus an anti join.
    feed_rows = counts.join(summary, list(ENTITY_SEASON_KEY), "left")
    summary_only = summary.join(
        hustle.select(*ENTITY_SEASON_KEY).distinct(),
        list(ENTITY_SEASON_KEY),
        "left_anti",
    )
    outcome = (
        when(col("attempted_3pt").isNull(), "no_threes")
        .when(col("in_feed").isNull(), "no_feed_row")
        .when(col("contested_3pt").isNull(), "null_count")
        .when(~is_consistent(), "exceeds_attempts")
        .otherwise("kept")
    )
    merged = feed_rows.unionByName(summary_only, allowMissingColumns=True)
    return merged.select(*ENTITY_SEASON_KEY, *MEASURES, outcome.alias("outcome"))
