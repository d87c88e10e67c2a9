"""Season-over-season trends in three-point accuracy and contest rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, try_divide, zeroifnull

from shotlake.functions.common import sum_if, sums
from shotlake.functions.seasons import season_label, season_name, season_token
from shotlake.operators.efficiency import efficiency_points
from shotlake.operators.reconcile import MEASURES, reconcile
from shotlake.operators.totals import ENTITY_KEY, ENTITY_SEASON_KEY


def season_trend(contested: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``pairs`` count, measure totals and both rates (as ratios of sums) per ``by`` and season.

    Player and team rows are aggregated together unless ``by`` separates them, so a shot may be double-counted.
    """
    return efficiency_points(
        contested.groupBy(*by, "season").agg(
            count("*").alias("pairs"), *sums(*MEASURES)
        )
    )


def get_available_seasons(contested: DataFrame) -> DataFrame:
    """Return the seasons in the reconciled data, with their ``token``, ``full_name`` and ``season_label``."""
    season = col("season")
    label_columns = {
        "token": season_token(season),
        "full_name": season_name(season),
        "season_label": season_label(season),
    }
    return contested.select("season").distinct().withColumns(label_columns)


def compute_trend_with_coverage(summary: DataFrame, hustle: DataFrame) -> DataFrame:
    """Compute the season trend per entity type, with the share of attempts retained by reconciliation."""
    group_key = ["season", "entity_type"]
    min_counts = hustle.groupBy(*ENTITY_SEASON_KEY).agg(
        F.min("contested_shots_3pt").alias("lowest")
    )
    coverage = (
        summary.join(min_counts, list(ENTITY_SEASON_KEY), "left")
        .groupBy(*group_key)
        .agg(
            F.sum("attempted_3pt").alias("all_attempts"),
            sum_if(col("lowest") <= col("attempted_3pt"), "attempted_3pt").alias(
                "covered_attempts"
            ),
        )
    )
    return coverage.join(
        season_trend(reconcile(summary, hustle), ["entity_type"]), group_key, "left"
    ).select(
        *group_key,
        zeroifnull("pairs").alias("pairs"),
        "shot_pct",
        "contest_pct",
        "all_attempts",
        "covered_attempts",
        try_divide("covered_attempts", "all_attempts").alias("coverage"),
    )


def entity_trend_changes(contested: DataFrame) -> DataFrame:
    """Compute each player's and team's rates per season, with the change from its previous available season."""
    entity_window = Window.partitionBy(*ENTITY_KEY).orderBy("season")
    rates = ("shot_pct", "contest_pct")
    # Group by a struct: grouping by the join keys directly would reuse the join's partitioning, which
    # prevents Spark from splitting a skewed entity-season key that dominates the feed.
    trends = season_trend(
        contested.withColumn("entity", struct(*ENTITY_KEY)), ["entity"]
    )
    return trends.select("entity.*", "season", *rates).select(
        *ENTITY_SEASON_KEY,
        *rates,
        lag("season").over(entity_window).alias("previous_season"),
        *(
            (col(rate) - lag(rate).over(entity_window)).alias(f"{rate}_change")
            for rate in rates
        ),
    )
