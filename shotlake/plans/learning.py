"""Jobs that train shot and shooter models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from shotlake.functions.common import union_by_name
from shotlake.functions.hexgrid import CELL
from shotlake.lake import ValidatedLake, Lake
from shotlake.models import clusters, forecast, imputation, make_probability
from shotlake.models.location_effects import compute_adjusted_accuracy
from shotlake.models.neighbours import find_similar_players
from shotlake.models.patterns import learn_patterns, count_shots_by_usage
from shotlake.models.skill import estimate_skill
from shotlake.operators.shots import SHOT_KEY
from shotlake.operators.totals import compute_player_totals
from shotlake.session import checkpoint, run_concurrently
from shotlake.sources.store import Store


def shot_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shot locations into eight areas and compute the accuracy of each."""
    return clusters.cluster_shot_locations(Lake(spark, data_dir).shots())


def shooter_archetypes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster regular shooters into five archetypes by shot share per zone, and store each archetype's profile."""
    players = clusters.with_archetypes(
        clusters.compute_zone_shares(ValidatedLake(spark, data_dir).shots())
    )
    Store(spark, out_dir).table("archetypes").write(
        clusters.summarize_archetypes(players)
    )
    return players


def similar_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by court map similarity for each player with at least 50 shots."""
    return find_similar_players(Lake(spark, data_dir).player_cells())


def location_adjusted_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate each player's shooting ability and the difficulty of the cells they shoot from."""
    return compute_adjusted_accuracy(Lake(spark, data_dir).player_cells())


def three_point_skill_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's true three-point accuracy, shrinking small samples toward a fitted prior."""
    return estimate_skill(Lake(spark, data_dir).threes())


def shot_make_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_scored_season: int = 2023,
) -> DataFrame:
    """Train and store a make-probability model on earlier seasons, then score later shots."""
    shots = ValidatedLake(spark, data_dir).shots()
    store = Store(spark, out_dir)
    model_table = store.table("make_model", partition_by=["level"])
    model_table.write(
        make_probability.train(shots.filter(col("season") < first_scored_season))
    )
    scored_shots = make_probability.score(
        shots.filter(col("season") >= first_scored_season), model_table.read()
    )
    store.report("make_model_log_loss").write(
        make_probability.compute_log_losses(scored_shots)
    )
    return scored_shots.select(
        *SHOT_KEY,
        "season",
        "player_id",
        "loc_x",
        "loc_y",
        "shot_made_flag",
        "make_probability"
    )


def next_season_accuracy_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, season: int = 2024
) -> DataFrame:
    """Forecast each player's three-point accuracy from prior seasons, and report the forecast error."""
    player_seasons = checkpoint(
        compute_player_totals(ValidatedLake(spark, data_dir).threes())
    )
    forecasts = forecast.forecast_accuracy(player_seasons, season)
    Store(spark, out_dir).report("forecast_error").write(
        forecast.evaluate_forecasts(forecasts, player_seasons, season)
    )
    return forecasts


def impute_contested_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_season: int = 2024,
) -> DataFrame:
    """Estimate contested threes for each player season, and report the error on a held-out season."""
    lake = ValidatedLake(spark, data_dir)
    observations = checkpoint(
        imputation.with_observed_counts(
            compute_player_totals(lake.threes()), lake.table("hustle_player")
        )
    )
    predictions = imputation.with_predicted_counts(observations, held_out_season)
    Store(spark, out_dir).report("imputation_error").write(
        imputation.evaluate_held_out_season(predictions, held_out_season)
    )
    return predictions


def shot_pattern_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rare_below: int = 50
) -> DataFrame:
    """Fit latent shot patterns and per-player mixture weights to build full, smoothed maps for low-volume shooters.

    Patterns and weights are stored. The result is a union of three ``part`` types, in each of which ``share``
    sums to 1: a ``pattern`` over the cells, a player's ``mix`` over the patterns, and a ``map`` over
    the cells for each player with fewer than ``rare_below`` shots. Cells include their ``radius`` and centre.
    Out-of-bounds and backcourt shots have no cell and are counted in a report.
    """
    shots = ValidatedLake(spark, data_dir).shots()
    store = Store(spark, out_dir)
    patterns, fitted_mixtures = learn_patterns(shots)
    pattern_table = store.table("shot_patterns")
    mixture_table = store.table("pattern_mixes")
    run_concurrently(
        spark,
        lambda: pattern_table.write(patterns.table(spark)),
        lambda: mixture_table.write(fitted_mixtures),
        lambda: store.report("pattern_shots").write(count_shots_by_usage(shots)),
    )
    mixtures = mixture_table.read()
    weights = mixtures.select(
        "player_id", "shots", posexplode("mix").alias("pattern", "share")
    )
    parts = {
        "pattern": pattern_table.read(),
        "mix": weights.withColumn("pattern", col("pattern") + 1),
        "map": patterns.smooth_maps(mixtures.filter(col("shots") < rare_below)),
    }
    tagged_parts = (df.withColumn("part", lit(part)) for part, df in parts.items())
    combined = union_by_name(tagged_parts)
    return combined.select(
        "part",
        "player_id",
        "shots",
        "pattern",
        *CELL,
        "share",
        "radius",
        "centre_x",
        "centre_y"
    )
