"""Forecast next season's three-point accuracy.

A forecast is the player's historical accuracy, exponentially weighted by ``decay`` per season and
shrunk toward the league average with a prior of ``strength`` pseudo-attempts. Both hyperparameters are
selected by a grid search that backtests on the most recent seasons.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    try_divide,
    when,
)

from shotlake.functions.common import literal_struct_array, sum_if, sums
from shotlake.operators.totals import shot_pct

DECAY_GRID = (0.6, 0.75, 0.9, 1.0)
PRIOR_STRENGTH_GRID = (10.0, 20.0, 40.0, 80.0, 160.0, 320.0, 640.0)
DEFAULT_HYPERPARAMETERS = (0.9, 80.0)
BACKTESTED_SEASONS = 4


def forecast_accuracy(player_seasons: DataFrame, season: int) -> DataFrame:
    """Compute ``forecast_pct`` for ``season`` for each player with attempts in the previous one (``last_attempts``).

    ``player_seasons`` must have ``made_3pt`` and ``attempted_3pt``. Only rows before ``season`` are used.
    """
    history = player_seasons.filter(col("season") < season)
    league_totals = (
        history.groupBy("season").agg(*sums("made_3pt", "attempted_3pt")).collect()
    )
    trials = list(product(range(season - BACKTESTED_SEASONS, season), DECAY_GRID))
    best_params = (
        _build_forecast_features(history, league_totals, trials)
        .filter(col("attempted_3pt") > 0)
        .withColumn("strength", explode(lit(list(PRIOR_STRENGTH_GRID))))
        .groupBy("decay", "strength")
        .agg(_weighted_mse(_forecast_pct(col("strength"))).alias("error"))
        .orderBy(F.round("error", 12), "decay", "strength")
        .first()
    )
    decay, strength = (
        (best_params.decay, best_params.strength)
        if best_params
        else DEFAULT_HYPERPARAMETERS
    )
    return _build_forecast_features(history, league_totals, [(season, decay)]).select(
        "player_id",
        "last_attempts",
        (col("last_made") / col("last_attempts")).alias("last_pct"),
        _forecast_pct(lit(strength)).alias("forecast_pct"),
    )


def evaluate_forecasts(
    forecasts: DataFrame, player_seasons: DataFrame, season: int
) -> DataFrame:
    """Return one row with the attempt-weighted MSE of the forecasts and the last-season and pooled-rate baselines."""
    history = player_seasons.filter(col("season") < season)
    pooled_pct = (
        history.agg(*sums("made_3pt", "attempted_3pt")).select(shot_pct()).scalar()
    )
    actuals = player_seasons.filter(
        (col("season") == season) & (col("attempted_3pt") > 0)
    )
    evaluation_df = forecasts.join(actuals, "player_id").withColumn(
        "pooled_pct", pooled_pct
    )
    errors = [
        _weighted_mse(col(f"{name}_pct")).alias(f"{name}_error")
        for name in ("forecast", "last", "pooled")
    ]
    return evaluation_df.agg(count("*").alias("players"), *errors)


def _build_forecast_features(
    history: DataFrame, league_totals: list[Row], trials: list[tuple[int, float]]
) -> DataFrame:
    """Aggregate weighted history, previous-season totals and actuals per player, ``target`` season and ``decay``."""
    rows = [
        {
            "target": target,
            "decay": decay,
            "league_pct": _league_pct(league_totals, target, decay),
        }
        for target, decay in trials
    ]
    lag = col("target").cast("long") - col("season")
    weight = when(lag > 0, F.pow("decay", lag - 1))
    return (
        history.select(
            "*",
            inline(
                literal_struct_array(
                    rows, "target int, decay double, league_pct double"
                )
            ),
        )
        .groupBy("player_id", "target", "decay", "league_pct")
        .agg(
            F.sum(weight * col("made_3pt")).alias("past_made"),
            F.sum(weight * col("attempted_3pt")).alias("past_attempts"),
            sum_if(lag == 1, "made_3pt").alias("last_made"),
            sum_if(lag == 1, "attempted_3pt").alias("last_attempts"),
            sum_if(lag == 0, "made_3pt").alias("made_3pt"),
            sum_if(lag == 0, "attempted_3pt").alias("attempted_3pt"),
        )
        .filter(col("last_attempts") > 0)
    )


def _league_pct(league_totals: list[Row], target: int, decay: float) -> float:
    weighted_rows = [
        (decay ** (target - 1 - row.season), row)
        for row in sorted(league_totals)
        if row.season < target
    ]
    attempts = sum(weight * row.attempted_3pt for weight, row in weighted_rows)
    return (
        sum(weight * row.made_3pt for weight, row in weighted_rows) / attempts
        if attempts
        else 0.0
    )


def _forecast_pct(strength: Column) -> Column:
    smoothed_pct = try_divide(
        col("past_made") + strength * col("league_pct"), col("past_attempts") + strength
    )
    return least(greatest(smoothed_pct, lit(0.0)), lit(1.0))


def _weighted_mse(forecast: Column) -> Column:
    residual = shot_pct() - forecast
    return F.sum(col("attempted_3pt") * residual * residual) / F.sum("attempted_3pt")
