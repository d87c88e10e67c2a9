"""Estimate the probability that a shot is made.

The base probability is the make rate of the shot's situation: its distance in whole feet and its
action type. Situation rates are shrunk toward the distance rate, and distance rates toward the league
rate. A per-shooter offset then adjusts the log-odds for performance above or below expectation.

The model is a table with one ``log_odds`` per ``level`` and key, so it is stored like any other table
and applied by joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    substring_index,
    when,
    zeroifnull,
)

from shotlake.functions.common import sums
from shotlake.functions.court import distance_in_feet
from shotlake.session import broadcast_if_small, checkpoint

LEAGUE = "league"
DISTANCE = "distance"
SITUATION = "situation"
SHOOTER = "shooter"

# Shots at or beyond this distance in feet are all heaves and share one bucket.
MAX_DISTANCE_BUCKET = 40
# The sample size at which a group's observed rate and its prior rate have equal weight.
PRIOR_SHOTS = 50
# Prior precision (inverse variance) of the per-shooter log-odds offsets.
SHOOTER_PRECISION = 16

_SITUATION_KEY = ["feet", "action"]


def train(shots: DataFrame) -> DataFrame:
    """Fit the model in two passes over ``shots``: one for situation rates and one for shooter offsets."""
    features = _with_features(shots).withColumn("made", _is_made().cast("int"))
    situation_counts = checkpoint(
        features.groupBy(*_SITUATION_KEY).agg(count("*").alias("shots"), *sums("made"))
    )
    league_rate = situation_counts.agg(
        ((zeroifnull(F.sum("made")) + 1) / (zeroifnull(F.sum("shots")) + 2)).alias(
            "rate"
        )
    )
    distance_rates = (
        situation_counts.groupBy("feet")
        .agg(*sums("shots", "made"))
        .select("feet", _smoothed_rate(league_rate.scalar()))
    )
    situation_rates = situation_counts.join(distance_rates, "feet").select(
        *_SITUATION_KEY, _smoothed_rate(col("rate"))
    )

    # One Newton step of a ridge-penalised logistic regression on the shooter.
    rate = col("rate")
    shooter_offset = F.sum(col("made") - rate) / (
        F.sum(rate * (1 - rate)) + SHOOTER_PRECISION
    )
    model = (
        features.join(broadcast_if_small(situation_rates), _SITUATION_KEY)
        .groupBy(lit(SHOOTER).alias("level"), "player_id")
        .agg(shooter_offset.alias("log_odds"))
    )
    for level, rates in {
        LEAGUE: league_rate,
        DISTANCE: distance_rates,
        SITUATION: situation_rates,
    }.items():
        terms = rates.withColumns(
            {"level": lit(level), "log_odds": log(rate / (1 - rate))}
        )
        model = model.unionByName(terms.drop("rate"), allowMissingColumns=True)
    return model


def score(shots: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``make_probability`` and the league rate as ``baseline``. Unseen features fall back to a coarser level."""

    def get_terms(level: str, *key_columns: str) -> DataFrame:
        return model.filter(col("level") == level).select(
            *key_columns, col("log_odds").alias(level)
        )

    log_odds = coalesce(SITUATION, DISTANCE, LEAGUE) + zeroifnull(SHOOTER)
    return (
        _with_features(shots)
        .join(get_terms(SITUATION, *_SITUATION_KEY), _SITUATION_KEY, "left")
        .join(get_terms(DISTANCE, "feet"), "feet", "left")
        .join(get_terms(SHOOTER, "player_id"), "player_id", "left")
        .withColumn(LEAGUE, get_terms(LEAGUE).scalar())
        .select(
            *shots.columns,
            _clipped_sigmoid(log_odds).alias("make_probability"),
            _clipped_sigmoid(col(LEAGUE)).alias("baseline")
        )
    )


def compute_log_losses(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the model and of the constant baseline."""

    def log_loss(probability: Column) -> Column:
        return avg(-log(when(_is_made(), probability).otherwise(1 - probability)))

    return predictions.agg(
        count("*").alias("shots"),
        avg(_is_made().cast("int")).alias("make_share"),
        avg("make_probability").alias("mean_probability"),
        log_loss(col("make_probability")).alias("log_loss"),
        log_loss(col("baseline")).alias("baseline_log_loss"),
    )


def _is_made() -> Column:
    return col("shot_made_flag") == 1


def _with_features(shots: DataFrame) -> DataFrame:
    # Strip the parenthesised notes that scorers append, as they do not affect the action type.
    action = substring_index(coalesce("action_type", lit("")), " (", 1)
    return shots.withColumns(
        {
            "feet": least(floor(distance_in_feet()), lit(MAX_DISTANCE_BUCKET)),
            "action": action,
        }
    )


def _smoothed_rate(prior_rate: Column) -> Column:
    return (
        (col("made") + PRIOR_SHOTS * prior_rate) / (col("shots") + PRIOR_SHOTS)
    ).alias("rate")


def _clipped_sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function, clipping the input so the result is never exactly 0 or 1."""
    return 1 / (1 + exp(-least(greatest(log_odds, lit(-12.0)), lit(12.0))))
