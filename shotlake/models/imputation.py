"""Impute contested three-point counts for the player seasons that reconciliation drops.

A player's contest rate is modeled as a linear league trend over seasons plus a player effect estimated
from their other seasons. The effect has an intercept, shrunk toward zero with a prior of ``strength``
pseudo-attempts, and a drift that only high-volume shooters have enough data to support. A row's own
count is excluded from its player effect (leave-one-out), so ``strength`` can be tuned on the training rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

PRIOR_STRENGTH_GRID = (2.0, 5.0, 10.0, 20.0, 40.0, 80.0, 160.0, 640.0)
# Ridge penalty on the drift, in attempts times squared seasons. Assumes a drift below 0.01 per season.
DRIFT_PENALTY = 5000


def with_observed_counts(
    player_seasons: DataFrame, player_feed: DataFrame
) -> DataFrame:
    """Add ``observed_3pt``: the maximum count in the feed that does not exceed the attempts, or null if none."""
    join_keys = ["player_id", "season"]
    count = col("contested_shots_3pt")
    return (
        player_seasons.join(
            player_feed.select(*join_keys, count).distinct(), join_keys, "left"
        )
        .groupBy(*join_keys, "attempted_3pt")
        .agg(F.max(when(count <= col("attempted_3pt"), count)).alias("observed_3pt"))
    )


def with_predicted_counts(observed: DataFrame, held_out_season: int) -> DataFrame:
    """Add ``predicted_3pt`` to every row, training on the observed counts outside the held-out season."""
    is_training = expr(
        f"observed_3pt IS NOT NULL AND season != {held_out_season} AND attempted_3pt > 0"
    )

    def sum_other_seasons(term: str) -> Column:
        row_value = when(is_training, expr(term)).otherwise(0)
        return F.sum(row_value).over(Window.partitionBy("player_id")) - row_value

    terms = {
        "other_attempts": "attempted_3pt",
        "other_excess": "excess",
        "other_years": "attempted_3pt * year",
        "other_squares": "attempted_3pt * year * year",
        "other_products": "excess * year",
    }
    slope = f"(other_products - mid_year * other_excess) / (other_squares - mid_year * other_years + {DRIFT_PENALTY})"
    with_year = observed.withColumn(
        "year", col("season").cast("double") - held_out_season
    )
    features = (
        with_year.withColumn(
            "league_rate", _fit_league_rate(with_year.filter(is_training))
        )
        .withColumn("excess", expr("observed_3pt - attempted_3pt * league_rate"))
        .withColumns({name: sum_other_seasons(term) for name, term in terms.items()})
        .withColumn(
            "mid_year", coalesce(try_divide("other_years", "other_attempts"), "year")
        )
        .withColumn("drift", expr(f"{slope} * (year - mid_year)"))
    )
    errors = features.filter(is_training).agg(
        *(
            _mean_absolute_error(_predicted_count(strength))
            for strength in PRIOR_STRENGTH_GRID
        )
    )
    _, strength = min(
        zip((round(error or 0.0, 9) for error in errors.first()), PRIOR_STRENGTH_GRID)
    )
    return features.select(
        *observed.columns, _predicted_count(strength).alias("predicted_3pt")
    )


def evaluate_held_out_season(predictions: DataFrame, held_out_season: int) -> DataFrame:
    """Return one row with the mean absolute error of the model and a pooled-rate baseline on the held-out season."""
    labeled = predictions.filter(col("observed_3pt").isNotNull())
    is_held_out = col("season") == held_out_season
    pooled_rate = (
        labeled.filter(~is_held_out)
        .agg(try_divide(F.sum("observed_3pt"), F.sum("attempted_3pt")))
        .scalar()
    )
    return (
        labeled.filter(is_held_out)
        .withColumn("pooled_3pt", col("attempted_3pt") * pooled_rate)
        .agg(
            F.count("*").alias("player_seasons"),
            _mean_absolute_error(col("predicted_3pt")).alias("model_error"),
            _mean_absolute_error(col("pooled_3pt")).alias("pooled_error"),
        )
    )


def _fit_league_rate(training: DataFrame) -> Column:
    """Return the fitted values of an attempt-weighted least-squares regression of contest rate on ``year``."""
    year = col("year")
    attempted = col("attempted_3pt")
    count = col("observed_3pt")
    terms = count, attempted * year, attempted * year * year, count * year
    means = (F.sum(term) / F.sum(attempted) for term in terms)
    year_varies, rate, mean_year, mean_square, mean_product = training.agg(
        F.min(year) < F.max(year), *means
    ).first()
    if not year_varies:
        return lit(rate or 0.0)
    slope = (mean_product - rate * mean_year) / (mean_square - mean_year**2)
    return rate + slope * (year - mean_year)


def _predicted_count(strength: float) -> Column:
    rate = (
        col("league_rate")
        + col("drift")
        + col("other_excess") / (col("other_attempts") + strength)
    )
    return col("attempted_3pt") * least(greatest(rate, lit(0.0)), lit(1.0))


def _mean_absolute_error(prediction: Column) -> Column:
    return avg(F.abs(col("observed_3pt") - prediction))
