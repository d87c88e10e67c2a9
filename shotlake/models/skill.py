"""Empirical-Bayes estimates of three-point accuracy under a beta prior learned from all players."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from shotlake.session import checkpoint

PRIOR_STRENGTH_BOUNDS = (1.0, 1000.0)

_PRIOR_MEAN_BOUNDS = (1e-12, 1 - 1e-12)
_STRENGTH_GRID_SIZE = 25


def estimate_skill(three_point_shots: DataFrame) -> DataFrame:
    """Return per-player ``attempts``, ``made``, the prior, and ``estimated_pct``, the rate shrunk toward the prior."""
    counts = checkpoint(
        three_point_shots.groupBy("player_id").agg(
            count("*").alias("attempts"),
            count_if(col("shot_made_flag") == 1).alias("made"),
        )
    )
    mean, strength = fit_prior(counts)
    posterior_mean = (col("made") + mean * strength) / (col("attempts") + strength)
    return counts.withColumns(
        {
            "prior_mean": lit(mean),
            "prior_strength": lit(strength),
            "estimated_pct": posterior_mean,
        }
    )


def fit_prior(counts: DataFrame) -> tuple[float, float]:
    """Return the mean and strength (alpha + beta) that maximise the beta-binomial likelihood of the counts.

    The likelihood depends only on the histograms of makes, misses and attempts per player.
    With n shots in total, each histogram has at most about sqrt(2n) distinct values, so all three
    stay small regardless of the number of players.
    """
    histograms = (
        counts.withColumn("missed", col("attempts") - col("made"))
        .unpivot([], ["made", "missed", "attempts"], "measure", "value")
        .groupBy("measure", "value")
        .count()
        .toArrow()
    )
    if not histograms.num_rows:
        return 0.5, PRIOR_STRENGTH_BOUNDS[0]
    measures, values, player_counts = (
        column.to_numpy() for column in histograms.columns
    )
    likelihood = _ProfileLikelihood(
        *(
            _Histogram(values[measures == name], player_counts[measures == name])
            for name in ("made", "missed", "attempts")
        )
    )
    # The profile likelihood may have several local maxima, so every one bracketed by the grid is a candidate.
    grid_slopes = [
        (x, likelihood.slope(x))
        for x in np.geomspace(*PRIOR_STRENGTH_BOUNDS, _STRENGTH_GRID_SIZE)
    ]
    local_maxima = [
        _find_root_decreasing(likelihood.slope, low, high)
        for (low, slope_low), (high, slope_high) in pairwise(grid_slopes)
        if slope_low > 0 >= slope_high
    ]
    strength = max([*PRIOR_STRENGTH_BOUNDS, *local_maxima], key=likelihood.value)
    return float(likelihood.best_mean(strength)), float(strength)


@dataclass(frozen=True)
class _Histogram:
    values: np.ndarray
    players: np.ndarray

    def log_rising(self, base: float) -> float:
        """Sum the log rising factorial, log(base * (base + 1) * ... * (base + value - 1)), over all players."""
        return self.players @ np.array(
            [math.lgamma(base + value) - math.lgamma(base) for value in self.values]
        )

    def log_rising_slope(self, base: float) -> float:
        """Return the derivative of :meth:`log_rising` with respect to ``base``."""
        return self.players @ (_digamma(base + self.values) - _digamma(base))


@dataclass(frozen=True)
class _ProfileLikelihood:
    """The log-likelihood as a function of prior strength, with the mean optimised for each strength."""

    made: _Histogram
    missed: _Histogram
    attempts: _Histogram

    def best_mean(self, strength: float) -> float:
        def scaled_gradient(mean: float) -> float:
            gradient = self.made.log_rising_slope(
                mean * strength
            ) - self.missed.log_rising_slope((1 - mean) * strength)
            return gradient * mean * (1 - mean)

        return _find_root_decreasing(scaled_gradient, *_PRIOR_MEAN_BOUNDS)

    def value(self, strength: float) -> float:
        alpha = self.best_mean(strength) * strength
        log_numerator = self.made.log_rising(alpha) + self.missed.log_rising(
            strength - alpha
        )
        return log_numerator - self.attempts.log_rising(strength)

    def slope(self, strength: float) -> float:
        mean = self.best_mean(strength)
        return (
            mean * self.made.log_rising_slope(mean * strength)
            + (1 - mean) * self.missed.log_rising_slope((1 - mean) * strength)
            - self.attempts.log_rising_slope(strength)
        )


def _digamma(x: np.ndarray | float) -> np.ndarray:
    """Approximate digamma using the asymptotic series at ``x + 16`` and the recurrence relation."""
    shifted = x + 16.0
    inv_square = 1 / (shifted * shifted)
    series = inv_square * (
        1 / 12 - inv_square * (1 / 120 - inv_square * (1 / 252 - inv_square / 240))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - (1 / np.add.outer(x, np.arange(16.0))).sum(axis=-1)
    )


def _find_root_decreasing(
    func: Callable[[float], float], low: float, high: float
) -> float:
    """Find a decreasing function's root by Ridders' method, or return the nearest bound if it is not bracketed."""
    f_low, f_high = func(low), func(high)
    while f_low > 0 > f_high and high - low > 1e-13 * high:
        mid = (low + high) / 2
        f_mid = func(mid)
        estimate = mid + (mid - low) * f_mid / math.sqrt(f_mid**2 - f_low * f_high)
        for point, value in ((mid, f_mid), (estimate, func(estimate))):
            if value > 0:
                low, f_low = point, value
            else:
                high, f_high = point, value
    return low if f_low <= 0 else high
