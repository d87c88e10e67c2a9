"""Bootstrap confidence interval for the slope of accuracy on contest rate.

Uses the Poisson bootstrap: in each resample every point is drawn a Poisson(1) number of times. Unlike
drawing exactly n of n, this needs no coordination across partitions, so one pass computes all resamples.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from shotlake.functions.common import sums, snap_to_zero
from shotlake.operators.efficiency import X, Y
from shotlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_REGRESSION_SUM_COLUMNS = ("n", "x", "y", "xx", "xy")
_SLICE_ROWS = 2000

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def bootstrap_slope_interval(
    points: DataFrame, resamples: int = 1000, level: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return one row: the ``points`` count, least-squares ``slope``, and bounds ``slope_low`` and ``slope_high``."""
    # Group duplicate points and seed their draws from their values, so the draws are independent of partitioning.
    distinct_points = points.groupBy(X, Y).agg(count("*").alias("copies"))
    seeded = distinct_points.withColumn(
        "seed", shiftrightunsigned(xxhash64(lit(seed), X, Y), 1)
    )
    fields = ", ".join(
        f"{name} double" for name in (*_REGRESSION_SUM_COLUMNS, "min_x", "max_x")
    )
    slope_expr = "if(min_x < max_x, try_divide(n * xy - x * y, n * xx - x * x), NULL)"
    slopes = (
        seeded.mapInArrow(
            partial(_compute_resampled_sums, resamples=resamples),
            f"resample bigint, {fields}",
        )
        .groupBy("resample")
        .agg(
            *sums(*_REGRESSION_SUM_COLUMNS),
            F.min("min_x").alias("min_x"),
            F.max("max_x").alias("max_x"),
        )
        .withColumn("slope", snap_to_zero(slope_expr))
    )
    is_original = col("resample") == 0
    tail_prob = (1 - level) / 2
    resampled_slope = when(~is_original, col("slope"))
    return slopes.agg(
        zeroifnull(F.max(when(is_original, col("n")))).cast("long").alias("points"),
        F.max(when(is_original, col("slope"))).alias("slope"),
        percentile(resampled_slope, tail_prob).alias("slope_low"),
        percentile(resampled_slope, 1 - tail_prob).alias("slope_high"),
    )


def sample_poisson(means: np.ndarray, seeds: np.ndarray, num_draws: int) -> np.ndarray:
    """Return a row of ``num_draws`` Poisson samples per mean, determined only by the mean and its seed."""
    bits = (
        seeds.astype(np.uint64)[:, None]
        + np.arange(1, num_draws + 1, dtype=np.uint64) * _STEP
    )
    bits = (bits ^ (bits >> np.uint64(30))) * _MIX_1
    uniform = ((bits ^ (bits >> np.uint64(27))) * _MIX_2) / 2.0**64
    draws = np.empty(uniform.shape, np.int64)
    for mean in np.unique(means):
        # Inverse transform sampling, truncated to values with non-negligible probability in double precision.
        half_width = int(10 * np.sqrt(mean)) + 10
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        log_weights = np.cumsum(np.log(mean / np.maximum(support, 1)))
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
        draws[means == mean] = support[
            np.searchsorted(cumulative / cumulative[-1], uniform[means == mean])
        ]
    return draws


def _compute_resampled_sums(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's regression sums for every resample. Resample 0 is the original data."""
    for chunk in (
        batch.slice(start, _SLICE_ROWS)
        for batch in batches
        for start in range(0, len(batch), _SLICE_ROWS)
    ):
        x, y, copies, seeds = (
            chunk[name].to_numpy() for name in (X, Y, "copies", "seed")
        )
        draws = np.column_stack(
            [copies, sample_poisson(copies, seeds, resamples)]
        ).astype(float)
        totals = np.stack([np.ones_like(x), x, y, x * x, x * y]) @ draws
        rates = np.broadcast_to(x[:, None], draws.shape)
        is_sampled = draws > 0
        yield pa.record_batch(
            {
                "resample": np.arange(resamples + 1),
                **dict(zip(_REGRESSION_SUM_COLUMNS, totals)),
                "min_x": rates.min(axis=0, where=is_sampled, initial=np.inf),
                "max_x": rates.max(axis=0, where=is_sampled, initial=-np.inf),
            }
        )
