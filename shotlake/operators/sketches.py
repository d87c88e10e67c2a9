"""Compact shot summaries: approximate distinct counts and quantiles, frequent locations and stratified samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log2,
    percentile_approx,
    when,
)

from shotlake.functions.common import deterministic_uniform, sums
from shotlake.functions.court import distance_in_feet
from shotlake.functions.hexgrid import CELL
from shotlake.operators.court_maps import assign_hex_bins
from shotlake.operators.ordering import top_k_per_small_group
from shotlake.session import broadcast_if_small, checkpoint


def estimate_shooters_per_cell(shots: DataFrame, hll_precision: int = 12) -> DataFrame:
    """Estimate distinct ``shooters`` per cell and season. Rows with a null season cover all seasons.

    The all-season rows merge the per-season HyperLogLog sketches to avoid rescanning the shots.
    A precision of 12 bits gives a standard error of 1.6%.
    """
    season_sketches = (
        assign_hex_bins(shots)
        .groupBy("season", *CELL)
        .agg(
            count("*").alias("attempts"),
            hll_sketch_agg("player_id", hll_precision).alias("sketch"),
        )
    )
    return season_sketches.groupingSets(
        [["season", *CELL], list(CELL)], "season", *CELL
    ).agg(
        *sums("attempts"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("shooters"),
    )


def estimate_distance_quantiles(
    shots: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate shot distance percentiles in feet (``p25`` etc.), with a rank error of ``1 / accuracy``."""
    quantiles = percentile_approx(
        distance_in_feet(), [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        shots.groupBy(*by)
        .agg(count("*").alias("shots"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percentile}": col("quantiles")[i]
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def find_frequent_locations(
    shots: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find coordinates that account for at least ``1 / support_denominator`` of a season's shots.

    Court coordinates are integers, so their cardinality is low enough for exact counts.
    """
    location_counts = checkpoint(
        shots.groupBy("season", "loc_x", "loc_y").agg(count("*").alias("shots"))
    )
    season_totals = broadcast_if_small(
        location_counts.groupBy("season").agg(F.sum("shots").alias("season_shots"))
    )
    return location_counts.join(season_totals, "season").filter(
        col("shots") * support_denominator >= col("season_shots")
    )


def stratified_sample(
    df: DataFrame, by: Sequence[str], sample_size: int, row_id: Column, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group without replacement, adding a sampling ``weight``.

    Sampling uses a hash of ``row_id``, so it is deterministic across reruns and task retries. The id must
    distinguish duplicate rows; otherwise they would be included or excluded together.
    """
    hashed = df.withColumn("lot", deterministic_uniform(lit(seed), row_id))
    # A cumulative histogram of the hashes in power-of-two buckets gives a threshold that keeps at least
    # ``sample_size`` rows, but only about twice that many. Only these candidates are shuffled and sorted.
    group_window = Window.partitionBy(*by)
    has_enough_rows = col("passing") >= least("total", lit(sample_size))
    thresholds = (
        hashed.groupBy(*by, ceil(log2("lot")).alias("power"))
        .count()
        .withColumns(
            {
                "passing": F.sum("count").over(group_window.orderBy("power")),
                "total": F.sum("count").over(group_window),
            }
        )
        .groupBy(*by, greatest(col("total") / sample_size, lit(1.0)).alias("weight"))
        .agg(F.min(when(has_enough_rows, col("power"))).alias("cut_off"))
    )
    candidates = hashed.join(broadcast_if_small(thresholds), list(by)).filter(
        log2("lot") <= col("cut_off")
    )
    return top_k_per_small_group(candidates, by, ["lot"], sample_size).select(
        *df.columns, "weight"
    )
