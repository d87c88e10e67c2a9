"""Scatter points and least-squares regressions of three-point accuracy on contest rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, expr, try_divide, var_pop

from shotlake.functions.common import sums, snap_to_zero
from shotlake.functions.labels import fit_caption
from shotlake.operators.ordering import exact_median
from shotlake.operators.totals import shot_pct
from shotlake.session import broadcast_if_small, checkpoint

X, Y = "contest_pct", "shot_pct"


def efficiency_points(contested: DataFrame) -> DataFrame:
    """Add ``shot_pct`` and ``contest_pct``, both null when there are no attempts. No minimum sample size applies."""
    return contested.withColumns(
        {Y: shot_pct(), X: try_divide("contested_3pt", "attempted_3pt")}
    )


def get_plottable_points(contested: DataFrame) -> DataFrame:
    """Return the efficiency points for rows with at least one attempt."""
    return efficiency_points(contested.filter(col("attempted_3pt") > 0))


def extent_aggregates() -> list[Column]:
    """Return aggregates for the ``points`` count and the axis bounds ``min_x``, ``max_x``, ``min_y`` and ``max_y``."""
    return [
        count("*").alias("points"),
        F.min(X).alias("min_x"),
        F.max(X).alias("max_x"),
        F.min(Y).alias("min_y"),
        F.max(Y).alias("max_y"),
    ]


def fit_linear_regression(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's extent and least-squares fit of accuracy on contest rate in a single pass.

    The fit consists of ``slope``, ``intercept``, the endpoints ``start_y`` and ``end_y``, ``r_squared`` and
    ``caption``. All are null with fewer than two distinct rates; the last two are also null if accuracy is constant.
    """
    moments = points.groupBy(*by).agg(
        *extent_aggregates(),
        avg(X).alias("mean_x"),
        avg(Y).alias("mean_y"),
        var_pop(X).alias("var_x"),
        var_pop(Y).alias("var_y"),
        covar_pop(X, Y).alias("covariance"),
    )
    return _line_from_moments(moments)


def fit_weighted_regression(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`fit_linear_regression`, but weight each point by its attempts and add the total ``attempts``."""
    terms = (X, Y, f"{X} * {X}", f"{Y} * {Y}", f"{X} * {Y}")
    x, y, xx, yy, xy = (
        f"(sum({term} * attempted_3pt) / sum(attempted_3pt))" for term in terms
    )
    moments = points.groupBy(*by).agg(
        *extent_aggregates(),
        F.sum("attempted_3pt").alias("attempts"),
        expr(x).alias("mean_x"),
        expr(y).alias("mean_y"),
        expr(f"{xx} - {x} * {x}").alias("var_x"),
        expr(f"{yy} - {y} * {y}").alias("var_y"),
        expr(f"{xy} - {x} * {y}").alias("covariance"),
    )
    return _line_from_moments(moments)


def with_residuals(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each point's fitted value ``expected_pct`` and ``residual`` from its group's regression."""
    points = checkpoint(points)
    coefficients = broadcast_if_small(
        fit_linear_regression(points, by).select(*by, "slope", "intercept")
    )
    return points.join(coefficients, list(by)).select(
        *points.columns,
        snap_to_zero(f"intercept + slope * {X}").alias("expected_pct"),
        snap_to_zero(f"{Y} - (intercept + slope * {X})").alias("residual"),
    )


def summarize_contest_bands(points: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute pooled and median accuracy per entity type and equal-width contest rate band."""
    scaled = f"{num_bands} * contested_3pt"
    band = expr(
        f"least(({scaled} - pmod({scaled}, attempted_3pt)) div attempted_3pt, {num_bands - 1})"
    )
    key = ["entity_type", "band"]
    measures = ["made_3pt", "attempted_3pt"]
    value_counts = checkpoint(
        points.withColumn("band", band.cast("int"))
        .groupBy(*key, Y)
        .agg(count("*").alias("points"), *sums(*measures))
    )
    pooled = (
        value_counts.groupBy(*key)
        .agg(*sums("points", *measures))
        .withColumn("pooled_pct", shot_pct())
    )
    return pooled.join(
        exact_median(value_counts, key, Y, "points").withColumnRenamed(
            "median", "median_pct"
        ),
        key,
    )


def _line_from_moments(moments: DataFrame) -> DataFrame:
    # Detect constant values by comparing min and max, since floating-point error can make the variance nonzero.
    slope = "if(min_x < max_x, try_divide(covariance, var_x), NULL)"
    fit_cols = {
        "slope": snap_to_zero(slope),
        "intercept": snap_to_zero(f"mean_y - {slope} * mean_x"),
        "r_squared": snap_to_zero(
            f"if(min_y < max_y, {slope} * try_divide(covariance, var_y), NULL)"
        ),
    }
    plot_cols = {
        "start_y": snap_to_zero("intercept + slope * min_x"),
        "end_y": snap_to_zero("intercept + slope * max_x"),
        "caption": fit_caption("slope", "r_squared"),
    }
    fitted = moments.withColumns(fit_cols).withColumns(plot_cols)
    return fitted.drop("mean_x", "mean_y", "var_x", "var_y", "covariance")
