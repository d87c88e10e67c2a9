"""Linear regression on the efficiency points, robust to outlier seasons at 0% or 100% (Huber, 1964)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    zeroifnull,
)

from shotlake.functions.common import literal_struct_array, create_literal_df
from shotlake.operators.efficiency import X, Y
from shotlake.session import checkpoint

# Line search step sizes for Newton and iteratively reweighted least squares (IRLS), all evaluated in one pass.
_NEWTON_STEP_SIZES = (1, 1 / 2, 1 / 8, 1 / 64)
_IRLS_STEP_SIZES = (1, 4, 32, 1024)
_GRADIENT_TOLERANCE_PER_POINT = 1e-13
_MAX_PASSES = 200


@dataclass(frozen=True)
class _CandidateFit:
    """A candidate line (intercept, slope) with the loss, negative gradient and curvature matrices from one pass."""

    line: np.ndarray
    loss: float
    descent: np.ndarray
    curvature: np.ndarray
    reweighted_curvature: np.ndarray

    def next_lines(self) -> list[np.ndarray]:
        """Return the next candidates. Newton converges once the inliers are stable; IRLS always reduces the loss."""
        newton_step = np.linalg.pinv(self.curvature) @ self.descent
        irls_step = np.linalg.pinv(self.reweighted_curvature) @ self.descent
        steps = [size * newton_step for size in _NEWTON_STEP_SIZES] + [
            size * irls_step for size in _IRLS_STEP_SIZES
        ]
        return [self.line + step for step in steps]


def fit_huber_regression(points: DataFrame, delta: float = 0.1) -> DataFrame:
    """Return one row: the ``points`` count, the fitted ``pct_uncontested`` and ``pct_all_contested``, and ``loss``.

    Residuals beyond ``delta`` are penalized linearly instead of quadratically. The fitted values and the loss
    are null if there are fewer than two distinct contest rates.
    """
    distinct_points = checkpoint(points.groupBy(X, Y).agg(F.count("*").alias("copies")))
    count, x_varies, mean_y = distinct_points.agg(
        zeroifnull(F.sum("copies")), F.min(X) < F.max(X), avg(Y)
    ).first()
    fit = {"points": count}
    if x_varies:
        best = _minimise_loss(
            distinct_points,
            np.array([mean_y, 0.0]),
            delta,
            tolerance=_GRADIENT_TOLERANCE_PER_POINT * count,
        )
        fit |= {
            "pct_uncontested": best.line[0],
            "pct_all_contested": best.line.sum(),
            "loss": best.loss,
        }
    schema = (
        "points bigint, pct_uncontested double, pct_all_contested double, loss double"
    )
    return create_literal_df(points.sparkSession, [fit], schema)


def _minimise_loss(
    points: DataFrame, initial_line: np.ndarray, delta: float, tolerance: float
) -> _CandidateFit:
    best, lines = None, [initial_line]
    for _ in range(_MAX_PASSES):
        candidates = _evaluate_candidates(points, lines, delta)
        min_gradient_fit = min(
            candidates, key=lambda candidate: np.abs(candidate.descent).max()
        )
        if np.abs(min_gradient_fit.descent).max() <= tolerance:
            return min_gradient_fit
        min_loss_fit = min(candidates, key=lambda candidate: candidate.loss)
        if best is not None and min_loss_fit.loss >= best.loss:
            return best
        best = min_loss_fit
        lines = min_loss_fit.next_lines()
    raise ArithmeticError(f"The robust fit did not converge in {_MAX_PASSES} passes.")


def _evaluate_candidates(
    points: DataFrame, lines: list[np.ndarray], delta: float
) -> list[_CandidateFit]:
    rows = [
        {"line_no": i, "intercept": line[0], "slope": line[1]}
        for i, line in enumerate(lines)
    ]
    residual = col("residual")
    clipped = col("clipped")
    terms = {
        "loss": clipped * (residual - clipped / 2),
        "inlier": (clipped == residual).cast("double"),
        "weight": delta / greatest(F.abs(residual), lit(delta)),
    }
    moments = [
        expr(
            f"array(sum(copies * {name}), sum(copies * {name} * {X}), sum(copies * {name} * {X} * {X}))"
        )
        for name in ("clipped", "inlier", "weight")
    ]
    totals = (
        points.select(
            "*",
            inline(
                literal_struct_array(
                    rows, "line_no int, intercept double, slope double"
                )
            ),
        )
        .withColumn("residual", col(Y) - col("intercept") - col("slope") * col(X))
        .withColumn("clipped", greatest(lit(-delta), least(residual, lit(delta))))
        .withColumns(terms)
        .groupBy("line_no")
        .agg(F.sum(col("copies") * col("loss")), *moments)
    )
    return [
        _CandidateFit(
            lines[line_no],
            loss,
            np.array(descent[:2]),
            _moments_to_matrix(inliers),
            _moments_to_matrix(weights),
        )
        for line_no, loss, descent, inliers, weights in sorted(totals.collect())
    ]


def _moments_to_matrix(moments: list[float]) -> np.ndarray:
    return np.array([moments[:2], moments[1:]])
