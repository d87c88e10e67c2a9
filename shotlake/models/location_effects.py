"""Jointly estimate player accuracy and the shot difficulty of each court cell.

The model is ``made = league mean + player effect + cell effect``, fitted by ridge regression. Given
the cell effects, each player's effect has a closed form. Substituting it leaves a linear system in
the cell effects alone, which conjugate gradient solves in about ten iterations over the cached totals.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from shotlake.functions.common import sums, with_parameters
from shotlake.functions.hexgrid import CELL
from shotlake.session import cached, checkpoint, choose_join_strategy

_RELATIVE_TOLERANCE = 1e-10
_MAX_ITERATIONS = 500


def compute_adjusted_accuracy(
    player_cells: DataFrame, penalty: float = 50.0
) -> DataFrame:
    """Return each player's ``attempts``, ``made`` and ``adjusted_pct`` (the league mean plus the player effect).

    ``player_cells`` must have ``attempts`` and ``made`` per player and cell.
    """
    attempts = col("attempts")

    def fit_player_effects(df: DataFrame, excess: Column) -> DataFrame:
        """Compute the ridge estimate of each player's effect from their sum of ``excess``."""
        effect = F.sum(excess) / (F.sum(attempts) + penalty)
        return df.groupBy("player_id").agg(
            *sums("attempts", "made"), effect.alias("player_effect")
        )

    def sum_cell_residuals(df: DataFrame, excess: Column, output_col: str) -> DataFrame:
        """Sum ``excess`` per cell after subtracting the player effects."""
        players = (
            fit_player_effects(df, excess)
            .select("player_id", "player_effect")
            .hint("shuffle_hash")
        )
        residual = F.sum(excess - attempts * col("player_effect"))
        return (
            df.join(players, "player_id")
            .groupBy(*CELL)
            .agg(residual.alias(output_col), *sums("attempts"))
        )

    # Spark does not coalesce the partitions of a cached table, so take the partition count from a checkpoint.
    checkpointed = checkpoint(
        player_cells.select("player_id", *CELL, "attempts", "made")
    )
    with cached(
        checkpointed.repartition(
            max(checkpointed.rdd.getNumPartitions(), 1), "player_id"
        )
    ) as totals:
        mean = lit(
            totals.agg(try_divide(F.sum("made"), F.sum(attempts))).first()[0]
        ).cast("double")
        excess = col("made") - attempts * mean
        cells = checkpoint(
            sum_cell_residuals(totals, excess, "residual").withColumn(
                "diagonal", attempts + penalty
            )
        )
        join_strategy = choose_join_strategy(cells)

        def join_to_totals(vector: DataFrame, value_col: str) -> DataFrame:
            return totals.join(
                vector.select(*CELL, value_col).hint(join_strategy), list(CELL)
            )

        def matvec(vector: DataFrame) -> DataFrame:
            product = sum_cell_residuals(
                join_to_totals(vector, "direction"),
                attempts * col("direction"),
                "product",
            )
            joined = vector.join(
                product.drop("attempts").hint("shuffle_hash"), list(CELL)
            )
            return joined.withColumn(
                "product", col("product") + penalty * col("direction")
            )

        totals_with_effects = join_to_totals(
            _solve_conjugate_gradient(cells, matvec), "effect"
        )
        players = fit_player_effects(
            totals_with_effects, excess - attempts * col("effect")
        )
        return checkpoint(
            players.withColumn("adjusted_pct", mean + col("player_effect")).drop(
                "player_effect"
            )
        )


def _solve_conjugate_gradient(
    cells: DataFrame, matvec: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve for each cell's ``effect``, given the right-hand side as ``residual`` and a ``diagonal`` preconditioner.

    ``matvec`` adds ``product``, the matrix-vector product with the ``direction`` column.
    """
    residual, direction, product, diagonal = map(
        col, ("residual", "direction", "product", "diagonal")
    )
    terms = (
        residual * residual / diagonal,
        direction * product,
        residual * product / diagonal,
        product**2 / diagonal,
    )
    inner_products = [F.sum(term) for term in terms]
    next_residual = residual - col("step") * product
    update = {
        "effect": col("effect") + col("step") * direction,
        "residual": next_residual,
        "direction": next_residual / diagonal + col("carry") * direction,
    }
    cells = cells.withColumns({"effect": lit(0.0), "direction": residual / diagonal})
    threshold = None
    for _ in range(_MAX_ITERATIONS):
        cells = checkpoint(matvec(cells))
        norm_sq, curvature, cross_term, product_norm_sq = cells.agg(
            *inner_products
        ).first()
        if not norm_sq:
            return cells
        threshold = norm_sq * _RELATIVE_TOLERANCE**2 if threshold is None else threshold
        step = norm_sq / curvature
        # Expanding the square gives the next residual's squared norm without another pass.
        next_norm_sq = norm_sq - 2 * step * cross_term + step * step * product_norm_sq
        cells = with_parameters(
            cells, step=step, carry=next_norm_sq / norm_sq
        ).withColumns(update)
        if next_norm_sq <= threshold:
            return cells
        cells = cells.drop("product", "step", "carry")
    raise ArithmeticError(
        f"The cell effects did not converge in {_MAX_ITERATIONS} steps."
    )
