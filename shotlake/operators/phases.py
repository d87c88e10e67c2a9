"""Comparison of regular season and playoff shooting for players and teams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, try_divide, when

from shotlake.functions.common import sum_if
from shotlake.operators.shots import is_three
from shotlake.operators.totals import ENTITY_KEY, aggregate_by_entity

REGULAR, PLAYOFF = "regular", "playoff"


def phase() -> Column:
    """Map the ``playoffs`` flag to a season phase."""
    return when(col("playoffs"), PLAYOFF).otherwise(REGULAR)


def phase_totals(shots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``shots``, ``made_3pt`` and ``attempted_3pt`` per player or team, ``by``, ``phase`` and season."""
    made, attempted = (
        sum_if(is_three(), flag) for flag in ("shot_made_flag", "shot_attempted_flag")
    )
    aggregates = [
        count("*").alias("shots"),
        made.alias("made_3pt"),
        attempted.alias("attempted_3pt"),
    ]
    return aggregate_by_entity(shots, aggregates, [*by, "phase"])


def compare_phases(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot :func:`phase_totals` by phase and add accuracy, per ``by`` group, season and player or team.

    Counts are 0 for a phase with no shots. With no attempts, accuracy is null and so is ``pct_change``,
    which is playoff minus regular season accuracy. Both phases are summed in one aggregation to avoid a join.
    """
    aggregates = {}
    for name in (REGULAR, PLAYOFF):
        metrics = {
            metric: sum_if(col("phase") == name, metric)
            for metric in ("shots", "made_3pt", "attempted_3pt")
        }
        metrics["pct"] = try_divide(metrics["made_3pt"], metrics["attempted_3pt"])
        aggregates |= {f"{name}_{metric}": expr for metric, expr in metrics.items()}
    pivoted = totals.groupBy(*by, "season", *ENTITY_KEY).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return pivoted.withColumn(
        "pct_change", col(f"{PLAYOFF}_pct") - col(f"{REGULAR}_pct")
    )
