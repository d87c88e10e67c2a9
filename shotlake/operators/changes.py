"""Detect which selections changed between two snapshots.

Old rows are weighted -1 and new rows +1, so unchanged rows sum to zero. This avoids an outer join and
distributes the rows of even the "all" selection across tasks. Its cells form one map, as for any other selection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, when

from shotlake.functions.common import row_hash, union_by_name, sums
from shotlake.functions.hexgrid import CELL
from shotlake.operators.charts import POINT_NAME_COLUMNS, SelectionData
from shotlake.operators.grouping import repartition_by_key
from shotlake.operators.reconcile import MEASURES
from shotlake.operators.selections import SELECTION_KEY
from shotlake.operators.totals import ENTITY_SEASON_KEY

ADDED = "added"
REMOVED = "removed"
REWRITTEN = "rewritten"
KEPT = "kept"

_CHANGE_COUNT_COLUMNS = ["changed_pairs", "changed_cells"]


def diff_selections(
    old: SelectionData, new: SelectionData, cell_count: int = 0
) -> DataFrame:
    """Return one row per selection in either snapshot, with the ``action`` needed to update its report.

    ``changed_pairs`` counts added or removed reconciled rows, including duplicates. ``changed_cells`` counts
    added, removed or updated cells. A selection with neither is still rewritten if a point was renamed.
    ``cell_count`` is the approximate number of cells across both snapshots and determines the partition count.
    """
    diffs = [
        _union_with_sign(old.offered, new.offered),
        _diff_pairs(old, new),
        _diff_cells(old, new, cell_count),
    ]
    totals = (
        union_by_name(diffs)
        .groupBy(*SELECTION_KEY)
        .agg(
            *sums("sign", *_CHANGE_COUNT_COLUMNS), count_if("renamed").alias("renamed")
        )
    )
    action = (
        when(col("sign") > 0, ADDED)
        .when(col("sign") < 0, REMOVED)
        .when(greatest(*_CHANGE_COUNT_COLUMNS, "renamed") > 0, REWRITTEN)
        .otherwise(KEPT)
    )
    return totals.select(
        *SELECTION_KEY, action.alias("action"), *_CHANGE_COUNT_COLUMNS
    ).fillna(0, _CHANGE_COUNT_COLUMNS)


def _union_with_sign(
    old: DataFrame, new: DataFrame, *columns: Column | str
) -> DataFrame:
    return union_by_name(
        df.select(*SELECTION_KEY, *columns, lit(sign).alias("sign"))
        for df, sign in ((old, -1), (new, 1))
    )


def _diff_pairs(old: SelectionData, new: SelectionData) -> DataFrame:
    pair_columns = [*ENTITY_SEASON_KEY, *MEASURES]
    return (
        _union_with_sign(
            old.pairs,
            new.pairs,
            *pair_columns,
            row_hash(POINT_NAME_COLUMNS).alias("name")
        )
        .groupBy(*SELECTION_KEY, *pair_columns)
        .agg(
            F.abs(F.sum("sign")).alias("changed_pairs"),
            (F.min("name") != F.max("name")).alias("renamed"),
        )
        .drop(*pair_columns)
    )


def _diff_cells(old: SelectionData, new: SelectionData, cell_count: int) -> DataFrame:
    has_changed = expr("sum(sign * attempts) != 0 OR sum(sign * made) != 0")
    return (
        repartition_by_key(
            _union_with_sign(old.cells, new.cells, *CELL, "attempts", "made"),
            SELECTION_KEY,
            cell_count,
        )
        .groupBy(*SELECTION_KEY, *CELL)
        .agg(has_changed.cast("long").alias("changed_cells"))
        .drop(*CELL)
    )
