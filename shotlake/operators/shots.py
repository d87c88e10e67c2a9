"""Validate and filter shot records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from shotlake.functions.common import all_not_null, concat_matching_names
from shotlake.functions.court import HALF_COURT_Y, X_ON_MAP, Y_ON_MAP
from shotlake.operators.screening import validate_rows

# Exact shot_type values in the source data. Any other spelling counts as neither a two nor a three.
TWO_POINTER = "2PT Field Goal"
THREE_POINTER = "3PT Field Goal"

SHOT_KEY = ("game_id", "game_event_id")
SHOT_NUMERIC_COLUMNS = (
    "loc_x",
    "loc_y",
    "shot_made_flag",
    "shot_attempted_flag",
    "player_id",
    "team_id",
)
LOCATION_COLUMNS = (*SHOT_NUMERIC_COLUMNS, "season", "shot_type")


def is_complete() -> Column:
    """Check that all numeric columns required for totals and maps are non-null."""
    return all_not_null(SHOT_NUMERIC_COLUMNS)


def is_three() -> Column:
    """Check whether a shot was recorded as a three-point attempt, regardless of its location."""
    return col("shot_type") == THREE_POINTER


def missing_values_reason() -> Column:
    """Return a rejection reason listing the required columns that are null, or null if the record is complete."""
    null_columns = concat_matching_names(
        {name: col(name).isNull() for name in SHOT_NUMERIC_COLUMNS}
    )
    return when(~is_complete(), concat(lit("no number in "), null_columns))


def filter_complete_shots(records: DataFrame) -> DataFrame:
    """Drop incomplete records. Voided, off-court and duplicate shots are retained."""
    return records.filter(is_complete())


def validate_shot_locations(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the validated location table, quarantining incomplete records. ``keep`` lists extra columns to retain."""
    return validate_rows(
        records.select(*keep, *LOCATION_COLUMNS), missing_values_reason()
    )


def filter_three_pointers(shots: DataFrame) -> DataFrame:
    """Return only three-point shots."""
    return shots.filter(is_three())


def filter_half_court(shots: DataFrame, max_y: int = HALF_COURT_Y) -> DataFrame:
    """Return shots taken inside the half-court line. No other court boundary is checked."""
    return shots.filter(col("loc_y") < max_y)


def to_heatmap_points(shots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert half-court shots to heatmap points: ``map_x``, ``map_y``, ``made`` and ``attempted``."""
    return filter_half_court(shots).select(
        *keep,
        expr(X_ON_MAP).alias("map_x"),
        expr(Y_ON_MAP).alias("map_y"),
        col("shot_made_flag").alias("made"),
        col("shot_attempted_flag").alias("attempted"),
    )
