"""Shooting time series: running totals, rolling accuracy and team stints."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    try_divide,
)

from shotlake.functions.common import sums
from shotlake.operators.ordering import (
    SLICE,
    SLICE_ROW,
    sort_into_slices,
    with_row_number,
)
from shotlake.operators.shots import SHOT_KEY, is_three
from shotlake.operators.totals import compute_team_totals, three_point_sums_if

CAREER_ORDER = ("game_date", *SHOT_KEY, "landed_at", "shot_made_flag")


def compute_season_to_date(threes: DataFrame) -> DataFrame:
    """Compute each team's daily and season-to-date three-point totals."""
    season_window = Window.partitionBy("team_id", "season").orderBy("game_date")
    running_totals = {
        "made_to_date": F.sum("made_3pt").over(season_window),
        "attempted_to_date": F.sum("attempted_3pt").over(season_window),
    }
    daily_totals = compute_team_totals(threes, ["game_date"]).withColumns(
        running_totals
    )
    return daily_totals.withColumn(
        "pct_to_date", try_divide("made_to_date", "attempted_to_date")
    )


def compute_rolling_accuracy(
    shots: DataFrame, row_id: Column, span: int = 100, block_rows: int = 100_000
) -> DataFrame:
    """Compute each player's rolling accuracy over the current shot and the preceding ``span - 1`` shots.

    Each career is partitioned into blocks of ``block_rows`` shots that are processed independently. The
    trailing shots of each block are replicated into the next so that its first windows are complete.
    ``row_id`` distinguishes duplicate shots so that they can also be distributed across tasks.
    """
    if not 0 < span <= block_rows:
        raise ValueError("span must be between 1 and block_rows.")
    career_shots = shots.select("player_id", *CAREER_ORDER, row_id.alias("row_id"))
    numbered_shots = with_row_number(
        career_shots, ["player_id"], [*CAREER_ORDER, "row_id"], "shot_no"
    )
    primary_block = expr(f"shot_no div {block_rows}")
    last_overlap_block = expr(f"(shot_no + {span - 1}) div {block_rows}")
    block_window = Window.partitionBy("player_id", "block").orderBy("shot_no")
    cumulative_made = F.sum("shot_made_flag").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        numbered_shots.withColumn(
            "block", explode(sequence(primary_block, last_overlap_block))
        )
        .withColumn("made_so_far", cumulative_made)
        # Subtract cumulative sums, since a sliding frame would re-aggregate all its rows for every shot.
        .withColumn(
            "window_made",
            col("made_so_far") - lag("made_so_far", span, 0).over(block_window),
        )
        .filter(col("block") == primary_block)
        .withColumn("window_shots", least("shot_no", lit(span)).cast("int"))
        .withColumn("form_pct", col("window_made") / col("window_shots"))
        .select(
            "player_id", "shot_no", *SHOT_KEY, "window_shots", "window_made", "form_pct"
        )
    )


def compute_team_stints(shots: DataFrame) -> DataFrame:
    """Split each player's season into stints of consecutive games for one team, with totals per stint.

    This is a gaps-and-islands problem. Runs are numbered within each slice of the sorted games, then
    offset so that a run crossing a slice boundary keeps the same stint number.
    """
    player_season_key = ["player_id", "season"]
    appearance_key = [*player_season_key, "game_date", "game_id", "team_id"]
    game_totals = shots.groupBy(*appearance_key).agg(
        count("*").alias("shots"), *three_point_sums_if(is_three())
    )

    slice_window = Window.partitionBy(*player_season_key, SLICE).orderBy(SLICE_ROW)
    runs = (
        sort_into_slices(game_totals, appearance_key)
        .withColumn(
            "starts_run", ~col("team_id").eqNullSafe(lag("team_id").over(slice_window))
        )
        .withColumn("run_no", count_if("starts_run").over(slice_window))
    )

    season_window = Window.partitionBy(*player_season_key).orderBy(SLICE)
    continues_previous_run = col("first_team").eqNullSafe(
        lag("last_team").over(season_window)
    )
    slice_offsets = (
        runs.groupBy(*player_season_key, SLICE)
        .agg(
            min_by("team_id", "run_no").alias("first_team"),
            max_by("team_id", "run_no").alias("last_team"),
            F.max("run_no").alias("runs"),
        )
        .withColumn("new_runs", col("runs") - continues_previous_run.cast("int"))
        .select(
            *player_season_key,
            SLICE,
            (F.sum("new_runs").over(season_window) - col("runs")).alias("shift"),
        )
    )

    stint_no = (col("run_no") + col("shift")).cast("int")
    return (
        runs.join(slice_offsets, [*player_season_key, SLICE])
        .groupBy(*player_season_key, stint_no.alias("stint_no"), "team_id")
        .agg(
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            count("*").alias("games"),
            *sums("shots", "made_3pt", "attempted_3pt"),
        )
    )
