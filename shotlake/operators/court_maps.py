"""Shooting accuracy by hexagonal cell and court zone.

Shots are aggregated to cells first, so downstream windows and joins process at most one row per
cell for each player, team or season, regardless of shot volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    try_add,
    try_divide,
    when,
)

from shotlake.functions.common import sum_if, sums
from shotlake.functions.court import court_zone
from shotlake.functions.hexgrid import (
    CELL,
    DEFAULT_RADIUS,
    hex_cell,
    hex_centre,
    neighbouring_cells,
)
from shotlake.functions.labels import format_percent
from shotlake.operators.grouping import reduce_groups
from shotlake.operators.ordering import top_k_per_small_group
from shotlake.operators.shots import filter_half_court
from shotlake.session import broadcast_if_small

TEAM_SEASON_KEY = ("team_id", "season")


def shot_count_aggregates() -> list[Column]:
    """Return the ``attempts`` and ``made`` aggregates. Shot maps count every shot, ignoring the attempted flag."""
    return [count("*").alias("attempts"), F.sum("shot_made_flag").alias("made")]


def with_pct(totals: DataFrame) -> DataFrame:
    """Add ``pct`` as ``made / attempts``, or null when there are no attempts."""
    return totals.withColumn("pct", try_divide("made", "attempts"))


def assign_hex_bins(
    shots: DataFrame, radius: float | str = DEFAULT_RADIUS
) -> DataFrame:
    """Filter to half-court shots and assign each to a hex cell."""
    return filter_half_court(shots).withColumns(hex_cell(radius))


def hex_accuracy(
    shots: DataFrame, by: Sequence[str] = (), radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Compute ``attempts``, ``made`` and ``pct`` per ``by`` group and non-empty cell, across all shot types.

    Unlike team and season cells, the number of player cells grows with shot volume. Grouping a batch input by player
    therefore triggers an eager count, so that each task receives a bounded number of complete maps.
    """
    binned = assign_hex_bins(shots, radius)
    if "player_id" not in by or shots.isStreaming:
        return with_pct(binned.groupBy(*by, *CELL).agg(*shot_count_aggregates()))
    per_shot = binned.selectExpr(
        *by, *CELL, "1L AS attempts", "bigint(shot_made_flag) AS made"
    )
    return with_pct(
        reduce_groups(
            per_shot,
            by,
            lambda df: df.groupBy(*by, *CELL).agg(*sums("attempts", "made")),
        )
    )


def aggregate_by_coordinates(shots: DataFrame) -> DataFrame:
    """Aggregate ``attempts`` and ``made`` by exact coordinates."""
    return shots.groupBy("loc_x", "loc_y").agg(*shot_count_aggregates())


def build_zoom_levels(shots: DataFrame, radii: Sequence[int] = (2, 4, 8)) -> DataFrame:
    """Build one map per ``radius``. Different cell sizes do not nest, so each is binned from coordinate totals."""
    locations = aggregate_by_coordinates(shots).withColumn(
        "radius", explode(lit(list(radii)))
    )
    cells = (
        assign_hex_bins(locations, "radius")
        .groupBy("radius", *CELL)
        .agg(*sums("attempts", "made"))
    )
    return with_pct(cells).withColumns(hex_centre("radius"))


def accuracy_range(min_pct: Column, max_pct: Column) -> dict[str, Column]:
    """Return colour scale bounds. ``min_pct`` defaults to 0 with no cells, and ``max_pct`` to 1 with no makes."""
    return {
        "min_pct": coalesce(min_pct, lit(0.0)),
        "max_pct": when(max_pct != 0, max_pct).otherwise(1.0),
    }


def normalize_accuracy(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Min-max normalize accuracy so that each map has its own colour scale.

    Adds the scale bounds, their ``min_label`` and ``max_label``, and each cell's
    ``scale_position`` from 0 to 1, which is 0.5 if the bounds are equal.
    """
    bounds = {}
    for prefix, agg_func in (("low", min_by), ("high", max_by)):
        bounds |= {
            f"{prefix}_{name}": agg_func(name, "pct")
            for name in ("pct", "made", "attempts")
        }
    if by:
        map_bounds = struct(
            *(
                expr.over(Window.partitionBy(*by)).alias(name)
                for name, expr in bounds.items()
            )
        )
    else:
        map_bounds = cells.agg(
            struct(*(expr.alias(name) for name, expr in bounds.items()))
        ).scalar()
    high_label = format_percent("ends.high_made", "ends.high_attempts", digits=1)
    scale_cols = {
        **accuracy_range(col("ends.low_pct"), col("ends.high_pct")),
        "min_label": format_percent("ends.low_made", "ends.low_attempts", digits=1),
        "max_label": when(col("ends.high_pct") != 0, high_label).otherwise("100.0%"),
    }
    position = try_divide(col("pct") - col("min_pct"), col("max_pct") - col("min_pct"))
    scaled = cells.withColumn("ends", map_bounds).withColumns(scale_cols).drop("ends")
    return scaled.withColumn("scale_position", coalesce(position, lit(0.5)))


def compare_to_league(shots: DataFrame) -> DataFrame:
    """Compare each team's accuracy with the rest of the league, per season and cell."""
    league_window = Window.partitionBy("season", *CELL)
    others_made = F.sum("made").over(league_window) - col("made")
    return (
        hex_accuracy(shots, TEAM_SEASON_KEY)
        .withColumn("shot_share", _share_of_group(TEAM_SEASON_KEY))
        .withColumn(
            "others_attempts", F.sum("attempts").over(league_window) - col("attempts")
        )
        .withColumn("others_pct", try_divide(others_made, "others_attempts"))
        .withColumn("pct_gap", col("pct") - col("others_pct"))
    )


def summarize_game_teams(shots: DataFrame) -> DataFrame:
    """Return each game's count of shooting ``teams`` and their min (``first_team``) and max (``last_team``) id."""
    return shots.groupBy("game_id").agg(
        count_distinct("team_id").alias("teams"),
        F.min("team_id").alias("first_team"),
        F.max("team_id").alias("last_team"),
    )


def with_defending_team(shots: DataFrame, games: DataFrame) -> DataFrame:
    """Add the opponent as ``defending_team_id``, keeping only shots from games with exactly two teams."""
    opponent = when(col("team_id") == col("first_team"), col("last_team")).otherwise(
        col("first_team")
    )
    joined = shots.join(games.filter(col("teams") == 2), "game_id")
    return joined.select(*shots.columns, opponent.alias("defending_team_id"))


def compute_season_shift(shots: DataFrame) -> DataFrame:
    """Compute each cell's ``share`` of a season's shots and its ``previous_share`` from the prior season.

    Cells used only in the prior season are kept with zero attempts. ``previous_share`` is null if
    the prior season has no shots.
    """
    # Explode each cell's totals into its own season and the next to avoid an outer self-join.
    is_current = col("seasons_on") == 0
    cells = (
        hex_accuracy(shots, ["season"])
        .withColumn("seasons_on", explode(lit([0, 1])))
        .groupBy(try_add("season", "seasons_on").alias("season"), *CELL)
        .agg(
            sum_if(is_current, "attempts").alias("attempts"),
            sum_if(is_current, "made").alias("made"),
            sum_if(~is_current, "attempts").alias("attempts_before"),
        )
    )
    shares = {
        "share": _share_of_group(["season"]),
        "previous_share": _share_of_group(["season"], "attempts_before"),
    }
    return (
        with_pct(cells)
        .withColumns(shares)
        .filter(col("share").isNotNull())
        .drop("attempts_before")
    )


def smooth_accuracy(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Smooth accuracy by pooling each non-empty cell with its six neighbours in the same map."""
    is_centre = col("side") == 0
    neighbours = posexplode(neighbouring_cells(include_own=True)).alias("side", "cell")
    return (
        cells.select(*by, "attempts", "made", neighbours)
        .groupBy(*by, "cell.hex_i", "cell.hex_j")
        .agg(
            sum_if(is_centre, "attempts").alias("attempts"),
            sum_if(is_centre, "made").alias("made"),
            F.sum("attempts").alias("area_attempts"),
            F.sum("made").alias("area_made"),
        )
        .filter(col("attempts") > 0)
        .withColumn("smoothed_pct", col("area_made") / col("area_attempts"))
    )


def find_hot_spots(
    cells: DataFrame, by: Sequence[str], k: int = 3, min_attempts: int = 3
) -> DataFrame:
    """Return each map's ``k`` most accurate cells with at least ``min_attempts``, with their rank as ``place``."""
    order = [desc("pct"), desc("attempts"), "hex_j", "hex_i"]
    return top_k_per_small_group(
        cells.filter(col("attempts") >= min_attempts), by, order, k
    )


def filter_above_average(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep cells whose accuracy is strictly above their map's overall accuracy."""
    map_window = Window.partitionBy(*by)
    overall_pct = F.sum("made").over(map_window) / F.sum("attempts").over(map_window)
    return (
        cells.withColumn("overall", overall_pct)
        .filter(col("pct") > col("overall"))
        .drop("overall")
    )


def compute_makes_over_expected(shots: DataFrame) -> DataFrame:
    """Compare actual and expected makes per player and season, based on league accuracy in the same cells."""
    league_rates = broadcast_if_small(
        hex_accuracy(shots, ["season"]).select("season", *CELL, "pct")
    )
    return (
        assign_hex_bins(shots)
        .join(league_rates, ["season", *CELL])
        .groupBy("player_id", "season")
        .agg(*shot_count_aggregates(), F.sum("pct").alias("expected_made"))
        .withColumn("expected_pct", col("expected_made") / col("attempts"))
        .withColumn("making_index", try_divide("made", "expected_made"))
    )


def summarize_zones(shots: DataFrame, by: Sequence[str] = TEAM_SEASON_KEY) -> DataFrame:
    """Compute accuracy and ``shot_share`` per ``by`` group and zone, as defined by the court lines."""
    zones = shots.groupBy(*by, court_zone().alias("zone")).agg(*shot_count_aggregates())
    return with_pct(zones).withColumn("shot_share", _share_of_group(by))


def _share_of_group(by: Sequence[str], count_col: str = "attempts") -> Column:
    return try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*by)))
