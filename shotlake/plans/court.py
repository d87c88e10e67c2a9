"""Jobs that analyse shot volume and accuracy by court location. All shot types are included unless noted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shotlake.functions.hexgrid import CELL, hex_centre
from shotlake.functions.labels import cell_label
from shotlake.lake import ValidatedLake, Lake
from shotlake.operators import court_maps
from shotlake.operators.court_maps import TEAM_SEASON_KEY
from shotlake.operators.regions import find_connected_regions
from shotlake.sources.store import Store

_ACCURACY = ("attempts", "made", "pct")


def hex_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the court map: attempts and accuracy per hex cell of the half court."""
    cells = court_maps.hex_accuracy(Lake(spark, data_dir).shots()).withColumns(
        hex_centre()
    )
    return cells.select(*CELL, "centre_x", "centre_y", *_ACCURACY)


def hex_accuracy_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each season's court map with its colour scale range, each cell's scale position, and labels."""
    cells = court_maps.hex_accuracy(
        Lake(spark, data_dir).shots(), ["season"]
    ).withColumn("label", cell_label())
    return court_maps.normalize_accuracy(cells, ["season"]).select(
        "season",
        *CELL,
        "pct",
        "min_pct",
        "max_pct",
        "scale_position",
        "label",
        "min_label",
        "max_label"
    )


def hex_accuracy_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's court map across all seasons, with a separate colour scale per player."""
    cells = court_maps.normalize_accuracy(
        Lake(spark, data_dir).player_cells(), ["player_id"]
    )
    return cells.select("player_id", *CELL, *_ACCURACY, "scale_position")


def hex_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build court maps at three cell sizes, one per zoom level."""
    zoom_levels = court_maps.build_zoom_levels(Lake(spark, data_dir).shots())
    return zoom_levels.select("radius", *CELL, "centre_x", "centre_y", *_ACCURACY)


def hex_smoothed_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each team's season map by pooling every cell with its six neighbours to reduce noise."""
    cells = court_maps.hex_accuracy(Lake(spark, data_dir).shots(), TEAM_SEASON_KEY)
    return court_maps.smooth_accuracy(cells, TEAM_SEASON_KEY)


def team_hex_versus_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's accuracy per cell and season with that of all other teams."""
    return court_maps.compare_to_league(Lake(spark, data_dir).shots())


def opponent_hex_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute opponent accuracy per team and cell. Games without exactly two teams are reported and excluded."""
    shots = ValidatedLake(spark, data_dir).shots()
    store = Store(spark, out_dir)
    table = store.table("games")
    table.write(court_maps.summarize_game_teams(shots))
    games = table.read()
    store.report("games_without_two_teams").write(games.filter(col("teams") != 2))
    return court_maps.hex_accuracy(
        court_maps.with_defending_team(shots, games), ["defending_team_id"]
    )


def three_point_hex_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's share of a season's threes and the change from the previous season."""
    return court_maps.compute_season_shift(Lake(spark, data_dir).threes())


def player_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's three most accurate cells among those with at least three attempts."""
    lake = Lake(spark, data_dir)
    player_names = lake.table("players").select(
        col("id").alias("player_id"), "full_name"
    )
    hot_spots = court_maps.find_hot_spots(lake.player_cells(), ["player_id"]).join(
        player_names, "player_id", "left"
    )
    return hot_spots.select("player_id", "place", "full_name", *CELL, *_ACCURACY)


def hot_zone_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each player's adjacent above-average cells into hot zones (connected components)."""
    hot_cells = court_maps.filter_above_average(
        Lake(spark, data_dir).player_cells(), ["player_id"]
    )
    return find_connected_regions(hot_cells, ["player_id"])


def shot_making_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's makes with the league expectation for the same cells, controlling for shot selection."""
    return court_maps.compute_makes_over_expected(Lake(spark, data_dir).shots())


def court_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's shot distribution and accuracy per season in the zones defined by the court markings."""
    return court_maps.summarize_zones(Lake(spark, data_dir).shots())
