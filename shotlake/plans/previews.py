"""Jobs that build compact previews of the shot data using approximate aggregates and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shotlake.functions.common import record_id
from shotlake.lake import Lake
from shotlake.operators import sketches
from shotlake.operators.court_maps import TEAM_SEASON_KEY
from shotlake.operators.shots import LOCATION_COLUMNS, SHOT_KEY


def approx_shooters_per_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct shooter count for each hex cell, per season and across all seasons."""
    return sketches.estimate_shooters_per_cell(Lake(spark, data_dir).shots())


def approx_shot_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shot distance quantiles, in feet, for each team and season."""
    return sketches.estimate_distance_quantiles(
        Lake(spark, data_dir).shots(), TEAM_SEASON_KEY
    )


def frequent_shot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact coordinates that account for at least 0.1% of a season's shots."""
    locations_df = sketches.find_frequent_locations(Lake(spark, data_dir).shots())
    return locations_df.select(
        "season",
        "loc_x",
        "loc_y",
        "season_shots",
        col("shots").alias("estimated_shots"),
    )


def stratified_shot_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible weighted sample of shots, stratified by team and season, for quick previews."""
    shots_df = Lake(spark, data_dir).shots().select(*SHOT_KEY, *LOCATION_COLUMNS)
    return sketches.stratified_sample(
        shots_df, TEAM_SEASON_KEY, size, struct(*SHOT_KEY, record_id()), seed
    )
