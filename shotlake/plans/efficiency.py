"""Jobs that analyse three-point accuracy as a function of contest rate."""

from pyspark.sql import DataFrame, SparkSession

from shotlake.functions.labels import point_label
from shotlake.lake import Lake
from shotlake.models.bootstrap import bootstrap_slope_interval
from shotlake.models.huber import fit_huber_regression
from shotlake.operators import efficiency
from shotlake.operators.entities import label_entities
from shotlake.operators.totals import ENTITY_KEY, ENTITY_SEASON_KEY

_FIT_COLUMNS = ("points", "min_x", "max_x", "slope", "intercept", "r_squared")


def efficiency_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, accuracy and contest rate of each player and team season for the scatter chart."""
    lake = Lake(spark, data_dir)
    points = efficiency.efficiency_points(lake.contested()).select(
        *ENTITY_SEASON_KEY, "shot_pct", "contest_pct"
    )
    return label_entities(points, lake.table("players"), lake.table("teams"))


def efficiency_point_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label for each scatter point, covering players, teams and unmatched ids."""
    lake = Lake(spark, data_dir)
    named_points = label_entities(
        lake.points(), lake.table("players"), lake.table("teams")
    )
    return named_points.select(*ENTITY_SEASON_KEY, point_label().alias("label"))


def efficiency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to all points and return it with its endpoints, axis bounds and caption."""
    return efficiency.fit_linear_regression(Lake(spark, data_dir).points()).select(
        "points",
        "min_x",
        "max_x",
        "max_y",
        "slope",
        "intercept",
        "start_y",
        "end_y",
        "r_squared",
        "caption",
    )


def efficiency_fit_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress accuracy on contest rate per season, pooling players and teams."""
    return efficiency.fit_linear_regression(
        Lake(spark, data_dir).points(), ["season"]
    ).select("season", *_FIT_COLUMNS)


def efficiency_fit_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress accuracy on contest rate across seasons for each player and team."""
    return efficiency.fit_linear_regression(
        Lake(spark, data_dir).points(), ENTITY_KEY
    ).select(*ENTITY_KEY, *_FIT_COLUMNS)


def efficiency_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's expected accuracy and residual from its season's regression on contest rate."""
    return efficiency.with_residuals(Lake(spark, data_dir).points(), ["season"]).select(
        *ENTITY_SEASON_KEY,
        "attempted_3pt",
        "contest_pct",
        "shot_pct",
        "expected_pct",
        "residual"
    )


def weighted_efficiency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate regressions for players and teams, weighted by attempts so small samples do not dominate."""
    fits = efficiency.fit_weighted_regression(
        Lake(spark, data_dir).points(), ["entity_type"]
    )
    return fits.select(
        "entity_type", "points", "attempts", "slope", "intercept", "r_squared"
    )


def robust_efficiency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression, which is robust to the 0% and 100% seasons of low-volume shooters."""
    return fit_huber_regression(Lake(spark, data_dir).points())


def efficiency_slope_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a reproducible 95% bootstrap confidence interval for the regression slope."""
    return bootstrap_slope_interval(Lake(spark, data_dir).points())


def accuracy_by_contest_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled and median accuracy in ten contest-rate bands, for datasets too large to plot."""
    return efficiency.summarize_contest_bands(Lake(spark, data_dir).points())
