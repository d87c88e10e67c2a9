"""Jobs that compute results for user searches and selections on the page."""

from pyspark.sql import DataFrame, SparkSession

from shotlake.functions.hexgrid import CELL
from shotlake.functions.labels import ImageUrlTemplates, image_url
from shotlake.lake import ValidatedLake, Lake
from shotlake.operators import (
    court_maps,
    efficiency,
    search,
    selections,
    totals,
    trends,
)
from shotlake.operators.reconcile import MEASURES
from shotlake.operators.selections import SELECTION_KEY, ChartTables
from shotlake.search_index import SearchIndex
from shotlake.session import checkpoint, run_concurrently
from shotlake.sources.store import Store


def available_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the seasons in the reconciled data, with their token, display name and feed label."""
    return trends.get_available_seasons(Lake(spark, data_dir).contested())


def search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams, players and seasons matching each search query, in display order."""
    lake = Lake(spark, data_dir)
    queries, candidates = run_concurrently(
        spark,
        lambda: search.materialize_query_ngrams(lake.table("page_searches")),
        lambda: search.sort_candidates_into_slices(_load_chart_tables(lake)),
    )
    return search.suggestions(queries, candidates)


def indexed_search_suggestions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return suggestions for each query from a stored name index, rebuilt only when its source tables change."""
    lake = ValidatedLake(spark, data_dir)
    index = SearchIndex(Store(spark, out_dir))
    searches = lake.table("page_searches")
    input_digest = lake.digest(
        "shot_detail", "hustle_player", "hustle_team", "players", "teams"
    )
    queries, _ = run_concurrently(
        spark,
        lambda: search.materialize_query_ngrams(searches),
        lambda: index.follow(input_digest, lambda: _load_chart_tables(lake)),
    )
    return index.suggestions(queries)


def resolve_selections(
    spark: SparkSession, data_dir: str, images: ImageUrlTemplates = ImageUrlTemplates()
) -> DataFrame:
    """Resolve each selection token to a season, team, player or all data, with its name and image URL."""
    lake = Lake(spark, data_dir)
    resolved = selections.resolve_tokens(
        lake.table("page_selections"), lake.shooters(), lake.table("teams")
    )
    return resolved.select(
        "selection_id",
        *SELECTION_KEY,
        "full_name",
        image_url(images).alias("image_url")
    )


def cross_filter_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter both fact tables by each user selection and aggregate the rows that feed the charts."""
    lake = Lake(spark, data_dir)
    lineup_totals = checkpoint(totals.compute_lineup_totals(lake.shots()))
    tables = lake.chart_tables(totals.roll_up_lineup_totals(lineup_totals))
    selection_totals = selections.with_selection_totals(
        lake.table("page_selections"), tables, lineup_totals
    )
    return selection_totals.select(
        "selection_id", "kind", "pair_rows", *MEASURES, "shot_rows", "shots_made"
    )


def shot_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute shot and three-point totals for every combination of season, team and player."""
    return totals.build_totals_cube(Lake(spark, data_dir).shots())


def selection_season_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season trend for every selection: each season, team and player, plus the unfiltered view."""
    contested_by_selection = selections.explode_contested_by_selection(
        _load_chart_tables(Lake(spark, data_dir))
    )
    return trends.season_trend(contested_by_selection, SELECTION_KEY)


def selection_efficiency_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression line for every selection and return it with its endpoints."""
    contested_by_selection = selections.explode_contested_by_selection(
        _load_chart_tables(Lake(spark, data_dir))
    )
    return efficiency.fit_linear_regression(
        efficiency.get_plottable_points(contested_by_selection), SELECTION_KEY
    ).select(
        *SELECTION_KEY,
        "points",
        "slope",
        "r_squared",
        "min_x",
        "start_y",
        "max_x",
        "end_y"
    )


def selection_court_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a court map for every season, team and player, each normalized to its own colour scale."""
    cells = court_maps.normalize_accuracy(
        selections.aggregate_cells_by_selection(Lake(spark, data_dir).shots()),
        SELECTION_KEY,
    )
    return cells.select(
        *SELECTION_KEY, *CELL, "attempts", "made", "pct", "scale_position"
    )


def _load_chart_tables(lake: Lake) -> ChartTables:
    return lake.chart_tables(checkpoint(lake.summary()))
