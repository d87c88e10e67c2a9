"""Build the data for the page's three charts: season trend, scatter plot with regression line, and court map."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from shotlake.functions.common import union_by_name, snap_to_zero
from shotlake.functions.hexgrid import CELL, hex_centre
from shotlake.functions.labels import cell_label, point_label, trend_labels
from shotlake.operators import court_maps, efficiency, selections
from shotlake.operators.entities import label_entities
from shotlake.operators.grouping import repartition_by_key
from shotlake.operators.selections import (
    ALL,
    SEASON,
    SELECTION_KEY,
    ChartTables,
    Selection,
    join_selections,
)
from shotlake.operators.totals import ENTITY_SEASON_KEY
from shotlake.operators.trends import season_trend
from shotlake.session import checkpoint, choose_join_strategy, run_concurrently

AXIS_COLUMNS = ("axis_max_x", "axis_max_y")
POINT_NAME_COLUMNS = ("named_as", "full_name")


class Charts(NamedTuple):
    """Chart data: the season ``trend``, the scatter ``points`` and their ``fit``, and the court map ``cells``."""

    trend: DataFrame
    points: DataFrame
    fit: DataFrame
    cells: DataFrame


class SelectionData(NamedTuple):
    """Chart inputs for the selections in ``offered``: reconciled ``pairs`` with entity names, and court ``cells``."""

    offered: DataFrame
    pairs: DataFrame
    cells: DataFrame

    def narrowed(self, selection_keys: DataFrame) -> "SelectionData":
        """Filter to ``selection_keys``. Materialise them first, as they are sized and read several times."""
        lookup = selections.SelectionLookup(selection_keys)
        return SelectionData(
            selection_keys, lookup.join_pairs(self.pairs), lookup.join(self.cells)
        )


def with_axes(df: DataFrame, unfiltered: DataFrame) -> DataFrame:
    """Add ``axis_max_x`` and ``axis_max_y``, the maximum rates in the ``unfiltered`` reconciled rows."""
    max_rates = struct(
        *(
            F.max(rate).alias(axis)
            for rate, axis in zip((efficiency.X, efficiency.Y), AXIS_COLUMNS)
        )
    )
    axis_limits = efficiency.get_plottable_points(unfiltered).agg(max_rates).scalar()
    return df.withColumn("axes", axis_limits).select(*df.columns, "axes.*")


def build_chart_data(
    contested: DataFrame,
    cells: DataFrame,
    unfiltered: DataFrame,
    selection_keys: DataFrame | None = None,
) -> Charts:
    """Build charts from reconciled rows and court cells, for one view or for each of ``selection_keys``.

    Each map has its own colour scale. The scatter axis limits come from the ``unfiltered`` rows, regardless of
    the selection. They are attached to the fit, which has a row even for a selection without points.
    """
    group_columns = () if selection_keys is None else SELECTION_KEY
    fit = efficiency.fit_linear_regression(
        efficiency.get_plottable_points(contested), group_columns
    )
    if selection_keys is not None:
        fit = join_selections(selection_keys, fit, "left").fillna(0, ["points"])
    return Charts(
        trend=season_trend(contested, group_columns).withColumns(trend_labels()),
        points=efficiency.efficiency_points(contested),
        fit=with_axes(fit, unfiltered),
        cells=court_maps.normalize_accuracy(cells, group_columns).withColumns(
            {"label": cell_label(), **hex_centre()}
        ),
    )


def build_selection_charts(
    tables: ChartTables, selection: Selection = Selection()
) -> Charts:
    """Build all charts for one selection, using the schema shared by all selections."""
    filtered = _with_entity_names(selections.cross_filter(tables, selection))
    key_columns = selection.columns()
    charts = build_chart_data(
        filtered.contested, court_maps.hex_accuracy(filtered.shots), tables.contested
    )
    return _with_point_labels(
        Charts(
            *(
                chart.withColumns(key_columns).select(*key_columns, *chart.columns)
                for chart in charts
            )
        )
    )


def build_selection_data(tables: ChartTables, with_all: bool = False) -> SelectionData:
    """Build chart inputs for every available season, team and player, and optionally the "all" selection."""
    # Checkpoint players: they are looked up four times, and recomputing them would stack up sorts in the same tasks.
    tables = replace(
        tables, players=checkpoint(tables.players.select("id", "full_name"))
    )
    selection_keys = selections.get_available_selections(tables, with_all)
    pairs = selections.explode_contested_by_selection(
        _with_entity_names(tables)
    ).filter(lit(with_all) | (col("kind") != ALL))
    selection_keys, pairs = run_concurrently(
        pairs.sparkSession,
        lambda: checkpoint(selection_keys),
        lambda: checkpoint(pairs),
    )
    cells = selections.aggregate_cells_by_selection(tables.shots, with_all)
    return SelectionData(
        selection_keys, pairs, selections.SelectionLookup(selection_keys).join(cells)
    )


def build_charts_from_data(
    data: SelectionData, unfiltered: DataFrame, cell_count: int = 0
) -> Charts:
    """Build charts for the selections in ``data``, keyed by ``kind`` and ``selected_id``.

    ``cell_count`` is the approximate number of cells and determines the partition count for the maps.
    """
    cells = repartition_by_key(data.cells, SELECTION_KEY, cell_count)
    return _with_point_labels(
        build_chart_data(data.pairs, cells, unfiltered, data.offered)
    )


def build_all_selection_charts(tables: ChartTables, with_all: bool = False) -> Charts:
    """Build charts for every available season, team and player, and optionally the "all" selection."""
    return build_charts_from_data(
        build_selection_data(tables, with_all), tables.contested, tables.shots.count()
    )


def with_fitted_values(points: DataFrame, fit: DataFrame) -> DataFrame:
    """Add the axis limits and the fitted value ``line_pct`` (null if the selection has no line) to each point.

    The season and "all" selections are skewed keys, with most of the points but few of the lines. They are
    joined separately to avoid shuffling their points, regardless of the number of players.
    """
    lines = fit.select(*SELECTION_KEY, "slope", "intercept", *AXIS_COLUMNS)
    is_skewed = col("kind").isin(SEASON, ALL)
    skewed_lines = lines.filter(is_skewed)
    skewed_points = join_selections(
        points.filter(is_skewed), skewed_lines.hint(choose_join_strategy(skewed_lines))
    )
    other_points = join_selections(points.filter(~is_skewed), lines.filter(~is_skewed))
    line_pct = snap_to_zero(f"intercept + slope * {efficiency.X}").alias("line_pct")
    return skewed_points.unionByName(other_points).select(
        *points.columns, line_pct, *AXIS_COLUMNS
    )


def union_charts(charts: Charts) -> DataFrame:
    """Union one view's charts into one table. ``chart`` identifies the row type; unused columns are null."""

    def select_chart_rows(
        chart_type: str, df: DataFrame, *columns: Column | str
    ) -> DataFrame:
        return df.select(lit(chart_type).alias("chart"), *columns)

    metrics = [col("attempted_3pt").alias("attempts"), "shot_pct", "contest_pct"]
    line = charts.fit.filter(col("slope").isNotNull())
    chart_dfs = [
        select_chart_rows("point", charts.points, *ENTITY_SEASON_KEY, *metrics),
        select_chart_rows("trend", charts.trend, "season", *metrics),
        select_chart_rows(
            "fit_start",
            line,
            col("start_y").alias("shot_pct"),
            col("min_x").alias("contest_pct"),
        ),
        select_chart_rows(
            "fit_end",
            line,
            col("end_y").alias("shot_pct"),
            col("max_x").alias("contest_pct"),
        ),
        select_chart_rows(
            "cell", charts.cells, *CELL, "attempts", col("pct").alias("shot_pct")
        ),
    ]
    return union_by_name(chart_dfs).select(
        "chart", *ENTITY_SEASON_KEY, *CELL, "attempts", "shot_pct", "contest_pct"
    )


def describe_charts(selection_keys: DataFrame, charts: Charts) -> DataFrame:
    """Return one row per selection summarising the size and range of its charts. Counts may be 0."""
    chart_dfs = [
        selection_keys,
        charts.trend.select(*SELECTION_KEY, "season"),
        charts.fit.select(*SELECTION_KEY, "points", "slope"),
        charts.cells.select(*SELECTION_KEY, "attempts", "pct"),
    ]
    metrics = {
        "trend_seasons": count("season"),
        "points": zeroifnull(F.max("points")),
        "slope": F.max("slope"),
        "mapped_shots": zeroifnull(F.sum("attempts")),
        "cells": count("attempts"),
        **court_maps.accuracy_range(F.min("pct"), F.max("pct")),
    }
    return (
        union_by_name(chart_dfs)
        .groupBy(*SELECTION_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def _with_entity_names(tables: ChartTables) -> ChartTables:
    return replace(
        tables, contested=label_entities(tables.contested, tables.players, tables.teams)
    )


def _with_point_labels(charts: Charts) -> Charts:
    data_columns = charts.points.drop(*POINT_NAME_COLUMNS).columns
    return charts._replace(
        points=charts.points.select(
            *data_columns, *POINT_NAME_COLUMNS, point_label().alias("label")
        )
    )
