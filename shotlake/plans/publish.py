"""Jobs that publish data for the web page: CSV table exports, per-selection shots and chart data."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from shotlake.functions.common import record_id
from shotlake.lake import ValidatedLake, Lake
from shotlake.operators import charts, selections
from shotlake.operators.charts import AXIS_COLUMNS, Charts
from shotlake.operators.court_maps import hex_accuracy
from shotlake.operators.efficiency import X, Y
from shotlake.operators.quality import control_totals
from shotlake.operators.selections import SELECTION_KEY, ChartTables, Selection
from shotlake.operators.shots import LOCATION_COLUMNS, to_heatmap_points
from shotlake.operators.totals import ENTITY_SEASON_KEY
from shotlake.reports import PublishedReports
from shotlake.session import checkpoint, run_concurrently
from shotlake.sources.store import Store

# Per-table mapping of CSV header to source column, in the order the page expects.
PAGE_HEADERS = {
    "shots_loc": {column.upper(): column for column in LOCATION_COLUMNS},
    "summary": {
        "SHOT_MADE_FLAG": "made_3pt",
        "SHOT_ATTEMPTED_FLAG": "attempted_3pt",
        "SEASON": "season",
        "X_ID": "x_id",
    },
    "hustle": {
        "CONTESTED_SHOTS_3PT": "contested_shots_3pt",
        "X_ID": "x_id",
        "SEASON": "season",
    },
    "shots_contested": {
        "MADE_3PT": "made_3pt",
        "ATTEMPTED_3PT": "attempted_3pt",
        "SEASON": "season",
        "X_ID": "x_id",
        "CONTESTED_3PT": "contested_3pt",
    },
}


def export_and_reload_shot_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export shots as CSV with the page's header, and read them back with their original types."""
    shots_df = (
        ValidatedLake(spark, data_dir)
        .shots()
        .withColumn("shot_type", nullif("shot_type", lit("")))
    )
    return _export_csv(Store(spark, out_dir), "shots_loc", shots_df)


def export_page_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all six tables as CSV with the page's headers, and return the control totals of the exports."""
    lake = ValidatedLake(spark, data_dir)
    store = Store(spark, out_dir)
    summary_df = checkpoint(lake.summary())
    tables = lake.chart_tables(summary_df)
    exports = {
        "teams": tables.teams,
        "shots_loc": tables.shots,
        "summary": summary_df,
        "players": tables.players,
        "hustle": lake.hustle(),
        "shots_contested": tables.contested,
    }
    reloaded_dfs = run_concurrently(
        spark, *(partial(_export_csv, store, name, df) for name, df in exports.items())
    )
    return control_totals(dict(zip(exports, reloaded_dfs)))


def export_selection_shots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write half-court heatmap points per season, team and player, so the page can load a single selection.

    Partitioning by player would create millions of small files. Instead, rows are range-partitioned by kind
    and ID into evenly sized partitions, and a small index records the ID range of each partition.
    """
    store = Store(spark, out_dir)
    shots_df = ValidatedLake(spark, data_dir).shots().withColumn("row_id", record_id())
    points_df = to_heatmap_points(
        shots_df, keep=[*selections.SHOT_FILTER_COLUMNS.values(), "row_id"]
    )
    exploded_df = selections.explode_shots_by_selection(
        points_df, ["map_x", "map_y", "made", "attempted", "row_id"]
    )
    # Include row_id in the range key so that a large selection can span multiple partitions.
    partitioned_df = (
        exploded_df.repartitionByRange(*SELECTION_KEY, "row_id")
        .drop("row_id")
        .withColumn("folder", spark_partition_id())
    )
    table = store.table(
        "selection_shots", partition_by=["kind", "folder"], sort_by=["selected_id"]
    )
    table.write(partitioned_df)
    id_bounds = F.min("selected_id").alias("first_id"), F.max("selected_id").alias(
        "last_id"
    )
    store.table("selection_index").write(
        table.read().groupBy("kind", "folder").agg(*id_bounds), table.last_number()
    )
    return table.read().drop("folder")


def read_selection_shots(store: Store, selection: Selection) -> DataFrame:
    """Read one selection's shots from the :func:`export_selection_shots` output, using partition pruning."""
    index_table = store.table("selection_index")
    selected_id = lit(selection.selected_id)
    version = index_table.last_number()
    kind_filter = col("kind") == selection.kind
    partitions_df = index_table.read(version).filter(
        kind_filter & selected_id.between(col("first_id"), col("last_id"))
    )
    partition_filter = kind_filter & col("folder").isin(
        [row.folder for row in partitions_df.collect()]
    )
    shots_df = store.table("selection_shots").read(version)
    return shots_df.filter(partition_filter & (col("selected_id") == selected_id)).drop(
        "folder"
    )


def publish_overview_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three unfiltered charts' data to separate directories and return its union, labelled by chart.

    The player and team tables are not read, so the points have no names. Publish the token ``all`` to include them.
    """
    lake = ValidatedLake(spark, data_dir)
    contested_df, cells_df = run_concurrently(
        spark,
        lambda: checkpoint(lake.contested()),
        lambda: checkpoint(hex_accuracy(lake.shots())),
    )
    overview = charts.build_chart_data(contested_df, cells_df, unfiltered=contested_df)
    return charts.union_charts(
        Charts(*_write_charts(Store(spark, out_dir), "overview", overview._asdict()))
    )


def publish_selection_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    token: str | None = None,
) -> DataFrame:
    """Write the charts for every selectable team, player and season, and return a summary per selection.

    If ``token`` is given, only that selection is written, to its own directory.
    """
    folder, report = _build_report(
        _load_chart_tables(ValidatedLake(spark, data_dir)), token
    )
    # Cells are already sorted by this key before labels are added, which avoids sorting the much wider output rows.
    stored_charts = Charts(
        *_write_charts(Store(spark, out_dir), folder, report._asdict(), SELECTION_KEY)
    )
    return charts.describe_charts(
        stored_charts.fit.select(*SELECTION_KEY), stored_charts
    )


def selection_scatter_charts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    token: str | None = None,
) -> DataFrame:
    """Write each selection's named points and regression line, using the unfiltered axes, and return the points.

    Includes the ``all`` selection. A selection with no points still gets the axis bounds in its fit row.
    If ``token`` is given, only that selection is written, to its own directory.
    """
    folder, report = _build_report(
        _load_chart_tables(ValidatedLake(spark, data_dir)), token, with_all=True
    )
    scatter_dfs = {
        "points": report.points.filter(col("attempted_3pt") > 0),
        "fit": report.fit,
    }
    points_df, fit_df = _write_charts(
        Store(spark, out_dir), f"scatter/{folder}", scatter_dfs, SELECTION_KEY
    )
    columns = [
        *SELECTION_KEY,
        *ENTITY_SEASON_KEY,
        "full_name",
        X,
        Y,
        "line_pct",
        *AXIS_COLUMNS,
    ]
    return charts.with_fitted_values(points_df, fit_df).select(*columns)


def republish_changed_selections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the reports in the output directory, rewriting only selections whose data changed.

    Shots are read only from files that landed since the last run. Returns each selection's change action
    and stored report size. In a new output directory, every selection is reported as added.
    """
    lake = Lake(spark, data_dir).validated(
        "hustle_player", "hustle_team", "players", "teams"
    )
    reports = PublishedReports(Store(spark, out_dir))
    return reports.with_sizes(reports.follow(lake))


def _load_chart_tables(lake: ValidatedLake) -> ChartTables:
    return lake.chart_tables(checkpoint(lake.summary()))


def _build_report(
    tables: ChartTables, token: str | None, with_all: bool = False
) -> tuple[str, Charts]:
    """Return the directory name and charts for the token's selection, or for every selection if it is None."""
    if token is None:
        return "selections", charts.build_all_selection_charts(tables, with_all)
    selection = selections.resolve_token(tables, token)
    return f"selection_{selection.name}", charts.build_selection_charts(
        tables, selection
    )


def _export_csv(store: Store, name: str, rows: DataFrame) -> DataFrame:
    """Write a table as CSV with the page's header, and read it back with its original column names."""
    header_to_column = PAGE_HEADERS.get(name) or {
        column: column for column in rows.columns
    }
    table = store.table(f"page_csv/{name}", file_format="csv")
    table.write(rows.select(*header_to_column.values()).toDF(*header_to_column))
    return table.read().toDF(*header_to_column.values())


def _write_charts(
    store: Store,
    folder: str,
    report: Mapping[str, DataFrame],
    sort_by: Sequence[str] = (),
) -> list[DataFrame]:
    def write_and_reload(name: str) -> DataFrame:
        table = store.table(f"{folder}/{name}", sort_by=sort_by)
        table.write(report[name])
        return table.read()

    return run_concurrently(
        store.spark, *(partial(write_and_reload, name) for name in report)
    )
