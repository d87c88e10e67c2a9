"""Jobs that build the warehouse tables, individually or all together.

Each job reuses completed output in ``out_dir`` unless ``refresh`` forces a rebuild.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shotlake.functions.common import record_id
from shotlake.functions.seasons import ANALYSED_SEASONS, season_label
from shotlake.lake import ValidatedLake, Lake
from shotlake.operators import entities
from shotlake.operators.grouping import repartition_by_range
from shotlake.operators.quality import count_rows
from shotlake.operators.reconcile import MEASURES
from shotlake.operators.screening import accepted
from shotlake.operators.shots import validate_shot_locations
from shotlake.operators.totals import ENTITY_SEASON_KEY
from shotlake.plans.ingest import archived_shots
from shotlake.sources import landing
from shotlake.sources.hustle_replies import reply_counts
from shotlake.sources.store import Store
from shotlake.warehouse import LAYOUTS, Warehouse


def build_shot_locations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Validate raw shots and write the location table, quarantining rows missing a required numeric value."""
    lake = Lake(spark, data_dir).validated("shot_detail")
    table = Store(spark, out_dir).table("shots_loc", **LAYOUTS["shots_loc"])
    return accepted(
        table.materialize(lambda: _range_partition_locations(lake), refresh)
    )


def build_three_point_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Write made and attempted threes per season for every player and team."""
    return (
        Store(spark, out_dir)
        .table("summary")
        .materialize(ValidatedLake(spark, data_dir).summary, refresh)
    )


def build_hustle_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Write the union of the player and team feeds, and report each feed's row count per season."""
    store = Store(spark, out_dir)
    table = store.table("hustle")
    was_built = table.ensure(
        lambda: _load_labelled_hustle(ValidatedLake(spark, data_dir)), refresh
    )
    hustle = table.read()
    store.report("feed_rows").ensure(
        lambda: count_rows(hustle, ["entity_type", "season"]), was_built
    )
    return hustle


def build_contested_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Reconcile three-point totals with the hustle feeds and write the consistent rows."""
    return (
        Store(spark, out_dir)
        .table("shots_contested")
        .materialize(ValidatedLake(spark, data_dir).contested, refresh)
    )


def build_player_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Write the players who attempted a three to CSV, with a sort position based on last name."""
    table = Store(spark, out_dir).table("player_directory", file_format="csv")
    return table.materialize(
        lambda: entities.with_player_sort_position(
            ValidatedLake(spark, data_dir).shooters()
        ),
        refresh,
    )


def build_team_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Write all teams to CSV, with a sort position based on full name."""
    table = Store(spark, out_dir).table("team_directory", file_format="csv")
    return table.materialize(
        lambda: entities.with_team_sort_position(
            ValidatedLake(spark, data_dir).table("teams")
        ),
        refresh,
    )


def build_tables(
    lake: Lake, warehouse: Warehouse, refresh: bool = False
) -> dict[str, bool]:
    """Populate the warehouse from the lake's shots, feeds and dimension tables; return whether each table was built."""
    shots = _range_partition_locations(lake)
    return warehouse.build(
        shots,
        _load_labelled_hustle(lake),
        lake.table("players"),
        lake.table("teams"),
        refresh=refresh,
    )


def build_all_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Run the full batch build: write all six tables and return their control totals (row counts and sums)."""
    lake = Lake(spark, data_dir).validated(
        "shot_detail", "hustle_player", "hustle_team", "players", "teams"
    )
    warehouse = Warehouse(Store(spark, out_dir))
    build_tables(lake, warehouse, refresh)
    return warehouse.control_totals()


def cold_build_from_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Build all six tables per source from manifests, archives and feed responses; return labelled reconciled rows.

    The tables include ``source_id`` and are written to the ``by_source`` subdirectory. A resumed run skips
    archive extraction if the shots have already been written.
    """
    lake = Lake(spark, data_dir).validated(
        "manifest_lines", "season_archives", "hustle_responses", "players", "teams"
    )
    warehouse = Warehouse(Store(spark, Store(spark, out_dir).path("by_source")))
    warehouse.build(
        archived_shots(lake),
        reply_counts(lake.table("hustle_responses")),
        lake.table("players"),
        lake.table("teams"),
        by=["source_id"],
        refresh=refresh,
        keep_finished_shots=True,
    )
    labelled_pairs = entities.label_entities(
        *map(warehouse.read, ("shots_contested", "players", "teams"))
    )
    return labelled_pairs.select(
        "source_id", *ENTITY_SEASON_KEY, *MEASURES, "full_name"
    )


def build_from_files(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    refresh: bool = False,
    seasons: Sequence[int] = ANALYSED_SEASONS,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Build all six tables from raw landing files and return their control totals (row counts and sums).

    ``folder`` must contain ``players.csv`` and ``teams.csv``. It is searched recursively for each season's
    ``shotdetail_{year}.csv`` and for feed responses named like ``player_2014-15.json`` and ``team_2014-15.json``.
    Large season files are read in parallel, and in a single pass if ``quoted_line_breaks`` is false.
    """
    warehouse = Warehouse(Store(spark, out_dir))
    warehouse.build(
        landing.read_season_files(
            spark, folder, seasons, quoted_line_breaks=quoted_line_breaks
        ),
        reply_counts(
            landing.read_hustle_responses(spark, folder), seasons, is_spread=True
        ),
        landing.read_reference_data(spark, f"{folder}/players.csv"),
        landing.read_reference_data(spark, f"{folder}/teams.csv"),
        by=["source_id"],
        refresh=refresh,
    )
    return warehouse.control_totals()


def _range_partition_locations(lake: Lake) -> DataFrame:
    """Range-partition the validated locations in storage order, so each partition is small enough for one task to sort."""
    records = lake.table("shot_detail")
    layout = LAYOUTS["shots_loc"]
    shots = validate_shot_locations(
        records.withColumn("row_id", record_id()), keep=["row_id"]
    )
    sort_order = [*layout["partition_by"], *layout["sort_by"]]
    return repartition_by_range(shots, sort_order, "row_id", records.count())


def _load_labelled_hustle(lake: Lake) -> DataFrame:
    label = season_label(col("season")).alias("season_label")
    return lake.hustle().select(*ENTITY_SEASON_KEY, label, "contested_shots_3pt")
