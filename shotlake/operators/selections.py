"""Resolve and apply user selections: a single season, team or player, or all data.

A selection is passed as a token: ``year-2015`` or a decimal id. A team takes precedence over a player
with the same id, and an unrecognised token selects all data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shotlake.functions.common import union_by_name, sums
from shotlake.functions.hexgrid import CELL
from shotlake.functions.seasons import is_season_token, season_name, parse_season_token
from shotlake.operators.court_maps import TEAM_SEASON_KEY, hex_accuracy, with_pct
from shotlake.operators.entities import deduplicate_entities
from shotlake.operators.reconcile import MEASURES
from shotlake.operators.totals import PLAYER, TEAM
from shotlake.session import choose_join_strategy

SEASON, ALL = "season", "all"
SELECTION_KEY = ("kind", "selected_id")

# The shot column to filter on for each selection kind.
SHOT_FILTER_COLUMNS = {SEASON: "season", TEAM: "team_id", PLAYER: "player_id"}
FILTERED_KINDS = tuple(SHOT_FILTER_COLUMNS)


@dataclass(frozen=True)
class ChartTables:
    """The two dimension tables and two fact tables used to build the charts."""

    players: DataFrame
    teams: DataFrame
    contested: DataFrame
    shots: DataFrame


@dataclass(frozen=True)
class Selection:
    """A resolved token. A season token with an unparseable year has no id and matches no rows."""

    kind: str = ALL
    selected_id: int | None = None

    @property
    def name(self) -> str:
        """A path-safe name, such as ``team_100``."""
        return (
            self.kind if self.selected_id is None else f"{self.kind}_{self.selected_id}"
        )

    def columns(self) -> dict[str, Column]:
        """Return the selection as literal columns for ``withColumns``."""
        return {
            "kind": lit(self.kind),
            "selected_id": lit(self.selected_id).cast("long"),
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the selection as a single-row DataFrame."""
        return (
            spark.range(1, numPartitions=1)
            .withColumns(self.columns())
            .select(*SELECTION_KEY)
        )

    def matches(self) -> Column:
        """Return a predicate that matches rows with this selection's key."""
        return (col("kind") == self.kind) & col("selected_id").eqNullSafe(
            self.columns()["selected_id"]
        )


def get_selectable_entities(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return ``kind``, ``selected_id`` and ``full_name`` for every selectable player and team."""
    return deduplicate_entities(players, teams, winner=TEAM).toDF(
        *SELECTION_KEY, "full_name"
    )


def get_available_selections(tables: ChartTables, with_all: bool = False) -> DataFrame:
    """Return every selectable team, player and season, plus ``ALL`` if ``with_all`` is set."""
    seasons = tables.contested.select(lit(SEASON), "season").distinct()
    selections = (
        get_selectable_entities(tables.players, tables.teams)
        .select(*SELECTION_KEY)
        .union(seasons)
    )
    return (
        selections.union(Selection().table(selections.sparkSession))
        if with_all
        else selections
    )


def join_selections(
    df: DataFrame, other: DataFrame, how: str = "inner", also_on: Sequence[str] = ()
) -> DataFrame:
    """Join on the selection key with null-safe equality, so that ``ALL``, whose id is null, also matches."""
    key_aliases = {name: f"other_{name}" for name in (*SELECTION_KEY, *also_on)}
    join_conditions = [
        col(name).eqNullSafe(col(other_name))
        for name, other_name in key_aliases.items()
    ]
    return df.join(other.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


class SelectionLookup:
    """A stored lookup table with one row per selection, used to filter larger tables. Its size is checked once.

    If it is too large to broadcast, it becomes the build side of a shuffle hash join. A sort-merge join would sort
    the other table, whose keys compress so well that Spark would assign many millions of rows to a single task.
    """

    def __init__(self, table: DataFrame, also_on: Sequence[str] = ()):
        self._table = table
        self._also_on = also_on
        self._is_small = choose_join_strategy(table) == "broadcast"

    def join(self, df: DataFrame, how: str = "left_semi") -> DataFrame:
        """Join ``df`` to the lookup. Intended for tables with few rows per selection, such as hex cells."""
        table = self._table.hint("broadcast" if self._is_small else "shuffle_hash")
        return join_selections(df, table, how, self._also_on)

    def join_pairs(self, pairs: DataFrame) -> DataFrame:
        """Semi-join pairs to the lookup. The skewed season and ``ALL`` keys are joined separately to avoid a shuffle."""
        if self._is_small:
            return self.join(pairs)
        is_skewed = col("kind").isin(SEASON, ALL)
        skewed_lookup = SelectionLookup(self._table.filter(is_skewed), self._also_on)
        return skewed_lookup.join(pairs.filter(is_skewed)).unionByName(
            self.join(pairs.filter(~is_skewed))
        )


def resolve_tokens(
    requests: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Resolve each row's ``token``, adding ``kind``, ``selected_id`` and ``full_name``."""
    entity_lookup = get_selectable_entities(players, teams).withColumn(
        "token", col("selected_id").cast("string")
    )
    token = col("token")
    season = parse_season_token(token)
    return requests.join(entity_lookup, "token", "left").select(
        *requests.columns,
        when(is_season_token(token), SEASON)
        .otherwise(coalesce("kind", lit(ALL)))
        .alias("kind"),
        coalesce("selected_id", season).alias("selected_id"),
        coalesce("full_name", season_name(season)).alias("full_name"),
    )


def resolve_token(tables: ChartTables, token: str | None) -> Selection:
    """Resolve a single token to a selection."""
    request = tables.teams.sparkSession.range(1).select(
        lit(token).cast("string").alias("token")
    )
    return Selection(
        *resolve_tokens(request, tables.players, tables.teams)
        .select(*SELECTION_KEY)
        .first()
    )


def cross_filter(tables: ChartTables, selection: Selection) -> ChartTables:
    """Filter both fact tables to one selection, using predicates that are pushed down to the scans.

    A team or player selection matches reconciled rows by id, regardless of their ``entity_type``.
    """
    if selection.kind == ALL:
        return tables
    selected_id = lit(selection.selected_id)
    return replace(
        tables,
        contested=tables.contested.filter(
            col("season" if selection.kind == SEASON else "x_id") == selected_id
        ),
        shots=tables.shots.filter(
            col(SHOT_FILTER_COLUMNS[selection.kind]) == selected_id
        ),
    )


def explode_shots_by_selection(
    shots: DataFrame, keep: Sequence[str], kinds: Sequence[str] = FILTERED_KINDS
) -> DataFrame:
    """Explode each shot or shot aggregate into one row per matching selection, retaining the ``keep`` columns."""
    id_columns = [
        (col(SHOT_FILTER_COLUMNS[kind]) if kind != ALL else lit(None))
        .cast("long")
        .alias(kind)
        for kind in kinds
    ]
    return shots.unpivot(list(keep), id_columns, *SELECTION_KEY).select(
        *SELECTION_KEY, *keep
    )


def explode_contested_by_selection(tables: ChartTables) -> DataFrame:
    """Explode each reconciled row into one row per matching selection, including ``ALL``."""
    columns = tables.contested.columns
    entity_kinds = (
        get_selectable_entities(tables.players, tables.teams)
        .select(*SELECTION_KEY)
        .toDF("id_kind", "x_id")
    )
    id_columns = [
        col("season").cast("long").alias(SEASON),
        "x_id",
        lit(None).cast("long").alias(ALL),
    ]
    kind = when(col("kind") == "x_id", col("id_kind")).otherwise(col("kind"))
    return (
        tables.contested.join(entity_kinds, "x_id", "left")
        .unpivot([*columns, "id_kind"], id_columns, *SELECTION_KEY)
        .select(kind.alias("kind"), "selected_id", *columns)
        .filter(col("kind").isNotNull())
    )


def aggregate_cells_by_selection(shots: DataFrame, with_all: bool = False) -> DataFrame:
    """Aggregate half-court shots by hex cell for each season, team and player, plus ``ALL`` if ``with_all`` is set."""
    cell_columns = [*CELL, "attempts", "made"]
    kinds = [TEAM, SEASON, ALL] if with_all else [TEAM, SEASON]
    player_cells = explode_shots_by_selection(
        hex_accuracy(shots, ["player_id"]), cell_columns, [PLAYER]
    )
    # Teams and seasons have low cardinality, so roll both up from the small team-season aggregate.
    team_season_cells = explode_shots_by_selection(
        hex_accuracy(shots, TEAM_SEASON_KEY), cell_columns, kinds
    )
    return with_pct(
        team_season_cells.groupBy(*SELECTION_KEY, *CELL)
        .agg(*sums("attempts", "made"))
        .unionByName(player_cells)
    )


def with_selection_totals(
    requests: DataFrame, tables: ChartTables, lineups: DataFrame
) -> DataFrame:
    """Add each request's resolved selection and that selection's totals from both fact tables.

    ``lineups`` is the output of ``compute_lineup_totals``. Totals are computed once for every possible
    selection and then joined, so the aggregation cost does not grow with the number of requests.
    """
    pairs = explode_contested_by_selection(tables).withColumn("pair_rows", lit(1))
    shots = explode_shots_by_selection(
        lineups, ["shots", "made"], [*FILTERED_KINDS, ALL]
    )
    measures = ["pair_rows", *MEASURES, "shot_rows", "shots_made"]
    totals = (
        union_by_name([pairs, shots.toDF(*SELECTION_KEY, "shot_rows", "shots_made")])
        .groupBy(*SELECTION_KEY)
        .agg(*sums(*measures))
    )
    # Null struct fields compare as equal, so a struct join key also matches ALL, whose id is null.
    join_key = struct(*SELECTION_KEY).alias("selection")
    resolved = resolve_tokens(requests, tables.players, tables.teams).select(
        "*", join_key
    )
    return (
        resolved.join(totals.select(join_key, *measures), "selection", "left")
        .drop("selection")
        .fillna(0, measures)
    )
