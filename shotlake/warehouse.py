"""The six warehouse tables written by the batch build and read by the charts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from shotlake.operators.entities import filter_players_with_threes
from shotlake.operators.quality import control_totals, count_rows
from shotlake.operators.reconcile import reconcile
from shotlake.operators.screening import VERDICT_SEASON_KEY, VERDICT_COLUMN, accepted
from shotlake.operators.selections import ChartTables
from shotlake.operators.shots import filter_three_pointers
from shotlake.operators.totals import compute_entity_totals
from shotlake.session import choose_join_strategy, run_concurrently
from shotlake.sources.store import Store

log = logging.getLogger(__name__)

LAYOUTS = {
    "teams": {},
    # Partition by season and sort files so a team filter can skip other teams' Parquet pages. Each team's player
    # IDs span the full range, so a player filter needs Bloom filters to skip row groups.
    "shots_loc": {
        "partition_by": VERDICT_SEASON_KEY,
        "sort_by": ("team_id", "player_id"),
        "bloom_by": ("player_id",),
    },
    "summary": {},
    "players": {},
    "hustle": {},
    "shots_contested": {},
}


class Warehouse:
    """Builds and reads the tables defined in ``LAYOUTS`` within a single store.

    A complete table is reused even if its input has changed. Use ``refresh`` to force a rebuild.
    """

    def __init__(self, store: Store):
        self.store = store
        self.tables = {
            name: store.table(name, **layout) for name, layout in LAYOUTS.items()
        }

    def read(self, name: str) -> DataFrame:
        """Read a table, excluding quarantined rows."""
        df = self.tables[name].read()
        return accepted(df) if VERDICT_COLUMN in df.columns else df

    def chart_tables(self) -> ChartTables:
        """Read the four tables used by the charts."""
        return ChartTables(
            *map(self.read, ("players", "teams", "shots_contested", "shots_loc"))
        )

    def build(
        self,
        shots_df: DataFrame,
        hustle_df: DataFrame,
        players_df: DataFrame,
        teams_df: DataFrame,
        *,
        by: Sequence[str] = (),
        refresh: bool = False,
        keep_finished_shots: bool = False,
    ) -> dict[str, bool]:
        """Build missing or incomplete tables and return whether each table was built.

        ``shots_df`` contains validated shot locations. ``by`` adds grouping and join keys for reconciling
        totals with hustle counts. ``shots_loc`` and ``summary`` are rebuilt together if either is
        incomplete. Set ``keep_finished_shots`` to rebuild only the summary when the shots are already
        committed and expensive to recompute.
        """
        spark = self.store.spark
        tables = self.tables
        built = {}

        def ensure_table(name: str, build_fn) -> None:
            built[name] = tables[name].ensure(build_fn, refresh)

        run_concurrently(
            spark,
            lambda: built.update(
                self._build_shot_tables(shots_df, by, refresh, keep_finished_shots)
            ),
            lambda: ensure_table("hustle", lambda: hustle_df),
            lambda: ensure_table("teams", lambda: teams_df),
        )
        summary_df = self.read("summary")
        # Without a hint, Spark relies on file size and would broadcast millions of highly compressed rows.
        summary_df = summary_df.hint(choose_join_strategy(summary_df))
        run_concurrently(
            spark,
            lambda: ensure_table(
                "players", lambda: filter_players_with_threes(players_df, summary_df)
            ),
            lambda: ensure_table(
                "shots_contested",
                lambda: reconcile(summary_df, self.read("hustle"), by),
            ),
            lambda: self.store.report("input_rows").ensure(
                self._input_rows, built["shots_loc"] or built["hustle"]
            ),
        )
        for name in tables:
            log.info("%s: %s", name, "built" if built[name] else "reused")
        return {name: built[name] for name in tables}

    def control_totals(self) -> DataFrame:
        """Return the row count and column sums for each table."""
        return control_totals({name: self.read(name) for name in self.tables})

    def _build_shot_tables(
        self,
        shots_df: DataFrame,
        by: Sequence[str],
        refresh: bool,
        keep_finished_shots: bool,
    ) -> dict[str, bool]:
        """Build ``shots_loc`` and ``summary`` with matching versions, so a failure between the writes is detectable."""
        locations_table = self.tables["shots_loc"]
        summary_table = self.tables["summary"]
        shots_ready = locations_table.is_complete() and not refresh
        if (
            shots_ready
            and summary_table.is_complete()
            and summary_table.last_number() == locations_table.last_number()
        ):
            return {"shots_loc": False, "summary": False}
        reuse_shots = (
            keep_finished_shots
            and shots_ready
            and summary_table.next_number() <= locations_table.last_number()
        )
        if not reuse_shots:
            locations_table.write(
                shots_df,
                max(locations_table.next_number(), summary_table.next_number()),
            )
        summary_table.write(
            compute_entity_totals(filter_three_pointers(self.read("shots_loc")), by),
            locations_table.last_number(),
        )
        return {"shots_loc": not reuse_shots, "summary": True}

    def _input_rows(self) -> DataFrame:
        shots_df = (
            self.tables["shots_loc"]
            .read()
            .select(concat(VERDICT_COLUMN, lit(" shots")).alias("input"), "season")
        )
        feeds_df = self.read("hustle").select(
            concat("entity_type", lit(" feed")), "season"
        )
        return count_rows(shots_df.union(feeds_df), ["input", "season"])
