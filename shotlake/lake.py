"""Access to the input tables in a data directory and the base views used by most analyses."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shotlake.operators import (
    court_maps,
    efficiency,
    entities,
    reconcile,
    shots,
    totals,
)
from shotlake.operators.selections import ChartTables
from shotlake.session import run_concurrently
from shotlake.sources.inputs import (
    SCHEMAS,
    inputs_digest,
    list_input_tables,
    read_input,
    validate_input,
)


@dataclass(frozen=True)
class Lake:
    """Lazy views over the Parquet tables in ``data_dir``. Nothing is read until an action runs."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.data_dir, name)

    def validated(self, *names: str) -> "Lake":
        """Validate the schemas of the named tables (all available tables by default) and return ``self``."""
        available = list_input_tables(self.spark, self.data_dir)
        if not available or not set(names) <= set(available):
            raise FileNotFoundError(
                f"{self.data_dir} lacks the tables {sorted({*(names or SCHEMAS)} - {*available})}."
            )
        checks = [
            partial(validate_input, self.spark, self.data_dir, name)
            for name in names or available
        ]
        run_concurrently(self.spark, *checks)
        return self

    def digest(self, *names: str) -> str:
        """Return a fingerprint of the named tables' files, for change detection."""
        return inputs_digest(self.spark, self.data_dir, names)

    def shots(self) -> DataFrame:
        """Return the shot records that have both ids, both coordinates and both flags. Duplicates are kept."""
        return shots.filter_complete_shots(self.table("shot_detail"))

    def threes(self) -> DataFrame:
        """Return the three-point shots."""
        return shots.filter_three_pointers(self.shots())

    def summary(self) -> DataFrame:
        """Aggregate made and attempted three-pointers per season for each player and team."""
        return totals.compute_entity_totals(self.threes())

    def hustle(self) -> DataFrame:
        """Union the contested three-point counts from the player and team feeds."""
        return reconcile.union_hustle_feeds(
            self.table("hustle_player"), self.table("hustle_team")
        )

    def contested(self) -> DataFrame:
        """Reconcile the summary with the hustle feeds."""
        return reconcile.reconcile(self.summary(), self.hustle())

    def points(self) -> DataFrame:
        """Return the reconciled rows that have attempts, with their accuracy and contest rate."""
        return efficiency.get_plottable_points(self.contested())

    def player_cells(self) -> DataFrame:
        """Build each player's court map across all seasons. Eagerly counts the shots to size its tasks."""
        return court_maps.hex_accuracy(self.shots(), ["player_id"])

    def shooters(self) -> DataFrame:
        """Return the registered players who appear in the summary and are therefore searchable and selectable."""
        return entities.filter_players_with_threes(
            self.table("players"), totals.get_distinct_entity_ids(self.threes())
        )

    def chart_tables(self, summary: DataFrame | None = None) -> ChartTables:
        """Return the four chart source tables. Two derive from ``summary``, so a precomputed one saves a scan."""
        summary = self.summary() if summary is None else summary
        return ChartTables(
            players=entities.filter_players_with_threes(self.table("players"), summary),
            teams=self.table("teams"),
            contested=reconcile.reconcile(summary, self.hustle()),
            shots=self.shots(),
        )


@dataclass(frozen=True)
class ValidatedLake(Lake):
    """A lake that validates each table on first access. Used by jobs that persist their results."""

    _checked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def table(self, name: str) -> DataFrame:
        """Read an input table, validating all its files against the declared schema on first access."""
        if name not in self._checked:
            self.validated(name)
            self._checked.add(name)
        return super().table(name)
