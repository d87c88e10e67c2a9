"""Published per-selection reports, updated incrementally by rewriting only those that changed."""

import json
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shotlake.lake import Lake
from shotlake.landed_totals import IncrementalTotals
from shotlake.operators import charts
from shotlake.operators.changes import ADDED, KEPT, REMOVED, REWRITTEN, diff_selections
from shotlake.operators.charts import AXIS_COLUMNS, Charts, SelectionData
from shotlake.operators.selections import (
    SELECTION_KEY,
    ChartTables,
    Selection,
    SelectionLookup,
    join_selections,
)
from shotlake.session import checkpoint, run_concurrently
from shotlake.sources.store import Store


class PublishedReports:
    """Stored trends, named points, regression lines and court cells per season, team and player, and overall.

    Each publish writes a new version (an edition) containing only the changed selections' charts. A catalogue maps
    each selection to its edition and stores the shared axes, so the axes can change without rewriting any report.
    The catalogue is committed last, so an interrupted publish leaves all selections in their previous state.
    """

    def __init__(self, store: Store):
        self.spark = store.spark
        self.totals = IncrementalTotals(store)
        self.catalogue = store.table("published/catalogue", sort_by=SELECTION_KEY)
        self.editions = {
            name: store.append_table(f"published/{name}", sort_by=SELECTION_KEY)
            for name in Charts._fields
        }

    def publish(self, tables: ChartTables) -> DataFrame:
        """Update the reports from ``tables``, skipping the write if nothing changed.

        Returns the :func:`~shotlake.operators.changes.diff_selections` result against the stored reports.
        """
        new_data = charts.build_selection_data(tables, with_all=True)
        new_data = new_data._replace(cells=checkpoint(new_data.cells))
        return self._publish(
            self._stored_data(like=new_data),
            new_data,
            new_data.narrowed,
            new_data.cells.count(),
        )

    def follow(self, lake: Lake) -> DataFrame:
        """Update the reports from a lake like :meth:`publish`, but incrementally, reading only new shot files.

        The catalogue records which batches of the stored totals are published. Cells are compared only for
        selections affected by batches added or removed since then, and for added or removed selections.
        """
        self.totals.refresh(lake)
        batches = self.totals.batches()
        published_batches_json = self.catalogue.origin()
        tables = lake.chart_tables(checkpoint(self.totals.summary(batches)))
        # Cells come from the stored totals, so there is no need to scan or count the shots.
        new_data = charts.build_selection_data(
            replace(tables, shots=tables.shots.limit(0)), with_all=True
        )
        old_data = self._stored_data(like=new_data)
        candidates_df = old_data.offered.select(*SELECTION_KEY).union(new_data.offered)
        if published_batches_json is not None:
            added_or_removed_df = (
                candidates_df.groupBy(*SELECTION_KEY)
                .count()
                .filter("count = 1")
                .drop("count")
            )
            candidates_df = added_or_removed_df.union(
                self.totals.selections_in(
                    batches ^ set(json.loads(published_batches_json))
                )
            )
        candidates_df = checkpoint(candidates_df.distinct())

        def get_selection_data(selections_df: DataFrame) -> SelectionData:
            return new_data.narrowed(selections_df)._replace(
                cells=self.totals.cells(batches, selections_df)
            )

        cells_df = self.totals.cells(
            batches,
            checkpoint(join_selections(candidates_df, new_data.offered, "left_semi")),
        )
        diff_inputs = old_data._replace(
            cells=old_data.narrowed(candidates_df).cells
        ), new_data._replace(cells=cells_df)
        return self._publish(
            *diff_inputs,
            get_selection_data,
            self.totals.cell_count(batches),
            json.dumps(sorted(batches)),
        )

    def read(self, selection: Selection | None = None) -> Charts:
        """Read the current charts for one or all selections, scanning only the editions that contain them."""
        selection_filter = lit(True) if selection is None else selection.matches()
        entries_df = self.catalogue.read().filter(selection_filter)
        active_editions = {
            row.edition for row in entries_df.select("edition").distinct().collect()
        }
        lookup = SelectionLookup(entries_df, also_on=["edition"])

        def read_chart(name: str) -> DataFrame:
            df = self.editions[name].read(active_editions).filter(selection_filter)
            join_type = "inner" if name == "fit" else "left_semi"
            return (
                lookup.join_pairs(df)
                if name == "points"
                else lookup.join(df, join_type)
            ).drop("edition")

        return Charts(*map(read_chart, Charts._fields))

    def with_sizes(self, selections_df: DataFrame) -> DataFrame:
        """Add the ``points`` and ``mapped_shots`` counts from each selection's stored report, or 0 if it has none."""
        sizes_df = charts.describe_charts(
            selections_df.select(*SELECTION_KEY), self.read()
        )
        return join_selections(
            selections_df, sizes_df.select(*SELECTION_KEY, "points", "mapped_shots")
        )

    def _publish(
        self,
        old_data: SelectionData,
        new_data: SelectionData,
        get_selection_data: Callable[[DataFrame], SelectionData],
        cell_count: int,
        origin: str | None = None,
    ) -> DataFrame:
        changes_df = checkpoint(
            diff_selections(old_data, new_data, old_data.cells.count() + cell_count)
        )
        if changes_df.filter(col("action") != KEPT).isEmpty():
            return changes_df
        # An interrupted publish may have written charts from different data, so never reuse its edition number.
        edition = max(table.next_number() for table in self.editions.values())
        unfiltered_df = new_data.pairs.filter(Selection().matches())
        changed_keys_df = changes_df.filter(
            col("action").isin(ADDED, REWRITTEN)
        ).select(*SELECTION_KEY)
        self._store(
            charts.build_charts_from_data(
                get_selection_data(changed_keys_df), unfiltered_df, cell_count
            ),
            edition,
        )
        self.catalogue.write(
            charts.with_axes(self._entries(changes_df, edition), unfiltered_df),
            edition,
            origin,
        )
        return changes_df

    def _stored_data(self, like: SelectionData) -> SelectionData:
        if not self.catalogue.exists():
            return SelectionData(*(df.limit(0) for df in like))
        stored_charts = self.read()
        return SelectionData(
            self.catalogue.read(), stored_charts.points, stored_charts.cells
        )

    def _store(self, report: Charts, edition: int) -> None:
        versioned_dfs = (
            chart_df.drop(*AXIS_COLUMNS).withColumn("edition", lit(edition))
            for chart_df in report
        )
        writes = (
            partial(table.append, df, edition)
            for table, df in zip(self.editions.values(), versioned_dfs)
        )
        run_concurrently(self.spark, *writes)

    def _entries(self, changes_df: DataFrame, edition: int) -> DataFrame:
        entries_df = changes_df.filter(col("action") != REMOVED)
        edition_col = lit(edition)
        if self.catalogue.exists():
            entries_df = join_selections(entries_df, self.catalogue.read(), "left")
            edition_col = when(col("action") == KEPT, col("edition")).otherwise(
                edition_col
            )
        return entries_df.select(*SELECTION_KEY, edition_col.alias("edition"))
