"""Aggregates for the charts, updated incrementally from newly landed shot files."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from shotlake.functions.common import sums
from shotlake.functions.hexgrid import CELL
from shotlake.lake import Lake
from shotlake.operators.court_maps import with_pct
from shotlake.operators.grouping import repartition_by_key
from shotlake.operators.selections import (
    SELECTION_KEY,
    SelectionLookup,
    aggregate_cells_by_selection,
)
from shotlake.operators.shots import filter_complete_shots, filter_three_pointers
from shotlake.operators.totals import ENTITY_SEASON_KEY, compute_entity_totals
from shotlake.session import checkpoint, run_concurrently
from shotlake.sources.inputs import input_files, read_input_files
from shotlake.sources.store import Store
from shotlake.sources.tables import COMPACT_AFTER


class IncrementalTotals:
    """Court cells per selection and three-point totals per entity, stored as batches of partial aggregates.

    Each batch aggregates a set of ``shot_detail`` files. A ledger, written last, maps each file to its batch.
    Rewriting or deleting a file invalidates its batch, and only that batch's files are reprocessed.
    Once ``compact_after`` batches follow the oldest, they are compacted into the next without rereading their shots.
    """

    def __init__(self, store: Store, compact_after: int = COMPACT_AFTER):
        self.cell_batches = store.append_table("totals/cells", sort_by=SELECTION_KEY)
        self.summary_batches = store.append_table("totals/summary")
        self.ledger = store.table("totals/files")
        self._compact_after = compact_after

    def refresh(self, lake: Lake) -> None:
        """Process new, changed and deleted files. If there are none, no input file is read and nothing is written."""
        listed_files = input_files(lake.spark, lake.data_dir, "shot_detail")
        processed_files = (
            self.ledger.read()
            if self.ledger.exists()
            else listed_files.withColumn("batch", lit(0)).limit(0)
        )
        files = checkpoint(
            listed_files.withColumn("is_present", lit(True)).join(
                processed_files, listed_files.columns, "full"
            )
        )
        batch_validity = dict(
            files.groupBy("batch").agg(count("is_present") == count("*")).collect()
        )
        if (
            self.ledger.exists()
            and None not in batch_validity
            and all(batch_validity.values())
        ):
            return
        valid_batches = sorted(
            batch
            for batch in batch_validity
            if batch is not None and batch_validity[batch]
        )
        batches_to_compact = (
            valid_batches[1:] if len(valid_batches) > self._compact_after else []
        )

        # An interrupted refresh may have written totals for different files, so never reuse its batch number.
        batch_number = max(
            self.cell_batches.next_number(), self.summary_batches.next_number()
        )
        current_files = (
            files.filter("is_present")
            .drop("is_present")
            .fillna({"batch": batch_number})
        )
        pending_urls = [
            row.url
            for row in current_files.filter(~col("batch").isin(valid_batches))
            .select("url")
            .collect()
        ]
        self._store(
            filter_complete_shots(
                read_input_files(lake.spark, lake.data_dir, "shot_detail", pending_urls)
            ),
            batches_to_compact,
            batch_number,
        )
        is_batch_retained = col("batch").isin(valid_batches) & ~col("batch").isin(
            batches_to_compact
        )
        self.ledger.write(
            current_files.withColumn(
                "batch", when(is_batch_retained, col("batch")).otherwise(batch_number)
            )
        )

    def batches(self) -> set[int]:
        """Return the numbers of the batches that make up the current totals."""
        return {
            row.batch for row in self.ledger.read().select("batch").distinct().collect()
        }

    def summary(self, batches: Collection[int]) -> DataFrame:
        """Return made and attempted threes per season for every player and team in the given batches."""
        return _aggregate_summary(self.summary_batches.read(batches))

    def cells(self, batches: Collection[int], selections: DataFrame) -> DataFrame:
        """Aggregate the batches' court cells for the stored ``selections``, filtering before the shuffle."""
        cells = SelectionLookup(selections).join(self.cell_batches.read(batches))
        return with_pct(_aggregate_cells(cells, self.cell_count(batches)))

    def cell_count(self, batches: Collection[int]) -> int:
        """Return the number of cell rows in the given batches."""
        return self.cell_batches.read(batches).count()

    def selections_in(self, batches: Collection[int]) -> DataFrame:
        """Return the distinct selections that have cells in the given batches."""
        return self.cell_batches.read(batches).select(*SELECTION_KEY).distinct()

    def _store(
        self, shots: DataFrame, batches_to_compact: Collection[int], batch_number: int
    ) -> None:
        cells, summary = aggregate_cells_by_selection(shots, with_all=True).drop(
            "pct"
        ), compute_entity_totals(filter_three_pointers(shots))
        if batches_to_compact:
            row_count = shots.count() + self.cell_count(batches_to_compact)
            cells = _aggregate_cells(
                cells.unionByName(self.cell_batches.read(batches_to_compact)), row_count
            )
            summary = _aggregate_summary(
                summary.unionByName(self.summary_batches.read(batches_to_compact))
            )
        run_concurrently(
            shots.sparkSession,
            lambda: self.cell_batches.append(cells, batch_number),
            lambda: self.summary_batches.append(summary, batch_number),
        )


def _aggregate_cells(cells: DataFrame, row_count: int) -> DataFrame:
    return (
        repartition_by_key(cells, SELECTION_KEY, row_count)
        .groupBy(*SELECTION_KEY, *CELL)
        .agg(*sums("attempts", "made"))
    )


def _aggregate_summary(summary: DataFrame) -> DataFrame:
    return summary.groupBy(*ENTITY_SEASON_KEY).agg(*sums("made_3pt", "attempted_3pt"))
