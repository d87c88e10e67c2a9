"""Incremental loading of the archives listed in source manifests, using content hashes to detect changes.

Each load appends the records of new and changed archives as one batch; earlier batches are immutable.
A ledger maps each current archive to its hash and batch. It is committed last, so an interrupted load leaves
the previous state visible, and replacing or removing an archive only changes its ledger entry.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull
from pyspark.sql.types import StructType

from shotlake.functions.common import union_by_name, sum_if
from shotlake.lake import Lake
from shotlake.operators import phases
from shotlake.operators.changes import ADDED, KEPT, REMOVED
from shotlake.operators.screening import (
    VERDICT_COLUMN,
    accepted,
    is_accepted,
    quarantined,
)
from shotlake.operators.shots import LOCATION_COLUMNS
from shotlake.session import cached, checkpoint, choose_join_strategy, run_concurrently
from shotlake.sources import archives, manifest
from shotlake.sources.archives import ARCHIVE_KEY, CONTENT
from shotlake.sources.csv_bodies import parse_shot_records, parse_typed_records
from shotlake.sources.manifest import ArchiveRequest
from shotlake.sources.store import Store
from shotlake.sources.tables import AppendTable, Table

STATUS_REPLACED = "replaced"

# Prefix archive metadata columns in the event tables to avoid name collisions with the caller's schemas.
_EVENT_COLUMN_RENAMES = {
    "name": "archive_name",
    "url": "archive_url",
    "batch": "archive_batch",
    CONTENT: "archive_sha256",
}


def compute_archive_fingerprint(lake: Lake, request: ArchiveRequest) -> str:
    """Return a fingerprint of the request, the manifest files and the archive files."""
    names = (archive["name"] for archive in request.archives())
    return " ".join([lake.digest("manifest_lines", "season_archives"), *names])


class _ArchiveLedger(ABC):
    """Base class that uses a ledger to track which archives need loading and which stored rows are current."""

    def __init__(self, ledger: Table):
        self.ledger = ledger

    @abstractmethod
    def _unpack(self, manifest_df: DataFrame, archives_df: DataFrame) -> DataFrame:
        """Write a batch and return its ledger entries. Unreadable archives also produce a row, and so an entry."""

    def _reusable(self, entries: DataFrame, manifest_df: DataFrame) -> DataFrame:
        """Return the entries that can be reused if their archive is in ``manifest_df`` with unchanged content."""
        return entries

    def _needs_batch(self, pending: DataFrame) -> bool:
        return not pending.isEmpty()

    def _load(self, lake: Lake, request: ArchiveRequest) -> DataFrame:
        """Load new and changed archives and return the entries for the next ledger version."""
        manifest_df = manifest.select_archives(lake.table("manifest_lines"), request)
        archives_df = lake.table("season_archives")
        if not self.ledger.exists():
            return self._unpack(manifest_df, archives_df)
        manifest_df = checkpoint(archives.with_content_hashes(manifest_df, archives_df))
        unchanged = archives.filter_unchanged_archives(
            self._reusable(self.ledger.read(), manifest_df), manifest_df
        )
        pending = checkpoint(
            manifest_df.join(unchanged, list(ARCHIVE_KEY), "left_anti").drop(CONTENT)
        )
        return (
            unchanged.unionByName(self._unpack(pending, archives_df))
            if self._needs_batch(pending)
            else unchanged
        )

    def _current_rows(self, batches: AppendTable, entries: DataFrame) -> DataFrame:
        """Return the stored rows matching ``entries``, scanning only the batches listed in its last column."""
        batch_col = entries.columns[-1]
        if batches.numbers() == self.ledger.numbers() == [0]:
            return batches.read().drop(batch_col)
        stored = batches.read(
            {row[batch_col] for row in entries.select(batch_col).distinct().collect()}
        )
        return stored.join(
            entries.hint(choose_join_strategy(entries)), entries.columns, "left_semi"
        ).drop(batch_col)


class _ShotBatches(_ArchiveLedger):
    """Validated shot records, partitioned by the archive metadata columns in ``tags``."""

    def __init__(
        self, store: Store, name: str, ledger_name: str, tags: Mapping[str, Column]
    ):
        super().__init__(store.table(ledger_name))
        self.batches = store.append_table(
            name, partition_by=[VERDICT_COLUMN, *tags], sort_by=["season"]
        )
        self._tags = dict(tags)

    def sync(self, lake: Lake, request: ArchiveRequest) -> DataFrame:
        """Update the table incrementally, extracting only archives with new or changed content, regardless of URL.

        No input file is opened if none has changed. Returns one row per archive with a current or previous payload:
        ``source_id``, ``name``, ``season``, the ``action`` taken, old and new hashes and shot counts, and ``made``.
        """
        before = self.ledger.read() if self.ledger.exists() else None
        after = self.ledger.follow(
            compute_archive_fingerprint(lake, request),
            partial(self._load, lake, request),
        )
        return _changes(after.limit(0) if before is None else before, after)

    def records(self) -> DataFrame:
        """Return the accepted and quarantined rows of the current archives, skipping fully stale batches."""
        return self._current(self.batches)

    def compact(self) -> None:
        """Compact the current rows into one batch so that reads skip stale rows. No archive is re-extracted."""
        batch_id = self.batches.next_number()
        entries = self.ledger.read()
        self._store(self.records(), batch_id)
        self.ledger.write(
            entries.withColumn("batch", lit(batch_id)), origin=self.ledger.origin()
        )

    def _current(self, batches: AppendTable) -> DataFrame:
        return self._current_rows(
            batches, self.ledger.read().select(*ARCHIVE_KEY, "batch")
        )

    def _store(self, records: DataFrame, batch_id: int) -> DataFrame:
        return self.batches.append(records.withColumn("batch", lit(batch_id)), batch_id)

    def _unpack(self, manifest_df: DataFrame, archives_df: DataFrame) -> DataFrame:
        payloads = archives.with_payloads(
            manifest_df.withColumns(self._tags).drop("dataset", "playoffs"), archives_df
        )
        records = parse_shot_records(
            archives.csv_chunks(payloads.withColumn(CONTENT, archives.content_hash()))
        )
        # Never reuse the batch id of an interrupted load, which may have written different archives.
        stored = self._store(records, self.batches.next_number())
        return stored.groupBy(*ARCHIVE_KEY, "season", CONTENT, "batch").agg(
            count_if(is_accepted()).alias("shots"),
            sum_if(is_accepted(), "shot_made_flag").alias("made"),
            count_if(~is_accepted()).alias("quarantined"),
        )


class ArchivedShots(_ShotBatches):
    """Validated shot records from every archive currently listed in a source manifest."""

    def __init__(self, store: Store):
        super().__init__(store, "archived_shots", "archive_ledger", tags={})

    def shots(self) -> DataFrame:
        """Return the current shots with their ``source_id``. The result matches a full reload."""
        return accepted(self.records()).select("source_id", *LOCATION_COLUMNS)


class ArchivedPhases(_ShotBatches):
    """Shot records with ``league`` and ``phase``, plus pre-aggregated archive totals for each batch."""

    def __init__(self, store: Store):
        tags = {"league": manifest.archive_league(), "phase": phases.phase()}
        super().__init__(store, "phase_shots", "phase_ledger", tags)
        self.totals = store.append_table("phase_totals")

    def comparison(self) -> DataFrame:
        """Compare playoffs with the regular season per source and league, reading only the pre-aggregated totals."""
        return phases.compare_phases(
            self._current(self.totals), ["source_id", "league"]
        )

    def _store(self, records: DataFrame, batch_id: int) -> DataFrame:
        stored = super()._store(records, batch_id)
        self.totals.append(
            phases.phase_totals(accepted(stored), [*ARCHIVE_KEY, "batch", "league"]),
            batch_id,
        )
        return stored


class ArchivedEvents(_ArchiveLedger):
    """One typed table of play-by-play records per dataset. ``schemas`` maps each dataset to its DDL schema.

    The tables share one ledger, so payloads are hashed and fetched once and all tables are committed together.
    """

    def __init__(self, store: Store, schemas: Mapping[str, str]):
        super().__init__(store.table("event_ledger"))
        self.schemas = {
            dataset: StructType.fromDDL(ddl) for dataset, ddl in schemas.items()
        }
        self.batches = {
            dataset: store.append_table(
                f"events/{dataset}", partition_by=[VERDICT_COLUMN]
            )
            for dataset in schemas
        }

    def sync(self, lake: Lake, seasons: Sequence[int]) -> None:
        """Load new and changed archives, and fully reload any dataset whose schema has changed."""
        request = ArchiveRequest(list(self.schemas), seasons, season_type="all")
        fingerprint = " ".join(
            [
                compute_archive_fingerprint(lake, request),
                *map(self._layout, self.schemas),
            ]
        )
        self.ledger.follow(fingerprint, partial(self._load, lake, request))

    def records(self, dataset: str) -> DataFrame:
        """Return the accepted and quarantined rows of a dataset's current archives."""
        entries = (
            self.ledger.read()
            .filter(col("layout") == self._layout(dataset))
            .select(*ARCHIVE_KEY, "batch")
        )
        return self._current_rows(
            self.batches[dataset], entries.withColumnsRenamed(_EVENT_COLUMN_RENAMES)
        )

    def events(self) -> DataFrame:
        """Union the current events of all datasets, filling missing columns with nulls."""
        metadata_cols = ("source_id", "dataset", "season", "playoffs")
        return union_by_name(
            [
                accepted(self.records(name)).select(
                    *metadata_cols, *self.schemas[name].names
                )
                for name in self.schemas
            ]
        )

    def unreadable(self) -> DataFrame:
        """Return the current archives that produced no events, each with its ``reason``."""
        columns = ("source_id", "archive_name", "archive_url", "reason")
        return union_by_name(
            [
                quarantined(self.records(dataset)).select(*columns)
                for dataset in self.schemas
            ]
        )

    def _layout(self, dataset: str) -> str:
        return f"{dataset} {self.schemas[dataset].simpleString()}"

    def _reusable(self, entries: DataFrame, manifest_df: DataFrame) -> DataFrame:
        # Reload unreadable archives whose URL has changed, so that the error report shows the current URL.
        url_changed = entries.filter(col("events") == 0).join(
            manifest_df, [*ARCHIVE_KEY, "url"], "left_anti"
        )
        same_schema = entries.filter(
            col("layout").isin(*map(self._layout, self.schemas))
        )
        return same_schema.join(url_changed, list(ARCHIVE_KEY), "left_anti")

    def _needs_batch(self, pending: DataFrame) -> bool:
        return bool(self._due(pending))

    def _due(self, pending: DataFrame) -> list[str]:
        """Return the datasets that have pending archives or need an empty batch to establish their schema."""
        pending_datasets = {
            row.dataset for row in pending.select("dataset").distinct().collect()
        }
        return [
            dataset
            for dataset in self.schemas
            if dataset in pending_datasets or not self._has_columns(dataset)
        ]

    def _has_columns(self, dataset: str) -> bool:
        expected_dtypes = {
            (field.name, field.dataType.simpleString())
            for field in self.schemas[dataset]
        }
        return self.batches[dataset].exists() and expected_dtypes <= set(
            self.batches[dataset].read().dtypes
        )

    def _unpack(self, manifest_df: DataFrame, archives_df: DataFrame) -> DataFrame:
        datasets = self._due(manifest_df) if self.ledger.exists() else self.schemas
        # Cache the compressed payloads to avoid fetching them again for each dataset.
        with cached(
            archives.with_payloads(manifest_df, archives_df).withColumn(
                CONTENT, archives.content_hash()
            )
        ) as payloads:
            return union_by_name(
                run_concurrently(
                    manifest_df.sparkSession,
                    *(partial(self._store, name, payloads) for name in datasets),
                )
            )

    def _store(self, dataset: str, payloads: DataFrame) -> DataFrame:
        batch_id = self.batches[dataset].next_number()
        chunks = archives.csv_chunks(
            payloads.filter(col("dataset") == dataset)
        ).withColumn("batch", lit(batch_id))
        records = parse_typed_records(
            chunks.withColumnsRenamed(_EVENT_COLUMN_RENAMES), self.schemas[dataset]
        )
        archive_cols = (
            col(_EVENT_COLUMN_RENAMES[name]).alias(name)
            for name in ("name", "url", CONTENT, "batch")
        )
        grouped = (
            self.batches[dataset]
            .append(records, batch_id)
            .groupBy("source_id", *archive_cols)
        )
        return grouped.agg(
            count_if(is_accepted()).alias("events"),
            lit(self._layout(dataset)).alias("layout"),
        )


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    join_keys = [*ARCHIVE_KEY, "season"]
    has_payload = col(CONTENT) != ""
    old, new = (
        entries.filter(has_payload).selectExpr(
            *join_keys,
            f"{CONTENT} AS {prefix}_sha256",
            f"shots AS {prefix}_shots",
            "made",
        )
        for prefix, entries in (("old", before), ("new", after))
    )
    action = (
        when(col("old_sha256").isNull(), ADDED)
        .when(col("new_sha256").isNull(), REMOVED)
        .when(col("old_sha256") != col("new_sha256"), STATUS_REPLACED)
        .otherwise(KEPT)
    )
    counts = (
        zeroifnull(name).alias(name) for name in ("old_shots", "new_shots", "made")
    )
    joined = old.drop("made").join(new, join_keys, "full")
    return joined.select(
        *join_keys, action.alias("action"), "old_sha256", "new_sha256", *counts
    )
