"""Jobs that maintain stored tables as duplicates, corrections and new batches arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
)

from shotlake.functions.common import all_not_null, create_literal_df, sums
from shotlake.lake import ValidatedLake, Lake
from shotlake.operators import versions
from shotlake.operators.reconcile import reconcile
from shotlake.operators.screening import (
    VERDICT_SEASON_KEY,
    VERDICT_COLUMN,
    accepted,
    validate_rows,
)
from shotlake.operators.shots import (
    LOCATION_COLUMNS,
    SHOT_KEY,
    filter_complete_shots,
    filter_three_pointers,
)
from shotlake.operators.totals import ENTITY_SEASON_KEY, compute_entity_totals
from shotlake.session import broadcast_if_small, checkpoint, run_concurrently
from shotlake.sources.deliveries import (
    FILE_PRECEDENCE,
    delivered_shots,
    file_loads,
    filter_season_files,
)
from shotlake.sources.store import Store


def latest_shot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated, re-sent and corrected records, keeping the latest version of each shot."""
    return versions.get_latest_shot_versions(Lake(spark, data_dir).table("shot_detail"))


def reconcile_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest shot versions with the latest feed rows to avoid double counting."""
    lake = Lake(spark, data_dir)
    threes = filter_three_pointers(
        filter_complete_shots(versions.current_shots(lake.table("shot_detail")))
    )
    return reconcile(
        compute_entity_totals(threes), versions.current_counts(lake.hustle())
    )


class CurrentShotsTable:
    """A table with one row per shot, upserted from delivered files.

    Each row tracks its source file, so merges are idempotent and independent of file order.
    Shots are bucketed by game, and a merge reads only the buckets for the games in its files.
    """

    def __init__(self, store: Store):
        self.table = store.bucketed_table(
            "current_shots", SHOT_KEY, bucket_by=["game_id"]
        )
        self.deliveries = store.append_table(
            "corrections", partition_by=[VERDICT_COLUMN]
        )

    def start_from(self, records: DataFrame) -> None:
        """Initialize the table with the latest version of each raw shot. No-op if already initialized."""
        lineage_columns = {
            "landed_at": lit(None).cast("timestamp_ntz"),
            "file_id": lit(None).cast("long"),
            "action": lit("untouched"),
        }
        self.table.upsert(
            versions.current_shots(records).withColumns(lineage_columns), batch=0
        )

    def receive(self, files: DataFrame) -> None:
        """Append the records from files with new ids as one batch. Previously loaded files are not reparsed.

        Records with an incomplete shot key are also quarantined.
        """
        if self.deliveries.exists():
            incoming_ids = filter_season_files(files).select("file_id")
            loaded_ids = self.deliveries.read().select("file_id").distinct()
            new_ids = broadcast_if_small(
                incoming_ids.join(loaded_ids, "file_id", "left_anti")
            )
            if new_ids.isEmpty():
                return
            files = files.join(new_ids, "file_id", "left_semi")
        missing_key_reason = when(
            ~all_not_null(SHOT_KEY), f"no number in {' or '.join(SHOT_KEY)}"
        )
        records = validate_rows(
            delivered_shots(files), coalesce("reason", missing_key_reason)
        )
        self.deliveries.append(records, max(self.deliveries.next_number(), 1))

    def merge(self) -> None:
        """Upsert the accepted records received since the last merge. Only changed shots are written.

        The table's batch number is that of the last merged batch, or 0 after initialization.
        """
        last_merged_batch = self.table.last_number()
        if not (
            pending_batches := [
                batch
                for batch in self.deliveries.numbers()
                if batch > last_merged_batch
            ]
        ):
            return
        changes = accepted(self.deliveries.read(pending_batches))
        latest_changes = versions.deduplicate_by_precedence(
            changes, SHOT_KEY, [*FILE_PRECEDENCE, "record_no", *LOCATION_COLUMNS]
        )
        existing_shots = self.table.lookup(changes).select(
            *SHOT_KEY, "action", struct(*FILE_PRECEDENCE).alias("origin")
        )
        action = when(
            col("action").isin("untouched", "replaced"), "replaced"
        ).otherwise("inserted")
        upserts = (
            latest_changes.join(existing_shots, list(SHOT_KEY), "left")
            .filter(col("origin").isNull() | (struct(*FILE_PRECEDENCE) > col("origin")))
            .select(
                *SHOT_KEY, *LOCATION_COLUMNS, *FILE_PRECEDENCE, action.alias("action")
            )
        )
        self.table.upsert(upserts, pending_batches[-1])

    def read(self) -> DataFrame:
        """Return each shot with its merge ``action`` and the ``file_id`` of the last file applied to it."""
        return self.table.read().select(
            *SHOT_KEY, *LOCATION_COLUMNS, "action", "file_id"
        )


def upsert_shot_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and new games from delivered files into the current shots table."""
    lake = ValidatedLake(spark, data_dir)
    shots_table = CurrentShotsTable(Store(spark, out_dir))
    run_concurrently(
        spark,
        lambda: shots_table.start_from(lake.table("shot_detail")),
        lambda: shots_table.receive(lake.table("season_files")),
    )
    shots_table.merge()
    return shots_table.read()


class DeliveredSeasonsTable:
    """A table of shots by delivery and season, where a re-sent file replaces its whole season.

    Records are written once, partitioned by season and sorted by delivery. A ledger of loaded files tracks
    which file is current, so replacing a season takes one atomic ledger entry and rewrites no data.
    """

    def __init__(self, store: Store):
        self.records = store.append_table(
            "season_records",
            partition_by=VERDICT_SEASON_KEY,
            sort_by=["delivery_id", "file_id"],
        )
        self.ledger = store.append_table("season_ledger")

    def load(self, files: DataFrame) -> None:
        """Load the files that are not yet in the ledger."""
        if self.records.has_batch(self.ledger.next_number()):
            # A previous run was interrupted after writing the records; write only the missing ledger entries.
            self._store(files.limit(0))
        if self.ledger.exists():
            files = files.join(self.ledger.read(), "file_id", "left_anti")
            if filter_season_files(files).isEmpty():
                return
        self._store(files)

    def seasons(self) -> DataFrame:
        """Return the latest file with an accepted record and the number of ``loads`` per delivery and season."""
        return self._current_files().select(
            "delivery_id", "season", "file_id", "loads", "shots", "made"
        )

    def shots(self) -> DataFrame:
        """Return the shots from the current files. Batches whose files are all superseded are not scanned."""
        files = checkpoint(self._current_files().select("file_id", "batch"))
        active_batches = {
            row.batch for row in files.select("batch").distinct().collect()
        }
        current_shots = accepted(self.records.read(active_batches)).join(
            files, "file_id", "left_semi"
        )
        return current_shots.select("delivery_id", "file_id", *LOCATION_COLUMNS)

    def _current_files(self) -> DataFrame:
        valid_files = (
            self.ledger.read()
            .withColumnRenamed("accepted", "shots")
            .filter(col("shots") > 0)
        )
        value_columns = [*FILE_PRECEDENCE, "shots", "made", "batch"]
        return versions.deduplicate_by_precedence(
            valid_files, ["delivery_id", "season"], value_columns, loads=count("*")
        )

    def _store(self, files: DataFrame) -> None:
        batch = self.ledger.next_number()
        load_stats = file_loads(self.records.append(delivered_shots(files), batch))
        self.ledger.append(load_stats.withColumn("batch", lit(batch)), batch)


def replace_resent_season_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace a delivery's season when its file is re-sent, unless the new file has no accepted records."""
    seasons_table = DeliveredSeasonsTable(Store(spark, out_dir))
    seasons_table.load(ValidatedLake(spark, data_dir).table("season_files"))
    return seasons_table.seasons()


class IncrementalSummary:
    """A three-point summary updated incrementally from batches of shots.

    A batch holds the threes that landed in one calendar year and may grow after it is merged. Each summary
    row therefore stores its per-batch contributions, and a ledger tracks each batch's row count. The ledger
    is written first and is considered committed only once the summary with the same version has been written.
    """

    def __init__(self, store: Store):
        self.table = store.table("running_summary")
        self.ledger = store.table("merged_batches")

    def applied_batches(self) -> dict[int, int]:
        """Return a mapping from each merged year to its number of threes."""
        return (
            dict(self.ledger.read(self.table.last_number()).collect())
            if self.table.exists()
            else {}
        )

    def merge(self, threes: DataFrame) -> None:
        """Merge batches that are new or have gained rows, oldest first. Unchanged batches are only counted.

        ``threes`` may omit years, but must contain all landed rows for each year it includes. Raises
        ``ValueError`` if a batch has fewer rows than were previously merged.
        """
        threes = threes.withColumn("batch", F.year("landed_at"))
        applied_counts = self.applied_batches()
        incoming_counts = dict(threes.groupBy("batch").count().collect())
        if incomplete_years := sorted(
            year
            for year, row_count in incoming_counts.items()
            if row_count < applied_counts.get(year, 0)
        ):
            raise ValueError(
                f"The batches {incomplete_years} have fewer threes than were merged. Offer each year whole."
            )
        pending_years = sorted(
            year
            for year, row_count in incoming_counts.items()
            if row_count != applied_counts.get(year)
        )
        if not pending_years and self.table.exists():
            return
        # Unlike the year filter, a timestamp lower bound is pushed down to the scan, which then skips older files.
        min_landed_at = lit(f"{min(pending_years, default=1):04d}-01-01").cast(
            "timestamp_ntz"
        )
        threes = threes.filter(
            (col("landed_at") >= min_landed_at) & col("batch").isin(pending_years)
        )
        pending_totals = checkpoint(compute_entity_totals(threes, ["batch"]))
        for year in pending_years:
            applied_counts[year] = incoming_counts[year]
            self._replace(
                year, pending_totals.filter(col("batch") == year), applied_counts
            )
        if not pending_years:
            # Write an empty summary when there are no threes, so the table can still be read.
            self._replace(0, pending_totals, applied_counts)

    def read(self) -> DataFrame:
        """Return the totals with the ``first_batch`` and ``last_batch`` that contributed to each row."""
        return self.table.read().drop("contributions")

    def _replace(
        self, year: int, totals: DataFrame, applied_counts: dict[int, int]
    ) -> None:
        if self.table.exists():
            existing_totals = self.table.read().select(
                *ENTITY_SEASON_KEY, inline("contributions")
            )
            totals = totals.unionByName(existing_totals.filter(col("batch") != year))
        summary = totals.groupBy(*ENTITY_SEASON_KEY).agg(
            *sums("made_3pt", "attempted_3pt"),
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("last_batch"),
            collect_list(struct("batch", "made_3pt", "attempted_3pt")).alias(
                "contributions"
            ),
        )
        ledger_entries = [
            {"batch": batch, "threes": row_count}
            for batch, row_count in applied_counts.items()
        ]
        version = self.ledger.next_number()
        self.ledger.write(
            create_literal_df(
                totals.sparkSession, ledger_entries, "batch int, threes bigint"
            ),
            version,
        )
        self.table.write(summary, version)


def incremental_summary_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge years with new threes into the summary. Reruns resume after the last committed batch."""
    summary = IncrementalSummary(Store(spark, out_dir))
    summary.merge(ValidatedLake(spark, data_dir).threes())
    return summary.read()
