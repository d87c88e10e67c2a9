"""Jobs that ingest raw sources: manifests, season archives, delivered files and feed responses.

Table loads skip parsing and writing when their input files and settings are unchanged since the last run.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shotlake.archived import ArchivedEvents, ArchivedPhases, ArchivedShots
from shotlake.functions.common import union_by_name
from shotlake.functions.seasons import ANALYSED_SEASONS, SHOT_DATASET
from shotlake.lake import ValidatedLake, Lake
from shotlake.operators.quality import count_rows
from shotlake.operators.screening import VERDICT_COLUMN, accepted
from shotlake.operators.shots import LOCATION_COLUMNS
from shotlake.session import checkpoint, run_concurrently, spread
from shotlake.sources import archives, csv_bodies, deliveries, manifest
from shotlake.sources.archives import ARCHIVE_KEY, CONTENT
from shotlake.sources.hustle_replies import reply_counts
from shotlake.sources.manifest import DATASETS, ArchiveRequest
from shotlake.sources.store import Store

SHOT_ARCHIVES = ArchiveRequest(SHOT_DATASET, ANALYSED_SEASONS)
STANDING_REQUESTS = (
    SHOT_ARCHIVES,
    ArchiveRequest([SHOT_DATASET, "pbpstats"], season_type=manifest.PLAYOFFS),
    ArchiveRequest(SHOT_DATASET, ANALYSED_SEASONS, season_type="all", league="WNBA"),
)

ARCHIVED_SEASONS = range(1996, 2025)
LEAGUES = (manifest.DEFAULT_LEAGUE, manifest.PREFIXED_LEAGUE)
EVENT_SCHEMAS = {
    dataset: "game_id bigint, event_no int, description string"
    for dataset in DATASETS
    if dataset != SHOT_DATASET
}


def parse_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manifest lines into names and URLs, and flag blank, malformed and superseded lines."""
    return manifest.flag_superseded(Lake(spark, data_dir).table("manifest_lines"))


def plan_archive_requests(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[ArchiveRequest] = STANDING_REQUESTS,
) -> DataFrame:
    """Expand requests into archive names and flag those listed in each source's manifest."""
    return manifest.build_request_plan(
        Lake(spark, data_dir).table("manifest_lines"), requests
    )


def get_requested_archives(lake: Lake, request: ArchiveRequest) -> DataFrame:
    """Return the requested archives listed in the manifests, with their payloads."""
    selected_archives = manifest.select_archives(lake.table("manifest_lines"), request)
    return archives.with_payloads(selected_archives, lake.table("season_archives"))


def archived_shots(lake: Lake, request: ArchiveRequest = SHOT_ARCHIVES) -> DataFrame:
    """Parse and validate archived shot records. An unreadable archive yields one quarantined row."""
    return csv_bodies.parse_shot_records(
        archives.csv_chunks(
            get_requested_archives(lake, request).drop("dataset", "playoffs")
        )
    )


def fetch_archives(
    lake: Lake, store: Store, request: ArchiveRequest, unpack: bool
) -> DataFrame:
    """Write the requested archives, or their extracted CSV files, to one store directory per source.

    Returns each archive's status and saves it as a report. Malformed manifest lines go to a separate report. An
    archive is skipped if its content hash matches the last report and its output file has not been modified since.
    """
    status_report = store.report("unpacked_archives" if unpack else "mirrored_archives")
    manifest_lines = lake.table("manifest_lines")
    season_archives = lake.table("season_archives")

    def fetch_and_report() -> None:
        to_fetch = manifest.select_archives(manifest_lines, request)
        unchanged_statuses = []
        if status_report.exists():
            to_fetch = checkpoint(
                archives.with_content_hashes(to_fetch, season_archives)
            )
            unchanged = checkpoint(
                archives.filter_intact_files(
                    archives.filter_unchanged_archives(status_report.read(), to_fetch),
                    store.folder,
                )
            )
            unchanged_statuses.append(
                unchanged.drop("url").join(
                    to_fetch.select(*ARCHIVE_KEY, "url"), list(ARCHIVE_KEY)
                )
            )
            to_fetch = to_fetch.join(unchanged, list(ARCHIVE_KEY), "left_anti")
        payloads = archives.with_payloads(to_fetch, season_archives).withColumn(
            CONTENT, archives.content_hash()
        )
        status_report.write(
            union_by_name(
                [
                    archives.store_files(payloads, store.folder, unpack),
                    *unchanged_statuses,
                ]
            )
        )

    malformed_report = store.report("malformed_manifest_lines")
    run_concurrently(
        lake.spark,
        fetch_and_report,
        lambda: malformed_report.write(manifest.malformed_lines(manifest_lines)),
    )
    return status_report.read().select(
        "source_id", "name", "url", "status", "file_name", "file_bytes", "file_sha256"
    )


def ingest_season_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request: ArchiveRequest = ArchiveRequest(seasons=ANALYSED_SEASONS),
) -> DataFrame:
    """Extract each source's listed archives to csv/source_id=N/{name}.csv."""
    statuses = fetch_archives(
        ValidatedLake(spark, data_dir), Store(spark, out_dir), request, unpack=True
    )
    return statuses.drop("file_name").withColumnsRenamed(
        {"file_bytes": "csv_bytes", "file_sha256": "csv_sha256"}
    )


def mirror_season_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request: ArchiveRequest = ArchiveRequest(),
) -> DataFrame:
    """Copy each source's listed archives to archives/source_id=N/{name}.tar.xz without extracting them."""
    statuses = fetch_archives(
        ValidatedLake(spark, data_dir), Store(spark, out_dir), request, unpack=False
    )
    return statuses.withColumnsRenamed(
        {"file_bytes": "archive_bytes", "file_sha256": "archive_sha256"}
    )


def archives_to_shot_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request: ArchiveRequest = SHOT_ARCHIVES,
) -> DataFrame:
    """Load the archives listed in the manifests into one typed shot table, quarantining invalid data.

    Reruns with the same output directory extract only new or changed archives.
    """
    table = ArchivedShots(Store(spark, out_dir))
    table.sync(ValidatedLake(spark, data_dir), request)
    return table.shots()


def sync_changed_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request: ArchiveRequest = SHOT_ARCHIVES,
) -> DataFrame:
    """Sync the shot table with the manifests, and report which archives were added, replaced or removed.

    Updates the same table as :func:`archives_to_shot_table`. Previously loaded content is kept and not re-extracted.
    """
    return ArchivedShots(Store(spark, out_dir)).sync(
        ValidatedLake(spark, data_dir), request
    )


def compare_playoff_shooting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seasons: Sequence[int] = ARCHIVED_SEASONS,
    leagues: Sequence[str] = LEAGUES,
) -> DataFrame:
    """Load the leagues' archives and compare playoff and regular-season threes for each player and team.

    Shots are stored with their league, phase and season, alongside the quarantined archives and records.
    Sources and leagues stay separate even when their ids overlap. Reruns with the same output directory extract
    only new or changed archives and do not read shots from unchanged ones.
    """
    store = Store(spark, out_dir)
    table = ArchivedPhases(store)
    table.sync(
        ValidatedLake(spark, data_dir),
        ArchiveRequest(SHOT_DATASET, seasons, season_type="all", league=leagues),
    )
    return store.table("playoff_comparison").follow(
        table.ledger.origin(), table.comparison
    )


def archives_to_event_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schemas: Mapping[str, str] = EVENT_SCHEMAS,
    seasons: Sequence[int] = ARCHIVED_SEASONS,
) -> DataFrame:
    """Load regular-season and playoff play-by-play archives into one typed table per dataset.

    ``schemas`` maps each dataset name to its DDL schema. Returns the union of the tables.
    Reruns with the same output directory extract only archives whose content or dataset schema is new.
    """
    store = Store(spark, out_dir)
    tables = ArchivedEvents(store, schemas)
    tables.sync(ValidatedLake(spark, data_dir), seasons)
    store.report("unreadable_event_archives").follow(
        tables.ledger.origin(), tables.unreadable
    )
    return tables.events()


def load_season_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered season files into one typed table, handling schema drift, and write a per-file report."""
    lake = ValidatedLake(spark, data_dir)
    store = Store(spark, out_dir)
    files = lake.table("season_files")
    input_digest = lake.digest("season_files")
    table = store.table(
        "delivered_shots", partition_by=[VERDICT_COLUMN], sort_by=["season"]
    )
    records = table.follow(input_digest, lambda: deliveries.delivered_shots(files))
    store.report("file_loads").follow(
        input_digest, lambda: deliveries.file_loads(records)
    )
    return accepted(records).select("file_id", *LOCATION_COLUMNS)


def profile_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's shape and any missing required columns."""
    files = deliveries.tag_season(Lake(spark, data_dir).table("season_files"))
    return csv_bodies.profile_files(
        spread(files.select("file_id", "season", "body"), "file_id")
    )


def check_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery for missing season files before a build."""
    return deliveries.season_coverage(Lake(spark, data_dir).table("season_files"))


def load_hustle_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw hustle feed responses into one table of counts, quarantining unreadable responses."""
    lake = ValidatedLake(spark, data_dir)
    store = Store(spark, out_dir)
    responses = lake.table("hustle_responses")
    input_digest = lake.digest("hustle_responses")
    counts = accepted(
        store.table("reply_counts", partition_by=[VERDICT_COLUMN]).follow(
            input_digest, lambda: reply_counts(responses)
        )
    )
    store.report("reply_rows").follow(
        input_digest, lambda: count_rows(counts, ["entity_type", "season"])
    )
    return counts.select(
        "source_id", "entity_type", "x_id", "season", "contested_shots_3pt"
    )
