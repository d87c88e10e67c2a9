"""Streaming ingestion jobs for season files and hustle feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shotlake.functions.common import union_by_name, sums
from shotlake.operators.reconcile import union_hustle_feeds
from shotlake.operators.screening import VERDICT_COLUMN, accepted, validate_rows
from shotlake.operators.totals import ENTITY_SEASON_KEY
from shotlake.operators.versions import FETCH_PRECEDENCE, deduplicate_by_precedence
from shotlake.sources.deliveries import delivered_shots, file_loads
from shotlake.streaming.runner import TriggerConfig, StreamJob


def stream_season_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest season files as they arrive and maintain running counts of accepted and rejected records."""
    job = StreamJob(spark, data_dir, out_dir, pace)
    shots_table = job.store.append_table(
        "live_delivered_shots", partition_by=[VERDICT_COLUMN], sort_by=["season"]
    )
    counts_table = job.store.keyed_table("live_delivery_counts", ["season"])

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        load_stats_df = file_loads(
            shots_table.append(delivered_shots(files_df), batch_id)
        )
        rejected_count = (col("row_count") - col("accepted")).alias("rejected")
        deltas_df = load_stats_df.select(
            "season", lit(1).alias("files"), "accepted", rejected_count, "made"
        )
        counts_table.upsert(
            counts_table.with_stored(deltas_df)
            .groupBy("season")
            .agg(*sums(*deltas_df.columns[1:])),
            batch_id,
        )

    job.for_each_batch("live_delivered_shots", job.read("season_files"), load_batch)
    job.run()
    return counts_table.read()


def stream_hustle_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the player and team hustle feeds into one table with the latest count per entity and season."""
    job = StreamJob(spark, data_dir, out_dir, pace)
    feed_table = job.store.append_table(
        "live_feed_rows", partition_by=[VERDICT_COLUMN], sort_by=["season"]
    )
    fetches_table = job.store.keyed_table(
        "live_feed_fetches", [*ENTITY_SEASON_KEY, "fetched_at"]
    )
    counts_table = job.store.keyed_table("live_feed_counts", ENTITY_SEASON_KEY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = accepted(feed_table.append(batch_df, batch_id)).select(
            *ENTITY_SEASON_KEY, *FETCH_PRECEDENCE
        )
        new_fetches_df = valid_df.select(*fetches_table.key).distinct()
        if fetches_table.exists():
            new_fetches_df = new_fetches_df.join(
                fetches_table.lookup(new_fetches_df), fetches_table.key, "left_anti"
            )
        # Read the new fetches back from the committed batch so a replay after a restart counts the same ones.
        fetches_table.upsert(new_fetches_df, batch_id)
        updates_df = union_by_name(
            [valid_df, fetches_table.changed_by(batch_id).withColumn("fetches", lit(1))]
        )
        latest_df = deduplicate_by_precedence(
            counts_table.with_stored(updates_df),
            ENTITY_SEASON_KEY,
            FETCH_PRECEDENCE,
            fetches=F.sum("fetches"),
        )
        counts_table.upsert(latest_df, batch_id)

    feeds_df = union_hustle_feeds(job.read("hustle_player"), job.read("hustle_team"))
    job.for_each_batch(
        "live_feed_counts",
        validate_rows(feeds_df, when(col("x_id").isNull(), "no id")),
        upsert_batch,
    )
    job.run()
    return counts_table.read().drop("fetched_at")
