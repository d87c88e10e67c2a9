"""Streaming totals that retract a shot's previous version when a correction arrives.

Corrections can arrive at any time, so the current version of every shot must be retained. This is
too large for Spark's state store, so it is kept in a table from which each batch reads only its own games.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shotlake.functions.common import sums
from shotlake.operators.shots import (
    SHOT_KEY,
    filter_complete_shots,
    filter_three_pointers,
)
from shotlake.operators.versions import SHOT_PRECEDENCE, current_shots
from shotlake.sources.store import Store
from shotlake.streaming.runner import TriggerConfig, StreamJob, build_range_filter

_PLAYER_SEASON = ("player_id", "season")


class CorrectedTotals:
    """Maintains player three-point totals based on the current version of each shot."""

    def __init__(self, store: Store):
        # A full snapshot of this table contains every shot, so compact it one bucket at a time.
        self.shots = store.bucketed_table(
            "live_shot_versions", SHOT_KEY, bucket_by=["game_id"], sort_by=SHOT_KEY
        )
        self.totals = store.keyed_table(
            "live_corrected_totals", _PLAYER_SEASON, keep="threes > 0"
        )

    def apply(self, records: DataFrame, batch: int) -> None:
        """Apply a batch of raw records. Replaying a batch is idempotent, even after a partial failure."""
        # Each stored version includes the one it replaced, so deltas can be derived from the committed batch alone.
        self.shots.upsert(self._changes(records), batch)
        grouped_totals = self.totals.with_stored(
            _compute_deltas(self.shots.changed_by(batch))
        ).groupBy(*_PLAYER_SEASON)
        self.totals.upsert(
            grouped_totals.agg(*sums("threes", "made_3pt", "attempted_3pt")), batch
        )

    def _changes(self, records: DataFrame) -> DataFrame:
        """Return new and updated shots with their ``current`` version and the ``replaced`` version, if any."""
        incoming_df = current_shots(records).select(
            *SHOT_KEY, struct(*SHOT_PRECEDENCE).alias("current")
        )
        if not self.shots.exists():
            return incoming_df.withColumn(
                "replaced", lit(None).cast(incoming_df.schema["current"].dataType)
            )
        existing_df = self.shots.lookup(records).filter(
            build_range_filter(records, "game_id")
        )
        joined_df = incoming_df.join(
            existing_df.select(*SHOT_KEY, col("current").alias("replaced")),
            list(SHOT_KEY),
            "left",
        )
        return joined_df.filter(
            col("replaced").isNull() | (col("current") > col("replaced"))
        )


def stream_corrected_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain player three-point totals from a stream that includes duplicates and corrections."""
    job = StreamJob(spark, data_dir, out_dir, pace)
    corrected_totals = CorrectedTotals(job.store)
    records_df = job.read("shot_detail").select(*SHOT_KEY, *SHOT_PRECEDENCE)
    job.for_each_batch("live_corrected_totals", records_df, corrected_totals.apply)
    job.run()
    return corrected_totals.totals.read()


def _compute_deltas(changes_df: DataFrame) -> DataFrame:
    """Compute the net change per player and season by adding current versions and subtracting replaced ones."""
    signed_df = changes_df.selectExpr("current.*", "1L AS sign").union(
        changes_df.selectExpr("replaced.*", "-1L")
    )
    sign = col("sign")
    return (
        filter_three_pointers(filter_complete_shots(signed_df))
        .groupBy(*_PLAYER_SEASON)
        .agg(
            F.sum(sign).alias("threes"),
            F.sum(sign * col("shot_made_flag")).alias("made_3pt"),
            F.sum(sign * col("shot_attempted_flag")).alias("attempted_3pt"),
        )
    )
