"""Streaming job that sessionizes search box keystrokes into typing bursts.

Spark's session windows either drop late rows or re-emit all sessions in every batch. Bursts are
therefore stored in a table, and each batch rewrites only the bursts of the affected sessions and hours.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shotlake.functions.text import is_blank
from shotlake.operators.bursts import (
    SESSION_HOUR_KEY,
    sessionize_by_hour,
    to_keystroke_spans,
    merge_hourly_bursts,
)
from shotlake.streaming.runner import TriggerConfig, StreamJob, build_range_filter


def stream_settled_searches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Debounce keystrokes and return the searches that the page runs after 300 ms of inactivity."""
    job = StreamJob(spark, data_dir, out_dir, pace)
    bursts_table = job.store.keyed_table(
        "live_bursts",
        [*SESSION_HOUR_KEY, "search_id"],
        keep="keystrokes > 0",
        sort_by=["hour"],
    )

    def upsert_batch(spans_df: DataFrame, batch_id: int) -> None:
        if not bursts_table.exists():
            bursts_table.upsert(sessionize_by_hour(spans_df), batch_id)
            return
        existing_df = bursts_table.lookup(spans_df, on=SESSION_HOUR_KEY).filter(
            build_range_filter(spans_df, "hour")
        )
        merged_df = sessionize_by_hour(spans_df.unionByName(existing_df))
        tombstones_df = existing_df.join(
            merged_df, "search_id", "left_anti"
        ).withColumn("keystrokes", lit(0))
        bursts_table.upsert(merged_df.unionByName(tombstones_df), batch_id)

    job.for_each_batch(
        "live_bursts", to_keystroke_spans(job.read("page_searches")), upsert_batch
    )
    job.run()
    resets_filter = is_blank(col("search_text")).alias("resets_filter")
    return merge_hourly_bursts(bursts_table.read()).select(
        "search_id", "session_id", "search_text", "keystrokes", resets_filter
    )
