"""Bursts of keystrokes. The page searches only once typing pauses, so each burst is one search.

A burst is kept as a span: ``first_at`` and ``last_at`` in microseconds, its last keystroke, and the
number of ``keystrokes``. Spans that come closer than the pause merge, in any order, which is what lets
a late keystroke join two bursts. Spans are built per session and hour and stitched afterwards, so an
endless session is never handled by one task.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, pmod, struct

BURST_GAP_MICROS = 300_000
HOUR_MICROS = 3_600_000_000

SESSION_HOUR_KEY = ("session_id", "hour")


def to_keystroke_spans(searches: DataFrame) -> DataFrame:
    """Each keystroke as a span of its own."""
    # Subtracting zone-less timestamps is independent of the session's time zone.
    seconds = expr("typed_at - TIMESTAMP_NTZ '1970-01-01 00:00:00'").cast(
        "decimal(20,6)"
    )
    at = (seconds * 1_000_000).cast("long")
    return searches.select(
        "session_id",
        (at - pmod(at, HOUR_MICROS)).alias("hour"),
        at.alias("first_at"),
        at.alias("last_at"),
        "search_id",
        "search_text",
        lit(1).cast("long").alias("keystrokes"),
    )


def sessionize_by_hour(spans: DataFrame) -> DataFrame:
    """Merge the spans of each session and ``hour``."""
    # Spans that start in the same slot of one pause's length always merge. Doing that first needs no
    # sorting and leaves at most 12,000 spans per session and hour.
    slot = col("first_at") - pmod("first_at", BURST_GAP_MICROS)
    return _merge_adjacent_spans(
        _aggregate_spans(spans.groupBy(*SESSION_HOUR_KEY, slot)), list(SESSION_HOUR_KEY)
    )


def merge_hourly_bursts(hourly: DataFrame) -> DataFrame:
    """Stitch the hourly bursts that go on across the turn of an hour."""
    at_edge = (col("first_at") - col("hour") < BURST_GAP_MICROS) | (
        col("hour") + HOUR_MICROS - col("last_at") < BURST_GAP_MICROS
    )
    return hourly.filter(~at_edge).unionByName(
        _merge_adjacent_spans(hourly.filter(at_edge), ["session_id"])
    )


def _merge_adjacent_spans(spans: DataFrame, within: list[str]) -> DataFrame:
    in_order = Window.partitionBy(*within).orderBy("first_at")
    reached = F.max("last_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn(
        "after_pause", col("first_at") - reached >= BURST_GAP_MICROS
    ).withColumn("burst_no", count_if("after_pause").over(in_order))
    return _aggregate_spans(numbered.groupBy(*within, "burst_no"))


def _aggregate_spans(groups: GroupedData) -> DataFrame:
    return groups.agg(
        F.min("hour").alias("first_hour"),
        F.min("first_at").alias("first_at"),
        F.max(struct("last_at", "search_id", "search_text")).alias("last"),
        F.sum("keystrokes").alias("keystrokes"),
    ).select(
        "session_id",
        col("first_hour").alias("hour"),
        "first_at",
        "last.*",
        "keystrokes",
    )
