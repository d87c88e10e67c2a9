"""Deduplicate repeated, re-sent and corrected records, keeping the latest version.

Deduplication uses an aggregate rather than a window, so each task partially aggregates hot keys
before the shuffle. Even a record duplicated a billion times does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from shotlake.functions.common import row_hash
from shotlake.operators.grouping import reduce_groups
from shotlake.operators.shots import LOCATION_COLUMNS, SHOT_KEY
from shotlake.operators.totals import ENTITY_SEASON_KEY

# Ties on landed_at are broken by comparing these columns in order and keeping the greatest.
SHOT_TIE_BREAKERS = (
    "shot_made_flag",
    "shot_attempted_flag",
    "loc_x",
    "loc_y",
    "player_id",
    "team_id",
    "season",
    "shot_type",
)
SHOT_PRECEDENCE = ("landed_at", *SHOT_TIE_BREAKERS)
FETCH_PRECEDENCE = ("fetched_at", "contested_shots_3pt")


def deduplicate_by_precedence(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return each key with its greatest tuple of ``precedence`` columns; nulls sort lowest.

    These values always come from a single row. ``extra_aggs`` adds named aggregates over all rows for the key.
    """
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    deduplicated = df.groupBy(*key).agg(
        F.max(struct(*precedence)).alias("winner"), *aggregates
    )
    return deduplicated.select(*key, "winner.*", *extra_aggs)


def current_shots(records: DataFrame) -> DataFrame:
    """Return the latest record for each shot, even if it is incomplete."""
    versions = records.select(*SHOT_KEY, *SHOT_PRECEDENCE)
    return reduce_groups(
        versions,
        SHOT_KEY,
        lambda df: deduplicate_by_precedence(df, SHOT_KEY, SHOT_PRECEDENCE),
    )


def get_latest_shot_versions(records: DataFrame) -> DataFrame:
    """Return the latest record for each shot, with a ``versions`` count and a ``corrected`` flag."""
    content_hash = row_hash(SHOT_TIE_BREAKERS)
    initial_stats = {
        "versions": lit(1).cast("long"),
        "lowest": content_hash,
        "highest": content_hash,
    }
    merge_aggs = {
        "versions": F.sum("versions"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
    }
    versions = records.select(*SHOT_KEY, *SHOT_PRECEDENCE).withColumns(initial_stats)
    latest = reduce_groups(
        versions,
        SHOT_KEY,
        lambda df: deduplicate_by_precedence(
            df, SHOT_KEY, SHOT_PRECEDENCE, **merge_aggs
        ),
    )
    return latest.selectExpr(
        *SHOT_KEY, *LOCATION_COLUMNS, "versions", "lowest < highest AS corrected"
    )


def current_counts(hustle: DataFrame) -> DataFrame:
    """Return the latest feed row for each entity and season, even if its count is null."""
    return deduplicate_by_precedence(hustle, ENTITY_SEASON_KEY, FETCH_PRECEDENCE)
