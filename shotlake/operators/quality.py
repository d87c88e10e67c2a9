"""Data quality checks for input defects that would distort totals and shot maps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from shotlake.functions.common import (
    all_not_null,
    row_hash,
    union_by_name,
    sum_if,
    sums,
)
from shotlake.functions.court import CORNER_THREE_X, basket_distance, is_on_court
from shotlake.operators.entities import union_entities
from shotlake.operators.shots import (
    SHOT_KEY,
    THREE_POINTER,
    TWO_POINTER,
    is_complete,
    is_three,
)
from shotlake.operators.totals import ENTITY_KEY, explode_shot_entities
from shotlake.operators.versions import FETCH_PRECEDENCE, deduplicate_by_precedence

# Candidate source columns for each control total. The first one present in a table is summed.
_CONTROL_SUMS = {
    "made_sum": ("shot_made_flag", "made_3pt"),
    "attempted_sum": ("shot_attempted_flag", "attempted_3pt"),
    "contested_sum": ("contested_shots_3pt", "contested_3pt"),
}


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``row_count`` and the made, attempted and contested sums per ``table_name``."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        null_col = lit(None).cast("long")
        columns = (
            next((c for c in candidates if c in df.columns), null_col)
            for candidates in _CONTROL_SUMS.values()
        )
        return df.agg(lit(name), count("*"), *map(F.sum, columns)).toDF(
            "table_name", "row_count", *_CONTROL_SUMS
        )

    return union_by_name(summarize_table(name, df) for name, df in tables.items())


def count_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` per ``by`` group for a job's input report."""
    return df.groupBy(*by).agg(count("*").alias("row_count"))


def count_shot_defects(records: DataFrame) -> DataFrame:
    """Count raw records, distinct shots and records with each defect per season."""
    shot_type = col("shot_type")
    defects = {
        "incomplete": ~is_complete(),
        "odd_type": shot_type.isNull() | ~shot_type.isin(TWO_POINTER, THREE_POINTER),
        "voided": col("shot_attempted_flag") == 0,
        "off_court": all_not_null(["loc_x", "loc_y"]) & ~is_on_court(),
        "short_threes": is_three() & (basket_distance() < CORNER_THREE_X),
    }
    flagged = records.select(
        "season",
        *SHOT_KEY,
        row_hash(records.columns).alias("content"),
        *(condition.alias(name) for name, condition in defects.items()),
    )
    per_shot = (
        count_rows(flagged, flagged.columns)
        .groupBy("season", *SHOT_KEY)
        .agg(
            *sums("row_count"),
            F.sum(col("row_count") - 1).alias("exact_repeats"),
            *(sum_if(col(name), "row_count").alias(name) for name in defects),
        )
    )
    return per_shot.groupBy("season").agg(
        *sums("row_count"),
        count("*").alias("distinct_shots"),
        *sums("exact_repeats", *defects),
    )


def find_invalid_ids(
    records: DataFrame, hustle: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Find shot and feed ids that are ``unknown``, the ``wrong_kind`` or ``ambiguous`` in the dimension tables."""
    shot_refs = explode_shot_entities(records).select(
        *ENTITY_KEY, lit(True).alias("is_shot")
    )
    ref_counts = (
        shot_refs.unionByName(hustle.select(*ENTITY_KEY, lit(False).alias("is_shot")))
        .filter(col("x_id").isNotNull())
        .groupBy(*ENTITY_KEY)
        .agg(
            count_if("is_shot").alias("shot_rows"),
            count_if(~col("is_shot")).alias("feed_rows"),
        )
    )
    known_ids = (
        union_entities(players, teams)
        .groupBy("x_id")
        .agg(count("*").alias("registers"), F.min("entity_type").alias("registered_as"))
    )
    problem = (
        when(col("registers").isNull(), "unknown")
        .when(col("registers") > 1, "ambiguous")
        .when(col("registered_as") != col("entity_type"), "wrong_kind")
    )
    return (
        ref_counts.join(known_ids, "x_id", "left")
        .select(*ENTITY_KEY, problem.alias("problem"), "shot_rows", "feed_rows")
        .filter(col("problem").isNotNull())
    )


def compare_feeds(player_feed: DataFrame, team_feed: DataFrame) -> DataFrame:
    """Compare each team's latest contested count with the sum of its players' latest counts, per season."""
    key = ["team_id", "season"]
    count_col = "contested_shots_3pt"
    valid_players = player_feed.filter(
        all_not_null(["player_id", "team_id", count_col])
    )
    player_totals = (
        deduplicate_by_precedence(
            valid_players, ["player_id", "season"], [*FETCH_PRECEDENCE, "team_id"]
        )
        .groupBy(*key)
        .agg(count("*").alias("player_rows"), F.sum(count_col).alias("player_sum"))
    )
    team_totals = deduplicate_by_precedence(
        team_feed.filter(all_not_null(["team_id", count_col])), key, FETCH_PRECEDENCE
    )
    return team_totals.join(player_totals, key, "full").select(
        *key,
        col(count_col).alias("team_count"),
        zeroifnull("player_rows").alias("player_rows"),
        "player_sum",
        (col(count_col) - col("player_sum")).alias("gap"),
    )
