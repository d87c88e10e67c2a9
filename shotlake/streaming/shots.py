"""Streaming jobs that validate and aggregate incoming shots.

These jobs set no watermark because shots can arrive months late and must still be counted. State is
kept per aggregation key, not per shot, so it grows only with the size of the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, date_sub, datediff, weekday

from shotlake.functions.hexgrid import CELL
from shotlake.lake import ValidatedLake
from shotlake.operators.court_maps import hex_accuracy
from shotlake.operators.reconcile import reconcile
from shotlake.operators.screening import VERDICT_SEASON_KEY, accepted
from shotlake.operators.shots import (
    LOCATION_COLUMNS,
    SHOT_KEY,
    filter_complete_shots,
    validate_shot_locations,
    filter_three_pointers,
)
from shotlake.operators.totals import (
    ENTITY_SEASON_KEY,
    compute_entity_totals,
    shot_pct,
    three_point_sums_if,
)
from shotlake.operators.trends import season_trend
from shotlake.sources.filesystem import escape_glob_path
from shotlake.sources.tables import KeyedTable
from shotlake.streaming.runner import TriggerConfig, StreamJob


def stream_shot_locations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate incoming shots and append them exactly once to the location table, quarantining invalid rows."""
    job = StreamJob(spark, data_dir, out_dir, pace)
    table_name = "live_shot_locations"
    validated_df = validate_shot_locations(job.read("shot_detail"), keep=SHOT_KEY)
    job.append(table_name, validated_df, VERDICT_SEASON_KEY)
    job.run()
    locations_df = spark.read.schema(validated_df.schema).parquet(
        escape_glob_path(job.store.path(table_name))
    )
    return accepted(locations_df).select(*SHOT_KEY, *LOCATION_COLUMNS)


def stream_three_point_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update player and team three-point totals as shots arrive."""
    job = StreamJob(spark, data_dir, out_dir, pace)
    totals_df = compute_entity_totals(_read_three_pointers(job)).withColumn(
        "shot_pct", shot_pct()
    )
    summary_table = job.upsert("live_summary", totals_df, ENTITY_SEASON_KEY)
    job.run()
    return summary_table.read()


def stream_season_trend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the season trend as shots arrive, reconciling totals against the stored hustle feeds.

    Reconciliation is rerun after each batch because a contested count that was excluded for exceeding
    the attempt total becomes valid once enough attempts have arrived.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    trend_table = job.store.table("live_trend")

    def refresh_trend(summary_table: KeyedTable) -> None:
        trend_table.write(
            season_trend(
                reconcile(summary_table.read(), ValidatedLake(spark, data_dir).hustle())
            )
        )

    job.upsert(
        "live_trend_totals",
        compute_entity_totals(_read_three_pointers(job)),
        ENTITY_SEASON_KEY,
        then=refresh_trend,
    )
    job.run()
    return trend_table.read()


def stream_hex_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update shooting accuracy per season and hex cell as shots arrive."""
    job = StreamJob(spark, data_dir, out_dir, pace)
    cell_accuracy_df = hex_accuracy(
        filter_complete_shots(job.read("shot_detail")), ["season"]
    )
    court_map_table = job.upsert("live_court_map", cell_accuracy_df, ["season", *CELL])
    job.run()
    return court_map_table.read()


def stream_weekly_team_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    grace_days: int = 7,
) -> DataFrame:
    """Compute weekly three-point accuracy per team, counting and writing late-arriving shots separately.

    Lateness is based on each row's game and arrival dates, so the result is independent of processing order.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    is_late = datediff(col("landed_at").cast("date"), "game_date") > grace_days
    weekly_df = (
        _read_three_pointers(job)
        .groupBy(
            "team_id", date_sub("game_date", weekday("game_date")).alias("week_start")
        )
        .agg(*three_point_sums_if(~is_late), count_if(is_late).alias("late_rows"))
        .select(
            "team_id",
            "week_start",
            "made_3pt",
            "attempted_3pt",
            shot_pct().alias("shot_pct"),
            "late_rows",
        )
    )
    weekly_table = job.upsert("live_team_weeks", weekly_df, ["team_id", "week_start"])
    job.append("late_threes", _read_three_pointers(job).filter(is_late))
    job.run()
    return weekly_table.read()


def _read_three_pointers(job: StreamJob) -> DataFrame:
    return filter_three_pointers(filter_complete_shots(job.read("shot_detail")))
