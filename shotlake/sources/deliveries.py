"""Ingest season files from delivery folders. A file's season is only available from its name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    octet_length,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from shotlake.functions.common import sum_if
from shotlake.functions.seasons import ANALYSED_SEASONS, parse_season_from_file_name
from shotlake.operators.screening import is_accepted
from shotlake.operators.versions import deduplicate_by_precedence
from shotlake.session import spread
from shotlake.sources.csv_bodies import split_into_chunks, parse_shot_records

FILE_COLUMNS = ("file_id", "delivery_id", "season", "landed_at")

# The most recently landed file takes precedence, with ties broken by the highest file ID.
FILE_PRECEDENCE = ("landed_at", "file_id")


def tag_season(files_df: DataFrame) -> DataFrame:
    """Add the ``season`` parsed from each file name; null for playoff files, backups and unrecognised names."""
    return files_df.withColumn("season", parse_season_from_file_name(col("file_name")))


def filter_season_files(
    files_df: DataFrame, seasons: Sequence[int] = ANALYSED_SEASONS
) -> DataFrame:
    """Return the regular-season shot files for the given seasons, including redelivered files."""
    return tag_season(files_df).filter(col("season").isin(*seasons))


def delivered_shots(
    files_df: DataFrame, seasons: Sequence[int] = ANALYSED_SEASONS
) -> DataFrame:
    """Parse and validate the given seasons' shot files, without deduplicating. Large files are parsed in chunks."""
    chunks_df = split_into_chunks(
        filter_season_files(files_df, seasons).select(*FILE_COLUMNS, "body")
    )
    records_df = parse_shot_records(spread(chunks_df, "file_id", "records_before"))
    return records_df.withColumn(
        "record_no", col("records_before") + col("record_no")
    ).drop("records_before")


def file_loads(records_df: DataFrame) -> DataFrame:
    """Compute per-file load metrics: ``column_count``, ``row_count``, ``accepted`` shots and how many were ``made``."""
    return records_df.groupBy(*FILE_COLUMNS).agg(
        F.max("column_count").alias("column_count"),
        count("record_no").alias("row_count"),
        count_if(is_accepted()).alias("accepted"),
        sum_if(is_accepted(), "shot_made_flag").alias("made"),
    )


def season_coverage(
    files_df: DataFrame, seasons: Sequence[int] = ANALYSED_SEASONS
) -> DataFrame:
    """Report whether the latest file for each delivery and season is ``present``, ``empty`` or ``missing``.

    ``delivery_ready`` is true when all expected seasons are present in the delivery.
    """
    expected_season = when(col("season").isin(*seasons), col("season"))
    tagged_df = tag_season(files_df).withColumns(
        {"season": expected_season, "has_body": octet_length("body") > 0}
    )
    latest_df = deduplicate_by_precedence(
        tagged_df,
        ["delivery_id", "season"],
        [*FILE_PRECEDENCE, "has_body"],
        files=count("*"),
    )
    season_entry = when(
        col("season").isNotNull(),
        struct("season", struct("files", "file_id", "has_body")),
    )
    deliveries_df = latest_df.groupBy("delivery_id").agg(
        map_from_entries(collect_list(season_entry)).alias("by_season"),
        (count_if(col("season").isNotNull() & col("has_body")) == len(seasons)).alias(
            "delivery_ready"
        ),
    )
    file_info = try_element_at("by_season", col("season"))
    return deliveries_df.withColumn("season", explode(lit(list(seasons)))).select(
        "delivery_id",
        "season",
        zeroifnull(file_info["files"]).alias("files"),
        file_info["file_id"].alias("file_id"),
        when(file_info.isNull(), "missing")
        .when(file_info["has_body"], "present")
        .otherwise("empty")
        .alias("status"),
        "delivery_ready",
    )
