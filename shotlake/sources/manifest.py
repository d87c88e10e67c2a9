"""Parse each source's manifest of ``name=url`` lines and resolve archive requests against it."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, inline, lit, max_by, split, when

from shotlake.functions.common import literal_struct_array, create_literal_df

# Datasets published by the sources, and the seasons requested by default.
DATASETS = ("datanba", "nbastats", "pbpstats", "shotdetail", "cdnnba", "nbastatsv3")
DEFAULT_SEASONS = range(1996, 2023)

# Season type codes, and the only league whose archive names have a league prefix.
REGULAR_SEASON, PLAYOFFS = "rg", "po"
PREFIXED_LEAGUE = "wnba"
DEFAULT_LEAGUE = "default"

ARCHIVE_FIELDS = "name string, dataset string, season int, playoffs boolean"


@dataclass(frozen=True)
class ArchiveRequest:
    """Selection criteria for archives. A season type other than ``rg`` or ``po`` selects both."""

    datasets: str | Iterable[str] = DATASETS
    seasons: int | Iterable[int] = DEFAULT_SEASONS
    season_type: str = REGULAR_SEASON
    league: str | Iterable[str] = "nba"

    def archives(self) -> list[dict]:
        """Return one record per requested archive, matching the ``ARCHIVE_FIELDS`` schema."""
        prefixes = [
            f"{PREFIXED_LEAGUE}_" if name.lower() == PREFIXED_LEAGUE else ""
            for name in _to_unique_list(self.league)
        ]
        playoff_flags = {REGULAR_SEASON: [False], PLAYOFFS: [True]}.get(
            self.season_type, [False, True]
        )
        return [
            {
                "name": (
                    f"{prefix}{dataset}_{PLAYOFFS}_{season}"
                    if playoffs
                    else f"{prefix}{dataset}_{season}"
                ),
                "dataset": dataset,
                "season": season,
                "playoffs": playoffs,
            }
            for prefix in _to_unique_list(prefixes)
            for dataset in _to_unique_list(self.datasets)
            for season in _to_unique_list(self.seasons)
            for playoffs in playoff_flags
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the requested archives as a DataFrame, broadcast because its size depends only on the request."""
        return broadcast(create_literal_df(spark, self.archives(), ARCHIVE_FIELDS))


def archive_league() -> Column:
    """Derive the league from the archive ``name`` prefix: ``wnba``, or ``default`` if there is none."""
    return when(
        col("name").startswith(f"{PREFIXED_LEAGUE}_"), PREFIXED_LEAGUE
    ).otherwise(DEFAULT_LEAGUE)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``status`` (``blank``, ``malformed`` or ``entry``) and, for entries, ``name`` and ``url``.

    Lines are split on the first ``=`` only, so URLs may contain that character. Whitespace is not trimmed.
    """
    text = col("line_text")
    parts = when(text.contains("="), split(text, "=", 2))
    status = (
        when(text.contains("="), "entry")
        .when(text.rlike(r"[^ \t\r\n]"), "malformed")
        .otherwise("blank")
    )
    return lines_df.withColumns(
        {"status": status, "name": get(parts, 0), "url": get(parts, 1)}
    )


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not ``name=url`` entries."""
    return (
        parse_lines(lines_df)
        .filter(col("status") == "malformed")
        .select(*lines_df.columns)
    )


def current_entries(lines_df: DataFrame) -> DataFrame:
    """Deduplicate entries by source and name, keeping the ``url`` and ``line_no`` of the last occurrence."""
    entries_df = parse_lines(lines_df).filter(col("status") == "entry")
    return entries_df.groupBy("source_id", "name").agg(
        max_by("url", "line_no").alias("url"), F.max("line_no").alias("line_no")
    )


def flag_superseded(lines_df: DataFrame) -> DataFrame:
    """Parse the lines and flag entries superseded by a later line with the same source and name."""
    # Join on line number rather than name to avoid skew when one name dominates a manifest.
    current_df = current_entries(lines_df).select(
        "source_id", "line_no", lit(True).alias("is_current")
    )
    is_superseded = when(col("status") == "entry", col("is_current").isNull())
    return (
        parse_lines(lines_df)
        .join(current_df, ["source_id", "line_no"], "left")
        .select(
            "source_id",
            "line_no",
            "status",
            "name",
            "url",
            is_superseded.alias("superseded"),
        )
    )


def select_archives(lines_df: DataFrame, request: ArchiveRequest) -> DataFrame:
    """Return the requested archives in each source's manifest, with their ``url``. Unlisted archives are skipped."""
    matched_df = current_entries(lines_df).join(
        request.table(lines_df.sparkSession), "name"
    )
    return matched_df.select(
        "source_id", "name", "dataset", "season", "playoffs", "url"
    )


def build_request_plan(
    lines_df: DataFrame, requests: Iterable[ArchiveRequest]
) -> DataFrame:
    """Return one row per source, request (numbered from 1) and archive, flagged ``listed`` if in the manifest."""
    requested_archives = [
        {"request_no": request_no, **archive}
        for request_no, request in enumerate(requests, start=1)
        for archive in request.archives()
    ]
    return (
        lines_df.select("source_id")
        .distinct()
        .select(
            "source_id",
            inline(
                literal_struct_array(
                    requested_archives, "request_no int, name string, season int"
                )
            ),
        )
        .join(current_entries(lines_df), ["source_id", "name"], "left")
        .select(
            "source_id",
            "request_no",
            "name",
            "season",
            col("url").isNotNull().alias("listed"),
            "url",
        )
    )


def _to_unique_list(values: str | int | Iterable) -> list:
    return [values] if isinstance(values, str | int) else list(dict.fromkeys(values))
