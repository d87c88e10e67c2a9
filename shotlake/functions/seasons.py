"""Season formatting and parsing. A season is identified by its start year."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    nullif,
    pmod,
    regexp_extract,
    when,
)

ANALYSED_SEASONS = range(2014, 2025)
SHOT_DATASET = "shotdetail"

# Prefixes for a season's selection token and display name.
TOKEN_PREFIX = "year-"
NAME_PREFIX = "Season "


def season_label(season: Column) -> Column:
    """Format a season as the hustle feed's key: 2014 becomes ``2014-15`` and 1999 becomes ``1999-00``."""
    return concat(
        season.cast("string"),
        format_string("-%02d", pmod(season.cast("long") + 1, 100)),
    )


def parse_season_label(label: Column) -> Column:
    """Parse the season from a label, returning null unless it exactly matches that season's label."""
    season = _extract_year(label, r"^([0-9]{4})-")
    return when(season_label(season) == label, season)


def season_token(season: Column) -> Column:
    """Return a season's selection token, such as ``year-2015``."""
    return concat(lit(TOKEN_PREFIX), season.cast("string"))


def is_season_token(token: Column) -> Column:
    """Check whether a token has the season prefix, without validating the year."""
    return token.startswith(TOKEN_PREFIX)


def parse_season_token(token: Column) -> Column:
    """Parse the season from a token, returning null if it is not a valid season token."""
    return _extract_year(token, rf"^{TOKEN_PREFIX}([0-9]{{1,9}})\z")


def season_name(season: Column) -> Column:
    """Return a season's display name, such as ``Season 2015``."""
    return concat(lit(NAME_PREFIX), season.cast("string"))


def parse_season_from_file_name(file_name: Column) -> Column:
    """Parse the season from a file name, returning null unless it exactly matches ``shotdetail_{year}.csv``."""
    return _extract_year(file_name, rf"^{SHOT_DATASET}_([0-9]{{4}})\.csv\z")


def _extract_year(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit("")).cast("int")
