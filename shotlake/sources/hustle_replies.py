"""Parse raw JSON responses from the player and team hustle feeds.

A response contains result sets, each with ``headers`` and a ``rowSet`` of positional rows. Only the first
result set is used, and its columns are resolved by header because their order varies.

A regex pass blanks unneeded strings, then a single parse validates the response and extracts its rows. Only
responses that fail this parse are reparsed, to distinguish invalid JSON from valid JSON with an unexpected schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    max_by,
    nullifzero,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from shotlake.functions.seasons import ANALYSED_SEASONS, parse_season_label
from shotlake.functions.text import parse_integer
from shotlake.operators.screening import validate_rows
from shotlake.operators.totals import PLAYER, TEAM
from shotlake.session import spread

# Header names of the count column and of each feed's ID column.
COUNT_HEADER = "CONTESTED_SHOTS_3PT"
ID_HEADERS = {PLAYER: "PLAYER_ID", TEAM: "TEAM_ID"}

# Match the contents of any JSON string, and of one that could be a key or header, including escaped forms.
_JSON_STRING_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_IDENTIFIER_PATTERN = r"(?:[A-Za-z]|\\u00[4-7]\p{XDigit})(?:\w|\\u\p{XDigit}{4}){0,64}+"

# Responses are parsed as [response, sentinel]. The sentinel key is not an identifier, so no response can spoof it.
_SEAL_KEY, _SEAL = "?", '{"?":true}'
_RESULT_SET_SCHEMA = "struct<headers: array<string>, rowSet: array<array<string>>>"
_RESPONSE_WITH_SENTINEL_SCHEMA = f"both array<struct<resultSets: array<{_RESULT_SET_SCHEMA}>, `{_SEAL_KEY}`: boolean>>, irregular string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}


def reply_counts(
    responses_df: DataFrame,
    seasons: Sequence[int] = ANALYSED_SEASONS,
    is_spread: bool = False,
) -> DataFrame:
    """Extract and validate the rows of the latest valid response per source, feed and season.

    Values that are not JSON integers become null. Each invalid response yields one quarantined row. Responses and
    their strings have no size limit. As RFC 8259 allows, nesting is limited to 1,000 levels and numbers to 1,000
    digits. Set ``is_spread`` to skip repartitioning when responses are read one per file, as those are already
    balanced across tasks by count and size.
    """
    # Give each invalid response its own group, so one aggregation yields both the latest and the quarantined ones.
    invalid_response_id = when(col("reason").isNotNull(), col("response_id"))
    latest_response = max_by(
        struct("response_id", "reason", "counts"), struct("fetched_at", "response_id")
    )
    counts_df = (
        _parse_responses(
            responses_df if is_spread else spread(responses_df, "response_id"), seasons
        )
        .groupBy(
            "source_id", col("feed").alias("entity_type"), "season", invalid_response_id
        )
        .agg(latest_response.alias("reply"))
        .select("source_id", "entity_type", "season", "reply.*")
        .filter(col("reason").isNotNull() | (array_size("counts") > 0))
        .select(
            "source_id",
            "entity_type",
            "season",
            "response_id",
            "reason",
            inline_outer("counts"),
        )
    )
    return validate_rows(counts_df, col("reason"))


def _parse_responses(responses_df: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Add each response's ``season`` and either its parsed ``counts`` or a rejection ``reason``."""
    id_header = coalesce(
        *(when(col("feed") == feed, header) for feed, header in ID_HEADERS.items())
    )
    derived_cols = {
        "season": parse_season_label(col("season_label")),
        "id_at": nullifzero(array_position("headers", id_header)),
        "count_at": nullifzero(array_position("headers", COUNT_HEADER)),
    }
    reason = (
        when(id_header.isNull(), "unknown feed")
        .when(
            col("season").isNull() | ~col("season").isin(*seasons),
            "not a requested season",
        )
        .when(col("result").isNull(), "not valid JSON")
        .when(col("row_set").isNull(), "no result set")
        .when(col("id_at").isNull(), concat(lit("headers lack "), id_header))
        .when(col("count_at").isNull(), f"headers lack {COUNT_HEADER}")
    )
    counts = transform(
        "row_set",
        lambda row: struct(
            _integer_at(row, "id_at").alias("x_id"),
            _integer_at(row, "count_at").alias("contested_shots_3pt"),
        ),
    )
    return (
        responses_df.withColumn("document", _blank_non_identifier_strings(col("body")))
        .withColumn(
            "parsed",
            _parse_with_sentinel(col("document"), _RESPONSE_WITH_SENTINEL_SCHEMA),
        )
        .withColumn(
            "result",
            coalesce(
                _extract_result_set(col("parsed")),
                _extract_result_set_lenient(col("document")),
            ),
        )
        .withColumns(
            {"headers": col("result.headers"), "row_set": col("result.rowSet")}
        )
        .withColumns(derived_cols)
        .withColumn("reason", reason)
        .withColumn("counts", when(col("reason").isNull(), counts))
    )


def _blank_non_identifier_strings(body: Column) -> Column:
    """Blank every JSON string that is not an identifier. Malformed strings retain their first syntax error.

    Otherwise Spark's parser would fail on long strings and could not distinguish ``"9"`` from ``9``.
    """
    return regexp_replace(
        body, rf'"({_IDENTIFIER_PATTERN}(?="))?+{_JSON_STRING_PATTERN}("?)', '"$1$2'
    )


def _parse_with_sentinel(json_text: Column, schema: str) -> Column:
    """Parse JSON with a sentinel appended to detect trailing content, which the parser would otherwise ignore."""
    return from_json(
        concat(lit('{"both":['), json_text, lit(f",{_SEAL}]}}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_value(parsed: Column) -> Column:
    return parsed["irregular"].isNull() & (array_size(parsed["both"]) == 2)


def _extract_result_set(parsed: Column) -> Column:
    """Return the first result set, or null if the response is invalid JSON or does not match the expected schema."""
    first_result_set = get(get(parsed["both"], 0)["resultSets"], 0)
    result = struct(
        first_result_set["headers"].alias("headers"),
        first_result_set["rowSet"].alias("rowSet"),
    )
    return when(
        _is_single_json_value(parsed) & get(parsed["both"], 1)[_SEAL_KEY], result
    )


def _extract_result_set_lenient(json_text: Column) -> Column:
    """Return the first result set of any valid JSON, parsing level by level so only mistyped values become null."""

    def get_array_field(json_object: Column, key: str) -> Column:
        return _parse_json_array(from_json(json_object, f"{key} string")[key])

    def build_result_set(parsed: Column) -> Column:
        first_result_set = get(get_array_field(get(parsed["both"], 0), "resultSets"), 0)
        rows = transform(get_array_field(first_result_set, "rowSet"), _parse_json_array)
        is_valid = _is_single_json_value(parsed) & (get(parsed["both"], 1) == _SEAL)
        return when(
            is_valid,
            struct(
                get_array_field(first_result_set, "headers").alias("headers"),
                rows.alias("rowSet"),
            ),
        )

    return transform(
        array(_parse_with_sentinel(json_text, "both array<string>, irregular string")),
        build_result_set,
    )[0]


def _parse_json_array(json_list: Column) -> Column:
    """Parse a JSON array into an array of strings. Return null for any other input."""
    return from_json(json_list, "array<string>")


def _integer_at(row: Column, position_col: str) -> Column:
    return parse_integer(try_element_at(row, col(position_col).cast("int")), "bigint")
