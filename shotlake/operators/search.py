"""Search suggestions for teams, players and seasons.

A name matches if it contains the query after both are lowercased. The query is taken literally: it is
not trimmed, has no wildcards and is accent-sensitive. A blank query matches nothing.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    explode,
    length,
    lit,
    lower,
    position,
    row_number,
    sequence,
    struct,
    substr,
    when,
    zeroifnull,
)

from shotlake.functions.text import is_blank, ngrams
from shotlake.operators.entities import name_order
from shotlake.operators.ordering import SLICE, SLICE_ROW, sort_into_slices
from shotlake.operators.selections import SEASON, ChartTables
from shotlake.operators.totals import PLAYER, TEAM
from shotlake.operators.trends import get_available_seasons
from shotlake.session import checkpoint, choose_join_strategy

SUGGESTION_COLUMNS = ("kind", "token", "full_name")

# Names are indexed by n-grams of these sizes; a query uses the largest size that does not exceed its length.
NGRAM_SIZES = (16, 8, 4, 2, 1)


def match_names(names: DataFrame, query: str | None) -> DataFrame:
    """Keep rows whose ``full_name`` matches the query."""
    query_col = lit(query).cast("string")
    return names.filter(
        ~is_blank(query_col) & contains(lower("full_name"), lower(query_col))
    )


def search(tables: ChartTables, query: str | None) -> DataFrame:
    """Return the suggestions for a single query in display order."""
    return (
        match_names(_build_candidates(tables), query)
        .orderBy(*_display_order())
        .select(*SUGGESTION_COLUMNS)
    )


class QueryNgrams(NamedTuple):
    """One row per distinct ``search_text`` and longest-size ``gram`` of its lowercased ``text``.

    ``strategy`` is the join hint for these rows, and also applies to any table with fewer rows.
    """

    grams: DataFrame
    strategy: str


def extract_query_ngrams(searches: DataFrame) -> DataFrame:
    """Explode non-blank queries into the n-gram rows of :class:`QueryNgrams`."""
    text = col("text")
    longest_grams = coalesce(
        *(when(length(text) >= size, ngrams(text, size)) for size in NGRAM_SIZES)
    )
    queries = (
        searches.select("search_text").distinct().filter(~is_blank(col("search_text")))
    )
    return queries.withColumn("text", lower("search_text")).withColumn(
        "gram", explode(longest_grams)
    )


def materialize_query_ngrams(searches: DataFrame) -> QueryNgrams:
    """Checkpoint the n-grams of non-blank queries and choose a join strategy based on their size."""
    grams = checkpoint(extract_query_ngrams(searches))
    return QueryNgrams(grams, choose_join_strategy(grams))


def sort_candidates_into_slices(tables: ChartTables) -> DataFrame:
    """Range partition all suggestion candidates into slices sorted in display order."""
    return sort_into_slices(_build_candidates(tables), _display_order()).select(
        *SUGGESTION_COLUMNS, SLICE, SLICE_ROW
    )


def suggestions(queries: QueryNgrams, candidates: DataFrame) -> DataFrame:
    """Match every query against the output of :func:`sort_candidates_into_slices`, adding ``sort_position``.

    A name that contains a query also contains all of its n-grams, so each query is checked only
    against the names containing its rarest n-gram. This avoids a cross join.
    """
    index = build_ngram_index(candidates)
    counts = (
        index.join(
            queries.grams.select("gram").hint(queries.strategy), "gram", "left_semi"
        )
        .groupBy("gram")
        .count()
    )
    probes = select_rarest_ngrams(queries, counts.hint(queries.strategy))
    return rank_matches(index.join(probes, "gram").filter(contains("name", "text")))


def build_ngram_index(candidates: DataFrame) -> DataFrame:
    """Build an inverted index with one row per candidate and distinct ``gram`` of its lowercased ``name``."""
    # Each name explodes into dozens of rows and any number of matches, which Spark's size estimate misses.
    # Without an explicit repartition, it would use only a few tasks and broadcast the result.
    partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_start = length("name") - col("size") + 1
    return (
        candidates.repartition(partitions, "token")
        .withColumn("name", lower("full_name"))
        .withColumn("size", explode(lit(list(NGRAM_SIZES))))
        .withColumn(
            "start", explode(when(last_start >= 1, sequence(lit(1), last_start)))
        )
        .withColumn("gram", substr("name", "start", "size"))
        .filter(position("gram", "name") == col("start"))
    )


def select_rarest_ngrams(queries: QueryNgrams, gram_counts: DataFrame) -> DataFrame:
    """Select each query's ``gram`` with the lowest ``count`` in ``gram_counts``."""
    grouped = queries.grams.join(gram_counts, "gram", "left").groupBy(
        "search_text", "text"
    )
    return grouped.agg(
        F.min(struct(zeroifnull("count"), "gram"))["gram"].alias("gram")
    ).hint(queries.strategy)


def rank_matches(matches: DataFrame) -> DataFrame:
    """Assign a ``sort_position`` to each match within its ``search_text``.

    To avoid a global sort, matches are numbered per query and candidate slice, then offset by the query's
    match count in earlier slices. This spreads even a one-letter query across tasks.
    """
    slice_key = ["search_text", SLICE]
    preceding_rows = F.sum("count").over(
        Window.partitionBy("search_text").orderBy(SLICE)
    ) - col("count")
    offsets = (
        matches.groupBy(*slice_key)
        .count()
        .select(*slice_key, preceding_rows.alias("earlier"))
    )
    slice_rank = row_number().over(Window.partitionBy(*slice_key).orderBy(SLICE_ROW))
    joined = matches.join(offsets.hint("shuffle_hash"), slice_key)
    return joined.select(
        "search_text",
        *SUGGESTION_COLUMNS,
        (col("earlier") + slice_rank).alias("sort_position")
    )


def _build_candidates(tables: ChartTables) -> DataFrame:
    """Union team, player and season candidates, including the sort columns used by :func:`_display_order`."""
    id_token = col("id").cast("string")
    teams = tables.teams.select(
        lit(TEAM), id_token, "full_name", lit(1), "full_name", "id"
    )
    players = tables.players.select(
        lit(PLAYER), id_token, "full_name", lit(2), "last_name", "id"
    )
    seasons = get_available_seasons(tables.contested).select(
        lit(SEASON), "token", "full_name", lit(3), lit(""), "season"
    )
    return (
        teams.union(players)
        .union(seasons)
        .toDF(*SUGGESTION_COLUMNS, "section", "sort_name", "id")
    )


def _display_order() -> list[Column | str]:
    return ["section", name_order("sort_name"), "id"]
