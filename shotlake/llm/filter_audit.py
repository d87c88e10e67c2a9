"""Audit the overlap between data cleaning filters: removal counts for every filter order, and Shapley values.

The texts are scanned once and aggregated to a count per pattern of failed filters. These counts determine how many
documents each *coalition* (a subset of the filters) removes. The removals at each step of an order are the difference
between two coalitions. The Shapley values are the additive model that best fits all coalitions under the Shapley
kernel, constrained to sum to the total removed by all filters (Charnes et al., 1988; Lundberg and Lee, 2017). The
normal equations are solved with rational arithmetic, so the values are exact.

Patterns and coalitions are bitmasks, with the first filter in the least significant bit.
"""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    explode,
    length,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    unhex,
    when,
)

from shotlake.functions.common import sum_if

# Each group produces one row per step of every filter order: 35,280 rows for seven filters.
MAX_FILTERS = 7

_METRIC_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
    "shapley",
)


def build_text_rules(
    min_words: int = 200,
    min_distinct_pct: int = 50,
    max_uppercase_pct: int = 3,
    symbol_pattern: str = "[#$%&*|]",
) -> dict[str, Column]:
    """Build failure conditions for ``text``: too short (A), repetitive (B), too much uppercase (C), has a symbol (D).

    Words are case-sensitive and delimited by ASCII whitespace. Null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    word_count, distinct_count = (
        array_size(items).cast("long") for items in (words, array_distinct(words))
    )
    uppercase_count = regexp_count(text, lit("[A-Z]")).cast("long")
    char_count = length(text).cast("long")
    return {
        "A": word_count < min_words,
        "B": 100 * distinct_count < min_distinct_pct * word_count,
        "C": 100 * uppercase_count > max_uppercase_pct * char_count,
        "D": text.rlike(symbol_pattern),
    }


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Column],
    dedup_id: str = "E",
    group_col: Column | str = "lang",
) -> DataFrame:
    """Return document counts per group (``part``), ``filter_order`` and one-based ``step``.

    ``rules`` maps each filter's single-letter id to its failure condition. An additional deduplication filter,
    ``dedup_id``, fails a document if one with a smaller ``doc_id`` has the same text, even if that one is in
    another group or has been removed.

    ``kept`` counts the documents remaining after a step, and ``removed`` those the step removed. Of the latter,
    ``good_lost`` and ``toxic_lost`` count those flagged with 1 in ``labels`` (``doc_id``, ``quality``, ``toxic``).
    ``redundant`` counts documents that fail the step's filter but were already removed, and ``unique_fails`` those
    that fail only this filter. ``shapley`` is the sum of the filter's removals over all orders.

    Null and empty values are equivalent for both groups and texts, and texts are never truncated. A null condition
    counts as a pass. Duplicate rows are all counted; rows that share an id or have no id are not deduplicated against
    each other. A document is flagged if any of its label rows is. Other columns are ignored, and an empty table
    produces no rows.
    """
    filter_ids = [*rules, dedup_id]
    if (
        len(filter_ids) > MAX_FILTERS
        or len(set(filter_ids)) < len(filter_ids)
        or any(len(name) != 1 for name in filter_ids)
    ):
        raise ValueError(
            f"Name at most {MAX_FILTERS} filters, each by a letter of its own."
        )
    coalitions = count_coalition_removals(
        count_failure_patterns(docs, labels, list(rules.values()), group_col),
        len(filter_ids),
    )
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{name} long" for name in _METRIC_COLUMNS
    )
    return coalitions.groupBy("part").applyInArrow(
        lambda table: _audit_group(filter_ids, table), schema
    )


def count_failure_patterns(
    docs: DataFrame, labels: DataFrame, rules: Sequence[Column], group_col: Column | str
) -> DataFrame:
    """Count ``documents`` per ``part``, ``pattern``, ``is_good`` and ``is_toxic``. The highest bit flags duplicates.

    Only text digests are shuffled. Duplicates are found by aggregation rather than a self-join, so even a heavily
    skewed text that makes up a third of the table costs only a few rows per task.
    """
    pattern = sum(
        (when(condition, 1 << bit).otherwise(0) for bit, condition in enumerate(rules)),
        lit(0),
    )
    doc_patterns = docs.select(
        "doc_id",
        unhex(sha2(coalesce("text", lit("")), 256)).alias("digest"),
        coalesce(coalesce(group_col).cast("string"), lit("")).alias("part"),
        pattern.alias("pattern"),
    )
    label_flags = labels.groupBy("doc_id").agg(
        bool_or(F.col("quality") == 1).alias("is_good"),
        bool_or(F.col("toxic") == 1).alias("is_toxic"),
    )
    labelled = (
        doc_patterns.groupBy(doc_patterns.columns)
        .count()
        .join(label_flags, "doc_id", "left")
    )
    group_keys = ["part", "pattern", "is_good", "is_toxic"]
    digest_counts = labelled.groupBy(
        "digest", *group_keys, F.col("doc_id").isNull()
    ).agg(
        F.sum("count").alias("documents"),
        F.min("doc_id").alias("first_id"),
        min_by("count", "doc_id").alias("ties"),
    )
    is_first = F.col("first_id") == F.min("first_id").over(Window.partitionBy("digest"))
    original_count = (
        when(F.col("first_id").isNull(), F.col("documents"))
        .when(is_first, F.col("ties"))
        .otherwise(0)
    )
    stack_expr = f"stack(2, pattern, originals, pattern + {1 << len(rules)}, documents - originals) AS (pattern, documents)"
    unpivoted = digest_counts.withColumn("originals", original_count).selectExpr(
        "part", "is_good", "is_toxic", stack_expr
    )
    return unpivoted.groupBy(*group_keys).agg(F.sum("documents").alias("documents"))


def count_coalition_removals(patterns: DataFrame, num_filters: int) -> DataFrame:
    """Count total ``documents``, ``removed``, and removed ``good`` and ``toxic`` per ``part`` and ``coalition``."""
    is_removed = F.col("pattern").bitwiseAND(F.col("coalition")) != 0
    return (
        patterns.withColumn(
            "coalition", explode(sequence(lit(0), lit(2**num_filters - 1)))
        )
        .groupBy("part", "coalition")
        .agg(
            F.sum("documents").alias("documents"),
            sum_if(is_removed, "documents").alias("removed"),
            sum_if(is_removed & F.col("is_good"), "documents").alias("good"),
            sum_if(is_removed & F.col("is_toxic"), "documents").alias("toxic"),
        )
    )


def compute_shapley_values(payoffs: Sequence[int]) -> list[Fraction]:
    """Compute each player's Shapley value from the coalition payoffs using constrained weighted least squares.

    The last unknown is the Lagrange multiplier of the last equation, which makes the values sum to the total payoff.
    """
    num_players = len(payoffs).bit_length() - 1
    equations = [
        [Fraction(0)] * num_players + [Fraction(1), Fraction(0)]
        for _ in range(num_players)
    ]
    for coalition in range(1, len(payoffs) - 1):
        members = [player for player in range(num_players) if coalition >> player & 1]
        size = len(members)
        weight = Fraction(
            num_players - 1, comb(num_players, size) * size * (num_players - size)
        )
        for member in members:
            equations[member][-1] += weight * (payoffs[coalition] - payoffs[0])
            for other in members:
                equations[member][other] += weight
    equations.append(
        [Fraction(1)] * num_players + [Fraction(0), Fraction(payoffs[-1] - payoffs[0])]
    )
    return _solve_linear_system(equations)[:num_players]


def _solve_linear_system(equations: list[list[Fraction]]) -> list[Fraction]:
    """Solve a nonsingular system by Gauss-Jordan elimination. The last column holds the right-hand side."""
    for col in range(len(equations)):
        pivot = next(row for row in range(col, len(equations)) if equations[row][col])
        pivot_row, equations[pivot] = equations[pivot], equations[col]
        pivot_row = [value / pivot_row[col] for value in pivot_row]
        equations = [
            [
                value - row[col] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in equations
        ]
        equations[col] = pivot_row
    return [row[-1] for row in equations]


def _audit_group(filter_ids: Sequence[str], coalitions: pa.Table) -> pa.Table:
    orders, steps, *metrics = zip(
        *_iter_step_metrics(filter_ids, coalitions.sort_by("coalition").to_pydict())
    )
    keys = {
        "part": pa.repeat(coalitions["part"][0], len(steps)),
        "filter_order": orders,
    }
    return pa.table(
        {
            **keys,
            "step": pa.array(steps, pa.int32()),
            **dict(zip(_METRIC_COLUMNS, metrics)),
        }
    )


def _iter_step_metrics(
    filter_ids: Sequence[str], coalitions: Mapping[str, list[int]]
) -> Iterator[tuple]:
    """Yield the filter order, step number and ``_METRIC_COLUMNS`` values for each step of every order."""
    documents, removed, good, toxic = (
        coalitions[name] for name in ("documents", "removed", "good", "toxic")
    )
    shapley = [
        int(value * factorial(len(filter_ids)))
        for value in compute_shapley_values(removed)
    ]
    full_mask = len(removed) - 1
    for order in permutations(range(len(filter_ids))):
        name, prev_mask = "".join(filter_ids[bit] for bit in order), 0
        for step, bit in enumerate(order, start=1):
            filter_mask = 1 << bit
            mask = prev_mask | filter_mask
            step_removed, good_lost, toxic_lost = (
                counts[mask] - counts[prev_mask] for counts in (removed, good, toxic)
            )
            remaining = documents[mask] - removed[mask]
            unique_fails = removed[full_mask] - removed[full_mask ^ filter_mask]
            yield name, step, remaining, step_removed, removed[
                filter_mask
            ] - step_removed, unique_fails, good_lost, toxic_lost, shapley[bit]
            prev_mask = mask
