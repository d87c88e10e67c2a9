"""Mix sources to target weights by Pareto order sampling (Rosen, 1997), using only DataFrame functions.

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining 0.4 is a
fixed-size sample: each document has an inclusion probability proportional to its priority and is ranked by its
random odds divided by its inclusion odds, and the lowest ranks are selected until that size is reached. Each
source's rank cutoff comes from a histogram of ranks, so no source is ever sorted or moved to a single
partition, and the documents themselves are not shuffled.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    inline,
    lit,
    nanvl,
    regexp_count,
    struct,
    when,
)

from shotlake.functions.common import create_literal_df, deterministic_uniform
from shotlake.llm.staging import stage

MAX_SOURCES = 100_000

_RANK_BUCKETS = 4096
_QUOTA_FIELDS = "name string, source_size long, target double, whole int, remainder double, scale double, cut double"


@dataclass
class Quota:
    """Sampling quota for one source: ``whole`` copies of every document, plus one more of those ranked up to ``cut``.

    The extra copies fill the ``remainder``. Inclusion probability is ``scale`` times priority, capped at 1.
    """

    name: str | None
    source_size: int
    target: float
    whole: int
    remainder: float
    scale: float = 0.0
    cut: float = -1.0


@dataclass(frozen=True)
class Mix:
    """A mix plan. ``rows`` holds the documents with their sampling metadata, and ``measures`` the staged metadata alone."""

    rows: DataFrame
    measures: DataFrame
    quotas: list[Quota]

    def decisions(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, number of ``copies`` and total size ``taken``."""
        return _with_copies(self.measures, self.quotas).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "inclusion",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, repeated once per sampled copy."""
        return _with_copies(self.rows, self.quotas).select(
            inline(array_repeat("row", col("copies")))
        )


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null counts as 0."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return the distinct sources sorted by code point, nulls last. Raises if there are more than ``MAX_SOURCES``."""
    names = [
        row.source for row in _collect_source_rows(docs.select("source").distinct())
    ]
    return sorted(names, key=lambda name: (name is None, name))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    *,
    size: Column | None = None,
    priority: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget`` times the corpus size across sources by ``weights``, and sample their documents.

    ``size`` is the document size and defaults to the word count; pass a constant to sample by document count.
    ``priority`` is a per-document sampling weight and is uniform by default. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed. Each source's output is within half
    a document of its target. Random draws depend only on ``doc_id``, text and ``seed``, so runs are reproducible.

    Null is a valid source, and sources without a weight are excluded. Documents of null or zero size are never
    selected. Those with a null or non-positive priority get only the guaranteed copies. Rows with the same id and
    text tie in rank and are selected or skipped together, as one document. Texts are never truncated.
    Other columns are passed through, and empty input returns an empty mix.
    """
    size = word_count() if size is None else size.cast("long")
    priority = (
        lit(1.0) if priority is None else nanvl(priority.cast("double"), lit(0.0))
    )
    rows = docs.select(
        "doc_id",
        col("source").cast("string").alias("source"),
        greatest(size, lit(0)).alias("size"),
        greatest(priority, lit(0.0)).alias("priority"),
        deterministic_uniform("doc_id", "text", lit(seed)).alias("draw"),
        struct("*").alias("row"),
    )
    measures = stage(rows.drop("row"))
    sizes = dict(_collect_source_rows(measures.groupBy("source").agg(F.sum("size"))))
    quotas = {}
    for name, target in compute_capped_targets(
        sizes, weights, budget * sum(sizes.values()), max_copies
    ).items():
        full_copies, remainder = divmod(target, sizes[name] or 1)
        quotas[name] = Quota(name, sizes[name], target, int(full_copies), remainder)
    _fit_scales(measures, quotas)
    _find_rank_cutoffs(measures, quotas)
    return Mix(rows, measures, list(quotas.values()))


def compute_capped_targets(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    total: float,
    max_copies: int,
) -> dict[str | None, float]:
    """Allocate ``total`` by weight, processing sources in the order they hit their cap to redistribute the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [name for name in sizes if weights.get(name, 0) > 0]
    remaining_weight = math.fsum(weights[name] for name in weighted_sources)
    for name in sorted(
        weighted_sources,
        key=lambda name: (sizes[name] / weights[name], name is None, name),
    ):
        targets[name] = float(
            min(
                max_copies * sizes[name],
                total * weights[name] / max(remaining_weight, weights[name]),
            )
        )
        total -= targets[name]
        remaining_weight -= weights[name]
    return targets


def _collect_source_rows(df: DataFrame) -> list:
    rows = df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources. Group them first."
        )
    return rows


def _with_pareto_rank(df: DataFrame, quotas: Iterable[Quota]) -> DataFrame:
    """Add each document's quota, inclusion probability and Pareto rank. The rank is null if the probability is 0."""
    quotas_df = broadcast(
        create_literal_df(df.sparkSession, map(asdict, quotas), _QUOTA_FIELDS)
    )
    return (
        df.join(quotas_df, col("source").eqNullSafe(col("name")))
        .withColumn("inclusion", expr("least(1D, scale * priority)"))
        .withColumn(
            "rank", expr("try_divide(draw / (1 - draw) * (1 - inclusion), inclusion)")
        )
    )


def _with_copies(df: DataFrame, quotas: Iterable[Quota]) -> DataFrame:
    return _with_pareto_rank(df, quotas).withColumn(
        "copies", expr("if(size > 0, whole + if(rank <= cut, 1, 0), 0)")
    )


def _fit_scales(measures: DataFrame, quotas: dict[str | None, Quota]) -> None:
    """Fit each quota's ``scale`` so the expected sample size equals its remainder, holding capped probabilities at 1."""
    is_capped = col("inclusion") >= 1
    prev_capped_sizes = None
    while True:
        by_source = _with_pareto_rank(measures, quotas.values()).groupBy("source")
        source_totals = by_source.agg(
            F.sum(when(is_capped, col("size")).otherwise(0)).alias("certain"),
            F.sum(when(~is_capped, col("size") * col("priority"))).alias("mass"),
        ).collect()
        if (
            capped_sizes := {row.source: row.certain for row in source_totals}
        ) == prev_capped_sizes:
            return
        prev_capped_sizes = capped_sizes
        for row in filter(lambda row: row.mass, source_totals):
            quota = quotas[row.source]
            # Round off the last digits, which vary with floating-point summation order.
            quota.scale = max(
                quota.scale, float(f"{(quota.remainder - row.certain) / row.mass:.9g}")
            )


def _find_rank_cutoffs(measures: DataFrame, quotas: dict[str | None, Quota]) -> None:
    """Set each quota's ``cut`` to the rank at which the cumulative size is closest to its remainder."""
    ranked = _with_pareto_rank(measures, quotas.values()).filter(
        "rank IS NOT NULL AND size > 0"
    )
    ranked = ranked.withColumn(
        "bucket", floor(col("rank") / (1 + col("rank")) * _RANK_BUCKETS)
    )

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    cutoff_buckets = (
        ranked.groupBy("source", "remainder", "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumn("below", sum_preceding_sizes("bucket"))
        .filter("below <= remainder")
        .groupBy(col("source").alias("owner"))
        .agg(F.max("bucket").alias("last_bucket"), F.max("below").alias("below"))
    )
    candidate_ranks = (
        ranked.join(
            broadcast(cutoff_buckets), expr("source <=> owner AND bucket = last_bucket")
        )
        .groupBy("source", "remainder", "below", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "fits",
            col("below") + sum_preceding_sizes("rank") + col("size") / 2
            <= col("remainder"),
        )
    )
    cutoffs = candidate_ranks.groupBy("source").agg(
        F.max(when(col("fits"), col("rank"))), F.min("rank")
    )
    for name, max_selected_rank, min_rank in cutoffs.collect():
        quotas[name].cut = (
            math.nextafter(min_rank, -1)
            if max_selected_rank is None
            else max_selected_rank
        )
