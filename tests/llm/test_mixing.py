"""Tests for source mixing against a reference that fully sorts each source."""

import re
from collections import Counter
from itertools import accumulate

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shotlake.llm import jobs, jobs_sql, mixing
from shotlake.llm.mixing import compute_capped_targets, plan_mix, list_sources
from tests.llm.corpus import documents
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def test_redistributes_excess_over_cap():
    sizes = {"a": 1000, "b": 10, "c": 100, None: 0, "d": 90}
    weights = {"a": 1, "b": 3, "c": 1, None: 2}
    assert compute_capped_targets(sizes, weights, 1200, 3) == {
        "a": 870,
        "b": 30,
        "c": 300,
        None: 0,
        "d": 0,
    }
    assert compute_capped_targets({"a": 5}, {"a": 1}, 100, 3) == {"a": 15}


@pytest.mark.parametrize("buckets", [4096, 3])
def test_sample_is_pareto_ordered_prefix_closest_to_target(spark, monkeypatch, buckets):
    monkeypatch.setattr(mixing, "_RANK_BUCKETS", buckets)
    docs_df = documents(
        spark,
        [(i, "w " * (1 + i * 7 % 40), None, "aaaabbc"[i % 7]) for i in range(1400)],
    )
    mix = plan_mix(docs_df, {"a": 1, "b": 2.2, "c": 1}, priority=col("doc_id") % 5 + 1)
    decisions_pdf = (
        mix.decisions().join(mix.measures.select("doc_id", "draw"), "doc_id").toPandas()
    )
    assert (decisions_pdf.inclusion == 1).any()
    for _, group in decisions_pdf.groupby("source"):
        full_copies, remainder = divmod(group.target.iloc[0], group["size"].sum())
        assert (group.inclusion * group["size"]).sum() == pytest.approx(remainder)
        group = group.assign(
            odds=group.draw / (1 - group.draw) * (1 - group.inclusion) / group.inclusion
        ).sort_values("odds")
        errors = [abs(size - remainder) for size in [0, *accumulate(group["size"])]]
        num_sampled = errors.index(min(errors))
        assert group.copies.tolist() == [full_copies + 1] * num_sampled + [
            full_copies
        ] * (len(group) - num_sampled)


def test_fixed_size_sample_is_proportional_to_priority(spark):
    docs_df = documents(spark, [(i, "text", None, "a") for i in range(9000)])
    mix = plan_mix(
        docs_df, {"a": 1}, size=lit(1), priority=col("doc_id") % 3 + 1, budget=0.4
    )
    sample_counts = Counter(doc_id % 3 for doc_id, *_ in collect_rows(mix.documents()))
    assert sample_counts.total() == 3600
    assert [sample_counts[i] for i in range(3)] == pytest.approx(
        [600, 1200, 1800], abs=70
    )


def test_job_meets_targets_deterministically_without_python_udfs(spark, lakes):
    result_df = jobs.source_mix(spark, lakes["sf0.01"])
    table = duckdb.read_parquet(f"{lakes['sf0.01']}/documents.parquet")
    sizes = table.query("documents", jobs_sql.WORDS_PER_DOCUMENT_AND_SOURCE).fetchall()
    assert_same_rows(result_df.select("doc_id", "size", "source_size"), sizes)
    source_stats = collect_rows(
        result_df.groupBy("source", "target").agg(
            F.sum("taken"), F.max("size"), F.max("copies")
        )
    )
    assert sum(target for _, target, *_ in source_stats) == pytest.approx(
        sum(size for _, size, _ in sizes)
    )
    assert all(
        abs(actual - target) <= max_size / 2 and copies <= 3
        for _, target, actual, max_size, copies in source_stats
    )

    docs_df = jobs.read_corpus_table(spark, lakes["sf0.01"])
    assert_same_rows(
        jobs.plan_weighted_mix(docs_df.repartition(5)).decisions(), result_df
    )
    assert not re.search(
        "Python|Arrow|ShuffleQueryStage",
        get_executed_plan(jobs.plan_weighted_mix(docs_df).documents()),
    )


def test_preserves_columns_for_edge_case_rows(odd_docs, no_docs):
    assert list_sources(odd_docs) == ["a", "b", "é", None]
    mix = plan_mix(
        odd_docs,
        dict.fromkeys(list_sources(odd_docs), 1),
        budget=5,
        max_copies=2,
        priority=lit(None),
    )
    assert mix.documents().columns == odd_docs.columns
    assert_same_rows(
        mix.documents(),
        [row for row in collect_rows(odd_docs) if (row[1] or "").strip()] * 2,
    )
    decisions_df = jobs.plan_weighted_mix(odd_docs).decisions()
    assert (
        decisions_df.count() == odd_docs.count()
        and decisions_df.where("doc_id = 9").distinct().count() == 1
    )
    assert jobs.plan_weighted_mix(no_docs).documents().isEmpty()


def test_rejects_too_many_sources(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        list_sources(odd_docs)
