"""Tests for shard assignment against a reference that globally sorts all documents."""

import re
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, spark_partition_id, xxhash64

from shotlake.llm import jobs
from shotlake.llm.sharding import (
    assign_shards,
    refine_key_ranges,
    stored_bytes,
    write_shards,
)
from tests.llm.corpus import documents
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    read_table_records,
    collect_rows,
)


def assert_contiguous_slots(sharded_df) -> None:
    assignments = collect_rows(sharded_df.select("shard", "slot"))
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_zero_tolerance_yields_optimal_split_of_sorted_documents(spark):
    docs_df = documents(
        spark, [(i, f"{i} " + "é" * (i * 37 % 300)) for i in range(1500)]
    )
    sorted_rows = sorted(
        collect_rows(docs_df.select(xxhash64("text", lit(0)), "doc_id", stored_bytes()))
    )
    end_offsets = list(accumulate(size for *_, size in sorted_rows))
    expected = [
        (doc_id, int((end - size / 2) * 5 / end_offsets[-1]))
        for (_, doc_id, size), end in zip(sorted_rows, end_offsets)
    ]
    sharded_df = assign_shards(docs_df, 5, tolerance=0)
    assert_same_rows(sharded_df.select("doc_id", "shard"), expected)
    assert_same_rows(assign_shards(docs_df.repartition(7), 5, tolerance=0), sharded_df)
    assert_contiguous_slots(sharded_df)


def test_finds_range_boundaries_for_skewed_keys(spark):
    keys_df = make_df(
        spark,
        [(key, 1) for key in [-(2**63), 2**63 - 1, *range(398)]],
        "key bigint, size bigint",
    )
    assert {100, 200, 300, 400} <= set(
        accumulate(
            key_range.size
            for key_range in refine_key_ranges(keys_df, [100, 200, 300], 0)
        )
    )


def test_groups_that_fit_stay_in_one_shard_but_span_tasks(spark):
    texts = (
        [f"text {i // 6:05}" for i in range(3300)]
        + ["bulky one!"] * 1400
        + ["bulky two!"] * 1300
    )
    docs_df = documents(spark, enumerate(texts))
    sharded_df = assign_shards(docs_df, 4, task_bytes=4000).withColumn(
        "task", spark_partition_id()
    )
    assert_same_rows(
        sharded_df.select("doc_id", "shard"),
        assign_shards(docs_df, 4).select("doc_id", "shard"),
    )
    assert sharded_df.select("text", "shard").distinct().count() == len(set(texts))
    assert all(
        abs(row_count - 1500) <= 6
        for _, row_count in collect_rows(sharded_df.groupBy("shard").count())
    )
    assert (
        max(
            row_count
            for _, row_count in collect_rows(sharded_df.groupBy("task").count())
        )
        < 400
    )


def test_duplicate_rows_are_rarely_adjacent(spark):
    sharded_df = assign_shards(
        documents(spark, [(i, f"text {i}") for i in range(1000)] * 3), 4
    )
    ordered_ids = [
        doc_id
        for *_, doc_id in sorted(
            collect_rows(sharded_df.select("shard", "slot", "doc_id"))
        )
    ]
    assert sum(prev_id == next_id for prev_id, next_id in pairwise(ordered_ids)) < 40


def test_oversized_group_is_spread_across_shards(spark, tmp_path):
    docs_df = documents(
        spark,
        [(i, f"text {i // 6:05}" if i % 3 else "the hot one") for i in range(6000)],
    )
    sharded_df = assign_shards(docs_df, 4, task_bytes=4000)
    assert_contiguous_slots(sharded_df)
    sizes = [
        size
        for _, size in collect_rows(
            sharded_df.groupBy("shard").agg(F.sum(stored_bytes()))
        )
    ]
    assert max(sizes) < 1.01 * min(sizes)
    shard_counts_df = sharded_df.groupBy("text").agg(
        count_distinct("shard").alias("shards")
    )
    assert collect_rows(shard_counts_df.filter("shards > 1")) == [("the hot one", 4)]

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select(sharded_df.columns), sharded_df)
    assert (
        max(
            row_count
            for _, row_count in collect_rows(
                written_df.groupBy("_metadata.file_path").count()
            )
        )
        < 700
    )


def test_preserves_columns_for_edge_case_rows(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 20)
    assert_contiguous_slots(sharded_df)
    assert_same_rows(sharded_df.drop("shard", "slot"), odd_docs.drop("shard", "slot"))
    assert assign_shards(no_docs, 8).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(odd_docs, 0)


def test_job_shuffles_once_without_text_column_or_python_udfs(spark, lakes):
    result_df = jobs.balanced_shards(spark, lakes["sf0.01"])
    plan = get_executed_plan(result_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    assert not re.search(r"\btext#", plan.partition("Exchange")[0])
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_records(lakes["sf0.01"], "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result_df.drop("shard", "slot"), expected)
    assert_contiguous_slots(result_df)
    assert result_df.select("text_crc32", "shard").distinct().count() == len(
        set(texts.values())
    )
    sizes = dict(collect_rows(result_df.groupBy("shard").sum("size")))
    assert [sizes[shard] for shard in range(8)] == pytest.approx(
        [sum(sizes.values()) / 8] * 8, rel=0.05
    )
