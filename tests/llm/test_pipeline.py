"""End-to-end tests for the corpus pipeline. The toxic word and the benchmark item are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shotlake import Store
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import (
    arrow_table,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    stopping_at,
)

BENCHMARK_TEXT = " ".join(generate_words(-5, 30))


def write_corpus(data_dir, docs_df, labels, benchmark_items) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    pq.write_table(
        arrow_table(labels, "doc_id bigint, toxic int"), data_dir / "labels.parquet"
    )
    pq.write_table(
        arrow_table(benchmark_items, "item_id bigint, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_applies_all_stages_to_edge_case_rows_and_resumes_after_interruption(
    spark, tmp_path
):
    texts = {
        doc_id: generate_words(doc_id, 120) + ["grobnik"] * (doc_id % 10 == 0)
        for doc_id in range(100, 400)
    }
    texts |= {
        401: texts[101],
        402: apply_random_edits(texts[102], 0, 1),
        403: [*generate_words(403, 50), BENCHMARK_TEXT],
    }
    rows = [
        (doc_id, " ".join(words), "en", "ab"[doc_id % 2])
        for doc_id, words in texts.items()
    ]
    docs_df = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, *rows]))
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(100, 300)]
    data_dir = write_corpus(tmp_path, docs_df, labels, [(1, BENCHMARK_TEXT)])
    output_dir = tmp_path / "out"

    with stopping_at("mixing"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    mtimes_before_resume = get_file_mtimes(output_dir / "near_dedup")
    sharded_df = corpus_pipeline.run(spark, data_dir, output_dir)
    assert get_file_mtimes(output_dir / "near_dedup") == mtimes_before_resume

    non_toxic_df, deduplicated_df, decontaminated_df, mixed_df = (
        Store(spark, output_dir).table(name).read()
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert (
        non_toxic_df.columns
        == deduplicated_df.columns
        == decontaminated_df.columns
        == mixed_df.columns
        == docs_df.columns
    )
    assert_same_rows(
        docs_df.exceptAll(non_toxic_df).select("doc_id"), zip(range(100, 400, 10))
    )
    assert_same_rows(
        non_toxic_df.exceptAll(deduplicated_df).select("doc_id"),
        zip([2, None, 9, 9, 401, 402]),
    )
    assert collect_rows(
        deduplicated_df.exceptAll(decontaminated_df).select("doc_id")
    ) == [(403,)]
    assert mixed_df.subtract(decontaminated_df).isEmpty()
    # The very long text makes source b large enough to be downsampled, while all other sources hit the upsampling cap.
    copy_counts_df = mixed_df.groupBy("source", "text").count().drop("text").distinct()
    assert_same_rows(copy_counts_df, [("a", 3), ("b", 1), ("é", 3), (None, 3)])
    assert_same_rows(
        sharded_df.drop(*CONFLICTING_COLUMNS), mixed_df.drop(*CONFLICTING_COLUMNS)
    )
    assert sharded_df.select("shard", "slot").distinct().count() == mixed_df.count()


def test_rerun_picks_up_changed_benchmark(spark, tmp_path, monkeypatch):
    stages = [
        (name, stage)
        for name, stage in corpus_pipeline.STAGES
        if name in ("decontamination", "sharding")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    docs_df = documents(
        spark,
        [
            (1, " ".join(generate_words(1, 50)), "en", "a"),
            (2, BENCHMARK_TEXT, "en", "a"),
        ],
    )
    data_dir = write_corpus(tmp_path, docs_df, [], [])
    output_dir = tmp_path / "out"
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == 2

    pq.write_table(
        arrow_table([(1, BENCHMARK_TEXT)], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    assert collect_rows(
        corpus_pipeline.run(spark, data_dir, output_dir).select("doc_id")
    ) == [(1,)]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, no_docs, tmp_path, stage):
    result_df = stage(spark, no_docs, write_corpus(tmp_path, no_docs, [], []))
    assert collect_rows(result_df) == [] and result_df.columns[:5] == no_docs.columns
