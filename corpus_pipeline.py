"""Build sharded training data from raw documents: ``spark-submit corpus_pipeline.py DATA OUT``.

Each stage takes the Spark session, the previous stage's output and the input directory. Stages process the
full document text, preserve all columns, and return an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shotlake import Lake, Store, build_session
from shotlake.llm.decontamination import drop_contaminated
from shotlake.llm.jobs import SHARDS, read_corpus_table, plan_weighted_mix
from shotlake.llm.near_duplicates import drop_near_duplicates
from shotlake.llm.sharding import assign_shards
from shotlake.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those predicted to be toxic.

    Null text is treated as empty, and duplicate rows are kept or dropped together. Nothing is dropped unless
    both classes are present in the labels.
    """
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document of each group of exact and near copies: that with the smallest id, null last.

    Null and empty texts are one group, and repeated rows are copies.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their original id.

    A null source is its own group, texts with no words are dropped, and duplicate rows are sampled together.
    """
    return plan_weighted_mix(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all documents into shards of nearly equal byte size, adding or replacing ``shard`` and ``slot``.

    Null text counts as one byte, and duplicates of a document are spread out within its shard.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read.

    Tables are written to ``out_dir``, or to a new subdirectory of the cluster's shared directory. Rerun with the
    same directory to resume after the last completed stage. If an input file has changed, all stages are rerun.
    """
    store = Store(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir)
    fingerprint = Lake(spark, sf_dir).digest("documents", "labels", "benchmark")
    for name, stage in STAGES:
        table = store.table(name)
        docs = table.follow(fingerprint, partial(stage, spark, docs, sf_dir))
        fingerprint = f"{fingerprint} {name}:{table.last_number()}"
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shards of training data."
    )
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "out", help="folder for each stage's table; give it again to resume"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.out).groupBy("shard").count().orderBy(
        "shard"
    ).show()
