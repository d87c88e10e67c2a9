"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, log1p, octet_length

from shotlake.llm.clustering import fit_centroids
from shotlake.llm.decontamination import flag_contamination
from shotlake.llm.extraction import extract_main_text
from shotlake.llm.filter_audit import audit_filters, build_text_rules
from shotlake.llm.katz import fit_katz
from shotlake.llm.katz_scoring import score_corpus
from shotlake.llm.language import fit_languages
from shotlake.llm.mixing import Mix, plan_mix, list_sources
from shotlake.llm.near_duplicates import near_duplicate_classes
from shotlake.llm.sampling import assign_fold
from shotlake.llm.sharding import assign_shards, stored_bytes
from shotlake.llm.staging import new_staging_path
from shotlake.llm.token_files import read_tokens, write_tokens
from shotlake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from shotlake.llm.vocabulary import encode_corpus
from shotlake.sources.filesystem import escape_glob_path

SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER, END_ID = "word_bpe_49k.json", 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``conversations``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{escape_glob_path(data_dir)}/{name}.parquet")


def plan_weighted_mix(docs: DataFrame) -> Mix:
    """Plan a corpus-sized data mix, cycling the weights 1, 2, 3 over the sources in name order.

    Sampling priority is the log of the document length, so fragments are less likely to be sampled than articles.
    """
    weights = dict(zip(list_sources(docs), cycle(SOURCE_WEIGHTS)))
    return plan_mix(docs, weights, priority=log1p(octet_length("text")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's best match."""
    return flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix samples from each document."""
    return plan_weighted_mix(read_corpus_table(spark, data_dir)).decisions()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = assign_fold(5) == 0
    prediction = fit_languages(docs.filter(~held_out)).predict("text")
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "prediction.lang AS lang_pred",
        "prediction.score AS score",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards of nearly equal byte size.

    ``law`` names the balancing metric. Adding a shard would move every boundary, so ``grown_shard`` is null.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_corpus_table(spark, data_dir).withColumns(
        {"size": stored_bytes(), "text_crc32": checksum}
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, flagging documents that are not their cluster's representative."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir)).drop("text_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the 25% marked ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = assign_fold(4) == 2
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz trigram model trained without the ``held_out`` 10%."""
    corpus = encode_corpus(
        read_corpus_table(spark, data_dir), training=assign_fold(10) != 0
    )
    return score_corpus(fit_katz(corpus, order=3), corpus).selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        f"{corpus.vocabulary.counts.tokens()}L AS train_tokens",
        "base_score",
        "score",
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    out_dir = out_dir or new_staging_path(spark)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_tokens(
        read_corpus_table(spark, data_dir),
        out_dir,
        tokenizer_file,
        END_ID,
        by_word=True,
    )
    tokens_df = read_tokens(spark, out_dir, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid vector to one of 16 clusters and report its distance, the inertias and a centroid digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return fit_centroids(embeddings).describe(embeddings)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text."""
    return extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what four text filters and deduplication remove per language, for all 120 filter orderings."""
    return audit_filters(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels"),
        build_text_rules(),
    )
