"""Deterministic fold assignment and size-capped training samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, log2, zeroifnull

from shotlake.functions.common import deterministic_uniform
from shotlake.session import broadcast_if_small

_STEPS_PER_DOUBLING = 64


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``. Null ids get fold 0."""
    return zeroifnull(crc32(col("doc_id").cast("string").cast("binary"))) % num_folds


def sample_by_label(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Sample up to ``rows_per_label`` documents per label, returning ``doc_id``, ``label``, ``place`` and ``text``.

    ``labels`` has columns ``doc_id`` and ``label``. Documents are selected in order of their id hash. The cutoff
    comes from a histogram of the hashes and is typically within 1% of the limit, which avoids a per-label sort and
    shuffles only the sampled texts. ``place`` is a document's rank in hash order, to the same precision.

    Rows with a null id or label are excluded. A duplicate id counts once per label and keeps its maximum ``text``.
    """
    bucket = floor(log2(deterministic_uniform("doc_id")) * _STEPS_PER_DOUBLING)
    candidates = (
        labels.select("doc_id", "label").dropna().distinct().withColumn("step", bucket)
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("label").orderBy("step"))
    histogram = (
        candidates.groupBy("label", "step")
        .count()
        .select("label", "step", cumulative_count.alias("place"))
    )
    sampled = candidates.join(
        broadcast_if_small(histogram.filter(col("place") <= rows_per_label)),
        ["label", "step"],
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled.drop("step")), "doc_id"
    )
    return texts.groupBy("doc_id", "label", "place").agg(F.max("text").alias("text"))
