"""Partition sizing by row count for sorts and aggregations.

Spark sizes scan and shuffle partitions by compressed bytes. A shot takes about eight bytes on disk but over ten times
that in a sort or hash table, so a default-sized task would hold gigabytes. These helpers use the row count instead.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

TASK_ROWS = 500_000

_NUM_BUCKETS = 1024


def repartition_by_key(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Hash partition about ``row_count`` rows by a key with no large groups, unless they fit in one task."""
    return (
        df.repartition(_get_num_partitions(df, row_count), *key)
        if row_count > TASK_ROWS
        else df
    )


def repartition_by_range(
    df: DataFrame, order: Sequence[str], row_id: str, row_count: int
) -> DataFrame:
    """Like :func:`repartition_by_key`, but by ranges of ``order``. The ``row_id`` hash breaks ties and is dropped."""
    if row_count > TASK_ROWS:
        partitions = _get_num_partitions(df, row_count)
        # A few salt values per partition are enough, and compress far better than the full hash.
        df = df.withColumn(
            row_id, pmod(row_id, lit(8 * partitions))
        ).repartitionByRange(partitions, *order, row_id)
    return df.drop(row_id)


def reduce_groups(
    df: DataFrame, key: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a high-cardinality aggregation whose groups each fall within a single value of ``key``.

    ``agg_func`` must preserve its input columns and be able to merge its own partial results. Rows are counted
    eagerly per hash bucket of the key. Hot keys are pre-aggregated before the shuffle to avoid skew. Other keys
    are shuffled first, since pre-aggregating them would remove few rows and exhaust the scan tasks' memory.
    """
    bucket = pmod(xxhash64(*key), lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    if hot_buckets := [
        b
        for b, size in bucket_sizes.items()
        if size > TASK_ROWS / 2 + 2 * row_count / _NUM_BUCKETS
    ]:
        df = df.filter(~bucket.isin(hot_buckets)).unionByName(
            agg_func(df.filter(bucket.isin(hot_buckets)))
        )
    return agg_func(repartition_by_key(df, key, row_count))


def _get_num_partitions(df: DataFrame, row_count: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / TASK_ROWS),
    )
