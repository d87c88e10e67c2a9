"""Row numbering and ranking for skewed groups.

A plain window processes each group in a single task. These operators instead range partition the
rows into evenly sized slices, and offset each slice by the row count of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    width_bucket,
)

from shotlake.functions.common import literal_struct_array
from shotlake.session import checkpoint

SLICE, SLICE_ROW = "slice_no", "slice_row"

_ROW_BITS = 33
_TOP_K_BUCKETS = 256
_MEDIAN_BUCKETS = 4096

SortOrder = Sequence[Column | str]


def sort_into_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort rows into range partitions (slices), adding zero-based ``slice_no`` and ``slice_row``.

    Rows with equal sort keys share a slice, so ``order`` should include a tiebreaker. Partition
    bounds are sampled, so the result is checkpointed to keep them stable across later uses.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The low bits of monotonically_increasing_id hold the row index within the partition.
    slice_row = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return checkpoint(
        sorted_df.withColumns({SLICE: spark_partition_id(), SLICE_ROW: slice_row})
    )


def with_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. Only one count per slice is collected to the driver."""
    sliced = sort_into_slices(df, order)
    slice_sizes = dict(sliced.groupBy(SLICE).count().collect())
    starts, position = [], 1
    for slice_no in range(max(slice_sizes, default=0) + 1):
        starts.append({"start": position})
        position += slice_sizes.get(slice_no, 0)
    start = get(literal_struct_array(starts, "start bigint"), col(SLICE))["start"]
    return sliced.withColumn(output_col, start + col(SLICE_ROW)).drop(SLICE, SLICE_ROW)


def with_row_number(
    df: DataFrame, by: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add row numbers starting at 1 within groups of any size. The ``by`` columns must not be null."""
    sliced = sort_into_slices(df, [*by, *order])
    slice_stats = sliced.groupBy(*by, SLICE).agg(
        F.min(SLICE_ROW).alias("first_row"), count("*").alias("size")
    )
    preceding_rows = F.sum("size").over(Window.partitionBy(*by).orderBy(SLICE)) - col(
        "size"
    )
    offsets = slice_stats.select(
        *by, SLICE, (preceding_rows - col("first_row") + 1).alias("shift")
    )
    joined = sliced.join(offsets, [*by, SLICE])
    return joined.select(*df.columns, (col(SLICE_ROW) + col("shift")).alias(output_col))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank, ranking within buckets and then across them.

    Each input partition maps to one bucket, so Spark limits it to ``k`` rows per group before
    the shuffle, and no task has to process a whole group.
    """
    bucketed = df.withColumn("heat", spark_partition_id() % _TOP_K_BUCKETS)
    candidates = top_k_per_small_group(
        bucketed, [*by, "heat"], order, k, rank_col
    ).drop("heat", rank_col)
    return top_k_per_small_group(candidates, by, order, k, rank_col)


def top_k_per_small_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank_col: str = "place"
) -> DataFrame:
    """Like :func:`top_k_per_group`, but use a single window for groups that are known to be small."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def exact_median(
    df: DataFrame, by: Sequence[str], ratio_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` ratio from one row per distinct value, with its frequency in ``count_col``.

    Spark's ``median`` holds all of a group's values in one task. This uses a histogram to find the one
    or two buckets containing the middle values, and sorts only the distinct values in those buckets.
    """
    bucket = width_bucket(ratio_col, lit(0.0), lit(1.0), lit(_MEDIAN_BUCKETS))
    value_counts = df.select(
        *by, ratio_col, col(count_col).alias("copies"), bucket.alias("bucket")
    )
    group_window = Window.partitionBy(*by)
    histogram = (
        value_counts.groupBy(*by, "bucket")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("total", F.sum("copies").over(group_window))
        .withColumn(
            "below",
            F.sum("copies").over(group_window.orderBy("bucket")) - col("copies"),
        )
    )
    contains_median = col("total").between(
        col("below") * 2, (col("below") + col("copies")) * 2
    )
    bucket_window = Window.partitionBy(*by, "bucket").orderBy(ratio_col)
    return (
        value_counts.join(
            histogram.filter(contains_median).drop("copies"), [*by, "bucket"]
        )
        .withColumn(
            "below", col("below") + F.sum("copies").over(bucket_window) - col("copies")
        )
        .filter(contains_median)
        .groupBy(*by)
        .agg(avg(ratio_col).alias("median"))
    )
