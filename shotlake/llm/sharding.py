"""Size-balanced sharding by histogram sort (Kalé and Krishnan, 1993), using only the DataFrame API.

Splitters are computed without shuffling documents. Each pass scans a narrow table of keys and sizes, sums the
exact bytes between candidate splitters (probes), and adds probes only where a splitter is still out of tolerance.
The documents are then shuffled once. Each shard is split into several partitions sorted by separate tasks, so
task size and memory do not grow with the size of the shard or of a duplicate group in it.
"""

import heapq
import json
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shotlake.llm.staging import Scratch, get_shuffle_partitions

_PROBES_PER_SPLITTER = 32

# Groups larger than this fraction of a shard are assigned separately, as they could shift a boundary too far.
_HEAVY_KEY_FRACTION = 0.02


class KeyRange(NamedTuple):
    """The minimum key, maximum key and total size of the rows between two adjacent probes."""

    low: int
    high: int
    size: int


def stored_bytes(text: Column | str = "text") -> Column:
    """Return a text's UTF-8 byte length plus one separator byte. A null text counts only the separator."""
    return zeroifnull(octet_length(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    size: Column | None = None,
    tolerance: float = 0.001,
    task_bytes: int = 256 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the zero-based columns ``shard`` and ``slot``, a consecutive row index within the shard.

    Identical texts form a group and go to the same shard. A group is split by ``doc_id`` only if it exceeds the
    target shard size, the total ``size`` divided by ``num_shards``. The few heavy groups, including very long texts,
    are assigned largest first to the least-loaded shard. The rest are range partitioned on a hash of text and
    ``seed`` to balance the shards: each boundary is within ``tolerance`` (a fraction of a shard) of its ideal
    position, or as close as possible without splitting a group.

    Slots are a deterministic shuffle of the shard, so rows of the same group, even identical ones, are usually not
    adjacent. ``task_bytes`` limits how much each task sorts and does not affect shard assignment.

    Null texts form one group, and a null id is treated like any other. With fewer texts than shards, some shards
    are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    group_key = xxhash64("text", lit(seed))
    keyed_docs = docs.select(
        group_key.alias("group"),
        xxhash64(group_key, "doc_id").alias("member"),
        greatest((stored_bytes() if size is None else size).cast("long"), lit(1)).alias(
            "size"
        ),
        struct("*").dropFields("shard", "slot").alias("row"),
    )
    with Scratch(spark) as scratch:
        keys = scratch.stage(keyed_docs.drop("row"))
        total_size = keys.agg(F.sum("size")).first()[0] or 1
        tasks_per_shard = math.ceil(
            max(get_shuffle_partitions(spark), total_size / task_bytes) / num_shards
        )
        task_id = (
            _build_shard_column(keys, num_shards, total_size, tolerance)
            * tasks_per_shard
            + pmod("member", lit(tasks_per_shard))
        ).cast("int")
        row_counts = Counter(dict(keys.groupBy(task_id).count().collect()))

    counts_by_shard = (
        [row_counts[shard * tasks_per_shard + i] for i in range(tasks_per_shard)]
        for shard in range(num_shards)
    )
    slot_offsets = [
        offset
        for counts in counts_by_shard
        for offset in accumulate(counts[:-1], initial=0)
    ]
    # Row numbers distinguish duplicate rows within a task, so hashing the number spreads them out.
    task_window = Window.partitionBy("task")
    partitioned = keyed_docs.withColumn("task", task_id).repartitionById(
        num_shards * tasks_per_shard, "task"
    )
    partitioned = partitioned.withColumn(
        "number", row_number().over(task_window.orderBy("member"))
    )
    shuffled_rank = row_number().over(task_window.orderBy(xxhash64("member", "number")))
    slot = get(_long_array_literal(slot_offsets), col("task")) + shuffled_rank - 1
    return partitioned.select(
        "row.*",
        expr(f"int(task div {tasks_per_shard})").alias("shard"),
        slot.alias("slot"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``, without a shuffle."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def refine_key_ranges(
    keys: DataFrame, targets: Sequence[float], max_error: float
) -> list[KeyRange]:
    """Split the integer ``key`` column into ranges with a boundary within ``max_error`` of each target.

    Targets are cumulative sums of ``size``. A single key that prevents meeting a target gets its own range.
    Works for any key distribution.
    """
    ranges = _compute_key_histogram(keys, [])
    while True:
        offsets = [0, *accumulate(key_range.size for key_range in ranges)]
        positions = (
            (target, bisect_right(offsets, target) - 1)
            for target in targets
            if target < offsets[-1]
        )
        coarse = {
            ranges[i]
            for target, i in positions
            if min(target - offsets[i], offsets[i + 1] - target) > max_error
        }
        probes = {
            key_range.low
            + 1
            + (key_range.high - key_range.low) * step // _PROBES_PER_SPLITTER
            for key_range in coarse
            if key_range.low < key_range.high
            for step in range(1, _PROBES_PER_SPLITTER)
        }
        if not probes:
            return ranges
        ranges = _compute_key_histogram(
            keys, sorted(probes.union(key_range.low for key_range in ranges))
        )


def _build_shard_column(
    keys: DataFrame, num_shards: int, total_size: int, tolerance: float
) -> Column:
    """Build an expression that maps the ``group`` and ``member`` columns to a shard id."""
    shard_size = total_size / num_shards
    key, heavy_keys = col("group"), _find_heavy_keys(
        keys, col("group"), _HEAVY_KEY_FRACTION * shard_size
    )
    if oversized := [group for group, size in heavy_keys.items() if size > shard_size]:
        key = when(key.isin(oversized), col("member")).otherwise(key)
        heavy_keys = _find_heavy_keys(keys, key, _HEAVY_KEY_FRACTION * shard_size)
    assignments, loads = _assign_largest_first(heavy_keys, num_shards)
    targets = list(accumulate(_remaining_capacities(loads, total_size)))[:-1]
    light_keys = keys.filter(~key.isin(list(heavy_keys))).select(
        key.alias("key"), "size"
    )
    ranges = refine_key_ranges(light_keys, targets, tolerance * shard_size)
    ends = accumulate(key_range.size for key_range in ranges)
    splitters = {
        key_range.low: bisect_right(targets, end - key_range.size / 2)
        for key_range, end in zip(ranges, ends)
    }
    return when(key.isin(list(heavy_keys)), _floor_lookup(key, assignments)).otherwise(
        _floor_lookup(key, splitters)
    )


def _find_heavy_keys(keys: DataFrame, key: Column, threshold: float) -> dict[int, int]:
    """Return the sizes of keys larger than ``threshold``, a fixed fraction of the total that bounds their count."""
    return dict(
        keys.groupBy(key)
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > threshold)
        .collect()
    )


def _assign_largest_first(
    sizes: Mapping[int, int], num_shards: int
) -> tuple[dict[int, int], list[int]]:
    """Assign keys, largest first, to the least-loaded shard. Return the key-to-shard mapping and shard loads."""
    assignments = {}
    load_heap = [(0, shard) for shard in range(num_shards)]
    for key in sorted(sizes, key=lambda key: (-sizes[key], key)):
        load, assignments[key] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[key], assignments[key]))
    return assignments, [
        load for load, _ in sorted(load_heap, key=lambda entry: entry[1])
    ]


def _remaining_capacities(loads: Sequence[int], total_size: int) -> list[float]:
    """Return each shard's share of the unassigned size, allocated by water-filling the least-loaded shards."""
    remaining = total_size - sum(loads)
    target_load = min(
        (remaining + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    return [max(target_load - load, 0) for load in loads]


def _floor_lookup(key: Column, mapping: Mapping[int, int]) -> Column:
    """Look up the value for the largest key in ``mapping`` that is at most ``key``."""
    lower_bounds = sorted(mapping)
    return get(
        _long_array_literal(mapping[bound] for bound in lower_bounds),
        _find_range_index(key, lower_bounds),
    )


def _compute_key_histogram(keys: DataFrame, probes: Sequence[int]) -> list[KeyRange]:
    histogram = keys.withColumn("range", _find_range_index(col("key"), probes)).groupBy(
        "range"
    )
    histogram = histogram.agg(F.min("key"), F.max("key"), F.sum("size")).drop("range")
    return sorted(KeyRange(*row) for row in histogram.collect())


def _find_range_index(key: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search the ascending ``lower_bounds`` for the index of the last bound that is at most ``key``."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(_long_array_literal(lower_bounds), index + step) <= key, index + step
        ).otherwise(index)

    steps = _long_array_literal(
        1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))
    )
    return aggregate(steps.cast("array<int>"), lit(0), advance)


def _long_array_literal(values: Iterable[int]) -> Column:
    return from_json(lit(json.dumps(list(values))), "array<bigint>")
