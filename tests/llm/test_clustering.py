"""Compare bisector-based k-means with a reference Lloyd's algorithm that uses Python integer arithmetic."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shotlake.llm import jobs
from shotlake.llm.clustering import Bisectors, QuantizationGrid, fit_centroids
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_table_records,
    collect_rows,
)


def embeddings(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return spark.createDataFrame(table).repartition(3)


def find_nearest_centroid(point, centroids) -> tuple[int, int]:
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_clusters(rows, num_clusters: int, dimensions: int) -> list[tuple]:
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    def try_cast_long(value: int) -> int | None:
        return value if value < 2**63 else None

    quantized_rows = [
        (vec_id, [math.floor(64 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hash_ordered_rows = sorted(
        quantized_rows, key=lambda row: (row[0] is None, digest(f"1:{row[0]}"), row[1])
    )
    centroids = [point for _, point in hash_ordered_rows[:num_clusters]]
    for _ in range(3):
        members = [[] for _ in centroids]
        for _, point in quantized_rows:
            members[find_nearest_centroid(point, centroids)[1]].append(point)
        centroids = [
            [sum(xs) // len(points) for xs in zip(*points)] or prev
            for points, prev in zip(members, centroids)
        ]
    assignments = [
        (vec_id, *find_nearest_centroid(point, centroids))
        for vec_id, point in quantized_rows
    ]
    inertias = Counter()
    for _, distance, cluster in assignments:
        inertias[cluster] += distance
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    return [
        (
            vec_id,
            cluster,
            *map(try_cast_long, (distance, inertias[cluster], inertias.total())),
            digests[cluster],
        )
        for vec_id, distance, cluster in assignments
    ]


def assert_matches_reference(spark, rows, num_clusters: int, dimensions: int) -> None:
    df = with_conflicting_columns(embeddings(spark, rows)).withColumns(
        dict.fromkeys(["cluster", "own"], lit(7))
    )
    result = fit_centroids(
        df, num_clusters, grid=QuantizationGrid(dimensions)
    ).describe(df)
    assert_same_rows(result, reference_clusters(rows, num_clusters, dimensions))


small_points = st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=12)


@settings(deadline=None, derandomize=True)
@given(small_points, small_points, st.sampled_from([1, 2**28, 2**70]))
def test_bisectors_find_nearest_centroid_and_break_ties_by_lowest_index(
    points, centroids, scale
):
    points, centroids = (np.array(rows, object) * scale for rows in (points, centroids))
    bisectors = Bisectors(centroids)
    cluster_ids = bisectors.winners(points)
    assert list(zip(bisectors.distances(points, cluster_ids), cluster_ids)) == [
        find_nearest_centroid(point, centroids) for point in points
    ]


def test_job_matches_reference_k_means(spark, lakes):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_records(lakes["sf0.01"], "embeddings")
    ]
    result = jobs.embedding_clusters(spark, lakes["sf0.01"])
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_same_rows(result, reference_clusters(rows, 16, 64))


def test_handles_edge_case_rows_ties_and_skew(spark):
    rng = random.Random(0)
    rows = [
        (i, [rng.randint(-3, 3) / 64 for _ in range(2)] if i % 3 else [-0.01, 0.0])
        for i in range(300)
    ]
    rows += [
        (None, [1.0, -1.0]),
        (7, [0.5, 0.5]),
        rows[8],
        (400, None),
        (401, []),
        (402, [1.0]),
        (403, [1.0] * 3),
    ]
    rows += [
        (410 + i, [0.0, invalid])
        for i, invalid in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    assert_matches_reference(spark, rows, 16, 2)


@pytest.mark.parametrize("large", [1e7, 3e38])
def test_clusters_large_magnitude_vectors_exactly(spark, large):
    assert_matches_reference(
        spark, [(i, [large * (i % 5 - 2) / 2, i / 7]) for i in range(40)], 3, 2
    )


def test_handles_too_few_vectors_and_rejects_too_many_clusters(spark):
    assert_matches_reference(
        spark, [(None, [0.0, 1.0]), (2, [1.0, 0.0]), (2, [0.5, 0.0])], 16, 2
    )
    assert_matches_reference(spark, [(1, None)], 16, 2)
    assert (
        collect_rows(
            fit_centroids(embeddings(spark, [])).describe(
                embeddings(spark, [(1, [0.0] * 64)])
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="1 to 724 clusters"):
        fit_centroids(embeddings(spark, []), 725)


def test_vectors_are_assigned_without_a_shuffle(spark, lakes):
    df = jobs.read_corpus_table(spark, lakes["sf0.001"], "embeddings")
    assert "Exchange" not in get_executed_plan(
        fit_centroids(df, iterations=1).assign(df)
    )
