"""K-means clustering of shot locations into shooting areas, and of players into archetypes by shot distribution."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
)

from shotlake.functions.common import create_literal_df, sums, with_parameters
from shotlake.functions.court import court_zone, is_on_court
from shotlake.operators.court_maps import aggregate_by_coordinates, with_pct
from shotlake.operators.shots import filter_half_court
from shotlake.session import checkpoint

# One centroid each for the rim, both corners, both wings, the top of the arc and both elbows.
INITIAL_CENTROIDS = (
    (0, 0),
    (-230, 20),
    (230, 20),
    (-170, 190),
    (170, 190),
    (0, 260),
    (-100, 90),
    (100, 90),
)

ZONE_SHARES = {
    "corner_share": "corner_three",
    "arc_share": "arc_three",
    "rim_share": "rim",
    "paint_share": "paint",
    "mid_share": "mid_range",
}


def with_nearest_centroid(
    df: DataFrame,
    features: Sequence[str],
    centroids: Sequence[Sequence[float]],
    output_col: str,
) -> DataFrame:
    """Add the 1-based index of each row's nearest centroid. Ties go to the lowest index."""
    cluster_ids = range(1, len(centroids) + 1)
    coordinates = {
        f"{feature}_{i}": value
        for i in cluster_ids
        for feature, value in zip(features, centroids[i - 1])
    }
    squared_distances = [
        " + ".join(f"pow({feature} - {feature}_{i}, 2)" for feature in features)
        for i in cluster_ids
    ]
    return (
        with_parameters(df, **coordinates)
        .withColumn("gaps", expr(f"array({', '.join(squared_distances)})"))
        .select(
            *df.columns,
            array_position("gaps", array_min("gaps")).cast("int").alias(output_col),
        )
    )


def cluster_shot_locations(
    shots: DataFrame,
    seeds: Sequence[tuple[float, float]] = INITIAL_CENTROIDS,
    iterations: int = 10,
) -> DataFrame:
    """Run k-means on half-court shots from fixed initial centroids and return each cluster's centroid and accuracy.

    The shots are scanned once; the iterations run over distinct court locations, weighted by shot count.
    """
    locations = checkpoint(
        aggregate_by_coordinates(filter_half_court(shots).filter(is_on_court()))
    )
    means = [
        (F.sum(col(f"loc_{axis}") * col("attempts")) / F.sum("attempts")).alias(axis)
        for axis in "xy"
    ]
    centroids, clusters = list(seeds), {}
    for _ in range(iterations):
        assigned = with_nearest_centroid(
            locations, ["loc_x", "loc_y"], centroids, "cluster_no"
        )
        totals = assigned.groupBy("cluster_no").agg(*sums("attempts", "made"), *means)
        clusters = {row.cluster_no: row for row in totals.collect()}
        previous_centroids = centroids
        centroids = [
            (clusters[i].x, clusters[i].y) if i in clusters else point
            for i, point in enumerate(centroids, 1)
        ]
        if centroids == previous_centroids:
            break
    rows = [
        {
            **(clusters[i].asDict() if i in clusters else {}),
            "cluster_no": i,
            "centre_x": x,
            "centre_y": y,
        }
        for i, (x, y) in enumerate(centroids, 1)
    ]
    schema = (
        "cluster_no int, centre_x double, centre_y double, attempts bigint, made bigint"
    )
    return with_pct(
        create_literal_df(shots.sparkSession, rows, schema).fillna(
            0, ["attempts", "made"]
        )
    )


def compute_zone_shares(shots: DataFrame, min_shots: int = 50) -> DataFrame:
    """Compute the share of shots in each zone for players with at least ``min_shots`` half-court shots."""
    shares = [
        (count_if(col("zone") == zone) / count("*")).alias(name)
        for name, zone in ZONE_SHARES.items()
    ]
    zoned = filter_half_court(shots).withColumn("zone", court_zone())
    return (
        zoned.groupBy("player_id")
        .agg(count("*").alias("shots"), *shares)
        .filter(col("shots") >= min_shots)
    )


def with_archetypes(shares: DataFrame, archetypes: int = 5, seed: int = 1) -> DataFrame:
    """Add each player's k-means cluster as ``archetype``, numbered by descending share of corner threes."""
    shares = checkpoint(shares)
    if shares.isEmpty():
        return shares.withColumn("archetype", lit(None).cast("int"))
    features = shares.select(array_to_vector(array(*ZONE_SHARES)).alias("features"))
    model = KMeans(k=archetypes, seed=seed, maxIter=30).fit(features)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), reverse=True
    )
    return with_nearest_centroid(shares, list(ZONE_SHARES), centroids, "archetype")


def summarize_archetypes(players: DataFrame) -> DataFrame:
    """Return the number of ``players`` and the mean zone shares for each archetype."""
    means = [avg(name).alias(name) for name in ZONE_SHARES]
    return players.groupBy("archetype").agg(count("*").alias("players"), *means)
