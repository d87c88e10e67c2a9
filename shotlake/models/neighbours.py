"""Approximate nearest-neighbour search over player shot maps, avoiding an all-pairs comparison.

A beam search builds and descends a tree one level at a time. Each node samples landmarks from its
members, compares every querying player with them, and assigns the remaining members to their nearest
landmark, which becomes a node of the next level. Each player then queries the nodes of their top
landmarks. Node size shrinks by a factor of about the landmark count per level, so the cost is near O(n log n).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shotlake.functions.common import deterministic_uniform, union_by_name
from shotlake.operators.ordering import top_k_per_small_group, top_k_per_group
from shotlake.session import broadcast_if_small, checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Batch sizes for comparisons within a node: approximate query players per tile, and cells per batch.
_PLAYERS_PER_TILE = 1024
_CELL_BATCH_SIZE = 4096


def find_similar_players(
    player_cells: DataFrame,
    places: int = 5,
    min_shots: int = 50,
    landmarks_per_node: int = 256,
    beam_width: int = 4,
) -> DataFrame:
    """Return the nearest neighbours of each player with at least ``min_shots`` shots, ranked by ``place``.

    ``similarity`` is the exact cosine similarity of two players' attempts per cell. Neighbour selection
    is approximate: each player queries ``beam_width`` nodes per level. It is exact when
    ``landmarks_per_node`` is at least the number of players.
    """
    if landmarks_per_node <= places:
        raise ValueError("landmarks_per_node must exceed places.")
    entry = struct(
        (col("hex_i").cast("long") * 2**32 + col("hex_j")).alias("cells"), "attempts"
    )
    # Weight landmark sampling toward high-volume shooters: their maps are the least noisy, so they
    # are the most likely nearest neighbours.
    sampling_key = -log(deterministic_uniform("player_id")) / F.pow("shots", 3)
    root_members = checkpoint(
        player_cells.groupBy("player_id")
        .agg(collect_list(entry).alias("map"), F.sum("attempts").alias("shots"))
        .filter(col("shots") >= min_shots)
        .select("player_id", "map.cells", "map.attempts", sampling_key.alias("lot"))
        .withColumns({"node": lit(0).cast("long"), "is_member": lit(True)})
    )
    shot_maps = root_members.select("player_id", "cells", "attempts")
    frontier = root_members
    levels = []
    while not levels or not frontier.filter("is_member").isEmpty():
        levels.append(
            checkpoint(
                _search_next_level(
                    frontier, shot_maps, max(places + 1, beam_width), landmarks_per_node
                )
            )
        )
        frontier = levels[-1].filter(col("place") <= beam_width)
    ranked = top_k_per_small_group(
        union_by_name(levels), ["player_id"], [desc("similarity"), "node"], places
    )
    return ranked.select(
        "player_id", "place", col("node").alias("similar_player_id"), "similarity"
    )


def _search_next_level(
    frontier: DataFrame, shot_maps: DataFrame, k: int, landmarks_per_node: int
) -> DataFrame:
    """Return each player's top ``k`` landmarks as ``node``, ``similarity`` and ``place``, a member's new node first."""
    nodes = (
        frontier.groupBy("node")
        .agg(
            ceil(count("*") / _PLAYERS_PER_TILE).alias("tiles"),
            bool_or("is_member").alias("has_members"),
        )
        .filter("has_members")
    )
    landmarks = top_k_per_group(
        frontier.filter("is_member"), ["node"], ["lot", "player_id"], landmarks_per_node
    )
    query_tile = array(pmod(xxhash64("player_id", "node"), "tiles"))
    tiles = when(col("is_landmark"), sequence(lit(0), col("tiles") - 1)).otherwise(
        query_tile
    )
    columns = ["node", "player_id", "lot", "is_member"]
    matches = (
        frontier.select(*columns, lit(False).alias("is_landmark"))
        .unionByName(landmarks.select(*columns, lit(True).alias("is_landmark")))
        .join(broadcast_if_small(nodes), "node")
        .select(*columns, "is_landmark", explode(tiles).alias("tile"))
        .join(shot_maps, "player_id")
        .groupBy("node", "tile")
        .applyInArrow(
            lambda tile: _find_nearest_landmarks(tile, k),
            "player_id bigint, lot double, node bigint, is_member boolean, similarity double",
        )
    )
    return top_k_per_small_group(
        matches, ["player_id"], [desc("is_member"), desc("similarity"), "node"], k
    )


def _find_nearest_landmarks(tile: pa.Table, k: int) -> pa.Table:
    """Return each query player's ``k`` nearest landmarks, assigning non-landmark members to the nearest one."""
    queries = tile.filter(pc.invert(tile["is_landmark"]))
    landmarks = tile.filter(tile["is_landmark"]).sort_by("player_id")
    query_ids = queries["player_id"].to_numpy()
    landmark_ids = landmarks["player_id"].to_numpy()
    similarity = _pairwise_cosine_similarity(
        _SparseShotMaps(queries), _SparseShotMaps(landmarks)
    )
    similarity[query_ids[:, None] == landmark_ids] = -1

    # Rotate the tie-break order per player so that identical maps are distributed across all landmarks.
    sampling_keys = queries["lot"].to_numpy()
    tie_breaker = (
        np.arange(len(landmarks)) + sampling_keys.view(np.int64)[:, None]
    ) % len(landmarks)
    top_indices = np.lexsort((tie_breaker, -similarity))[:, :k]
    row, rank = np.nonzero(np.take_along_axis(similarity, top_indices, axis=1) >= 0)
    needs_assignment = queries["is_member"].to_numpy() & ~np.isin(
        query_ids, landmark_ids
    )
    return pa.table(
        {
            "player_id": query_ids[row],
            "lot": sampling_keys[row],
            "node": landmark_ids[top_indices[row, rank]],
            "is_member": needs_assignment[row] & (rank == 0),
            "similarity": similarity[row, top_indices[row, rank]],
        }
    )


class _SparseShotMaps:
    """A sparse player-by-cell matrix of attempts in coordinate (COO) format."""

    def __init__(self, players: pa.Table):
        self.count = len(players)
        self.rows = np.repeat(
            np.arange(self.count), pc.list_value_length(players["cells"]).to_numpy()
        )
        self.cells = pc.list_flatten(players["cells"]).to_numpy()
        self.attempts = pc.list_flatten(players["attempts"]).to_numpy().astype(float)

    def dense(self, cells: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one column for each of ``cells``, which must be sorted."""
        columns = np.searchsorted(cells, self.cells).clip(max=len(cells) - 1)
        mask = cells[columns] == self.cells
        matrix = np.zeros((self.count, len(cells)))
        matrix[self.rows[mask], columns[mask]] = self.attempts[mask]
        return matrix

    def squared_lengths(self) -> np.ndarray:
        return np.bincount(self.rows, self.attempts**2, self.count)


def _pairwise_cosine_similarity(
    left: _SparseShotMaps, right: _SparseShotMaps
) -> np.ndarray:
    """Compute the cosine similarity of every left map with every right map."""
    cells = np.unique(right.cells)
    dot_products = np.zeros((left.count, right.count))
    for start in range(0, len(cells), _CELL_BATCH_SIZE):
        cell_batch = cells[start : start + _CELL_BATCH_SIZE]
        dot_products += left.dense(cell_batch) @ right.dense(cell_batch).T
    return np.minimum(
        dot_products
        / np.sqrt(np.outer(left.squared_lengths(), right.squared_lengths())),
        1.0,
    )
