"""Connected regions of hexagonal cells.

The grid is split into square tiles. Connected components are first found and aggregated per map and tile, which
bounds task memory. Only components on a tile boundary are shuffled again, to merge with adjacent ones. One tile
covers the half court at the default cell size, so the merge step is usually skipped.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
)

from shotlake.functions.common import sums
from shotlake.functions.hexgrid import CELL, neighbouring_cells
from shotlake.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

_MEASURES = ("attempts", "made")
_CELL_TYPE = "struct<hex_j int, hex_i int, attempts bigint, made bigint>"


def find_connected_regions(
    cells: DataFrame, by: Sequence[str], tile_size: int = 128
) -> DataFrame:
    """Return one row per connected component of each map, with its ``cells``, ``attempts`` and ``made`` totals.

    A region is identified by its first cell, ordered by ``hex_j`` and then ``hex_i``.
    """
    # The margin keeps shots just outside the lines in the same tile as the court.
    margin = tile_size // 4
    tile = array(*(floor((col(axis) + margin) / tile_size) for axis in CELL))

    def is_on_boundary(cell: Column) -> Column:
        on_i_boundary, on_j_boundary = (
            pmod(cell[axis] + margin, tile_size).isin(0, tile_size - 1) for axis in CELL
        )
        return on_i_boundary | on_j_boundary

    components_udf = arrow_udf(
        _split_tiles_into_components, f"array<array<{_CELL_TYPE}>>"
    )
    components = checkpoint(
        cells.groupBy(*by, tile)
        .agg(
            sort_array(
                collect_list(struct("hex_j", "hex_i", *_MEASURES).cast(_CELL_TYPE))
            ).alias("cell")
        )
        .select(*by, explode(components_udf("cell")).alias("cell"))
    ).withColumn(
        "piece", expr("struct(cell[0].hex_j AS hex_j, cell[0].hex_i AS hex_i)")
    )
    totals = {
        "cells": size("cell").cast("long"),
        **{name: _array_sum(f"cell.{name}") for name in _MEASURES},
    }
    regions = components.withColumns(totals)

    boundary = components.select(*by, "piece", inline("cell")).filter(
        is_on_boundary(struct(*CELL))
    )
    adjacent = boundary.select(
        *by,
        tile.alias("own_tile"),
        col("piece").alias("other"),
        inline(neighbouring_cells()),
    )
    cross_tile = adjacent.filter(tile != col("own_tile"))
    if not cross_tile.isEmpty():
        edges = (
            cross_tile.join(boundary, [*by, *CELL])
            .select(*by, "piece", "other")
            .distinct()
        )
        on_boundary = exists("cell", is_on_boundary)
        joined = regions.filter(on_boundary).join(
            _find_connected_components(checkpoint(edges), by), [*by, "piece"], "left"
        )
        merged = joined.groupBy(*by, coalesce("first", "piece").alias("piece")).agg(
            *sums(*totals)
        )
        regions = regions.filter(~on_boundary).drop("cell").unionByName(merged)
    return regions.select(*by, "piece.hex_i", "piece.hex_j", *totals)


def _array_sum(col_name: str) -> Column:
    """Sum an array column. Like ``F.sum``, skip nulls and return null if there are no non-null values."""
    return aggregate(
        col_name, lit(None).cast("long"), lambda acc, x: coalesce(acc + x, acc, x)
    )


def _find_connected_components(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Label each vertex (``piece``) of a symmetric edge list with the smallest reachable vertex (``first``).

    Each iteration propagates the minimum neighbour label and uses pointer jumping to shortcut long paths.
    """
    labels = checkpoint(
        edges.groupBy(*by, "piece").agg(F.min(least("piece", "other")).alias("first"))
    )
    while True:
        augmented_edges = edges.unionByName(labels.withColumnRenamed("first", "other"))
        candidates = augmented_edges.join(
            labels.withColumnRenamed("piece", "other"), [*by, "other"]
        )
        min_labels = candidates.groupBy(*by, "piece").agg(F.min("first").alias("offer"))
        joined = checkpoint(labels.join(min_labels, [*by, "piece"]))
        if joined.filter(col("offer") < col("first")).isEmpty():
            return labels
        labels = joined.select(*by, "piece", least("first", "offer").alias("first"))


def _split_tiles_into_components(tiles: pa.Array) -> pa.Array:
    """Split each tile's sorted cell list into one sorted list per connected component."""
    cells = tiles.flatten()
    lengths = tiles.value_lengths().to_numpy()
    tile_offsets = np.concatenate([[0], np.cumsum(lengths)])
    tile_idx = np.repeat(np.arange(len(tiles)), lengths)
    i, j = (
        cells.field(name).to_numpy().astype(np.int64) for name in ("hex_i", "hex_j")
    )

    # Linearize cell coordinates, with enough padding that neighbour lookups never cross tiles.
    column = i - i[tile_offsets[tile_idx]]
    row = j - j[tile_offsets[tile_idx]]
    width = 2 * np.abs(column).max(initial=0) + 3
    cell_keys = (tile_idx * (row.max(initial=0) + 2) + row) * width + column
    neighbour_keys = np.stack(
        [cell_keys + 1, cell_keys + width + (j & 1) - 1, cell_keys + width + (j & 1)]
    )
    neighbour_idx = np.searchsorted(cell_keys, neighbour_keys).clip(
        max=len(cell_keys) - 1
    )
    has_neighbour = cell_keys[neighbour_idx] == neighbour_keys
    src = np.nonzero(has_neighbour)[1]
    dst = neighbour_idx[has_neighbour]

    parent = np.arange(len(cell_keys))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    order = np.argsort(parent, kind="stable")
    component_offsets = np.flatnonzero(parent[order] == order)
    components = pa.ListArray.from_arrays(
        np.append(component_offsets, len(order)), cells.take(order)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(component_offsets, tile_offsets), components
    )
