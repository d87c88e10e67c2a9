"""Learn spatial shot patterns and each player's mixture weights.

A pattern is a distribution of shots over the cells of the half court, and a player's map is modelled
as a mixture of a few patterns (non-negative matrix factorisation with Poisson loss, as in Miller et al.,
"Factorized Point Process Intensities", 2014). The patterns are learned from all players, so weights
estimated from only a few shots still yield a complete, smooth map.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from shotlake.functions.common import literal_struct_array, create_literal_df
from shotlake.functions.court import HALF_COURT_Y, court_zone, is_on_court
from shotlake.functions.hexgrid import CELL, hex_centre
from shotlake.operators.court_maps import (
    hex_accuracy,
    assign_hex_bins,
    aggregate_by_coordinates,
)
from shotlake.session import checkpoint, run_concurrently, register_pickle_by_value

register_pickle_by_value(__name__)

# At this radius the half court has about 330 cells, which bounds the size of the model.
PATTERN_RADIUS = 16
# Pseudo-count that shrinks each player's mixture weights toward the league's.
PRIOR_SHOTS = 5.0

_LEAGUE_SHARE_AT_START = 0.1
_SHOTS_ADDED_PER_CELL = 0.01
_MIX_TOLERANCE = 1e-5
_MOMENTUM = 0.9
_MAX_PASSES = 1000
_MAX_TASKS = 1024
# Shot maps per chunk, sized so that the arrays fit in the CPU cache.
_MAPS_AT_ONCE = 96
_CELL_FIELDS = "hex_i int, hex_j int, shares array<double>"


@dataclass(frozen=True)
class ShotPatterns:
    """``shares[p, c]`` is pattern p's probability of cell ``cells[c]``; ``league_mix[p]`` is its share of all shots."""

    cells: list[tuple[int, int]]
    shares: np.ndarray
    league_mix: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``pattern`` (numbered from 1) and cell, with the cell's ``share`` of that pattern."""
        cell_shares = create_literal_df(spark, self._cell_rows(), _CELL_FIELDS)
        exploded = cell_shares.select(*CELL, posexplode("shares").alias("at", "share"))
        return exploded.select(
            (col("at") + 1).alias("pattern"), *CELL, "share"
        ).withColumns(_grid_metadata_columns())

    def mixes(self, shot_maps: DataFrame) -> DataFrame:
        """Return each player's ``shots`` and ``mix``, an array of per-pattern weights that sum to 1."""
        infer_mixtures = partial(_infer_mixture_batches, **vars(self))
        return shot_maps.mapInArrow(
            infer_mixtures, "player_id bigint, shots bigint, mix array<double>"
        )

    def smooth_maps(self, mixtures: DataFrame) -> DataFrame:
        """Return each player's expected ``share`` of shots in every cell, including cells with no attempts."""
        cells = inline(literal_struct_array(self._cell_rows(), _CELL_FIELDS))
        share = sum(
            (col("mix")[i] * col("shares")[i] for i in range(len(self.shares))),
            lit(0.0),
        )
        return (
            mixtures.select("*", cells)
            .select("player_id", "shots", *CELL, share.alias("share"))
            .withColumns(_grid_metadata_columns())
        )

    def refined(self, shot_maps: DataFrame) -> "ShotPatterns":
        """Run one expectation-maximisation (EM) step: compute expected counts, then re-estimate the patterns."""
        num_partitions = min(
            shot_maps.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS
        )
        partial_counts = shot_maps.coalesce(num_partitions).mapInArrow(
            partial(_compute_expected_counts, **vars(self)), "shots binary"
        )
        expected_counts = sum(
            np.frombuffer(row.shots) for row in partial_counts.collect()
        ).reshape(self.shares.shape)
        return self.with_joint(expected_counts + _SHOTS_ADDED_PER_CELL)

    def joint(self) -> np.ndarray:
        """Return the joint distribution of shots over patterns and cells."""
        return self.league_mix[:, None] * self.shares

    def with_joint(self, weights: np.ndarray) -> "ShotPatterns":
        """Return a copy whose :meth:`joint` is proportional to ``weights``."""
        return replace(
            self,
            shares=_normalize_weights(weights),
            league_mix=_normalize_weights(weights.sum(axis=1)),
        )

    def _cell_rows(self) -> list[dict]:
        cell_shares = zip(self.cells, self.shares.T.tolist())
        return [
            {"hex_i": i, "hex_j": j, "shares": shares} for (i, j), shares in cell_shares
        ]


def learn_patterns(
    shots: DataFrame, tolerance: float = 3e-4
) -> tuple[ShotPatterns, DataFrame]:
    """Fit patterns to the half-court shots and return them with each player's mixture weights.

    There is one pattern per court zone that has shots. Each is initialised from the league's shots in
    that zone, with non-zero weight in every cell so that its mass can shift. Training stops when an iteration
    moves less than ``tolerance`` of every pattern's mass, and raises ``ArithmeticError`` if it does not converge.
    :func:`count_shots_by_usage` counts the excluded shots.
    """
    shots = shots.filter(is_on_court())
    player_maps = (
        hex_accuracy(shots, ["player_id"], PATTERN_RADIUS)
        .groupBy("player_id")
        .agg(
            F.sum("attempts").alias("shots"),
            collect_list(struct(*CELL, "attempts")).alias("map"),
        )
    )
    zone_cells = (
        assign_hex_bins(aggregate_by_coordinates(shots), PATTERN_RADIUS)
        .groupBy(court_zone(), *CELL)
        .sum("attempts")
    )
    shot_maps, league_rows = run_concurrently(
        shots.sparkSession, lambda: checkpoint(player_maps), zone_cells.collect
    )

    zones = sorted({zone for zone, *_ in league_rows})
    cells = sorted({(i, j) for _, i, j, _ in league_rows})
    counts = np.zeros((len(zones), len(cells)))
    for zone, i, j, attempts in league_rows:
        counts[zones.index(zone), cells.index((i, j))] = attempts
    initial_shares = _normalize_weights(
        _normalize_weights(counts)
        + _LEAGUE_SHARE_AT_START * _normalize_weights(counts.sum(axis=0))
    )
    patterns = ShotPatterns(
        cells, initial_shares, _normalize_weights(counts.sum(axis=1))
    )
    if league_rows:
        patterns = _fit_until_converged(patterns, shot_maps, tolerance)
    return patterns, patterns.mixes(shot_maps)


def count_shots_by_usage(shots: DataFrame) -> DataFrame:
    """Count the ``shots`` used for training and those excluded as off court or in the back court."""
    usage = (
        when(~is_on_court(), "off court")
        .when(col("loc_y") >= HALF_COURT_Y, "back court")
        .otherwise("learned")
    )
    return shots.groupBy(usage.alias("use")).agg(count("*").alias("shots"))


def _fit_until_converged(
    patterns: ShotPatterns, shot_maps: DataFrame, tolerance: float
) -> ShotPatterns:
    """Run EM with momentum, reset whenever an update opposes it. Plain EM needs several times more iterations."""
    previous_joint = patterns.joint()
    for _ in range(_MAX_PASSES):
        updated = patterns.refined(shot_maps)
        if np.abs(updated.shares - patterns.shares).sum(axis=1).max() / 2 < tolerance:
            return updated
        joint = updated.joint()
        use_momentum = (
            np.vdot(np.log(joint / patterns.joint()), joint - previous_joint) > 0
        )
        patterns = updated.with_joint(
            joint * (joint / previous_joint) ** (_MOMENTUM * use_momentum)
        )
        previous_joint = joint
    raise ArithmeticError(
        f"The shot patterns did not converge in {_MAX_PASSES} passes."
    )


def _grid_metadata_columns() -> dict[str, Column]:
    """Return radius and cell centre columns that identify the grid, which is coarser than that of the other maps."""
    return {"radius": lit(PATTERN_RADIUS), **hex_centre(PATTERN_RADIUS)}


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _build_count_matrix(
    batch: pa.RecordBatch, cells: list[tuple[int, int]]
) -> np.ndarray:
    """Build a matrix of attempts with one row per shot map and one column for each of the sorted ``cells``."""
    entries = batch["map"].flatten()
    i, j, attempts = (
        entries.field(name).to_numpy().astype(np.int64) for name in (*CELL, "attempts")
    )
    rows = np.repeat(np.arange(len(batch)), batch["map"].value_lengths())
    counts = np.zeros((len(batch), len(cells)))
    counts[rows, np.searchsorted(np.array(cells) @ [2**32, 1], i * 2**32 + j)] = (
        attempts
    )
    return counts


def _fit_mixture_weights(
    counts: np.ndarray, shares: np.ndarray, league_mix: np.ndarray
) -> np.ndarray:
    mixtures = np.tile(league_mix, (len(counts), 1))
    active_rows = np.arange(len(counts))
    current = mixtures.copy()
    ones = np.ones(len(shares))
    while len(active_rows):
        smoothed_counts = (
            current * _compute_update_factors(counts, active_rows, current, shares)
            + PRIOR_SHOTS * league_mix
        )
        updated = smoothed_counts / (smoothed_counts @ ones)[:, None]
        unconverged = np.abs(updated - current) @ ones > _MIX_TOLERANCE
        mixtures[active_rows[~unconverged]] = updated.compress(~unconverged, axis=0)
        active_rows = active_rows[unconverged]
        current = updated.compress(unconverged, axis=0)
    return mixtures


def _compute_update_factors(
    counts: np.ndarray, rows: np.ndarray, mixtures: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Compute each pattern's expected count per unit of mixture weight for the given ``rows`` of ``counts``."""
    factors = np.empty_like(mixtures)
    cell_shares = np.ascontiguousarray(shares.T)
    for start in range(0, len(rows), _MAPS_AT_ONCE):
        chunk = slice(start, start + _MAPS_AT_ONCE)
        expected = mixtures[chunk] @ shares
        np.matmul(
            np.divide(counts.take(rows[chunk], axis=0), expected, out=expected),
            cell_shares,
            out=factors[chunk],
        )
    return factors


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch],
    cells: list,
    shares: np.ndarray,
    league_mix: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros_like(shares)
    for batch in batches:
        counts = _build_count_matrix(batch, cells)
        mixtures = _fit_mixture_weights(counts, shares, league_mix)
        expected_counts += shares * (mixtures.T @ (counts / (mixtures @ shares)))
    yield pa.record_batch({"shots": [expected_counts.tobytes()]})


def _infer_mixture_batches(
    batches: Iterator[pa.RecordBatch],
    cells: list,
    shares: np.ndarray,
    league_mix: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mixtures = _fit_mixture_weights(
            _build_count_matrix(batch, cells), shares, league_mix
        )
        mixture_column = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(shares), mixtures.ravel()
        )
        yield batch.select(["player_id", "shots"]).append_column("mix", mixture_column)
