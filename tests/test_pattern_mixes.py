"""Tests for fitting per-player mixture weights over shot patterns."""

import tracemalloc

import numpy as np

from shotlake.models import patterns


def test_mixture_weights_match_per_player_fit_without_copying_counts():
    rng = np.random.default_rng(1)
    counts = rng.poisson(rng.uniform(0.01, 1, (4000, 1)), (4000, 330)).astype(float)
    components = rng.dirichlet(np.full(330, 0.3), 6)
    league_weights = rng.dirichlet(np.full(6, 5))
    tracemalloc.start()
    try:
        weights = patterns._fit_mixture_weights(counts, components, league_weights)
        assert tracemalloc.get_traced_memory()[1] < counts.nbytes / 2
    finally:
        tracemalloc.stop()
    for player_counts, player_weights in zip(counts[::97], weights[::97]):
        previous, current = np.inf, league_weights
        while np.abs(current - previous).sum() > 1e-5:
            posterior_counts = (
                current * (components @ (player_counts / (current @ components)))
                + patterns.PRIOR_SHOTS * league_weights
            )
            previous = current
            current = posterior_counts / posterior_counts.sum()
        np.testing.assert_allclose(player_weights, current, rtol=1e-12)
