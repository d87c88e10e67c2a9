"""Tests for n-gram sorting and lookup against the NumPy and pandas equivalents."""

import numpy as np
import pandas as pd
import pytest

from shotlake.llm.arrays import HashIndex, random_uint64
from shotlake.llm.packing import stable_argsort


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
@pytest.mark.parametrize("dropped_bits", [0, 8, 30, 62])
def test_stable_argsort_matches_numpy_for_any_key_width_and_sign(size, dropped_bits):
    keys = np.tile(random_uint64(size, 1).view(np.int64) >> dropped_bits, 2)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("dropped_bits", [0, 30])
def test_hash_index_lookup_handles_collisions(size, dropped_bits):
    keys = pd.unique(
        np.append(random_uint64(6000, 2).view(np.int64) >> dropped_bits, 0)
    )
    assert (
        HashIndex(keys[:size]).places(keys).tolist()
        == pd.Index(keys[:size]).get_indexer(keys).tolist()
    )
