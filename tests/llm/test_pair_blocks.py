"""Word pairs come back from their compressed blocks as they were."""

from __future__ import annotations

import numpy as np
import pytest

from lexitag.llm.ngram_model import pack_pairs, unpack_pairs


@pytest.mark.parametrize("size", [1, 2, 5000])
def test_pairs_round_trip(size):
    rng = np.random.default_rng(size)
    largest = (1 << 32) - 1
    pairs = np.unique((rng.integers(0, 1 << 31, size) << 32) | rng.integers(0, largest, size, endpoint=True))
    counts = rng.integers(1, largest, len(pairs), endpoint=True)
    found = unpack_pairs(pack_pairs(pairs, counts), len(pairs))
    assert (found[0] == pairs).all() and (found[1] == counts).all()
