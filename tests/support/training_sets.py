"""Synthetic encoded visit features and labels for testing large-scale model fitting."""

from __future__ import annotations

import numpy as np

NUM_SAMPLES = 2000

_random = np.random.default_rng(5)
FEATURE_MATRIX = np.hstack(
    [
        _random.normal(size=(NUM_SAMPLES, 3)),
        np.zeros((NUM_SAMPLES, 1)),
        np.eye(5)[_random.integers(5, size=NUM_SAMPLES)],
    ]
)
LABELS = (
    2 * FEATURE_MATRIX[:, 0]
    + FEATURE_MATRIX[:, 1] * FEATURE_MATRIX[:, 4]
    + _random.normal(size=NUM_SAMPLES)
    > 1
).astype(int)
