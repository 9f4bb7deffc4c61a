"""Components of links found inside one task."""

from __future__ import annotations

import numpy as np


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of each a[i] and b[i]; root[x] stays the smallest member of x's component."""
    while len(a):
        ra, rb = root[a], root[b]
        low, high = np.minimum(ra, rb), np.maximum(ra, rb)
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]
