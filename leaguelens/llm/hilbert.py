"""Hilbert order of points: neighbours on the curve are neighbours in space."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` on the Hilbert curve through a grid of ``2 ** bits`` cells a
    dimension. ``bits`` times the number of dimensions must stay below 64.

    From the highest bit on, a cell's corner within the cube that holds it gives the next digit. The
    corner also tells how the curve is turned inside: either two axes change places or one is mirrored.
    """
    x = np.ascontiguousarray(cells.T, dtype=np.int64).copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = np.int64((1 << level) - 1)
        for axis in range(dims):
            upper = (x[axis] >> level) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swapped)
            x[axis] ^= swapped
    for axis in range(1, dims):  # corners in Gray code, so that successive ones share a face
        x[axis] ^= x[axis - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> level) & 1 == 1, np.int64((1 << level) - 1), 0)
    x ^= turned
    keys = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            keys = (keys << 1) | ((x[axis] >> level) & 1)
    return keys
