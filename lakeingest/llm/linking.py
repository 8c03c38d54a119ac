"""Groups of linked values within one task, in numpy."""

from __future__ import annotations

import numpy as np


def merge_links(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``left[i]`` and ``right[i]`` for every i, in place.

    ``labels`` maps each position to its group's smallest position and keeps
    doing so.
    """
    while True:
        low, high = labels[left], labels[right]
        apart = low != high
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        low, high = np.minimum(low[apart], high[apart]), np.maximum(low[apart], high[apart])
        np.minimum.at(labels, high, low)
        while True:  # follow labels to their end
            further = labels[labels]
            if (further == labels).all():
                break
            labels[:] = further
