"""Connected components of arrays inside a task."""

from __future__ import annotations

import numpy as np


def link_labels(labels: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Labels after linking ``first[i]`` to ``second[i]``; a label is its component's lowest position.

    ``labels`` is such an array of earlier links, at the start ``arange(n)``.
    """
    labels = labels.copy()
    while True:
        a, b = labels[first], labels[second]
        apart = a != b
        if not apart.any():
            return labels
        first, second, a, b = first[apart], second[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter
