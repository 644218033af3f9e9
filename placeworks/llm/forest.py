"""The links within a block of rows, told by as few edges as rows."""

import numpy as np


def components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id that links reach; every row links to itself."""
    label = ids
    while True:
        spread = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
        if (spread == label).all():
            return label
        label = spread
