"""Connected components of a small graph stored in NumPy arrays."""

import numpy as np


def label_connected_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to node_count - 1 with the smallest node id in their component, given edges src[i]-dst[i]."""
    parent = np.arange(node_count)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
