"""Dense-matrix modularity and sequential Louvain, used as references for community detection."""

import numpy as np


def modularity(weights: np.ndarray, labels: np.ndarray) -> float:
    """Return the modularity of a community assignment on an undirected graph."""
    return _modularity_matrix(weights)[labels[:, None] == labels].sum()


def louvain(weights: np.ndarray) -> np.ndarray:
    """Return each node's community label, using local moves followed by recursive aggregation."""
    modularity_matrix = _modularity_matrix(weights)
    labels = np.arange(len(weights))
    np.fill_diagonal(modularity_matrix, 0)
    moved = True
    while moved:
        moved = False
        for node in range(len(labels)):
            gains = np.bincount(labels, modularity_matrix[node])
            if gains.max() > gains[labels[node]] + 1e-12:
                labels[node], moved = gains.argmax(), True
    community_ids, labels = np.unique(labels, return_inverse=True)
    if len(community_ids) == len(labels):
        return labels
    membership = np.eye(len(community_ids))[labels]
    return louvain(membership.T @ weights @ membership)[labels]


def _modularity_matrix(weights: np.ndarray) -> np.ndarray:
    normalized_weights = weights / weights.sum()
    return normalized_weights - np.outer(
        normalized_weights.sum(0), normalized_weights.sum(0)
    )
