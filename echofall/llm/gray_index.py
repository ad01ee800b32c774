"""Hierarchical index over a page of Gray-ordered 64-bit codes, for Hamming-distance joins.

Adjacent codes in Gray order share most of their bits. Each internal node stores masks of the bits
that are set, and the bits that are unset, in all of its descendants. The number of conflicting bits
between two nodes is a lower bound on the Hamming distance between their codes, so distant subtrees
can be pruned. Based on Tang et al. (EDBT 2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from echofall.operators.components import lowest_connected

_NODE_PAIRS_PER_STEP = 1 << 15


def _build_tree_levels(codes: np.ndarray, height: int) -> list[np.ndarray]:
    """Build a binary tree bottom-up, storing each node's masks of shared one and zero bits."""
    levels = [np.stack([codes, ~codes])]
    for _ in range(height):
        children = levels[-1]
        levels.append(
            np.bitwise_and.reduceat(
                children, np.arange(0, children.shape[1], 2), axis=1
            )
        )
    return levels


def find_near_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int, equal_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of codes within ``max_distance`` that match on the ``equal_bits`` mask.

    Pairs are yielded in batches of bounded size. If ``right`` is None, ``left`` is self-joined and
    each unordered pair is yielded once.
    """
    height = (max(len(left), 0 if right is None else len(right)) - 1).bit_length()
    left_tree = _build_tree_levels(left, height)
    right_tree = left_tree if right is None else _build_tree_levels(right, height)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, a, b = stack.pop()
        (left_ones, left_zeros), (right_ones, right_zeros) = (
            left_tree[level],
            right_tree[level],
        )
        is_valid = (
            (a < len(left_ones)) & (b < len(right_ones)) & (right is not None or a <= b)
        )
        a, b = a[is_valid], b[is_valid]
        diff_bits = left_ones[a] & right_zeros[b] | left_zeros[a] & right_ones[b]
        is_near = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & equal_bits == 0
        )
        a, b = a[is_near], b[is_near]
        if level == 0:
            yield (a[a < b], b[a < b]) if right is None else (a, b)
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(a), _NODE_PAIRS_PER_STEP):
            batch = slice(start, start + _NODE_PAIRS_PER_STEP)
            stack.append((level - 1, a[batch], b[batch]))


def find_component_roots(
    left: np.ndarray, right: np.ndarray | None, max_distance: int, equal_bits: int
) -> np.ndarray:
    """Return the lowest index in each code's connected component, using near pairs as edges.

    Indices refer to the concatenation of ``left`` and ``right``.
    """
    roots = np.arange(len(left) + (0 if right is None else len(right)))
    right_offset = 0 if right is None else len(left)
    for a, b in find_near_pairs(left, right, max_distance, equal_bits):
        edges = roots[np.stack([a, b + right_offset])]
        roots = lowest_connected(len(roots), edges[:, edges[0] != edges[1]])[roots]
    return roots
