"""Pairs of close 64-bit fingerprints, found by walking binary tries in numpy.

A trie over sorted fingerprints needs no nodes: the fingerprints below a node are one
range of the sorted array, and its two children are that range cut at the first value
whose next bit is set. A walk visits pairs of nodes of the same depth, adds up the
bits in which their paths differ, and drops a pair once that exceeds the budget.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

#: Node pairs walked at once; more wait on a stack, which bounds memory.
PIECE = 1 << 20


def close_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_bit: int,
                budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of fingerprints that differ in at most ``budget`` bits, each pair
    once. ``values`` (uint64) holds one trie per range ``starts:ends``, each sorted and
    free of repeats, whose fingerprints agree in all bits above ``first_bit``."""
    stack = [(first_bit, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    while stack:
        bit, a0, a1, b0, b1, errors = stack.pop()
        if len(a0) > PIECE:
            cut = len(a0) // 2
            stack.append((bit, a0[cut:], a1[cut:], b0[cut:], b1[cut:], errors[cut:]))
            stack.append((bit, a0[:cut], a1[:cut], b0[:cut], b1[:cut], errors[:cut]))
            continue
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[leaf], b0[leaf]
        near = (np.bitwise_count(values[i] ^ values[j]) <= budget) & (i != j)
        yield i[near], j[near]
        inner = ~leaf
        if not inner.any():
            continue
        a0, a1, b0, b1, errors = (x[inner] for x in (a0, a1, b0, b1, errors))
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a, b, apart = a1 - ones[a1] + ones[a0], b1 - ones[b1] + ones[b0], a0 != b0
        children = [(a0, a, b0, b, errors), (a, a1, b, b1, errors), (a0, a, b, b1, errors + 1),
                    (a[apart], a1[apart], b0[apart], b[apart], errors[apart] + 1)]
        a0, a1, b0, b1, errors = (np.concatenate(x) for x in zip(*children))
        kept = (a1 > a0) & (b1 > b0) & (errors <= budget)
        if kept.any():
            stack.append((bit - 1, *(x[kept] for x in (a0, a1, b0, b1, errors))))


def unite(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Union-find over positions: join the sets of every i[k] and j[k]. ``parent`` points
    each position at the smallest of its set before and after the call."""
    while True:
        a, b = parent[i], parent[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
