"""Exact Jaccard similarity join within a single task, using dual traversal of signature trees.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. The overlap
of two nodes' bitmaps is an upper bound on the overlap of their sets, so most node pairs are pruned
without comparing any sets. Each token has its own bit, so leaf comparisons are exact.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

_MAX_LEAF_SIZE = 32


class Node(NamedTuple):
    """A tree node holding set indices, their union bitmap and the minimum and maximum set size."""

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    children: tuple


def token_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a uint64 bitmap row per set. Tokens unique to one set cannot overlap and are omitted."""
    set_indices = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[codes]
    bits = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    np.add.at(
        bitmaps,
        set_indices[shared_mask] * width + bits // 64,
        1 << (bits % 64).astype(np.uint64),
    )
    return bitmaps.reshape(len(sets), width)


class SignatureTrees:
    """Build trees over non-empty, sorted token hash sets and join them at a Jaccard threshold."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self._bitmaps = token_bitmaps(sets)
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._least_tokens = np.array([tokens[0] for tokens in sets])
        self._threshold = threshold

    def build(self, members: np.ndarray) -> Node:
        """Build a tree with sets clustered by size band, then by minimum token hash."""
        size_bands = (2 * np.log2(self._sizes[members])).astype(int)
        return self._node(
            members[np.lexsort([self._least_tokens[members], size_bands])]
        )

    def _node(self, members: np.ndarray) -> Node:
        if len(members) <= _MAX_LEAF_SIZE:
            children = ()
            bitmap = np.bitwise_or.reduce(self._bitmaps[members])
        else:
            children = tuple(map(self._node, np.array_split(members, 2)))
            bitmap = children[0].bitmap | children[1].bitmap
        sizes = self._sizes[members]
        return Node(members, bitmap, int(sizes.min()), int(sizes.max()), children)

    def join(self, left: Node, right: Node) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct similar pairs with one set from each node, as arrays of set indices."""
        if not self.may_hold_a_pair(left, right):
            return
        if not left.children and not right.children:
            yield self._join_leaves(left, right)
        elif left is right:
            for pair in combinations_with_replacement(left.children, 2):
                yield from self.join(*pair)
        else:
            for pair in product(left.children or [left], right.children or [right]):
                yield from self.join(*pair)

    def may_hold_a_pair(self, left: Node, right: Node) -> bool:
        """Check whether the Jaccard upper bound (max overlap / min union) meets the threshold."""
        shared_bits = int(np.bitwise_count(left.bitmap & right.bitmap).sum())
        overlap = min(shared_bits, left.largest, right.largest)
        return self._reaches(
            overlap, max(left.smallest, overlap) + max(right.smallest, overlap)
        )

    def _join_leaves(self, left: Node, right: Node) -> tuple[np.ndarray, np.ndarray]:
        word_indices = np.flatnonzero(left.bitmap & right.bitmap)
        left_bits, right_bits = (
            self._bitmaps[node.members][:, word_indices] for node in (left, right)
        )
        overlaps = np.bitwise_count(left_bits[:, None] & right_bits).sum(
            axis=2, dtype=np.int64
        )
        size_sums = self._sizes[left.members, None] + self._sizes[right.members]
        is_similar = self._reaches(overlaps, size_sums)
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if left is right else is_similar
        )
        return left.members[rows], right.members[columns]

    def _reaches(self, overlap: ArrayLike, size_sum: ArrayLike) -> ArrayLike:
        union = size_sum - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )
