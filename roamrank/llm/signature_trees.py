"""Exact Jaccard similarity join within one tile, using dual traversal of two signature trees.

Each leaf stores one set's size and token bitmap. An internal node stores the OR of its children's
bitmaps and the range of their sizes (Deppisch, 1986; Mamoulis, Cheung and Lian, 2003). A node pair
is expanded only if the upper bound on the overlap of its sets can meet the threshold. Every token
shared by two sets in the tile has a dedicated bit, so the bound is exact at the leaves.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from roamrank.llm.ragged import RaggedArray

FANOUT = 8
# Number of 64-bit bitmap cells compared per batch.
CELLS_PER_BATCH = 2**17


def token_bitmaps(sets: RaggedArray) -> np.ndarray:
    """Build one uint64 bitmap row per set, with a bit for each token found in multiple sets."""
    token_ids = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(token_ids) > 1
    value_mask = is_shared[token_ids]
    bits = (np.cumsum(is_shared) - 1)[token_ids[value_mask]]
    width = np.count_nonzero(is_shared) // 64 + 1
    bitmaps = np.zeros(len(sets) * width, np.int64)
    np.add.at(
        bitmaps, sets.owners()[value_mask] * width + (bits >> 6), 1 << (bits & 63)
    )
    return bitmaps.view(np.uint64).reshape(len(sets), width)


@dataclass(frozen=True)
class TreeLevel:
    """One tree level. ``excuses`` holds the exclusion key bits common to all sets under a node."""

    tokens: np.ndarray
    excuses: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_shared: np.ndarray

    @classmethod
    def leaves(cls, sets: RaggedArray, exclusion_keys: RaggedArray) -> TreeLevel:
        bitmaps = token_bitmaps(sets)
        n_shared = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        return cls(
            bitmaps, token_bitmaps(exclusion_keys), sets.lengths, sets.lengths, n_shared
        )

    def __len__(self) -> int:
        return len(self.tokens)

    def take(self, indices: np.ndarray) -> TreeLevel:
        return TreeLevel(*(values[indices] for values in vars(self).values()))

    def parents(self) -> TreeLevel:
        child_starts = np.arange(0, len(self), FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.tokens, child_starts),
            np.bitwise_and.reduceat(self.excuses, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
            np.maximum.reduceat(self.most_shared, child_starts),
        )


def find_similar_pairs(
    sets: RaggedArray,
    exclusion_keys: RaggedArray,
    threshold: Fraction,
    is_left: np.ndarray | None = None,
) -> np.ndarray:
    """Return a (2, n) array of index pairs of ``sets`` with Jaccard similarity >= ``threshold``.

    If ``is_left`` is given, join the sets it selects to the rest. Otherwise, perform a self-join.
    Pairs that share any of their ``exclusion_keys`` are skipped.
    """
    leaves = TreeLevel.leaves(sets, exclusion_keys)
    # Sort by size bucket and shared token count to keep the bounds of parent nodes tight.
    order = np.lexsort((leaves.most_shared, np.round(4 * np.log2(leaves.smallest))))
    sides = (
        [order] if is_left is None else [order[is_left[order]], order[~is_left[order]]]
    )
    matches = [np.empty((2, 0), np.int64)]
    if not all(map(len, sides)):
        return matches[0]
    levels = [[leaves.take(side) for side in sides]]
    while max(map(len, levels[-1])) > FANOUT:
        levels.append([nodes.parents() for nodes in levels[-1]])

    child_offsets = np.indices((FANOUT, FANOUT)).reshape(2, 1, -1)
    batch_size = max(
        CELLS_PER_BATCH
        // (FANOUT**2 * (leaves.tokens.shape[1] + leaves.excuses.shape[1])),
        1,
    )
    stack = [(len(levels), np.zeros((2, 1), np.int64))]
    while stack:
        height, parents = stack.pop()
        left = levels[height - 1][0]
        right = levels[height - 1][-1]
        a, b = pairs = (FANOUT * parents[:, :, None] + child_offsets).reshape(2, -1)
        is_valid = (a < len(left)) & (b < len(right))
        if is_left is None:
            is_valid &= a < b if height == 1 else a <= b
        pairs = _promising(left, right, pairs[:, is_valid], threshold)
        if height == 1:
            matches.append(np.stack([sides[0][pairs[0]], sides[-1][pairs[1]]]))
        else:
            batch_starts = range(0, pairs.shape[1], batch_size)
            stack += [
                (height - 1, pairs[:, start : start + batch_size])
                for start in batch_starts
            ]
    return np.concatenate(matches, axis=1)


def _promising(
    left: TreeLevel, right: TreeLevel, pairs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the non-excluded node pairs whose size and overlap bounds can meet ``threshold``."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    a, b = pairs
    min_overlap = -(
        -numerator * (left.smallest[a] + right.smallest[b]) // (numerator + denominator)
    )
    is_candidate = (
        (np.minimum(left.most_shared[a], right.most_shared[b]) >= min_overlap)
        & (denominator * left.largest[a] >= numerator * right.smallest[b])
        & (denominator * right.largest[b] >= numerator * left.smallest[a])
        & ~(left.excuses[a] & right.excuses[b]).any(axis=1)
    )
    a, b = pairs = pairs[:, is_candidate]
    overlap = np.bitwise_count(left.tokens[a] & right.tokens[b]).sum(
        axis=1, dtype=np.int64
    )
    return pairs[:, overlap >= min_overlap[is_candidate]]
