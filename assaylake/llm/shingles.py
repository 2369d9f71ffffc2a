"""Word shingle sets, and blocking keys that produce no false negatives for similar sets.

The shingle hash space is divided into equal partitions. Two sets that differ in at most ``d``
shingles differ in at most ``d`` partitions. If both rank their partitions by content alone, their
top ``d + 1`` partitions (the prefix) must therefore have an identical partition in common.
Partitions with many rare shingles rank first, because unrelated texts almost never match on them.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaylake.llm.texts import Words, hash_strings, mix64

# Number of leading hash bits used to index the bitmap of common shingles.
SLOT_BITS = 24

_PARTS_PER_KEY = 1.5
# The golden ratio as a 64-bit fraction: an odd multiplier that spreads its input over all bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of ``ngram_size`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words yields a
    single shingle containing all of them, and a text with no words yields an empty set.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    shingles = _hash_ngrams(hashes, ngram_size)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= ngram_size:
            doc_shingles = np.sort(shingles[start : stop - ngram_size + 1])
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
        else:
            yield _hash_ngrams(hashes[start:stop], max(stop - start, 1))


def _hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    ngram_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return mix64(ngram_hashes)


def get_bitmap_indices(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's index in the bitmap of common shingles."""
    return (shingles >> (64 - SLOT_BITS)).view(np.int64)


def blocking_keys(
    shingles: np.ndarray, is_common: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Generate keys such that sets with Jaccard similarity >= ``threshold`` share at least one.

    ``is_common`` may mark any slots, as long as it is the same for all sets.
    """
    size = len(shingles)
    if not size:
        return shingles
    # One rare shingle outweighs all the common shingles a partition is likely to contain.
    weights = np.where(is_common[get_bitmap_indices(shingles)], 1, 64)
    hash_cumsum = np.zeros(size + 1, np.uint64)
    np.cumsum(shingles, out=hash_cumsum[1:])
    min_match_size = -(-size * threshold.numerator // threshold.denominator)
    keys = []
    # A pair of sets is matched at the partition count of the smaller set.
    for bits in range(
        _part_bits(min_match_size, threshold), _part_bits(size, threshold) + 1
    ):
        partitions = (shingles >> (64 - bits)).view(np.int64)
        ranking = np.argsort(
            -np.bincount(partitions, weights, 1 << bits), kind="stable"
        )
        prefix = ranking[: _max_symmetric_difference(size, threshold) + 1]
        checksums = (
            hash_cumsum[partitions.searchsorted(prefix, "right")]
            - hash_cumsum[partitions.searchsorted(prefix)]
        )
        keys.append(
            checksums + (prefix + (1 << bits)).view(np.uint64) * _HASH_MULTIPLIER
        )
    return np.concatenate(keys)


def _max_symmetric_difference(size: int, threshold: Fraction) -> int:
    """Return the maximum symmetric difference of two similar sets, given the size of either."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def _part_bits(size: int, threshold: Fraction) -> int:
    return int(
        _PARTS_PER_KEY * (_max_symmetric_difference(size, threshold) + 1)
    ).bit_length()
