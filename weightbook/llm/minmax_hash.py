"""Shingling, min-max hash signatures (Ji et al., 2013), and exact Jaccard comparison.

A random permutation is as likely to put a shared shingle last as first. Keeping both the minimum
and the maximum therefore gives two unbiased samples of the Jaccard similarity per permutation.
They are negatively correlated, so their mean has lower variance than the mean of two minima.
"""

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa

from weightbook.llm.tokens import ODD_MULTIPLIER, distinct, hash_ngrams, mix64, tokenize

BAND_ROWS = 8

_COLUMN_BATCH_SIZE = 4_096


def band_count(similarity: float, miss_probability: float) -> int:
    """Return the smallest even band count that meets ``miss_probability`` at ``similarity``."""
    collision_prob = similarity**BAND_ROWS
    min_bands = (
        1
        if collision_prob >= 1
        else math.log(miss_probability) / math.log1p(-collision_prob)
    )
    return 2 * math.ceil(min_bands / 2)


def shingle_hashes(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A too-short text forms one shingle."""
    tokens = tokenize(texts, lower=True)
    hashes = tokens.hashes()
    shingles, starts = hash_ngrams(hashes, tokens.bounds, shingle_size)
    shingles_by_text = np.split(shingles, np.searchsorted(starts, tokens.bounds[1:-1]))
    shingle_sets = [distinct(text_shingles) for text_shingles in shingles_by_text]
    for text_index in np.flatnonzero(
        (tokens.counts > 0) & (tokens.counts < shingle_size)
    ):
        words = hashes[tokens.bounds[text_index] : tokens.bounds[text_index + 1]]
        shingle_sets[text_index], _ = hash_ngrams(
            words, np.array([0, len(words)]), len(words)
        )
    return shingle_sets


def compute_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return one row per set: per-permutation minima, then maxima. Empty sets get zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    values = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    # The shingles are already hashed, so multiplying by an odd number permutes them well enough.
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.zeros((2, n_permutations, len(shingle_sets)), np.uint32)
    for i, multiplier in enumerate(multipliers):
        permuted = values * multiplier
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, -1).T


def compute_lsh_sketch(texts: pa.Array, shingle_size: int, n_bands: int) -> dict:
    """Return each text's shingle count, shingle set fingerprint, and LSH bucket in every band.

    A band holds either minima or maxima, so that its rows are independent.
    """
    shingle_sets = shingle_hashes(texts, shingle_size)
    signatures = compute_signatures(shingle_sets, n_bands * BAND_ROWS // 2).reshape(
        len(shingle_sets), n_bands, BAND_ROWS
    )
    buckets = np.arange(1, n_bands + 1, dtype=np.uint64) * ODD_MULTIPLIER
    for row in range(BAND_ROWS):
        buckets = mix64(buckets + signatures[:, :, row])
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [
            blake2b(shingles.tobytes(), digest_size=16).digest()
            for shingles in shingle_sets
        ],
        "buckets": list(np.ascontiguousarray(buckets).view(np.int64)),
    }


def find_spanning_edges(
    texts: list[str], shingle_size: int, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Cluster by exact Jaccard similarity and link each text to the first in its component."""
    shingle_sets = [_shingles(text, shingle_size) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _intersection_sizes(shingle_sets)
    adjacency = 100 * intersections >= min_percent * (
        sizes[:, None] + sizes - intersections
    )
    unvisited = np.ones(len(shingle_sets), bool)
    for root in range(len(shingle_sets)):
        frontier = [root] if unvisited[root] else []
        while frontier:
            unvisited[frontier] = False
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & unvisited
            ).tolist()
            yield from ((node, root) for node in frontier)


def _shingles(text: str, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))))


def _intersection_sizes(shingle_sets: list[set]) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose.

    The matrix includes only shared shingles, so only off-diagonal results are valid.
    """
    shared = (
        shingle
        for shingle, n in Counter(chain.from_iterable(shingle_sets)).items()
        if n > 1
    )
    column_by_shingle = {shingle: column for column, shingle in enumerate(shared)}
    entries = [
        [
            column
            for column in map(column_by_shingle.get, shingles)
            if column is not None
        ]
        for shingles in shingle_sets
    ]
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(row_entries) for row_entries in entries]
    )
    batch_ids, columns = np.divmod(
        np.fromiter(chain.from_iterable(entries), int), _COLUMN_BATCH_SIZE
    )
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        incidence = np.zeros(
            (len(shingle_sets), min(len(column_by_shingle), _COLUMN_BATCH_SIZE)),
            np.float32,
        )
        incidence[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
