"""Greedy string tiling by running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from weightbook.llm.tokens import rolling_hashes

# A match or tile: (length, pattern start, text start).
Match = tuple[int, int, int]

_INITIAL_SEARCH_LENGTH = 20


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Match]:
    """Repeatedly mark the longest match of unmarked tokens, down to ``min_match`` tokens.

    Tiles never overlap in either sequence, but may appear in any order. Ties in length are broken
    by earliest pattern position, then earliest text position. Tokens are 64-bit hashes.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while pattern_unmarked.sum() >= min_match:
        queue = [
            (-n, p, t)
            for n, p, t in _find_maximal_matches(
                pattern, text, pattern_unmarked, text_unmarked, search_length
            )
        ]
        heapq.heapify(queue)
        while queue and pattern_unmarked.sum() >= search_length:
            neg_length, p, t = heapq.heappop(queue)
            length = -neg_length
            unmarked = pattern_unmarked[p : p + length] & text_unmarked[t : t + length]
            if unmarked.all():
                pattern_unmarked[p : p + length] = text_unmarked[t : t + length] = False
                tiles.append((length, p, t))
                continue
            run_bounds = np.flatnonzero(
                np.diff(unmarked, prepend=False, append=False)
            ).tolist()
            for start, stop in zip(run_bounds[::2], run_bounds[1::2]):
                if stop - start >= search_length:
                    heapq.heappush(queue, (start - stop, p + start, t + start))
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tiles


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    marked_counts = np.concatenate([[0], np.cumsum(~unmarked)])
    starts = np.flatnonzero(marked_counts[n:] == marked_counts[:-n])
    return starts, rolling_hashes(tokens, n)[starts]


def _find_maximal_matches(
    pattern: np.ndarray,
    text: np.ndarray,
    pattern_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    n: int,
) -> Iterator[Match]:
    """Yield all maximal matches of at least ``n`` unmarked tokens."""
    pattern_starts, pattern_hashes = _hash_unmarked_windows(
        pattern, pattern_unmarked, n
    )
    if not len(pattern_starts):
        return
    # Group by the preceding token so left-extendable matches can be skipped at no cost.
    hash_index = defaultdict(lambda: defaultdict(list))
    for p, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        hash_index[window_hash][
            int(pattern[p - 1]) if p and pattern_unmarked[p - 1] else -1
        ].append(p)

    text_starts, text_hashes = _hash_unmarked_windows(text, text_unmarked, n)
    hits = np.sort(pattern_hashes)
    hits = hits.take(np.searchsorted(hits, text_hashes), mode="clip") == text_hashes
    for t, window_hash in zip(text_starts[hits].tolist(), text_hashes[hits].tolist()):
        prev_token = int(text[t - 1]) if t and text_unmarked[t - 1] else -2
        for p in (
            p
            for token, starts in hash_index[window_hash].items()
            if token != prev_token
            for p in starts
        ):
            max_length = min(len(pattern) - p, len(text) - t)
            p_span = slice(p, p + max_length)
            t_span = slice(t, t + max_length)
            is_match = (
                (pattern[p_span] == text[t_span])
                & pattern_unmarked[p_span]
                & text_unmarked[t_span]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= n:
                yield length, p, t
