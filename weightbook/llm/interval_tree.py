"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

A single stack-based scan of the longest common prefix (LCP) array traverses the LCP interval tree
bottom-up. Each interval holds all occurrences of a string that cannot be extended to the right.
That string is a maximal repeat if its occurrences are not all preceded by the same byte either.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

# (LCP length, start, stop), where [start, stop) is the range of suffixes sharing the prefix.
Interval = tuple[int, int, int]


class RepeatFamily(NamedTuple):
    """A slice of a suffix array and its maximal repeats, with nested intervals first.

    Suffix i starts in snippet ``members[i]``, ``back`` bytes before that snippet's anchor.
    """

    back: int
    members: list[int]
    repeats: list[Interval]


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length in bytes of the longest common prefix."""
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (difference.bit_length() + 7) // 8


def common_extension_length(a: bytes, b: bytes, offset_a: int, offset_b: int) -> int:
    """Return the common prefix length at the given offsets, in time proportional to that length."""
    size = 16
    while (
        match_length := common_prefix_length(
            a[offset_a : offset_a + size], b[offset_b : offset_b + size]
        )
    ) == size:
        size *= 4
    return match_length


def iter_lcp_intervals(lcp: Sequence[int]) -> Iterator[Interval]:
    """Yield all LCP intervals in post-order. ``lcp[i]`` compares suffixes i and i + 1."""
    stack: list[tuple[int, int]] = []
    for stop, length in enumerate([*lcp, -1], 1):
        start = stop - 1
        while stack and stack[-1][0] > length:
            depth, start = stack.pop()
            yield depth, start, stop
        if not stack or stack[-1][0] < length:
            stack.append((length, start))


def find_maximal_repeats(
    snippets: Sequence[bytes], anchor_offsets: Sequence[int], min_bytes: int
) -> Iterator[RepeatFamily]:
    """Yield all maximal repeats of at least ``min_bytes`` that align the snippets' anchors.

    The anchor of snippet i is at ``anchor_offsets[i]``. A repeat can be left-maximal only at a
    distance from the anchor where left contexts diverge, so only those suffixes are indexed.
    They are identical up to the anchor, so sorting the right contexts once orders them all.
    """
    left_contexts = [
        snippet[:offset][::-1] for snippet, offset in zip(snippets, anchor_offsets)
    ]
    right_contexts = [
        snippet[offset:] for snippet, offset in zip(snippets, anchor_offsets)
    ]
    left_order = sorted(range(len(snippets)), key=left_contexts.__getitem__)
    right_rank = {
        i: rank
        for rank, i in enumerate(sorted(left_order, key=right_contexts.__getitem__))
    }
    right_lcp: dict[tuple[int, int], int] = {}

    left_lcp = [
        common_prefix_length(left_contexts[i], left_contexts[j])
        for i, j in pairwise(left_order)
    ]
    for left_length, start, stop in iter_lcp_intervals(left_lcp):
        members = [
            i
            for i in left_order[start:stop]
            if left_length + len(right_contexts[i]) >= min_bytes
        ]
        members.sort(key=right_rank.__getitem__)
        for i, j in pairwise(members):
            if (i, j) not in right_lcp:
                right_lcp[i, j] = common_prefix_length(
                    right_contexts[i], right_contexts[j]
                )
        lcp = [left_length + right_lcp[pair] for pair in pairwise(members)]
        # Mark each snippet start with a unique sentinel that cannot equal any byte.
        preceding_bytes = [
            left_contexts[i][left_length] if left_length < anchor_offsets[i] else ~i
            for i in members
        ]
        change_counts = list(
            accumulate((a != b for a, b in pairwise(preceding_bytes)), initial=0)
        )
        repeats = [
            (length, low, high)
            for length, low, high in iter_lcp_intervals(lcp)
            if length >= min_bytes and change_counts[low] < change_counts[high - 1]
        ]
        if repeats:
            yield RepeatFamily(left_length, members, repeats)
