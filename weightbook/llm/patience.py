"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

IndexPair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[IndexPair]:
    """Return ``(text, template)`` index pairs of matching words, increasing in both indices.

    Words that occur exactly once on each side are candidates, and their longest increasing
    subsequence anchors the alignment. The gaps between anchors are aligned in the same way, since
    a word that is common overall is often unique in a gap. Matching words adjacent to an aligned
    pair are included even if they are not unique.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, tmpl_lo, tmpl_hi = gaps.pop()
        while (
            0 < text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and text[text_lo] == template[tmpl_lo]
        ):
            pairs.append((text_lo, tmpl_lo))
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
        while (
            text_lo < text_hi < len(text)
            and tmpl_lo < tmpl_hi
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            pairs.append((text_hi, tmpl_hi))
        text_positions, tmpl_positions = _unique_word_positions(
            text, text_lo, text_hi
        ), _unique_word_positions(template, tmpl_lo, tmpl_hi)
        candidates = [
            (i, tmpl_positions[word])
            for word, i in text_positions.items()
            if word in tmpl_positions
        ]
        anchors = longest_increasing_subsequence(candidates)
        if anchors:
            pairs += anchors
            boundaries = [(text_lo - 1, tmpl_lo - 1), *anchors, (text_hi, tmpl_hi)]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:])
                if next_i > i + 1 and next_j > j + 1
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: list[IndexPair]) -> list[IndexPair]:
    """Return a longest subsequence with increasing second indices, using patience sorting."""
    tails: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(tails, pair[1])
        tails[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest, node = [], chains[-1] if chains else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in ``[start, stop)`` to its position, in order."""
    positions = {}
    for pos in range(start, stop):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}
