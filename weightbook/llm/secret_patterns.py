"""Regex patterns for secret detection."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class SecretPattern(NamedTuple):
    """A regex whose last group captures a secret, which needs at least ``min_length`` characters."""

    expression: str
    min_length: int


# Findings with the same start offset are reported in this order.
PATTERNS = {
    "assign": SecretPattern(
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": SecretPattern(r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": SecretPattern(r"([0-9a-f]{32,})", 32),
}


def find_pattern_spans(text: str, kind: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, match_start)`` for the leftmost non-overlapping secrets of ``kind``."""
    regex, min_length = PATTERNS[kind]
    for match in re.finditer(regex, text, re.ASCII):
        start, end = match.span(match.lastindex)
        if end - start >= min_length:
            yield start, end, match.start()
