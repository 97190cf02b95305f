"""Identify boilerplate sections by common phrases when the markup does not indicate a role."""

import re
from collections.abc import Iterator

from weightbook.llm.page_blocks import Block

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Phrases commonly found in a section or its heading, keyed by role.
BOILERPLATE_PHRASES = {
    "footer": ("©", "(c)", "copyright", "all rights reserved", "powered by"),
    "notice": ("cookies", "privacy policy", "enable javascript"),
    "advert": ("advertisement", "sponsored", "anzeige", "publicidad", "publicité"),
    "form": ("subscribe", "newsletter", "sign up", "log in"),
    "sidebar": (
        "related posts",
        "related articles",
        "related stories",
        "recent posts",
        "read next",
        "most read",
        "also like",
        "share this",
        "follow us",
    ),
    "comments": (
        "comments",
        "replies",
        "leave a comment",
        "leave a reply",
        "kommentare",
        "comentarios",
        "commentaires",
    ),
}

_PHRASE_ROLES = {
    phrase: role for role, phrases in BOILERPLATE_PHRASES.items() for phrase in phrases
}
_PHRASE_PATTERN = re.compile(
    rf"(?<!\w)(?:{'|'.join(map(re.escape, _PHRASE_ROLES))})(?![^\W\d])"
)

# Above these lengths, a matching block or heading is more likely to be content about the topic.
_SHORT_BLOCK_CHARS = 300
_SHORT_HEADING_CHARS = 20


def classify_by_phrase(block: Block) -> str | None:
    """Return the role of the first boilerplate phrase in a short block, or None."""
    match = len(block.text) <= _SHORT_BLOCK_CHARS and _PHRASE_PATTERN.search(
        block.text.lower()
    )
    return _PHRASE_ROLES[match[0]] if match else None


def classify_by_heading(blocks: list[Block]) -> Iterator[str | None]:
    """Yield the role each block inherits from a section heading such as "3 comments", or None.

    A section ends with the heading's parent element or at the next heading of equal or higher rank.
    """
    role, heading = None, None
    for i, block in enumerate(blocks):
        tag = block.element.tag
        if role and (
            not heading.parent.holds(i) or tag in HEADINGS and tag <= heading.tag
        ):
            role = None
        can_start_section = (
            tag in HEADINGS and tag != "h1" and len(block.text) <= _SHORT_HEADING_CHARS
        )
        if can_start_section and not role:
            role = classify_by_phrase(block)
            heading = block.element
        yield role
