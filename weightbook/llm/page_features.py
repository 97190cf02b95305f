"""Extract features for each leaf block from its ancestors, page position and text."""

from collections import Counter
from collections.abc import Callable, Iterable
from itertools import accumulate
from typing import NamedTuple

from weightbook.llm.page_blocks import CONTAINER_TAGS, CONTENT, Block, Element, Page
from weightbook.llm.page_wording import (
    HEADINGS,
    classify_by_heading,
    classify_by_phrase,
)

# Approximate lengths of a sentence and a paragraph.
_SENTENCE_CHARS = 60
_PARAGRAPH_CHARS = 200


class _Setting(NamedTuple):
    """An element's own and inherited features and roles, and nearest container and content node."""

    features: tuple[str, ...] = ()
    roles: frozenset[str] = frozenset()
    container: Element | None = None
    content: Element | None = None

    @property
    def is_plain(self) -> bool:
        return self.roles <= {CONTENT}

    @property
    def is_in_article(self) -> bool:
        return "in:article" in self.features

    def within(self, role: str, feature: str) -> "_Setting":
        return self._replace(
            features=(*self.features, feature), roles=self.roles | {role}
        )


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block.

    The story is the article or container enclosing the headline or, if there is no headline, the
    most prose. The body is the container of the first sentence after the headline, which may be
    outside the story.
    """
    blocks = page.blocks
    contexts = _compute_block_contexts(page)
    if not blocks:
        return []
    for i, role in enumerate(classify_by_heading(blocks)):
        if role:
            contexts[i] = contexts[i].within(role, "stock heading")
    phrase_flags = [bool(classify_by_phrase(block)) for block in blocks]
    prose_chars = Counter()
    for block, ctx, has_phrase in zip(blocks, contexts, phrase_flags):
        prose_chars[ctx.container] += (
            ctx.is_plain and not has_phrase
        ) * _count_non_link_chars(block)
    densest_index = max(
        range(len(blocks)), key=lambda i: _container_rank(contexts[i], prose_chars)
    )
    headline_index = _headline(blocks, contexts, prose_chars, densest_index)
    lead_ctx = contexts[densest_index if headline_index is None else headline_index]
    story = (
        lead_ctx.content
        if lead_ctx.content and lead_ctx.content.tag == "article"
        else lead_ctx.container
    )
    while "header" in story.roles:
        story = story.parent
    body_ctx = contexts[
        _find_first_sentence(blocks, contexts, headline_index) or densest_index
    ]
    default_region = (
        "outside"
        if any(ctx.content and ctx.is_plain for ctx in contexts)
        else "unknown"
    )
    is_link = [2 * block.link_chars > len(block.text) for block in blocks]
    count_link_blocks = _build_range_sum(is_link)
    block_inputs = zip(
        blocks,
        contexts,
        _classify_body_membership(page, body_ctx.container),
        phrase_flags,
    )

    features = []
    for i, (block, ctx, membership, has_phrase) in enumerate(block_inputs):
        text, container = block.text, ctx.container
        is_lead = ctx.content in (lead_ctx.content, body_ctx.content)
        region = (
            ("lead" if is_lead else f"other {ctx.content.tag}")
            if ctx.content
            else default_region
        )
        location = (
            "story" if container is story else "nested" if story.holds(i) else "apart"
        )
        if story.parent is None:
            location += " in the whole page"
        if not ctx.is_plain:
            location = membership = "part"
        side = (
            "none"
            if headline_index is None
            else (i > headline_index) - (i < headline_index)
        )
        in_densest = contexts[densest_index].container.holds(i)
        features.append(
            [
                *ctx.features,
                f"tag:{block.element.tag}",
                f"kind:{block.element.tag in HEADINGS},{location},{side}",
                f"region:{region},{location == 'part'}",
                f"region tag:{region == 'lead' and ctx.is_plain and ctx.content.tag}",
                f"side:{side}",
                f"place:{location},{side}",
                f"flow:{membership}",
                f"flow and side:{membership},{side}",
                f"flow in:{membership},{location},{region}",
                f"densest:{in_densest},{location},{region}",
                f"densest and flow:{in_densest},{membership}",
                f"links:{_bucket_into_thirds(block.link_chars, len(text))}",
                f"run of links:{is_link[i] and sum(is_link[max(i - 1, 0) : i + 2]) > 1}",
                f"links around:{_bucket_into_thirds(count_link_blocks(container), container.stop - container.first)},{location}",
                f"words:{min((text.count(' ') + 1).bit_length(), 7)}",
                f"sentence:{text[-1] in '.!?…。'}",
                f"stock phrase:{has_phrase and (region == 'lead', len(blocks) - i <= 3)}",
            ]
        )
    return features


def extract_marked_article(page: Page) -> list[str]:
    """Return the text of blocks that are marked up as content and have no boilerplate role."""
    pairs = zip(page.blocks, _compute_block_contexts(page))
    return [block.text for block, ctx in pairs if ctx.content and ctx.is_plain]


def _headline(
    blocks: list[Block],
    contexts: list[_Setting],
    prose_chars: Counter,
    densest_index: int,
) -> int | None:
    """Return the index of the top-ranked h1, falling back to an h2 that opens the main prose.

    Outside marked content, an h1 is skipped as the site title if it contains a link, or if it
    directly precedes one and a fallback h2 exists.
    """
    start = contexts[densest_index].container.first
    candidates = (
        i
        for i in (start - 1, start, densest_index - 2, densest_index - 1, densest_index)
        if i >= 0
    )
    candidates = (i for i in candidates if contexts[i].roles <= {CONTENT, "header"})
    h2_index = next((i for i in candidates if blocks[i].element.tag == "h2"), None)

    def is_site_title(i: int) -> bool:
        precedes_link = (
            i + 1 < len(blocks)
            and _count_non_link_chars(blocks[i + 1]) < blocks[i + 1].link_chars
        )
        return bool(blocks[i].link_chars) or precedes_link and h2_index is not None

    h1_indices = (
        i
        for i, (block, ctx) in enumerate(zip(blocks, contexts))
        if block.element.tag == "h1"
        and (ctx.content or ctx.is_plain and not is_site_title(i))
    )
    return max(
        h1_indices,
        key=lambda i: _container_rank(contexts[i], prose_chars),
        default=h2_index,
    )


def _find_first_sentence(
    blocks: list[Block], contexts: list[_Setting], headline_index: int | None
) -> int | None:
    following = range(
        len(blocks) if headline_index is None else headline_index + 1, len(blocks)
    )
    candidates = (i for i in following if contexts[i].is_plain)
    return next(
        (i for i in candidates if _count_non_link_chars(blocks[i]) >= _SENTENCE_CHARS),
        None,
    )


def _classify_body_membership(page: Page, body: Element) -> list[str]:
    """Label each block as inside the body, inside a matching sibling, or elsewhere.

    A matching sibling has the same parent, tag and class as the body or one of its ancestors.
    """
    labels = ["elsewhere"] * len(page.blocks)
    ancestors = {}
    ancestor = body
    while ancestor:
        ancestors[ancestor.parent, ancestor.tag, ancestor.class_name] = ancestor
        ancestor = ancestor.parent
    for node in page.elements:
        if (
            node is body
            or ancestors.get((node.parent, node.tag, node.class_name), node) is not node
        ):
            label = (
                "body"
                if node is body
                else "twin" if node.class_name else f"next {node.tag}"
            )
            labels[node.first : node.stop] = [label] * (node.stop - node.first)
    return labels


def _count_non_link_chars(block: Block) -> int:
    return len(block.text) - block.link_chars


def _container_rank(ctx: _Setting, prose_chars: Counter) -> tuple:
    in_article = bool(ctx.content) and ctx.roles <= {CONTENT, "header"}
    return in_article, ctx.is_plain, prose_chars[ctx.container]


def _bucket_into_thirds(count: int, total: int) -> int:
    return min(-(-3 * count // total), 3)


def _build_range_sum(block_values: Iterable[int]) -> Callable[[Element], int]:
    prefix_sums = list(accumulate(block_values, initial=0))
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.first]


def _find_content_wrappers(page: Page) -> set[Element]:
    """Find elements that wrap the main content despite having a boilerplate role.

    A wrapper contains an h1 and either most of the page's text or more prose than is found
    outside boilerplate elements.
    """
    count_chars = _build_range_sum(len(block.text) for block in page.blocks)
    count_h1_blocks = _build_range_sum(
        block.element.tag == "h1" for block in page.blocks
    )
    root, *descendants = page.elements
    non_boilerplate = {root}
    prose_chars = Counter()
    wrappers = set()
    for element in descendants:
        if element.parent in non_boilerplate and element.roles <= {CONTENT}:
            non_boilerplate.add(element)
    for block in page.blocks:
        prose_chars[block.element] += _count_non_link_chars(block)
    threshold = max(
        sum(prose_chars[element] for element in non_boilerplate), _PARAGRAPH_CHARS
    )
    for element in reversed(descendants):
        if element.roles - {CONTENT}:
            is_large = prose_chars[element] > threshold or count_chars(
                element
            ) > 0.7 * count_chars(root)
            if not (is_large and count_h1_blocks(element)):
                continue
            wrappers.add(element)
        prose_chars[element.parent] += prose_chars[element]
    return wrappers


def _is_teaser(page: Page, article: Element) -> bool:
    """Check whether an article has at most three blocks and starts with a link-only h3-h6."""
    if not 0 < article.stop - article.first <= 3:
        return False
    title = page.blocks[article.first]
    return title.element.tag in HEADINGS - {"h1", "h2"} and not _count_non_link_chars(
        title
    )


def _compute_block_contexts(page: Page) -> list[_Setting]:
    """Return each block's context. Content wrappers contribute no features or roles."""
    wrappers = _find_content_wrappers(page)
    contexts = {None: _Setting()}
    article_counts = Counter(
        element.parent for element in page.elements if element.tag == "article"
    )
    for element in page.elements:
        features, roles, container, content = contexts[element.parent]
        if element not in wrappers:
            own_features = [
                f"in:{element.tag}",
                *(f"role:{role}" for role in sorted(element.roles)),
            ]
            features += tuple(name for name in own_features if name not in features)
            roles |= element.roles
        if CONTENT in element.roles:
            content = element
        is_paragraph = (
            element.tag in ("div", "section") and element.stop - element.first < 2
        )
        if element.tag in CONTAINER_TAGS and (element.roles or not is_paragraph):
            container = element
        ctx = _Setting(features, roles, container, content)
        if element.tag == "article" and ctx.is_plain:
            is_reply = (
                article_counts[element.parent] > 1
                and contexts[element.parent].is_in_article
            )
            if is_reply or _is_teaser(page, element):
                ctx = ctx.within("sidebar", "listed article")
        contexts[element] = ctx
    return [contexts[block.element] for block in page.blocks]
