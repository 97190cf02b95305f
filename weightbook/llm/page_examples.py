"""Generate labeled training pages for the text extractor from an unlabeled crawl.

Pages with explicit article markup are labeled from that markup. To cover other layouts, each
page's text is also used to fill synthetic pages with known labels, whose sections are identified
by semantic tags, by class names, or only by their structure and boilerplate phrases.
"""

import random
from collections.abc import Iterator
from html import escape
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.llm.frames import bounded_sample, flat_map, store, tuples
from weightbook.llm.page_blocks import CONTENT, ROLE_WORDS, Page
from weightbook.llm.page_features import extract_marked_article
from weightbook.llm.page_wording import BOILERPLATE_PHRASES

_SEMANTIC_TAGS = {
    CONTENT: ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}
_NON_SEMANTIC_NAMES = (*[""] * 20, *(f"c{i}" for i in range(60)))
_WRAPPERS = (
    *["{}{}{}"] * 3,
    "<div>{}{}{}</div>",
    "{}<main>{}</main>{}",
    '<div id="content">{}{}{}</div>',
    "<table><tr><td>{}</td><td>{}</td><td>{}</td></tr></table>",
)
_ARTICLE_BLOCKS = (
    *["<p>{}</p>"] * 12,
    "<p>{}<hr>",
    "{}<hr>",
    "<h2>{}</h2>",
    "<h3>{}</h3>",
    "<div>{}</div>",
    "<pre>{}</pre>",
    "<blockquote><p>{}</p></blockquote>",
    "<section><p>{}</p></section>",
    "<ul><li>{}</li></ul>",
    "<ol><li>{}</li></ol>",
    "<table><tr><td>{}</td></tr></table>",
    "<figure><figcaption>{}</figcaption></figure>",
)


def generate_labeled_pages(
    pages: DataFrame,
    size: int = 2_000,
    max_chars: int = 200_000,
    html_col: str = "html",
) -> DataFrame:
    """Return about ``size`` training rows with ``html`` and ``main_blocks`` columns.

    Rows are generated from about ``size // 4`` sampled pages of at most ``max_chars`` characters.
    """
    html = F.col(html_col).cast("string")
    sample = bounded_sample(
        pages.filter(F.length(html) <= max_chars).select(html), size // 4
    )
    sample = store(sample.withColumn("_number", F.monotonically_increasing_id()))
    n_variants = size // max(sample.count(), 1) - 1

    def generate_examples(batch: pa.RecordBatch) -> Iterator[tuple]:
        for markup, seed in tuples(batch):
            page, rng = Page(markup), random.Random(seed)
            if article := extract_marked_article(page):
                yield markup, article
            words = " ".join(
                article or [block.text for block in page.blocks]
            ).split() or ["text"]
            yield from (SyntheticPage(words, rng).compose() for _ in range(n_variants))

    return store(
        flat_map(sample, generate_examples, "html string, main_blocks array<string>")
    )


class SyntheticPage:
    """A randomly generated page filled with the given words."""

    def __init__(self, words: list[str], rng: random.Random) -> None:
        self._words, self._chance = words, rng
        self._style = rng.choice(["tags", "tags", "names", "names", "mixed", "bare"])
        self._main_blocks: list[str] = []

    def compose(self) -> tuple[str, list[str]]:
        """Return the page's HTML and the text of its main content blocks."""
        if self._chance.random() < 0.03:
            return (
                self._chance.choice(["{}", "<p>{}"]).format(self._main(1, 90)),
                self._main_blocks,
            )
        top, headline = (
            self._some("notice", "header", "menu", "advert"),
            self._headline(),
        )
        if headline.startswith("<h1>") and self._chance.random() < 0.15:
            top, headline = f"{top}<div>{headline}</div>", ""
        columns = [
            self._some("sidebar"),
            self._article(headline) + self._some("comments"),
        ]
        columns.append(self._some("sidebar", "form"))
        middle = self._chance.choice(_WRAPPERS).format(*columns)
        bottom = self._some("advert", "footer", "footer", "notice")
        if middle.startswith("<table>"):
            top, bottom = (f"<table><tr><td>{part}</table>" for part in (top, bottom))
        return f"<html><body>{top}{middle}{bottom}</body></html>", self._main_blocks

    def _headline(self) -> str:
        if not (tag := self._chance.choice([*["h1"] * 8, "h2", None])):
            return ""
        heading = f"<{tag}>{self._main(1, 14)}</{tag}>"
        if self._style == "tags" and self._chance.random() < 0.25:
            return f"<header>{heading}<p>{self._text(2, 6)}</p></header>"
        return heading

    def _article(self, headline: str) -> str:
        rng, parts = self._chance, [headline]
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 12])):
            template = rng.choice(_ARTICLE_BLOCKS)
            parts.append(template.format(self._main(1, rng.choice([6, 90, 90]))))
            if rng.random() < 0.12:
                boilerplate_role = rng.choice(["advert", "sidebar", "form", "notice"])
                parts.append(self._part(boilerplate_role, True))
        if rng.random() < 0.3:
            parts.append(self._part(rng.choice(["footer", "comments", "menu"]), True))
        elif rng.random() < 0.25:
            parts.append(self._unnamed_appendix())
        if rng.random() < 0.25:
            body = "".join(parts[1:])
            parts[1:] = [
                rng.choice([f"<div>{body}</div>", self._wrap(CONTENT, body, False)])
            ]
        elif rng.random() < 0.2:
            parts[1:] = [
                f"<section>{''.join(chunk)}</section>"
                for chunk in batched(parts[1:], 3)
            ]
        elif rng.random() < 0.2:
            parts = [
                f'<div class="k">{"".join(chunk)}</div>' for chunk in batched(parts, 3)
            ]
        if rng.random() < 0.12:
            return "".join(parts)
        return self._wrap(CONTENT, "".join(parts), False)

    def _unnamed_appendix(self) -> str:
        """Generate in-article comments or related links with no identifying class name."""
        rng, text = self._chance, self._text
        repeats = range(rng.randint(2, 4))
        links = "".join(f'<li><a href="/">{text(1, 8)}</a></li>' for _ in repeats)
        comments = "".join(
            f"<div><b>{text(1, 2)}</b><p>{text(3, 90)}</p></div>" for _ in repeats
        )
        layouts = [
            f"<h3>{self._phrase('sidebar')}</h3><ul>{links}</ul>",
            f"<h2>{self._phrase('comments')}</h2>{comments}",
        ]
        if self._style == "tags":
            layouts.append(comments.replace("div>", "article>"))
        tag = rng.choice(["div", "section"])
        return f"<{tag}>{rng.choice(layouts)}</{tag}>"

    def _some(self, *roles: str) -> str:
        return "".join(
            self._part(role, False) for role in roles if self._chance.random() < 0.55
        )

    def _part(self, role: str, in_article: bool) -> str:
        rng, text = self._chance, self._text
        repeats = range(rng.randint(1, 5))
        items = "".join(f'<li><a href="/">{text(1, 4)}</a></li>' for _ in repeats)
        links = f"<ul>{items}</ul>"
        plain = [text(3, 40), f"<p>{text(3, 60)}</p>"]
        phrase = self._phrase(role) if role in BOILERPLATE_PHRASES else ""
        title = rng.choice([phrase, text(1, 3)])
        phrase_text = f"{phrase} {text(2, 20)}"
        teaser_template = '<article><h3><a href="/">{}</a></h3><p>{}</p></article>'
        teasers = "".join(
            teaser_template.format(text(2, 8), text(5, 30)) for _ in repeats
        )
        comment_bodies = (
            "<p>{1}</p>",
            '<a href="/">{}</a><p>{}</p>',
            '{}<p>{}</p><a href="/">Reply</a>',
        )
        comment_template = f"<div>{rng.choice(comment_bodies)}</div>"
        comments = "".join(
            comment_template.format(text(1, 3), text(3, 90)) for _ in repeats
        )
        layouts = {
            "menu": [
                links,
                " | ".join(f'<a href="/">{text(1, 2)}</a>' for _ in repeats),
            ],
            "header": [
                text(1, 8),
                f'<h1><a href="/">{text(1, 3)}</a></h1><p>{text(2, 12)}</p>',
            ],
            "footer": [phrase_text, f"{links}<p>{phrase_text}</p>", *plain],
            "sidebar": [
                f"<h3>{title}</h3>{links}",
                f"<h2>{title}</h2>{teasers}",
                *plain,
            ],
            "notice": [f"{plain[1]}<button>{text(1, 2)}</button>", phrase_text, *plain],
            "advert": [f'<a href="/">{text(3, 15)}</a>', phrase_text, *plain],
            "form": [
                f"{intro}<label>{text(1, 5)}</label><button>OK</button>"
                for intro in ("", *plain)
            ],
            "comments": [
                comments,
                *(f"<h{n}>{title}</h{n}>{comments}" for n in (2, 3)),
            ],
        }
        layouts["sidebar"].append(f"<h3>{title}</h3>{plain[1]}{links}")
        if role == "footer" and not in_article and rng.random() < 0.15:
            return f"<hr><p>{phrase_text}</p>"
        return self._wrap(role, rng.choice(layouts[role]), in_article)

    def _wrap(self, role: str, inner_html: str, force_role: bool) -> str:
        rng = self._chance
        style = (
            rng.choice(["tags", "names", "bare"])
            if self._style == "mixed"
            else self._style
        )
        if style == "tags" and role in _SEMANTIC_TAGS:
            tag = rng.choice(_SEMANTIC_TAGS[role])
            return f"<{tag}>{inner_html}</{tag}>"
        tag = rng.choice(["div", "div", "div", "section"])
        classes = (
            _NON_SEMANTIC_NAMES
            if style == "bare" and not force_role
            else ROLE_WORDS[role]
        )
        return f'<{tag} class="{rng.choice(classes)}">{inner_html}</{tag}>'

    def _phrase(self, role: str) -> str:
        return self._chance.choice(BOILERPLATE_PHRASES[role]).capitalize()

    def _draw(self, min_words: int, max_words: int) -> list[str]:
        start = self._chance.randrange(len(self._words))
        count = self._chance.randint(min_words, max_words)
        words = [self._words[(start + i) % len(self._words)] for i in range(count)]
        if max_words > 15 and self._chance.random() < 0.8:
            words[-1] += "."
        return words

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self._draw(min_words, max_words)))

    def _main(self, min_words: int, max_words: int) -> str:
        words = self._draw(min_words, max_words)
        # Real articles can also contain boilerplate phrases such as "cookies" or "copyright".
        if len(words) > 5 and self._chance.random() < 0.03:
            words[:1] = self._phrase(
                self._chance.choice(list(BOILERPLATE_PHRASES))
            ).split()
        self._main_blocks.append(" ".join(words))
        html_words = list(map(escape, words))
        if self._chance.random() < 0.25:
            link_index = self._chance.randrange(len(words))
            html_words[link_index] = f'<a href="/">{html_words[link_index]}</a>'
        return " ".join(html_words)
