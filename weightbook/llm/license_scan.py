"""License notice detection by patience alignment against templates.

Each occurrence of a template's seed word in a text defines a candidate window of about the
template's length. The window is aligned with the template, and coverage is the fraction of template
words that were matched. A template has more seeds than the number of words a notice may omit, so
detection tolerates rewrapping, comment markers, and edits to any word except the keywords that
distinguish related licenses.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.llm.frames import annotate
from weightbook.llm.license_templates import CATEGORIES, Template, standard_templates
from weightbook.llm.patience import align
from weightbook.llm.tokens import tokenize_normalized

_NOTICE_SCHEMA = "struct<license: string, category: string, coverage: double, start: long, end: long>"
_PREFILTER_BITS = 18


class _CompiledTemplate(NamedTuple):
    template: Template
    words: list[int]
    vocabulary: frozenset[int]
    keys: frozenset[int]
    needed: int
    seeds: list[int]


class _Match(NamedTuple):
    aligned: int
    coverage: float
    first: int
    last: int
    template: Template


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    min_coverage: float = 0.75,
    text_col: str = "text",
) -> DataFrame:
    """Add all ``notices`` in text order, and the most restrictive ``license`` and its ``category``.

    Each notice has a license, category, coverage, and start and end offsets in code points.
    Overlapping matches are resolved by most aligned words, then highest coverage, then template
    order. Among equally restrictive notices, the first determines the document's license. A text
    with no notices, including a null or empty one, gets a null license and category.

    Each row is scanned independently and without truncation, including duplicates and rows with a
    null id. Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    templates = standard_templates() if templates is None else templates
    compiled_templates = [
        _compile_template(template, min_coverage) for template in templates
    ]
    seed_lookup: dict[int, list[tuple[int, int]]] = {}
    for template_index, compiled in enumerate(compiled_templates):
        for position in compiled.seeds:
            seed_lookup.setdefault(compiled.words[position], []).append(
                (template_index, position)
            )
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[[seed >> 64 - _PREFILTER_BITS for seed in seed_lookup]] = True

    def scan(texts: pa.Array) -> dict:
        tokens = tokenize_normalized(texts)
        hashes = tokens.hashes()
        matches = [[] for _ in range(len(texts))]
        hits = np.flatnonzero(
            prefilter[(hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)]
        )
        text_indices = np.searchsorted(tokens.bounds, hits, "right") - 1
        windows = {
            (text_index, template_index, hit - position)
            for hit, text_index, word in zip(
                hits.tolist(), text_indices.tolist(), hashes[hits].tolist()
            )
            for template_index, position in seed_lookup.get(word, ())
        }
        for text_index, template_index, offset in sorted(windows):
            start, stop = tokens.bounds[text_index : text_index + 2].tolist()
            matches[text_index] += _align_template(
                hashes[start:stop], offset - start, compiled_templates[template_index]
            )

        def build_notices(text_index: int) -> list[tuple]:
            selected = _remove_overlaps(matches[text_index], tokens.counts[text_index])
            spans = tokens.bounds[text_index] + np.array(
                [(match.first, match.last) for match in selected]
            )
            starts = tokens.char_offsets(text_index, tokens.starts[spans[:, 0]])
            ends = tokens.char_offsets(text_index, tokens.ends[spans[:, 1]])
            return [
                (
                    match.template.license,
                    match.template.category,
                    match.coverage,
                    start,
                    end,
                )
                for match, start, end in zip(selected, starts, ends)
            ]

        return {
            "notices": [
                build_notices(i) if text_matches else []
                for i, text_matches in enumerate(matches)
            ]
        }

    categories = F.lit(list(CATEGORIES))
    ranks = F.transform(
        "notices", lambda notice: F.array_position(categories, notice.category)
    )
    strictest = F.get(
        "notices", (F.array_position(ranks, F.array_max(ranks)) - 1).cast("int")
    )
    return annotate(
        docs, text_col, scan, f"notices array<{_NOTICE_SCHEMA}>"
    ).withColumns({"license": strictest["license"], "category": strictest["category"]})


def _compile_template(template: Template, min_coverage: float) -> _CompiledTemplate:
    """Hash a template's words. Seeds are the positions of the longest, which tend to be rarest."""
    tokens = tokenize_normalized(pa.array([template.text]))
    words = tokens.hashes().tolist()
    keywords = frozenset(
        tokenize_normalized(pa.array([template.key_words])).hashes().tolist()
    )
    if not words or not keywords <= set(words) or template.category not in CATEGORIES:
        raise ValueError(
            f"{template.license} needs a known category and key words from its text"
        )
    n_words = len(words)
    min_aligned = 1 + sum(
        n_aligned / n_words < min_coverage for n_aligned in range(1, n_words + 1)
    )
    seeds = np.argsort(tokens.starts - tokens.ends, kind="stable")[
        : n_words - min_aligned + 1
    ]
    return _CompiledTemplate(
        template, words, frozenset(words), keywords, min_aligned, seeds.tolist()
    )


def _align_template(
    words: np.ndarray, offset: int, compiled: _CompiledTemplate
) -> Iterator[_Match]:
    """Yield matches at ``offset`` from a template-sized window, then one padded for insertions.

    The unpadded window keeps a notice's words unique when the notice is repeated back to back.
    """
    template_length = len(compiled.words)
    for padding in (0, template_length // 4 + 2):
        window_start = max(offset - padding, 0)
        window = words[window_start : offset + template_length + padding].tolist()
        shared_words = [word for word in window if word in compiled.vocabulary]
        if len(shared_words) < compiled.needed or not compiled.keys.issubset(
            shared_words
        ):
            continue
        pairs = align(window, compiled.words)
        if len(pairs) >= compiled.needed and compiled.keys <= {
            window[i] for i, _ in pairs
        }:
            start = window_start + pairs[0][0]
            end = window_start + pairs[-1][0]
            yield _Match(
                len(pairs), len(pairs) / template_length, start, end, compiled.template
            )
        if len(pairs) == template_length:
            return


def _remove_overlaps(matches: list[_Match], n_words: int) -> list[_Match]:
    covered, selected = np.zeros(n_words, bool), []
    for match in sorted(matches, key=lambda match: (-match.aligned, -match.coverage)):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
