"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks, each labelled as main text or boilerplate. A block's features
come from its ancestors and text, and transition scores bias ambiguous blocks towards the labels
of their neighbours.
"""

from collections.abc import Iterator
from itertools import chain, compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weightbook.llm.crf import SEQUENCE_SCHEMA, LinearChainCRF, fit_crf
from weightbook.llm.frames import annotate, bounded_sample, flat_map, tuples
from weightbook.llm.page_blocks import Page
from weightbook.llm.page_features import extract_block_features

BOILERPLATE, MAIN = range(2)

_N_FEATURES = 1 << 16


def fit_text_extractor(
    labelled_pages: DataFrame, *, max_pages: int = 2_000, max_blocks: int = 400
) -> LinearChainCRF:
    """Train a CRF on ``html`` and ``main_blocks``, the texts of each page's main blocks in order.

    Samples up to ``max_pages`` pages, then skips those with more than ``max_blocks`` blocks.
    """

    def build_sequences(batch: pa.RecordBatch) -> Iterator[tuple]:
        for html, main_blocks in tuples(batch):
            page = Page(html or "")
            expected_texts = list(reversed(main_blocks or ()))
            if 0 < len(page.blocks) <= max_blocks:
                labels = []
                for block in page.blocks:
                    labels.append(
                        MAIN if expected_texts[-1:] == [block.text] else BOILERPLATE
                    )
                    if labels[-1] == MAIN:
                        expected_texts.pop()
                yield _hash_features(page), labels

    sample = bounded_sample(labelled_pages.select("html", "main_blocks"), max_pages)
    examples = flat_map(sample, build_sequences, SEQUENCE_SCHEMA)
    return fit_crf(examples, _N_FEATURES, 2, l2=2.0, steps=120)


def extract_main_text(
    pages: DataFrame, extractor: LinearChainCRF, html_col: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and the block counts ``n_blocks`` and ``n_main_blocks``.

    Character references are decoded, whitespace is collapsed, and main blocks are joined in page
    order with a single space. Null, empty or all-boilerplate pages produce an empty string.

    Each row is processed independently and without truncation, including duplicates and rows with
    no id. Existing columns with the output names are overwritten, and empty input produces an
    empty result.
    """

    def extract(chunk: pa.Array) -> dict:
        parsed_pages = [Page(html) for html in chunk.to_pylist()]
        features = [
            feature_ids for page in parsed_pages for feature_ids in _hash_features(page)
        ]
        feature_counts = np.array([len(feature_ids) for feature_ids in features], int)
        weights = extractor.weights[np.fromiter(chain.from_iterable(features), int)]
        bounds = np.cumsum([0, *(len(page.blocks) for page in parsed_pages)])
        labels = extractor.decode(
            np.add.reduceat(weights, np.cumsum(feature_counts) - feature_counts), bounds
        )
        main_texts = [
            list(compress((block.text for block in page.blocks), page_labels == MAIN))
            for page, page_labels in zip(parsed_pages, np.split(labels, bounds[1:-1]))
        ]
        return {
            "text": [" ".join(texts) for texts in main_texts],
            "n_blocks": np.diff(bounds),
            "n_main_blocks": [len(texts) for texts in main_texts],
        }

    return annotate(
        pages, html_col, extract, "text string, n_blocks long, n_main_blocks long"
    )


def _hash_features(page: Page) -> list[list[int]]:
    return [
        [crc32(name.encode()) % _N_FEATURES for name in block_features]
        for block_features in extract_block_features(page)
    ]
