"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their size and
hash functions and are stored with one bit per language in each cell, so the AND of an n-gram's
cells is a bitmask of all languages that contain it. A text's hits are counted per language and
corrected for each filter's false positive rate, and the highest-scoring language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightbook.llm.frames import (
    annotate,
    collect_dense_array,
    map_batches,
    store,
    uniform,
)
from weightbook.llm.tokens import ODD_MULTIPLIER, iter_text_chunks

UNDETERMINED = "und"

NGRAM_ORDERS = (3, 4, 5)
CELL_BITS = 21
NUM_PROBES = 3

# Limits the size of the model sent to every task: eight languages take 2 MB.
MAX_LANGUAGES = 256

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_LAST_PLANE_WITH_LETTERS = 3


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters, most common language first. Bit j of ``cells[p]`` is for language 8p + j."""

    languages: list[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray
    letters: np.ndarray

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated fraction of n-grams per language and its n-gram count."""
        hits = np.zeros((len(texts), len(self.cells), 8))
        ngram_counts = np.zeros(len(texts))
        for ngrams, text_indices in _extract_letter_ngrams(texts, self.letters):
            probes = [_cell_index(ngrams, probe) for probe in range(NUM_PROBES)]
            ngram_counts += np.diff(
                np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
            for plane, cells in enumerate(self.cells):
                masks = np.bitwise_and.reduce([cells.take(probe) for probe in probes])
                histogram = np.bincount(
                    text_indices << 8 | masks, minlength=len(texts) << 8
                )
                hits[:, plane] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.fmax(ngram_counts, 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return (
            np.clip((hit_rates - fp_rates) / np.fmax(1 - fp_rates, 1e-9), 0, 1),
            ngram_counts,
        )


def fit_language_filters(
    docs: DataFrame,
    *,
    sample_per_language: int = 4_000,
    min_frequency: float = 2e-6,
    min_affinity: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageFilters:
    """Fit one Bloom filter per language on the rows that have a language label.

    A language with more than ``sample_per_language`` documents is downsampled by hash to about
    that many. An n-gram is added to a language's filter if its relative frequency there is at
    least ``min_frequency``, which bounds the filter's load, and at least ``min_affinity`` times
    its frequency in any other language, which excludes quotations from other languages.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).cast("string").alias("text"),
        uniform(id_col, text_col).alias("draw"),
    ).filter(F.col("lang").isNotNull())
    ranked_languages = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = ranked_languages.take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang_col} holds more than {MAX_LANGUAGES} languages")
    languages = [name for name, _ in doc_counts]
    letter_table = _build_letter_table()
    if not languages:
        return LanguageFilters(
            [], np.zeros((0, 0), np.uint8), np.zeros(0), letter_table
        )

    lang_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    fraction = F.get(
        F.lit([sample_per_language / count for _, count in doc_counts]), lang_index
    )
    sample = labelled.filter(F.col("draw") < fraction).select(
        lang_index.alias("language"), "text"
    )
    partial_counts = map_batches(
        sample,
        lambda batches: _count_ngrams(batches, letter_table),
        "language int, gram long, n long",
    )
    counts = store(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    cells = _build_filter_cells(
        _select_characteristic_ngrams(counts, min_frequency, min_affinity),
        len(languages),
    )
    fill_ratios = [np.mean(cells[j >> 3] >> (j & 7) & 1) for j in range(len(languages))]
    return LanguageFilters(
        languages, cells, np.array(fill_ratios) ** NUM_PROBES, letter_table
    )


def identify_language(
    docs: DataFrame,
    filters: LanguageFilters,
    *,
    min_score: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and a ``recognized`` flag.

    The score is the fraction of the text's n-grams found in the language's filter, corrected for
    false positives. A text is recognized if it scores at least ``min_score``. Ties go to the
    language with more training documents, then to the first by name. A text that is null or has no
    letters is ``und``, scores 0 and is not recognized. Filters with no languages also predict
    ``und``, but mark every text that contains a letter as recognized.

    Each row is scored independently and without truncation, including duplicates and rows with a
    null id. Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    labels = np.array([*filters.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> dict:
        scores, ngram_counts = filters.shares(texts)
        # The last column (und) is selected only if there are no n-grams or no languages.
        scores = np.column_stack(
            [np.where(ngram_counts[:, None] > 0, scores, -1), np.zeros(len(texts))]
        )
        top_score = scores.max(axis=1)
        return {
            "lang_pred": labels[scores.argmax(axis=1)],
            "score": top_score,
            "recognized": (ngram_counts > 0)
            & (top_score >= (min_score if filters.languages else 0)),
        }

    return annotate(
        docs, text_col, predict, "lang_pred string, score double, recognized boolean"
    )


def _build_letter_table() -> np.ndarray:
    """Build a lookup table mapping letters to lowercase code points and other characters to 0."""
    characters = map(chr, range((_LAST_PLANE_WITH_LETTERS + 1) << 16))
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else 0 for c in characters], np.uint32
    )


def _extract_letter_ngrams(
    texts: pa.Array, letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and text indices per order. A run of non-letters counts as one space."""
    padded = [f" {text} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    starts = np.cumsum(lengths) - lengths
    codes = letter_table.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.int32), mode="clip"
    )
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    keep[starts] = True
    text_indices = np.repeat(
        np.arange(len(padded)), np.add.reduceat(keep, starts, dtype=np.int64)
    )
    codes = codes[keep].astype(np.uint64)
    hashes = codes * ODD_MULTIPLIER
    for order in range(2, max(NGRAM_ORDERS) + 1):
        hashes = hashes[:-1] + codes[order - 1 :]
        hashes *= ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        if order in NGRAM_ORDERS:
            within_text = text_indices[: len(hashes)] == text_indices[order - 1 :]
            salted_hashes = (hashes[within_text] + np.uint64(order)) * ODD_MULTIPLIER
            yield salted_hashes.view(np.int64), text_indices[order - 1 :][within_text]


def _cell_index(ngrams: np.ndarray, probe: int) -> np.ndarray:
    return ngrams >> probe * CELL_BITS & (1 << CELL_BITS) - 1


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], letter_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_indices = batch["language"].to_numpy()
        for lang_index in np.unique(lang_indices):
            for _, texts in iter_text_chunks(
                batch["text"].filter(lang_indices == lang_index), 1 << 21
            ):
                for ngrams, _ in _extract_letter_ngrams(texts, letter_table):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "language": np.full(len(counts), lang_index),
                            "gram": unique_ngrams,
                            "n": counts,
                        }
                    )


def _select_characteristic_ngrams(
    counts: DataFrame, min_frequency: float, min_affinity: float
) -> DataFrame:
    totals = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    frequency = F.col("n") / F.col("total")
    return (
        counts.join(totals, "language")
        .filter(frequency >= min_frequency)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency >= F.col("highest") * min_affinity)
    )


def _build_filter_cells(ngrams: DataFrame, n_languages: int) -> np.ndarray:
    n_cells = 1 << CELL_BITS
    n_planes = -(-n_languages // 8)
    probes = [
        F.shiftright("gram", i * CELL_BITS).bitwiseAND(n_cells - 1)
        for i in range(NUM_PROBES)
    ]
    cells = (
        ngrams.select("language", F.explode(F.array(*probes)).alias("cell"))
        .groupBy(F.shiftright("language", 3) * n_cells + F.col("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1, language % 8)")))
    )
    return collect_dense_array(cells, n_planes * n_cells, np.uint8).reshape(
        n_planes, n_cells
    )
