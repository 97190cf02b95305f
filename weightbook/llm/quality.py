"""Quality filtering by the likelihood ratio of hashed n-grams (based on Xie et al., 2023).

Two multinomials over the same hash buckets model a trusted target and the raw corpus. A text's
score is the mean log ratio of its n-grams: near or above zero if it resembles the target, and
strongly negative if its n-grams are rare there. Two heuristic filters run alongside the model.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.llm.frames import annotate, collect_dense_array, map_batches
from weightbook.llm.tokens import (
    ODD_MULTIPLIER,
    WORD_AND_PUNCT_CLASSES,
    Tokens,
    hash_ngrams,
    segment_sums,
    iter_text_chunks,
    tokenize,
)

BUCKET_BITS = 17
NGRAM_ORDERS = (1, 2)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


def fit_log_ratios(
    raw_docs: DataFrame,
    trusted_docs: DataFrame,
    *,
    smoothing: float = 4.0,
    text_col: str = "text",
) -> np.ndarray:
    """Return each bucket's log probability ratio between all trusted and all raw documents.

    ``smoothing`` is added to each trusted count and, proportionally, to each raw count, so that
    unseen buckets score near zero. If either DataFrame has no words, every bucket scores 0.
    """
    trusted_counts = _bucket_counts(trusted_docs, text_col)
    raw_counts = _bucket_counts(raw_docs, text_col)
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(len(trusted_counts))
    return np.log(
        (trusted_counts + smoothing)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + smoothing)
    )


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    min_log_ratio: float = -0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics and the ``base_failed`` and ``kept`` flags to each document.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an eight-word window that repeats within the text.
    - ``log_ratio``: the mean log likelihood ratio of the text's n-grams, in nats.

    A text fails the base rules if it is too short or too repetitive. Otherwise it is kept when
    ``log_ratio >= min_log_ratio``. Null or empty text gets 0 for every metric and fails.

    Each row is scored independently and without truncation, including duplicates and rows with no
    ID. Output columns overwrite input columns of the same name. Empty input gives an empty result.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        return _compute_basic_metrics(tokenize(texts)) | {
            "log_ratio": _mean_log_ratio(texts, log_ratios)
        }

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return annotate(docs, text_col, compute_metrics, _METRICS_SCHEMA).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


def _hash_ngrams_to_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket IDs and text boundaries for each n-gram order, including punctuation tokens."""
    tokens = tokenize(texts, WORD_AND_PUNCT_CLASSES)
    token_hashes = tokens.hashes()
    for order in NGRAM_ORDERS:
        ngram_hashes, starts = hash_ngrams(token_hashes, tokens.bounds, order)
        buckets = (ngram_hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        yield buckets, np.searchsorted(starts, tokens.bounds)


def _bucket_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, chunk in iter_text_chunks(batch[0]):
                for buckets, _ in _hash_ngrams_to_buckets(chunk):
                    counts += np.bincount(buckets, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    texts = docs.select(F.col(text_col).cast("string"))
    partial_counts = map_batches(texts, count_partition, "bucket long, n long")
    return collect_dense_array(
        partial_counts.groupBy("bucket").sum("n"), 1 << BUCKET_BITS, np.int64
    )


def _mean_log_ratio(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    total = np.zeros(len(texts))
    count = np.zeros(len(texts))
    for buckets, bounds in _hash_ngrams_to_buckets(texts):
        total += segment_sums(log_ratios[buckets], bounds, np.float64)
        count += np.diff(bounds)
    return total / np.fmax(count, 1)


def _compute_basic_metrics(words: Tokens) -> dict:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets))

    continuation_bytes = count_per_text(np.frombuffer(words.data, np.uint8) >> 6 == 2)
    offsets = words.offsets.tolist()
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": count_per_text(
            np.frombuffer(words.data.translate(_IS_SYMBOL), bool)
        ),
        "n_dup_lines": [
            _count_duplicate_lines(words.data[a:b])
            for a, b in zip(offsets, offsets[1:])
        ],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Tokens) -> np.ndarray:
    hashes, starts = hash_ngrams(words.hashes(), words.bounds, REPEAT_WINDOW)
    hashes += words.owners[starts].view(np.uint64) * ODD_MULTIPLIER
    sorted_hashes = np.sort(hashes)
    dup_hashes = np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    covered = np.zeros(len(words.starts), bool)
    if len(dup_hashes):
        dup_starts = starts[
            dup_hashes.take(np.searchsorted(dup_hashes, hashes), mode="clip") == hashes
        ]
        for offset in range(REPEAT_WINDOW):
            covered[dup_starts + offset] = True
    return segment_sums(covered, words.bounds)
