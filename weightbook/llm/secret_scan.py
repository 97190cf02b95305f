"""Detect credentials with regex patterns and a linear-chain conditional random field (CRF).

Each token of each line gets a BIO tag: beginning of, inside, or outside a secret. The features are
the token's shape, the neighbouring words and shapes, and how code-like the document is.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.llm.crf import SEQUENCE_SCHEMA, LinearChainCRF, fit_crf
from weightbook.llm.frames import annotate, bounded_sample, flat_map
from weightbook.llm.secret_patterns import PATTERNS, find_pattern_spans
from weightbook.llm.tokens import ODD_MULTIPLIER, Tokens, segment_sums, tokenize

OUTSIDE, BEGIN, INSIDE = range(3)
TAGGED_KIND = "tagged"

_N_TEMPLATES = 11
_TEMPLATE_BITS = 14

_LOWER, _UPPER, _DIGIT, _JOINER, _WIDE, _MARK, _NOT_HEX = (1 << bit for bit in range(7))
_CHARACTER_FLAGS = {
    string.ascii_lowercase: _LOWER,
    string.ascii_uppercase: _UPPER,
    string.digits: _DIGIT,
    "+-/_": _JOINER,
    "!\"#$%&'()*,.:;<=>?@[\\]^`{|}~": _MARK,
    string.ascii_lowercase[6:] + string.ascii_uppercase[6:]: _NOT_HEX,
}
_FLAGS = bytes(
    sum(flag for chars, flag in _CHARACTER_FLAGS.items() if chr(byte) in chars)
    for byte in range(128)
) + bytes([_WIDE] * 128)

# Tokenize quotes separately from other punctuation so a quoted secret can end in ``=`` padding.
_TOKEN_CLASSES = bytes(
    3 if chr(byte) in "\"'`" else 2 if flags & _MARK else 1 if flags else 0
    for byte, flags in enumerate(_FLAGS)
)
_LENGTH_CLASS = np.digitize(np.arange(33), (4, 8, 12, 16, 20, 24, 32)).astype(np.uint64)

# These letters make up over half of most words, but only a seventh of a random key. Non-ASCII
# bytes also count as common, since keys are ASCII.
_IS_COMMON_LETTER = bytes(byte in b"aeilnorst" or byte > 127 for byte in range(256))


def fit_secret_tagger(
    labelled: DataFrame, *, max_examples: int = 2_000, max_chars: int = 2_000
) -> LinearChainCRF:
    """Train the tagger on rows of ``text`` and secret ``spans`` (start and end in code points).

    Training uses a sample of up to ``max_examples`` texts, skipping any longer than ``max_chars``.
    """

    def build_sequences(batch: pa.RecordBatch) -> Iterator[tuple]:
        tokens = tokenize(batch["text"], _TOKEN_CLASSES)
        if not len(tokens.starts):
            return
        labels = np.full(len(tokens.starts), OUTSIDE)
        for text_idx, spans in enumerate(batch["spans"].to_pylist()):
            token_slice = slice(*tokens.bounds[text_idx : text_idx + 2])
            starts = tokens.char_offsets(text_idx, tokens.starts[token_slice])
            ends = tokens.char_offsets(text_idx, tokens.ends[token_slice])
            for span in spans or ():
                overlaps = (starts < span["end"]) & (ends > span["start"])
                span_tokens = token_slice.start + np.flatnonzero(overlaps)
                labels[span_tokens], labels[span_tokens[:1]] = INSIDE, BEGIN
        line_bounds = _line_bounds(tokens)
        features = np.column_stack(list(_extract_features(tokens, line_bounds)))
        for start, stop in zip(line_bounds, line_bounds[1:]):
            yield features[start:stop].tolist(), labels[start:stop].tolist()

    short_examples = labelled.select("text", "spans").filter(
        F.length("text") <= max_chars
    )
    sequences = flat_map(
        bounded_sample(short_examples, max_examples), build_sequences, SEQUENCE_SCHEMA
    )
    return fit_crf(sequences, _N_TEMPLATES << _TEMPLATE_BITS, 3, l2=0.1)


def find_secrets(
    docs: DataFrame, tagger: LinearChainCRF, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each finding's kind, start and end (in code points).

    Findings are sorted by start, then by kind in ``PATTERNS`` order. All pattern findings are
    included. Tagger findings have the kind ``tagged`` and are dropped if a pattern finding covers
    them. Null or empty text has no findings. ``match_start`` is the start of the full match: the
    keyword for an assignment, where only the value is the secret, and ``start`` otherwise.

    Each row is scanned independently and in full, including duplicates and rows without an id.
    Existing columns with the output names are overwritten, and empty input produces an empty result.
    """
    kinds = [*PATTERNS, TAGGED_KIND]

    def scan_batch(texts: pa.Array) -> dict:
        findings = [[] for _ in range(len(texts))]
        for kind_idx, (kind, pattern) in enumerate(PATTERNS.items()):
            matching_indices = pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern.expression)
            )
            for text_idx in matching_indices.to_pylist():
                spans = find_pattern_spans(texts[text_idx].as_py(), kind)
                findings[text_idx] += [
                    (start, kind_idx, end, match_start)
                    for start, end, match_start in spans
                ]
        for text_idx, starts, ends in _predict_spans(texts, tagger):
            pattern_spans = np.array([(0, 0, 0, 0), *sorted(findings[text_idx])])
            running_max_end = np.maximum.accumulate(pattern_spans[:, 2])
            is_new = (
                ends
                > running_max_end[
                    np.searchsorted(pattern_spans[:, 0], starts, "right") - 1
                ]
            )
            findings[text_idx] += [
                (start, len(PATTERNS), end, start)
                for start, end in zip(starts[is_new], ends[is_new])
            ]
        secrets = [
            [(kinds[kind_idx], start, *rest) for start, kind_idx, *rest in sorted(row)]
            for row in findings
        ]
        return {"secrets": secrets}

    finding_type = "struct<kind: string, start: long, end: long, match_start: long>"
    return annotate(docs, text_col, scan_batch, f"secrets array<{finding_type}>")


def _predict_spans(texts: pa.Array, tagger: LinearChainCRF) -> Iterator[tuple]:
    """Yield the index, span starts and span ends of each text with predicted secrets."""
    tokens = tokenize(texts, _TOKEN_CLASSES)
    if not len(tokens.starts):
        return
    line_bounds = _line_bounds(tokens)
    scores = sum(
        tagger.weights.take(feature_ids, axis=0)
        for feature_ids in _extract_features(tokens, line_bounds)
    )
    labels = tagger.decode(scores, line_bounds)
    is_secret = labels != OUTSIDE
    continues_span = np.append((labels == INSIDE) & np.roll(is_secret, 1), False)
    continues_span[line_bounds] = False
    first_tokens = np.flatnonzero(is_secret & ~continues_span[:-1])
    last_tokens = np.flatnonzero(is_secret & ~continues_span[1:])
    span_bounds = np.searchsorted(first_tokens, tokens.bounds)
    for text_idx in np.flatnonzero(np.diff(span_bounds)):
        span_slice = slice(*span_bounds[text_idx : text_idx + 2])
        starts = tokens.starts[first_tokens[span_slice]]
        ends = tokens.ends[last_tokens[span_slice]]
        yield text_idx, tokens.char_offsets(text_idx, starts), tokens.char_offsets(
            text_idx, ends
        )


def _line_bounds(tokens: Tokens) -> np.ndarray:
    newline_offsets = np.flatnonzero(np.frombuffer(tokens.data, np.uint8) == ord("\n"))
    return np.union1d(tokens.bounds, np.searchsorted(tokens.starts, newline_offsets))


def _extract_features(tokens: Tokens, line_bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the tokens' hashed feature IDs for each template. Token context never crosses lines."""

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[line_bounds[:-1]] = 0
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[line_bounds[1:] - 1] = 0
        return shifted

    lengths = tokens.ends - tokens.starts
    coarse_shape, fine_shape = _shape_features(tokens, lengths)
    is_punct = coarse_shape & _MARK != 0
    is_adjacent = (tokens.starts == np.roll(tokens.ends, 1)).astype(np.uint64)
    is_adjacent[line_bounds[:-1]] = 0
    # Represent a word by its lowercased suffix, so DB_PASSWORD, userPassword and password match.
    suffix = tokens.tails(4) | np.uint64(0x20202020)
    prev_word = lag(suffix)
    for _ in range(3):
        prev_word = np.where(lag(is_punct), lag(prev_word), prev_word)

    templates = (
        fine_shape,
        np.where(lengths >= 16, tokens.heads(3), 0),
        np.where(is_punct, suffix, 0) << 2 | is_adjacent << 1 | lead(is_adjacent),
        lag(suffix) << 1 | is_adjacent,
        lead(suffix << 1 | is_adjacent),
        prev_word << 1 | is_punct,
        lag(prev_word) << 1 | is_punct,
        (lag(coarse_shape) << 1 | is_adjacent) << 7 | coarse_shape & 127,
        lead(coarse_shape << 1 | is_adjacent) << 1 | is_punct,
        _code_likeness_features(tokens, is_punct) << 7 | coarse_shape & 127,
        _common_letter_share(tokens, lengths) << 3 | coarse_shape >> 7,
    )
    for template_idx, values in enumerate(templates):
        hashed = values * ODD_MULTIPLIER >> np.uint64(64 - _TEMPLATE_BITS)
        yield hashed.view(np.int64) + (template_idx << _TEMPLATE_BITS)


def _shape_features(
    tokens: Tokens, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coarse and fine shape of each token.

    The coarse shape encodes character classes and a length bucket. The fine shape adds the rate of
    transitions between character classes.
    """
    flags = np.frombuffer(tokens.data.translate(_FLAGS), np.uint8)
    is_transition = (flags ^ np.roll(flags, 1)) & (_UPPER | _DIGIT | _JOINER) != 0
    is_transition &= flags != 0
    is_transition[tokens.starts] = False
    n_transitions = np.add.reduceat(is_transition, tokens.starts, dtype=np.int32)
    transition_bucket = np.minimum((n_transitions * 7 / lengths).astype(np.uint64), 4)
    char_classes = np.bitwise_or.reduceat(flags, tokens.starts)
    coarse_shape = _LENGTH_CLASS.take(lengths, mode="clip") << 7 | char_classes
    return coarse_shape, coarse_shape << 3 | transition_bucket


def _common_letter_share(tokens: Tokens, lengths: np.ndarray) -> np.ndarray:
    """Return each token's share of common letters in sixths, to separate identifiers from keys."""
    is_common = np.frombuffer(tokens.data.translate(_IS_COMMON_LETTER), np.uint8)
    return (
        np.add.reduceat(is_common, tokens.starts, dtype=np.int32) / lengths * 6
    ).astype(np.uint64)


def _code_likeness_features(tokens: Tokens, is_punct: np.ndarray) -> np.ndarray:
    """Bucket each text by punctuation and assignment rate, and return the bucket for each token."""
    first_bytes = np.frombuffer(tokens.data, np.uint8)[tokens.starts]
    is_assignment = (first_bytes == ord("=")) | (first_bytes == ord(":"))
    punct_rate, assignment_rate = (
        segment_sums(mask, tokens.bounds) / np.fmax(tokens.counts, 1)
        for mask in (is_punct, is_assignment)
    )
    buckets = np.digitize(punct_rate, (0.2, 0.4)) * 3 + np.digitize(
        assignment_rate, (0.01, 0.08)
    )
    return np.repeat(buckets.astype(np.uint64), tokens.counts)
