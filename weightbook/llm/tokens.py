"""Vectorised tokenisation and hashing of text chunks, directly on Arrow byte buffers."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matches a word in both Spark and Python regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Kernels allocate tens of bytes per input byte; this chunk size keeps their arrays in CPU cache.
CHUNK_BYTES = 1 << 18

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_classes(*, gaps: str = "", marks: str = "") -> bytes:
    """Build a byte class table: 0 for whitespace and ``gaps``, 2 for ``marks``, 1 otherwise."""
    gaps += string.whitespace
    return bytes(
        0 if chr(byte) in gaps else 2 if chr(byte) in marks else 1
        for byte in range(256)
    )


WORD_CLASSES = build_byte_classes()
WORD_AND_PUNCT_CLASSES = build_byte_classes(marks=string.punctuation)
_WORD_NO_PUNCT_CLASSES = build_byte_classes(gaps=string.punctuation)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def iter_text_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start row, chunk) pairs with at most ``limit`` bytes per chunk.

    Texts are never split, so a text larger than ``limit`` gets its own chunk.
    """
    if texts.null_count:
        texts = texts.fill_null(pa.scalar("", texts.type))
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_offset = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, byte_offset + limit, "right")), start + 1)
        yield start, texts[start:stop]
        start = stop


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values between consecutive bounds. The last bound must equal ``len(values)``."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


@dataclass(frozen=True)
class Tokens:
    """A chunk's tokens as byte ranges in ``data``. The tokens of text i start at ``bounds[i]``."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def heads(self, width: int) -> np.ndarray:
        """Return the first ``width`` bytes (at most 8) of each token, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, width))

    def tails(self, width: int) -> np.ndarray:
        """Return the last ``width`` bytes (at most 8) of each token, packed into an integer."""
        sizes = np.minimum(self.ends - self.starts, width)
        return self._read(self.ends - sizes, sizes)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full token, reading 8 bytes at a time."""
        sizes = self.ends - self.starts
        hashes = mix64(self.heads(8)) + sizes.view(np.uint64) * ODD_MULTIPLIER
        long_idx = np.flatnonzero(sizes > 8)
        if len(long_idx):
            n_extra_blocks = (sizes[long_idx] - 1) >> 3
            offsets = concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks) << 3
            token_idx = np.repeat(long_idx, n_extra_blocks)
            blocks = self._read(
                self.starts[token_idx] + offsets,
                np.minimum(sizes[token_idx] - offsets, 8),
            )
            blocks = mix64(blocks + offsets.view(np.uint64) * ODD_MULTIPLIER)
            hashes[long_idx] += np.add.reduceat(
                blocks, np.cumsum(n_extra_blocks) - n_extra_blocks
            )
        return mix64(hashes)

    def char_offsets(self, text_idx: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within one text."""
        start, stop = self.offsets[text_idx : text_idx + 2]
        encoded = np.frombuffer(self.data, np.uint8)[start:stop]
        return (
            byte_offsets
            - start
            - np.searchsorted(np.flatnonzero(encoded >> 6 == 2), byte_offsets - start)
        )

    def _read(self, byte_offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        return unaligned[byte_offsets] & _LOW_BYTE_MASKS[sizes]


def tokenize(
    texts: pa.Array, class_table: bytes = WORD_CLASSES, *, lower: bool = False
) -> Tokens:
    """Split texts into maximal runs of bytes of one non-zero class. ``lower`` lowercases A-Z."""
    data, offsets = text_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    return _tokenize_by_class(data.lower() if lower else data, offsets, byte_classes)


def tokenize_normalized(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words without punctuation.

    Each Chinese or Japanese character is a separate token.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    byte_classes = np.frombuffer(
        data.translate(_WORD_NO_PUNCT_CLASSES), np.uint8
    ).copy()
    encoded = np.frombuffer(data, np.uint8)
    # Classify by UTF-8 prefix: Latin-1 symbols, general and CJK punctuation, kana and ideographs.
    symbol_starts = np.flatnonzero(encoded == 0xC2)
    byte_classes[symbol_starts] = byte_classes[symbol_starts + 1] = 0
    lead_idx = np.flatnonzero(encoded >= 0xE2)
    prefixes = encoded[lead_idx].astype(np.int32) << 8 | encoded[lead_idx + 1]
    byte_classes[
        lead_idx[np.isin(prefixes, (0xE280, 0xE281, 0xE380)), None] + np.arange(3)
    ] = 0
    cjk_starts = lead_idx[(prefixes > 0xE380) & (prefixes < 0xEA00), None]
    byte_classes[cjk_starts + np.arange(3)] = (
        2 + np.arange(len(cjk_starts))[:, None] % 2
    )
    return _tokenize_by_class(data, offsets, byte_classes)


def _tokenize_by_class(
    data: bytes, offsets: np.ndarray, byte_classes: np.ndarray
) -> Tokens:
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    run_bounds = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[run_bounds[:-1]] != 0)
    starts = run_bounds[token_runs]
    return Tokens(
        data,
        offsets,
        starts,
        run_bounds[token_runs + 1],
        np.searchsorted(starts, offsets),
    )


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start token index of every n-gram contained in a single text."""
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - n + 1, 0))
    combined = hashes[: max(len(hashes) - n + 1, 0)].copy()
    for shift in range(1, n):
        combined *= ODD_MULTIPLIER
        combined += hashes[shift : shift + len(combined)]
    return mix64(combined[starts]), starts


def rolling_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of ``n`` values, in time independent of ``n``."""
    n_windows = len(values) - n + 1
    if n_windows <= 0:
        return np.zeros(0, np.uint64)
    inverse = np.uint64(pow(int(ODD_MULTIPLIER), -1, 1 << 64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        np.cumprod(np.full(len(values), ODD_MULTIPLIER)) * values, out=prefix_sums[1:]
    )
    return (prefix_sums[n:] - prefix_sums[:n_windows]) * np.cumprod(
        np.full(n_windows, inverse)
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert hashes to an Arrow array of signed int64 lists, split at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values.view(np.int64))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
