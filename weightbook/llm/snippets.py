"""Partition a corpus into small shards so that identical byte windows are always co-located.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. Identical
windows have identical anchors. Consecutive windows that share an anchor form a snippet, and the
distinct snippets of one anchor form a shard. Snippets whose anchor occurs once contain no repeat
and are never shuffled. Oversized shards are repartitioned by longer anchors, up to the whole
window, so that every shard is bounded and no window is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.llm.frames import KEY_TYPE, join_lookup_table, map_batches, store
from weightbook.llm.tokens import (
    CHUNK_BYTES,
    rolling_hashes,
    mix64,
    text_bytes,
    iter_text_chunks,
)

# Above this many occurrences of an anchor, its snippets are pre-aggregated before the shard shuffle.
_PRECOUNT_THRESHOLD = 64
_SNIPPETS_PER_BATCH = 8_192


@dataclass(frozen=True)
class Shards:
    """Sharded snippets and their occurrences in the corpus.

    ``snippets`` holds the anchor, variant, bytes, anchor offset ``lead``, and ``copies``. A variant
    is a digest of the bytes and may appear in multiple rows. ``places`` holds the ``doc`` and byte
    offset ``start`` of every occurrence of each variant.
    """

    snippets: DataFrame
    places: DataFrame


def build_shards(texts: DataFrame, window_size: int, max_shard: int) -> Shards:
    """Shard all byte windows of the (``doc``, ``text``) rows. Duplicate rows are counted once."""
    if window_size < 1 or max_shard < 1:
        raise ValueError(
            "A window needs at least one byte and a shard at least one snippet"
        )
    segments = texts.select(
        "doc", F.lit(0).cast("long").alias("start"), F.col("text").alias("bytes")
    )
    snippet_cols = ["anchor", "variant", "bytes", "lead"]
    shards, occurrences = [], []
    for n_candidates in _anchor_candidate_counts(window_size):
        snippets, shared_anchors = _find_shared_snippets(
            segments, window_size, window_size - n_candidates + 1
        )
        occurrences.append(snippets.select("variant", "doc", "start"))
        hot_anchors = shared_anchors.filter(
            F.col("n") > min(_PRECOUNT_THRESHOLD, max_shard)
        ).select("anchor")
        rare_snippets = join_lookup_table(
            snippets, hot_anchors, ["anchor"], "left_anti"
        )
        shards.append(
            rare_snippets.select(*snippet_cols, F.lit(1).cast("long").alias("copies"))
        )
        if hot_anchors.isEmpty():
            break
        snippet_counts = join_lookup_table(snippets, hot_anchors, ["anchor"]).groupBy(
            *snippet_cols
        )
        snippet_counts = store(snippet_counts.agg(F.count("*").alias("copies")))
        shard_sizes = snippet_counts.groupBy("anchor").count()
        oversized_shards = store(
            shard_sizes.filter(F.col("count") > max_shard).select("anchor")
        )
        if n_candidates == 1 or oversized_shards.isEmpty():
            shards.append(snippet_counts)
            break
        shards.append(
            join_lookup_table(snippet_counts, oversized_shards, ["anchor"], "left_anti")
        )
        segments = store(
            join_lookup_table(snippets, oversized_shards, ["anchor"]).select(
                "doc", "start", "bytes"
            )
        )
    return Shards(
        reduce(DataFrame.unionByName, shards), reduce(DataFrame.union, occurrences)
    )


def _anchor_candidate_counts(window_size: int) -> Iterator[int]:
    """Yield decreasing counts of anchor candidates per window, down to 1 (the whole window)."""
    n_candidates = window_size - window_size // 6
    while n_candidates > 1:
        yield n_candidates
        n_candidates //= 6
    yield 1


def _find_shared_snippets(
    segments: DataFrame, window_size: int, anchor_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return snippets whose anchor occurs more than once, and those anchors with their counts."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, (row_idx, _, _, _, anchor) in _extract_snippet_batches(
            batches, window_size, anchor_length
        ):
            order = np.lexsort((anchor, row_idx))
            row_idx, anchor = row_idx[order], anchor[order]
            group_starts = np.flatnonzero(
                np.diff(row_idx, prepend=-1) | np.diff(anchor, prepend=0)
            )
            segment_keys = rows.select(["doc", "start"]).take(row_idx[group_starts])
            counts = np.diff(group_starts, append=len(row_idx))
            yield segment_keys.append_column(
                "anchor", anchor[group_starts]
            ).append_column("n", counts)

    def extract_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, (data, offsets), spans in _extract_snippet_batches(
            batches, window_size, anchor_length
        ):
            target_anchors = np.sort(rows["anchors"].flatten().to_numpy())
            spans = spans[
                :,
                target_anchors.take(
                    np.searchsorted(target_anchors, spans[4]), mode="clip"
                )
                == spans[4],
            ]
            for batch_start in range(0, spans.shape[1], _SNIPPETS_PER_BATCH):
                row_idx, starts, ends, lead, anchor = spans[
                    :, batch_start : batch_start + _SNIPPETS_PER_BATCH
                ]
                contents = [
                    data[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                columns = {
                    "doc": rows["doc"].take(row_idx),
                    "start": rows["start"].to_numpy()[row_idx]
                    + starts
                    - offsets[row_idx],
                    "anchor": anchor,
                    "variant": [
                        blake2b(content, digest_size=16).digest()
                        for content in contents
                    ],
                    "bytes": contents,
                    "lead": lead,
                }
                yield pa.record_batch(columns)

    key_schema = f"doc {KEY_TYPE}, start long, anchor long"
    anchor_counts = store(map_batches(segments, count_anchors, f"{key_schema}, n long"))
    shared_anchors = store(
        anchor_counts.groupBy("anchor")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > 1)
    )
    anchors_by_segment = store(
        join_lookup_table(anchor_counts, shared_anchors.select("anchor"), ["anchor"])
        .groupBy("doc", "start")
        .agg(F.collect_set("anchor").alias("anchors"), F.count("*").alias("n"))
    )
    matched_segments = segments.join(
        anchors_by_segment.hint("shuffle_hash"), ["doc", "start"]
    )
    if not anchors_by_segment.filter(F.col("n") > F.size("anchors")).isEmpty():
        matched_segments = matched_segments.dropDuplicates(["doc", "start"])
    snippets = map_batches(
        matched_segments,
        extract_shared,
        f"{key_schema}, variant binary, bytes binary, lead long",
    )
    return store(snippets), shared_anchors


def _extract_snippet_batches(
    batches: Iterator[pa.RecordBatch], window_size: int, anchor_length: int
) -> Iterator[tuple]:
    """Yield the rows, concatenated bytes and snippet spans of each chunk or block of a long text."""
    for batch in batches:
        for first_row, chunk in iter_text_chunks(batch["bytes"]):
            data, offsets = text_bytes(chunk)
            for block_start in range(0, len(data) - window_size + 1, CHUNK_BYTES):
                spans = _extract_snippets(
                    data, offsets, block_start, window_size, anchor_length
                )
                yield batch.slice(first_row, len(chunk)), (data, offsets), spans


def _extract_snippets(
    data: bytes,
    offsets: np.ndarray,
    block_start: int,
    window_size: int,
    anchor_length: int,
) -> np.ndarray:
    """Return row, start, end, anchor offset and anchor of snippets whose windows start in a block."""
    block = np.frombuffer(data, np.uint8)[
        block_start : block_start + CHUNK_BYTES + window_size - 1
    ]
    hashes = mix64(rolling_hashes(block, anchor_length)).view(np.int64)
    position_mask = (1 << (CHUNK_BYTES + window_size).bit_length()) - 1
    minimizers = hashes & ~position_mask | np.arange(len(hashes))
    width = 1
    n_candidates = window_size - anchor_length + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_boundary = np.ones(len(minimizers) + 1, bool)
    np.not_equal(minimizers[1:], minimizers[:-1], out=is_boundary[1:-1])
    is_boundary[
        np.clip(
            np.concatenate([offsets, offsets - window_size + 1]) - block_start,
            0,
            len(minimizers),
        )
    ] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1] + block_start
    ends = bounds[1:] + block_start + window_size - 1
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    anchor_positions = minimizers[bounds[:-1]] & position_mask
    spans = np.stack(
        [
            row_idx,
            starts,
            ends,
            anchor_positions - bounds[:-1],
            hashes[anchor_positions],
        ]
    )
    return spans[:, ends <= offsets[row_idx + 1]]
