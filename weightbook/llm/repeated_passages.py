"""Find and remove long byte strings that occur more than once in a corpus.

The corpus is partitioned into bounded shards that co-locate all copies of any long string. Each
shard's enhanced suffix array is scanned for maximal repeats and all their occurrences. A repeat
longer than a snippet appears as overlapping sections in several shards. Removal merges these
sections; repeat groups are built by extending matches through the texts from their first section.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.llm.frames import (
    KEY_TYPE,
    document_key,
    flat_map,
    id_from_key,
    select_keyed_texts,
    join_lookup_table,
    map_partitions,
    store,
    tuples,
    join_annotations,
)
from weightbook.llm.interval_tree import (
    RepeatFamily,
    common_extension_length,
    find_maximal_repeats,
)
from weightbook.llm.snippets import Shards, build_shards
from weightbook.operators.joins import join_per_key

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_OCCURRENCE_TYPE = f"struct<doc: {KEY_TYPE}, start: long, before: int>"

# Sentinel for the byte past either end of a text. It never counts as a match, even with itself.
_DOC_BOUNDARY = -1

# Maps a shard's variants, their anchor offsets (leads) and its repeats to output rows.
_Reporter = Callable[[list[bytes], list[int], Iterator[RepeatFamily]], Iterator[tuple]]


def find_repeat_groups(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    max_shard: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``group_id``, ``length``, id and ``start`` for each occurrence of a maximal repeat.

    A group lists every occurrence of a UTF-8 byte string that cannot be extended on either side
    without losing an occurrence. Every such string of at least ``min_bytes`` gets a group, even if
    it is nested in or overlaps others. Texts that are null or shorter than ``min_bytes`` belong to
    no group, and duplicate rows are counted once.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    shards = build_shards(texts, min_bytes, max_shard)
    sections = _scan_shards(
        shards,
        min_bytes,
        _report_occurrences,
        "section binary, offset long, length long",
    )
    # The shortest section at a position covers all occurrences with the same ``min_bytes`` prefix.
    starts = store(
        sections.groupBy("doc", F.expr("start + offset AS start")).agg(
            F.min_by("section", "length").alias("branch")
        )
    )
    matches = _compute_branch_matches(starts, texts)
    prev_byte = F.col("place.before")
    is_left_maximal = (prev_byte != F.col("pivot.before")) | (
        prev_byte == _DOC_BOUNDARY
    )
    # A group ends wherever an occurrence diverges from the pivot, provided it is left-maximal.
    group_lengths = store(
        matches.filter(F.col("place") != F.col("pivot"))
        .groupBy("pivot")
        .agg(
            F.collect_set("agreed").alias("ends"),
            F.max(F.when(is_left_maximal, F.col("agreed"))).alias("longest"),
        )
        .select(
            "pivot",
            F.filter("ends", lambda end: end <= F.col("longest")).alias("lengths"),
        )
    )
    matched_lengths = F.filter("lengths", lambda length: length <= F.col("agreed"))
    members = join_per_key(matches, group_lengths, ["pivot"]).withColumn(
        "length", F.explode(matched_lengths)
    )
    return members.select(
        F.xxhash64("pivot", "length").alias("group_id"),
        "length",
        id_from_key(F.col("place.doc")).alias(id_col),
        "place.start",
    )


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    max_shard: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove all occurrences, including the first, of every repeat of at least ``min_bytes``.

    Repeats may occur within one document and may overlap, but never cross document boundaries.
    Adds ``n_bytes``, the merged removed byte ranges ``spans``, their total size ``n_removed``, the
    remaining ``kept_bytes``, and ``kept_text``, which also drops characters split by a removal.
    Null text is treated as empty, and duplicate rows do not count as repeats. ``max_shard`` limits
    the number of snippets per suffix array and does not affect the result.

    Texts are never truncated. Duplicate rows are treated as one document and get the same result,
    and null ids sort last. Existing columns with the output names are overwritten, and empty input
    produces an empty result.
    """
    shards = build_shards(
        select_keyed_texts(docs, id_col, text_col), min_bytes, max_shard
    )
    covered_ranges = _scan_shards(
        shards, min_bytes, _report_coverage, "first long, stop long"
    ).selectExpr("doc", "start + first AS start", "start + stop AS end")
    removals = (
        _merge_overlaps(covered_ranges, "doc")
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_removed"),
        )
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
        udf_args = F.when(removal.isNotNull(), text.cast("binary")), removal["spans"]
        return {
            "n_bytes": F.octet_length(text).cast("long"),
            "spans": F.coalesce(removal["spans"], F.array().cast(_SPANS_TYPE)),
            "n_removed": F.coalesce(removal["n_removed"], F.lit(0)),
            "kept_bytes": F.coalesce(
                _make_span_removal_udf(bytes)(*udf_args), text.cast("binary")
            ),
            "kept_text": F.coalesce(
                _make_span_removal_udf(_drop_partial_characters)(*udf_args).cast(
                    "string"
                ),
                text,
            ),
        }

    return join_annotations(
        docs, document_key(id_col, text_col), store(removals), build_output_columns
    )


def _scan_shards(
    shards: Shards, min_bytes: int, reporter: _Reporter, schema: str
) -> DataFrame:
    """Run ``reporter`` on each shard's repeats and join its rows to each variant's occurrences."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, shard in groupby(
            chain.from_iterable(map(tuples, batches)), itemgetter(0)
        ):
            counts = Counter()
            for _, variant, content, lead, n in shard:
                counts[variant, content, lead] += n
            # Index at most two copies of a snippet; further copies yield the same repeats.
            snippets = [
                snippet
                for snippet, n in sorted(counts.items())
                for _ in range(min(n, 2))
            ]
            variants, contents, leads = zip(*snippets)
            yield from reporter(
                variants, leads, find_maximal_repeats(contents, leads, min_bytes)
            )

    snippets_by_anchor = (
        shards.snippets.select("anchor", "variant", "bytes", "lead", "copies")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    results = store(
        map_partitions(snippets_by_anchor, scan_partition, f"variant binary, {schema}")
    )
    return join_lookup_table(shards.places, results, ["variant"])


def _report_occurrences(
    variants: list[bytes], leads: list[int], families: Iterator[RepeatFamily]
) -> Iterator[tuple]:
    """Yield a row per repeat and variant containing it. The smallest variant is the shard ID."""
    repeats = (
        (left_extent, length, members[low:high])
        for left_extent, members, intervals in families
        for length, low, high in intervals
    )
    for repeat_idx, (left_extent, length, snippet_indices) in enumerate(repeats):
        section_id = variants[0] + repeat_idx.to_bytes(8)
        for variant, lead in {variants[i]: leads[i] for i in snippet_indices}.items():
            yield variant, section_id, lead - left_extent, length


def _report_coverage(
    variants: list[bytes], leads: list[int], families: Iterator[RepeatFamily]
) -> Iterator[tuple]:
    """Return the union of each variant's repeats: a single range, since all contain the anchor."""
    max_left = [-1] * len(variants)
    max_right = [0] * len(variants)
    for left_extent, members, intervals in families:
        max_lengths = [0] * len(members)
        for length, low, high in reversed(intervals):
            max_lengths[low:high] = [length] * (high - low)
        for i, length in zip(members, max_lengths):
            if length:
                max_left[i], max_right[i] = max(max_left[i], left_extent), max(
                    max_right[i], length - left_extent
                )
    ranges = zip(variants, leads, max_left, max_right)
    return iter(
        {
            (variant, lead - left, lead + right)
            for variant, lead, left, right in ranges
            if left >= 0
        }
    )


def _merge_overlaps(ranges: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent [``start``, ``end``) ranges for each key."""
    window_spec = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("gap", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("island", F.count_if("gap").over(window_spec))
        .groupBy(key, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs)
    )


def _compute_branch_matches(starts: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the match length (``agreed``) of each occurrence (``place``) with its ``pivot``.

    A branch is the set of occurrences that share a prefix, and its pivot is one of them.
    Occurrences that diverge from the pivot at the same offset with the same byte form a new branch.
    Pivots are selected by hash, so the number of passes is logarithmic in the branch size, and no
    task has to hold an entire branch.
    """

    def add_previous_byte(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc, doc_starts, text in tuples(batch):
            for branch, start in map(dict.values, doc_starts):
                yield branch, (doc, start, text[start - 1] if start else _DOC_BOUNDARY)

    contents = join_lookup_table(texts, store(starts.select("doc").distinct()), ["doc"])
    contents = store(
        contents.select("doc", F.col("text").cast("binary")).dropDuplicates(["doc"])
    )
    starts_by_doc = starts.groupBy("doc").agg(
        F.collect_list(F.struct("branch", "start")).alias("own")
    )
    starts_by_doc = starts_by_doc.join(contents, "doc")
    occurrences = store(
        flat_map(
            starts_by_doc, add_previous_byte, f"branch binary, place {_OCCURRENCE_TYPE}"
        )
    )
    pivots = _select_pivots(occurrences)
    pass_results = []
    while not pass_results or not pivots.isEmpty():
        pass_results.append(
            _compare_to_pivots(
                join_lookup_table(occurrences, pivots, ["branch"]), contents
            )
        )
        diverged = pass_results[-1].filter(F.col("after") != _DOC_BOUNDARY)
        occurrences = diverged.select(
            F.struct("pivot", "agreed", "after").alias("branch"), "place"
        )
        pivots = _select_pivots(occurrences)
    return reduce(DataFrame.union, pass_results)


def _select_pivots(occurrences: DataFrame) -> DataFrame:
    """Select a pivot for each branch with multiple occurrences not all preceded by the same byte."""
    min_prev_byte = F.min("place.before")
    max_prev_byte = F.max("place.before")
    is_maximal = (F.count("*") > 1) & (
        (min_prev_byte != max_prev_byte) | (min_prev_byte == _DOC_BOUNDARY)
    )
    pivot = F.min(F.struct(F.xxhash64("place"), "place"))["place"]
    branches = occurrences.groupBy("branch").agg(
        pivot.alias("pivot"), is_maximal.alias("is_maximal")
    )
    return store(branches.filter("is_maximal").drop("is_maximal"))


def _compare_to_pivots(occurrences: DataFrame, contents: DataFrame) -> DataFrame:
    """Return each occurrence's match length with its pivot, and the byte ``after`` the match."""

    def compare_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for pairs, pivot_text, text in tuples(batch):
            for pivot, occurrence in map(dict.values, pairs):
                start, end = occurrence["start"], len(text)
                if occurrence != pivot:
                    end = start + common_extension_length(
                        pivot_text, text, pivot["start"], start
                    )
                yield pivot, occurrence, end - start, (
                    text[end] if end < len(text) else _DOC_BOUNDARY
                )

    pairs = store(
        occurrences.groupBy(
            F.col("pivot.doc").alias("home"), F.col("place.doc").alias("doc")
        ).agg(F.collect_list(F.struct("pivot", "place")).alias("pairs"))
    )
    pairs = join_per_key(pairs, contents.toDF("home", "home_text"), ["home"])
    pairs = pairs.join(contents, "doc").select("pairs", "home_text", "text")
    schema = (
        f"pivot {_OCCURRENCE_TYPE}, place {_OCCURRENCE_TYPE}, agreed long, after int"
    )
    return store(flat_map(pairs, compare_batch, schema))


def _drop_partial_characters(piece: bytes) -> bytes:
    return piece.decode(errors="ignore").encode()


def _make_span_removal_udf(
    clean_segment: Callable[[bytes], bytes],
) -> Callable[[Column, Column], Column]:
    def remove_spans(data: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in spans for bound in (span["start"], span["end"])),
            len(data),
        ]
        return b"".join(
            clean_segment(data[start:end])
            for start, end in zip(bounds[::2], bounds[1::2])
        )

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans.to_pylist())
        return pa.array(
            [
                row_spans and remove_spans(text.as_py(), row_spans)
                for text, row_spans in pairs
            ],
            pa.binary(),
        )

    return F.arrow_udf(remove_spans_batch, "binary")
