"""Deduplicate repeated runs of lines using only DataFrame operations.

Each repeated line is assigned an ID. A unique line cannot be part of a repeat, so the segments
between unique lines become the input sequences of a suffix array. All occurrences of a run of n
lines then form one interval of that array, in which adjacent suffixes have a longest common prefix
(LCP) of at least n. The first occurrence in each interval is kept and the rest are removed.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.llm.frames import (
    document_key,
    select_keyed_texts,
    join_lookup_table,
    store,
    join_annotations,
)
from weightbook.llm.suffix_array import SuffixArray, build_suffix_array, add_running_sum
from weightbook.operators.skew import get_max_group_rows

# Line IDs are allocated across 2 ** 20 shards, each with capacity for 2 ** 43 occurrences.
_SHARD_BITS = 20


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Remove every run of lines that has an earlier occurrence.

    Occurrences are ordered by document id, then by line number. They may overlap and are detected
    on the original input. By default only the first occurrence of a line is kept, however short it
    is; raise ``min_chars`` to preserve shorter runs. Lines are split on line feeds and trimmed
    before being compared and measured. Blank lines never break a run and are never removed.

    The text column is replaced with the deduplicated text; null text stays null. ``removed_lines``
    holds the zero-based numbers of the removed lines, and ``longest_run`` is the line count of the
    longest repeated run that starts at the same position as a removed run.

    Texts are never truncated. Duplicate rows are treated as one document and get the same result,
    and null ids sort last. Existing columns with the output names are overwritten, and empty input
    produces an empty result.
    """
    if min_chars < 1:
        raise ValueError("A run needs at least one character")
    lines = store(_hash_lines(select_keyed_texts(docs, id_col, text_col)))
    line_ids = store(_assign_line_ids(lines))
    has_hot_line = not line_ids.filter(
        F.col("count") > get_max_group_rows(docs.sparkSession)
    ).isEmpty()
    sequences = store(
        _build_sequences(
            join_lookup_table(lines, line_ids.drop("count"), ["high", "low"]), min_chars
        )
    )
    duplicate_runs = _find_duplicate_runs(
        sequences, build_suffix_array(sequences, has_hot_line), has_hot_line
    )
    removals = (
        duplicate_runs.select("doc", "repeat", F.explode("lines").alias("line"))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set("line")).alias("lines"),
            F.max("repeat").alias("repeat"),
        )
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        text = F.col(text_col).cast("string")
        return {
            text_col: F.when(removal.isNull(), text).otherwise(
                _drop_lines(text, removal["lines"])
            ),
            "removed_lines": F.coalesce(removal["lines"], F.array().cast("array<int>")),
            "longest_run": F.coalesce(removal["repeat"], F.lit(0)),
        }

    return join_annotations(
        docs, document_key(id_col, text_col), store(removals), build_output_columns
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return the line number, length and 128-bit hash of each non-blank line.

    ``ordinal`` is the line's index among the non-blank lines of its document.
    """
    trimmed_lines = F.transform(
        F.split("text", "\n"),
        lambda line, line_number: F.struct(
            line_number.alias("line"),
            F.btrim(line, F.lit(string.whitespace)).alias("content"),
        ),
    )
    non_blank_lines = F.filter(trimmed_lines, lambda line: line["content"] != "")
    return texts.select(
        "doc", F.posexplode(non_blank_lines).alias("ordinal", "own")
    ).select(
        "doc",
        "ordinal",
        "own.line",
        F.length("own.content").alias("chars"),
        F.xxhash64("own.content").alias("high"),
        F.xxhash64(F.lit(1), "own.content").alias("low"),
    )


def _assign_line_ids(lines: DataFrame) -> DataFrame:
    """Assign each repeated line a ``symbol`` ID that starts a reserved range of ``count`` IDs."""
    shard = F.shiftrightunsigned("high", 64 - _SHARD_BITS)
    running_count = F.sum("count").over(
        Window.partitionBy(shard).orderBy("high", "low")
    )
    repeated_lines = lines.groupBy("high", "low").count().filter(F.col("count") > 1)
    shard_offset = F.shiftleft(shard, 63 - _SHARD_BITS)
    return repeated_lines.withColumn(
        "symbol", shard_offset + running_count - F.col("count")
    )


def _build_sequences(repeated_lines: DataFrame, min_chars: int) -> DataFrame:
    """Build the suffix array input, with the candidate run lengths for each position.

    Candidates range from the ``shortest`` run that reaches ``min_chars`` to the longest that would
    fall below it without its first line. Any longer run is a union of such runs.
    """
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("ordinal"))
    segment_window = Window.partitionBy("doc", "stretch")
    segments = (
        repeated_lines.select("doc", "ordinal", "line", "chars", "symbol")
        .distinct()
        .withColumn("stretch", F.col("ordinal") - row_number)
        .withColumns(
            {
                "through": F.sum("chars").over(segment_window.orderBy("ordinal")),
                "total": F.sum("chars").over(segment_window),
                "remaining": F.max("ordinal").over(segment_window)
                - F.col("ordinal")
                + 1,
            }
        )
        .withColumn("before", F.col("through") - F.col("chars"))
    )
    shortest_run, longest_run = (
        F.collect_list("line").over(
            segment_window.orderBy(offset_col).rangeBetween(0, min_chars - 1)
        )
        for offset_col in ("before", "through")
    )
    has_min_chars = F.col("total") - F.col("before") >= min_chars
    return (
        segments.select(
            "doc",
            "line",
            "symbol",
            "remaining",
            F.when(has_min_chars, F.size(shortest_run)).alias("shortest"),
            F.array_union(shortest_run, longest_run).alias("lines"),
        )
        .sortWithinPartitions("doc", "line")
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn("end", F.col("position") + F.col("remaining"))
    )


def _find_duplicate_runs(
    sequences: DataFrame, suffix_array: SuffixArray, has_hot_line: bool
) -> DataFrame:
    """Return all runs except the earliest in each LCP interval, with their ``lines``."""
    depths = F.sequence("shortest", F.size("lines"))
    runs = store(
        sequences.filter(F.col("shortest").isNotNull())
        .join(suffix_array.suffixes, "position")
        .withColumn("at", F.struct("doc", "line"))
        .select("rank", "at", "lines", F.explode(depths).alias("depth"))
    )
    entries = (
        runs.groupBy("rank", "depth")
        .agg(F.min("at").alias("at"))
        .join(suffix_array.entries, "rank")
        .filter(F.col("repeat") >= F.col("depth"))
    )
    is_interval_start = (F.col("lcp") < F.col("depth")).cast("int")
    with_interval_ids = add_running_sum(
        entries, ["symbol", "depth"], "rank", is_interval_start, has_hot_line
    )
    entries = store(with_interval_ids)
    interval_keys = ["symbol", "depth", "running"]
    earliest = store(entries.groupBy(*interval_keys).agg(F.min("at").alias("earliest")))
    earliest_lookup = join_lookup_table(entries, earliest, interval_keys).select(
        "rank", "depth", "repeat", "earliest"
    )
    return (
        join_lookup_table(runs, store(earliest_lookup), ["rank", "depth"])
        .filter(F.col("at") != F.col("earliest"))
        .select("at.doc", "repeat", F.slice("lines", 1, F.col("depth")).alias("lines"))
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
