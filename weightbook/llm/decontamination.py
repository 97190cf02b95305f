"""Detect documents that contain benchmark items, even if their passages are reordered.

Documents and items are joined on seeds: word n-grams of the minimum tile length. Candidate pairs
whose shared seeds could cover enough of the item are then verified with greedy string tiling. A
fixed-size Bloom filter drops nearly all corpus seeds before the join, with no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.llm.frames import (
    KEY_TYPE,
    annotate,
    collect_dense_array,
    document_key,
    flat_map,
    id_from_key,
    select_keyed_texts,
    join_lookup_table,
    store,
    join_annotations,
    exclude_documents,
)
from weightbook.llm.tiling import greedy_string_tiling
from weightbook.llm.tokens import (
    to_list_array,
    distinct,
    hash_ngrams,
    tokenize_normalized,
)

# Caps the Bloom filter at 2 ** MAX_FILTER_BITS 64-bit blocks (32 MB), regardless of benchmark size.
MAX_FILTER_BITS = 22

# Seeds shared by more items than this are template text, excluded from the join where possible.
TEMPLATE_ITEMS = 16

_ITEMS_PER_ROW = 256
_TILES_SCHEMA = "array<struct<words: int, item_start: int, doc_start: int>>"


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for matching a document to a benchmark item, ignoring case and punctuation.

    Tiles of at least ``min_match`` words must cover ``min_percent`` of the item, and at least
    ``min_words`` words unless the item is shorter. Items shorter than ``min_match`` never match.
    """

    min_match: int = 4
    min_percent: int = 50
    min_words: int = 8

    def __post_init__(self) -> None:
        if not (self.min_match >= 1 and 0 < self.min_percent <= 100):
            raise ValueError(
                "Use tiles of at least one word and a coverage from 1 to 100 percent"
            )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per matching document-item pair, with both ids, the coverage and the tiles.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Duplicate rows in either table count
    once, and null or empty texts never match. Tiles are measured in words, with zero-based offsets.
    """
    matches = _find_matches(select_keyed_texts(docs, id_col, text_col), benchmark, rule)
    ids = id_from_key(F.col("doc")).alias(id_col), id_from_key(F.col("item")).alias(
        "item_id"
    )
    return matches.select(*ids, "coverage", "tiles")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` matched, and the best match's ``coverage`` and ``item_id``.

    Coverage ties are broken by the lowest ``item_id``. Uncontaminated documents, including null or
    empty ones, get ``n_items`` 0, ``coverage`` 0.0 and a null ``item_id``.

    Texts are never truncated. Duplicate rows count as one document and get the same result, and
    null ids sort last. Existing columns with the output names are overwritten, and empty input
    produces an empty result.
    """
    match_stats = (
        _find_matches(select_keyed_texts(docs, id_col, text_col), benchmark, rule)
        .groupBy("doc")
        .agg(
            F.count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            F.min_by("item", F.struct(-F.col("coverage"), "item")).alias("item"),
        )
    )

    def build_columns(stats: Column) -> dict[str, Column]:
        return {
            "contaminated": stats.isNotNull(),
            "n_items": F.coalesce(stats["n_items"], F.lit(0)),
            "coverage": F.coalesce(stats["coverage"], F.lit(0.0)),
            "item_id": id_from_key(stats["item"]),
        }

    key = document_key(id_col, text_col)
    return join_annotations(
        docs, key, store(match_stats), build_columns, fixed_width=True
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Filter out rows that contain a benchmark item. An empty benchmark keeps all rows."""
    contaminated_keys = (
        _find_matches(select_keyed_texts(docs, id_col, text_col), benchmark, rule)
        .select("doc")
        .distinct()
    )
    return exclude_documents(
        docs, document_key(id_col, text_col), store(contaminated_keys)
    )


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = _prepare_benchmark_items(benchmark, rule)
    seeds = _build_item_seeds(items, rule.min_match)
    # Each occurrence of a seed in the item covers at most min_match words.
    candidate_pairs = store(
        join_lookup_table(
            _build_document_seeds(texts, _build_bloom_filter(seeds), rule.min_match),
            seeds,
            ["seed"],
        )
        .groupBy("doc", "item", "missing")
        .agg(F.sum("places").alias("places"))
        .filter(F.col("places") * rule.min_match >= F.col("missing"))
        .select("doc", "item")
    )
    batch_id = F.floor(
        F.row_number().over(Window.partitionBy("doc").orderBy("item")) / _ITEMS_PER_ROW
    )
    candidate_items = (
        candidate_pairs.join(
            items.select("item", F.make_valid_utf8("text").alias("text"), "needed"),
            "item",
        )
        .withColumn("batch", batch_id)
        .groupBy("doc", "batch")
        .agg(F.collect_list(F.struct("item", "text", "needed")).alias("items"))
    )
    candidate_docs = join_lookup_table(
        texts, store(candidate_pairs.select("doc").distinct()), ["doc"]
    )
    candidate_docs = candidate_docs.dropDuplicates(["doc"]).withColumn(
        "text", F.make_valid_utf8("text")
    )
    min_match = rule.min_match

    def verify_candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in range(len(batch)):
            doc = batch["doc"][row].as_py()
            doc_hashes = tokenize_normalized(batch["text"][row : row + 1]).hashes()
            for item in batch["items"][row].as_py():
                item_hashes = tokenize_normalized(pa.array([item["text"]])).hashes()
                tiles = greedy_string_tiling(item_hashes, doc_hashes, min_match)
                covered_words = sum(length for length, _, _ in tiles)
                if covered_words >= item["needed"]:
                    yield doc, item["item"], covered_words / len(item_hashes), tiles

    schema = f"doc {KEY_TYPE}, item {KEY_TYPE}, coverage double, tiles {_TILES_SCHEMA}"
    return flat_map(
        candidate_docs.join(candidate_items, "doc"), verify_candidates, schema
    )


def _compute_seeds(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = tokenize_normalized(texts)
    seeds, starts = hash_ngrams(tokens.hashes(), tokens.bounds, ngram_size)
    return seeds, np.searchsorted(starts, tokens.bounds)


def _prepare_benchmark_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Deduplicate items, then add their ordered seeds and the word count ``needed`` to match."""
    ngram_size = rule.min_match
    items = (
        select_keyed_texts(benchmark, "item_id", "text")
        .withColumnRenamed("doc", "item")
        .distinct()
    )
    items_with_seeds = annotate(
        items,
        "text",
        lambda chunk: {"seeds": to_list_array(*_compute_seeds(chunk, ngram_size))},
        "seeds array<long>",
    )
    n_words = F.size("seeds").cast("long") + ngram_size - 1
    required_words = F.greatest(
        F.ceil(n_words * rule.min_percent / 100), F.lit(rule.min_words)
    )
    return store(
        items_with_seeds.withColumn("needed", F.least(required_words, n_words))
    )


def _build_item_seeds(items: DataFrame, ngram_size: int) -> DataFrame:
    """Build the seed lookup table for the candidate join.

    ``places`` counts a seed's occurrences in the item, and ``missing`` is the number of words the
    joined seeds must cover. Template seeds are assumed to match. If they alone fall short of the
    threshold, every match needs a non-template seed, so they are dropped to avoid a join explosion.
    """
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("place", "seed"))
    item_counts = seeds.groupBy("seed").agg(F.count_distinct("item").alias("n_items"))
    seeds = join_lookup_table(
        seeds,
        store(item_counts.filter(F.col("n_items") > TEMPLATE_ITEMS)),
        ["seed"],
        "left",
    )
    is_template = F.col("n_items").isNotNull()
    position = F.col("place")
    item_window = Window.partitionBy("item")
    prev_template_position = F.max(F.when(is_template, position)).over(
        item_window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.when(
        is_template, F.least(position - prev_template_position, F.lit(ngram_size))
    ).otherwise(0)
    can_skip_templates = F.col("granted") < F.col("needed")
    remaining_words = F.col("needed") - F.when(
        can_skip_templates, F.col("granted")
    ).otherwise(0)
    return store(
        seeds.withColumn("newly_covered", newly_covered)
        .withColumn("granted", F.sum("newly_covered").over(item_window))
        .filter(~(is_template & can_skip_templates))
        .groupBy("seed", "item", remaining_words.alias("missing"))
        .agg(F.count("*").alias("places"))
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the seeds.

    A seed's high bits select the block, and its low bits select two bits to set in that block.
    """
    index_bits = min(max(seeds.count().bit_length(), 1), MAX_FILTER_BITS)
    mask_expr = (
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    blocks = seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits)).agg(
        F.bit_or(F.expr(mask_expr))
    )
    return collect_dense_array(blocks, 1 << index_bits, np.int64).view(np.uint64)


def _build_document_seeds(
    texts: DataFrame, bloom_filter: np.ndarray, ngram_size: int
) -> DataFrame:
    shift = np.uint64(65 - len(bloom_filter).bit_length())
    one = np.uint64(1)

    def extract_candidate_seeds(chunk: pa.Array) -> dict:
        seeds, bounds = _compute_seeds(chunk, ngram_size)
        masks = one << (seeds & 63) | one << (seeds >> 6 & 63)
        hit_indices = np.flatnonzero(
            bloom_filter[(seeds >> shift).view(np.int64)] & masks == masks
        )
        seeds_per_text = np.split(
            seeds[hit_indices].view(np.int64),
            np.searchsorted(hit_indices, bounds[1:-1]),
        )
        return {"seeds": [distinct(text_seeds) for text_seeds in seeds_per_text]}

    docs_with_seeds = annotate(
        texts, "text", extract_candidate_seeds, "seeds array<long>"
    )
    return docs_with_seeds.select("doc", F.explode("seeds").alias("seed"))
