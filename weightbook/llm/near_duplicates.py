"""Near-duplicate clustering with LSH on min-max signatures and exact Jaccard verification.

Documents with identical shingle sets collapse into one node. Any two nodes that share a bucket end
up either compared or connected, without materializing the candidate pairs:

1. The members of each bucket are compared with its lowest-id node. This connects a cluster of very
   similar documents in linear time, regardless of its size.
2. If a bucket's remaining members still span several components, those outside its largest
   component are compared with the rest. Oversized buckets are first pruned of members that provably
   have too many unshared shingles to match, such as pages that share only boilerplate.

Comparisons run in tiles of two blocks of bounded size, and a tile returns only a spanning forest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.llm import minmax_hash
from weightbook.llm.frames import (
    annotate,
    document_key,
    unique_column_name,
    id_from_key,
    select_keyed_texts,
    join_lookup_table,
    store,
    join_annotations,
    exclude_documents,
)
from weightbook.operators.components import connected_components


@dataclass(frozen=True)
class SimilarityRule:
    """Jaccard similarity settings: sets match if 100 * intersection >= ``min_percent`` * union.

    A shingle is ``shingle_words`` consecutive words, with A-Z lowercased. The band count is chosen
    so that a pair exactly at the threshold is missed with at most ``miss_probability``; more
    similar pairs are missed far less often. Block sizes bound task memory and do not affect results.
    """

    min_percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-5
    block_documents: int = 256
    block_shingles: int = 100_000

    def __post_init__(self) -> None:
        if not (50 <= self.min_percent <= 100 and self.shingle_words >= 1):
            raise ValueError(
                "Use a threshold from 50 to 100 percent and at least one word"
            )


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the lowest id in the row's cluster) and ``kept``.

    ``kept`` is true for every row of each cluster's first document. A text shorter than a shingle
    forms a single shingle. A null text, or one without words, matches nothing.

    Texts are never truncated. Duplicate rows count as one document and get the same result, and
    null ids sort last. Existing columns with the output names are overwritten. Empty input gives
    empty output.
    """
    assignments = _assign_representatives(
        select_keyed_texts(docs, id_col, text_col), rule
    )

    def build_output_columns(assignment: Column) -> dict[str, Column]:
        return {
            "n_shingles": assignment["n_shingles"],
            "component_id": F.least(
                F.col(id_col).cast("long"), id_from_key(assignment["leader"])
            ),
            "kept": assignment["leads"],
        }

    return join_annotations(
        docs, document_key(id_col, text_col), assignments, build_output_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row of each cluster's first document, breaking ties by the row's JSON form."""
    key = document_key(id_col, text_col)
    is_representative = F.col("leads")
    assignments = _assign_representatives(
        select_keyed_texts(docs, id_col, text_col), rule
    )
    duplicates = store(
        assignments.filter(~is_representative | (F.col("n_rows") > 1)).select(
            "doc", "leads"
        )
    )
    unique_rows = exclude_documents(docs, key, duplicates.select("doc"))
    if duplicates.filter(is_representative).isEmpty():
        return unique_rows
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_place")
    tied_rows = join_lookup_table(
        docs.withColumn(key_col, key),
        duplicates.filter(is_representative).select("doc").toDF(key_col),
        [key_col],
    )
    window = Window.partitionBy(key_col).orderBy(F.to_json(F.struct("*")))
    first_rows = tied_rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) == 1
    )
    return unique_rows.union(first_rows.drop(key_col, rank_col))


def _assign_representatives(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each ``doc`` with its ``n_shingles``, ``n_rows`` and cluster representative.

    ``leader`` is the representative's key, and ``leads`` is true for the representative itself.
    """
    n_bands = minmax_hash.band_count(rule.min_percent / 100, rule.miss_probability)
    shingle_size = rule.shingle_words
    sketches = annotate(
        texts,
        "text",
        lambda chunk: minmax_hash.compute_lsh_sketch(chunk, shingle_size, n_bands),
        "n_shingles long, fingerprint binary, buckets array<long>",
    )
    sketches = store(sketches.drop("text"))
    nodes = store(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("doc").alias("doc"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("n"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes_with_roots = _with_roots(
        nodes.drop("buckets", "n_shingles"),
        _find_connected_components(nodes, texts, rule),
    )
    clusters = nodes_with_roots.groupBy("root").agg(
        F.min("doc").alias("leader"), F.sum("n").alias("size")
    )
    clustered_nodes = join_lookup_table(
        nodes_with_roots, store(clusters.filter(F.col("size") > 1)), ["root"]
    )
    return (
        join_lookup_table(
            sketches,
            store(clustered_nodes.select("fingerprint", "leader")),
            ["fingerprint"],
            "left",
        )
        .groupBy("doc", "n_shingles", F.coalesce("leader", "doc").alias("leader"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("leads", F.col("doc") == F.col("leader"))
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Compute connected components over the verified edges between nodes that share a bucket."""
    entries = nodes.select(F.explode("buckets").alias("bucket"), "node")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    members = store(
        join_lookup_table(entries, store(buckets.filter(F.col("n") > 1)), ["bucket"])
    )
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    candidate_nodes = candidate_nodes.select("doc", "node", "n_shingles")
    candidates = store(
        join_lookup_table(texts, store(candidate_nodes), ["doc"])
        .drop("doc")
        .dropDuplicates(["node"])
    )

    is_pivot = F.col("node") == F.col("pivot")
    pivot_groups = members.select(
        F.col("pivot").alias("group"), "node", is_pivot.alias("outsider")
    )
    components = connected_components(
        _verify_candidate_pairs(pivot_groups.distinct(), candidates, rule)
    )

    non_pivots = members.filter(~is_pivot & (F.col("n") > 2)).select("bucket", "node")
    unresolved = _find_multi_component_buckets(_with_roots(non_pivots, components))
    if unresolved.isEmpty():
        return components
    new_edges = _verify_candidate_pairs(
        _prune_unmatchable_members(unresolved, candidates, rule), candidates, rule
    )
    return _merge_components(components, new_edges)


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components joined by new edges, rerunning connected components on the roots only."""
    relabelled_edges = _with_roots(edges.toDF("node", "other"), components).selectExpr(
        "other AS node", "root AS other"
    )
    root_mapping = connected_components(
        _with_roots(relabelled_edges, components).select("root", "other")
    )
    members = _with_roots(
        components.selectExpr("node AS member", "root AS node"), root_mapping
    )
    return store(root_mapping.union(members.select("member", "root")))


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup_table(df, components, ["node"], "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagging those outside the largest component."""
    buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root")).alias("core"), F.sum("count").alias("size")
        )
        .filter(F.col("core.count") < F.col("size"))
    )
    is_outside_largest = (F.col("root") != F.col("core.root")).alias("outsider")
    unresolved = join_lookup_table(members, store(buckets), ["bucket"])
    return store(
        unresolved.select(
            F.col("bucket").alias("group"), "node", is_outside_largest, "root", "size"
        )
    )


def _prune_unmatchable_members(
    members: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Drop members of oversized buckets whose similarity upper bound is below the threshold.

    The bound assumes that the bucket's smallest set contains all of the member's shingles that
    occur in other components.
    """
    is_oversized = F.col("size") > 2 * rule.block_documents
    if members.filter(is_oversized).isEmpty():
        return members
    nodes_to_check = candidates.join(
        members.filter(is_oversized).select("node", "root").distinct(), "node"
    )
    counts = candidates.select("node", "n_shingles").join(
        _count_unshared_shingles(nodes_to_check, rule), "node", "left"
    )
    member_stats = join_lookup_table(
        members.filter(is_oversized), store(counts.fillna(0)), ["node"]
    )
    min_sizes = store(
        member_stats.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    )
    max_intersection = F.col("n_shingles") - F.col("count")
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    matchable = join_lookup_table(member_stats, min_sizes, ["group"]).filter(
        100 * max_intersection >= rule.min_percent * min_union
    )
    return members.filter(~is_oversized).union(matchable.select(members.columns))


def _count_unshared_shingles(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return a lower-bound ``count`` of each node's shingles that occur in no other component."""
    shingle_size = rule.shingle_words

    def hash_shingles(texts: pa.Array) -> dict:
        return {
            "set": [
                hashes.view(np.int64)
                for hashes in minmax_hash.shingle_hashes(texts, shingle_size)
            ]
        }

    # Count each shingle for at most two of its nodes to avoid joining it back to all of them.
    return (
        annotate(nodes, "text", hash_shingles, "set array<long>")
        .select("node", "root", F.explode("set").alias("shingle"))
        .groupBy("shingle")
        .agg(
            (F.min("root") == F.max("root")).alias("unshared"),
            F.array_distinct(F.array(F.min("node"), F.max("node"))).alias("holders"),
        )
        .filter("unshared")
        .select(F.explode("holders").alias("node"))
        .groupBy("node")
        .count()
    )


def _verify_candidate_pairs(
    members: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Compare each ``outsider`` with the rest of its group in tiles and return verified edges."""
    block_fraction = F.least(
        F.greatest(
            F.lit(1 / rule.block_documents), F.col("n_shingles") / rule.block_shingles
        ),
        F.lit(1.0),
    )
    is_outer = F.col("outsider")
    n_outer = F.col("outer_blocks")
    n_inner = F.col("inner_blocks")
    member_sizes = store(
        join_lookup_table(members, candidates.select("node", "n_shingles"), ["node"])
    )
    block_counts = member_sizes.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_outer, block_fraction))).alias("outer_blocks"),
        F.coalesce(F.ceil(F.sum(F.when(~is_outer, block_fraction))), F.lit(1)).alias(
            "inner_blocks"
        ),
    )
    node_hash = F.xxhash64("group", "node")
    block_id = F.when(is_outer, F.pmod(node_hash, n_outer)).otherwise(
        n_outer + F.pmod(node_hash, n_inner)
    )
    paired_block_ids = F.sequence(
        F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tiles = (
        join_lookup_table(
            member_sizes, store(block_counts.filter(n_outer > 0)), ["group"]
        )
        .join(
            candidates.select("node", F.make_valid_utf8("text").alias("text")), "node"
        )
        .select(
            "group",
            "node",
            "text",
            block_id.alias("own"),
            F.explode(paired_block_ids).alias("other"),
        )
        .filter(F.col("own") != F.col("other"))
        .select(
            "group",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            "node",
            "text",
        )
    )
    shingle_size = rule.shingle_words
    min_percent = rule.min_percent

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = minmax_hash.find_spanning_edges(
            tile["text"].to_pylist(), shingle_size, min_percent
        )
        endpoints = tile["node"].to_numpy()[np.array(list(edges), int).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "root": endpoints[:, 1]})

    return tiles.groupBy("group", "low", "high").applyInArrow(
        verify_tile, "node long, root long"
    )
