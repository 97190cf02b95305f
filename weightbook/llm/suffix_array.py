"""Suffix array and LCP (longest common prefix) construction by prefix doubling on DataFrames.

A suffix's rank is the base offset of its first symbol plus the number of smaller suffixes that
start with the same symbol. Ranks are therefore only ever refined, and sequences with final ranks
are excluded from later iterations. Each iteration aggregates rank pairs before sorting them, so a
million identical suffixes contribute a single row to the sort.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.llm.frames import join_lookup_table, store
from weightbook.operators.running import add_running_totals

# Ranks for prefix lengths 1, 32, 1024, ... are retained for the LCP computation.
_FAN_OUT = 32


@dataclass(frozen=True)
class SuffixArray:
    """Suffix ranks and their LCP values.

    ``suffixes`` maps each ``position`` to its ``rank``. Identical suffixes share a rank.

    ``entries`` has one row per rank: its first ``symbol``, its LCP length with the previous entry
    (``lcp``), and its maximum LCP length with any other suffix (``repeat``).
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(symbols_df: DataFrame, has_hot_symbol: bool) -> SuffixArray:
    """Build a suffix array over all sequences in ``symbols_df``.

    Each sequence occupies consecutive ``position`` values up to ``end`` (exclusive). Any two
    ``symbol`` values must differ by at least the number of occurrences of the smaller one.
    """
    active = symbols_df.select(
        "position",
        "end",
        F.col("symbol").alias("rank"),
        F.lit(True).alias("tied"),
        F.array("symbol").alias("levels"),
    )
    prefix_length, n_levels, finished = 1, 1, []
    while True:
        if prefix_length == _FAN_OUT**n_levels:
            active = active.withColumn(
                "levels", F.array_append("levels", F.col("rank"))
            )
            n_levels += 1
        sequence_window = Window.partitionBy("end")
        next_rank = F.lead("rank", prefix_length, -1).over(
            sequence_window.orderBy("position")
        )
        has_ties = F.max("tied").over(sequence_window)
        paired = store(active.withColumns({"next": next_rank, "busy": has_ties}))
        finished.append(paired.filter(~F.col("busy")))
        prefix_length *= 2
        prefix_ranks = _rank_prefixes(
            paired.filter("tied"), prefix_length, has_hot_symbol
        )
        active = join_lookup_table(
            paired.filter("busy").drop("tied"), prefix_ranks, ["rank", "next"], "left"
        ).select(
            "position",
            "end",
            F.coalesce("refined", "rank").alias("rank"),
            F.coalesce("tied", F.lit(False)).alias("tied"),
            "levels",
        )
        if prefix_ranks.filter("tied").isEmpty():
            break
    ranked_dfs = (
        df.select("position", "end", "rank", "levels") for df in (*finished, active)
    )
    suffixes = store(reduce(DataFrame.union, ranked_dfs))
    return SuffixArray(
        suffixes.select("position", "rank"), _build_lcp_entries(suffixes, n_levels)
    )


def add_running_sum(
    df: DataFrame, keys: list[str], order_col: str, amount: Column, has_hot_symbol: bool
) -> DataFrame:
    """Add the per-group cumulative sum of ``amount`` as ``running``, slicing oversized groups."""
    if has_hot_symbol:
        return add_running_totals(store(df), keys, [order_col], {"running": amount})
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("running", F.sum(amount).over(window))


def _rank_prefixes(
    tied_df: DataFrame, prefix_length: int, has_hot_symbol: bool
) -> DataFrame:
    """Rank prefixes of ``prefix_length`` symbols and flag ties that longer prefixes could break."""
    n = F.col("n")
    length = F.col("end") - F.col("position")
    pair_counts = tied_df.groupBy("rank", "next").agg(
        F.count("*").alias("n"), F.max(length).alias("longest")
    )
    return store(
        add_running_sum(pair_counts, ["rank"], "next", n, has_hot_symbol).select(
            "rank",
            "next",
            (F.col("rank") + F.col("running") - n).alias("refined"),
            ((n > 1) & (F.col("longest") > prefix_length)).alias("tied"),
        )
    )


def _build_lcp_entries(suffixes: DataFrame, n_levels: int) -> DataFrame:
    length = (F.col("end") - F.col("position")).alias("length")
    distinct_df = store(
        suffixes.groupBy("rank", F.col("levels")[0].alias("symbol"), length).agg(
            F.count("*").alias("n"), F.min("position").alias("position")
        )
    )
    suffix = F.struct(
        "rank", "position", (F.col("position") + F.col("length")).alias("end")
    )
    next_rank = (F.col("rank") + F.col("n")).alias("rank")
    adjacent_pairs = (
        distinct_df.select("symbol", next_rank, suffix.alias("before"))
        .join(
            distinct_df.select("symbol", "rank", suffix.alias("after")),
            ["symbol", "rank"],
        )
        .withColumn("lcp", F.lit(0).cast("long"))
    )
    for level in reversed(range(n_levels)):
        adjacent_pairs = _extend_prefixes(adjacent_pairs, suffixes, level)

    zero, lcp = F.lit(0).cast("long"), F.col("lcp")
    pair_entries = [
        F.struct(
            F.col(f"{side}.rank").alias("rank"),
            entry_lcp.alias("lcp"),
            lcp.alias("repeat"),
        )
        for side, entry_lcp in (("before", zero), ("after", lcp))
    ]
    duplicate_length = F.when(F.col("n") > 1, F.col("length")).otherwise(0)
    return store(
        adjacent_pairs.select("symbol", F.inline(F.array(*pair_entries)))
        .union(distinct_df.select("symbol", "rank", zero, duplicate_length))
        .groupBy("symbol", "rank")
        .agg(F.max("lcp").alias("lcp"), F.max("repeat").alias("repeat"))
    )


def _extend_prefixes(
    adjacent_pairs: DataFrame, suffixes: DataFrame, level: int
) -> DataFrame:
    """Extend each pair's ``lcp`` by the consecutive blocks whose ranks match at this level."""
    stride = _FAN_OUT**level
    block_rank = F.coalesce(F.get("levels", level), "rank").alias("rank")
    sorted_blocks = F.sort_array(F.collect_list(F.struct("position", block_rank)))
    sequences = suffixes.groupBy("end").agg(sorted_blocks["rank"].alias("ranks"))
    for side in ("before", "after"):
        start = f"int({side}.position + lcp - end + size(ranks))"
        blocks = ", ".join(
            f"get(ranks, {start} + {step * stride})" for step in range(_FAN_OUT)
        )
        adjacent_pairs = (
            adjacent_pairs.withColumn("end", F.col(f"{side}.end"))
            .join(sequences, "end")
            .withColumn(f"{side}_blocks", F.expr(f"array({blocks})"))
            .drop("end", "ranks")
        )
    matches = F.zip_with(
        "before_blocks", "after_blocks", lambda a, b: (a == b).eqNullSafe(True)
    )
    extended_lcp = F.col("lcp") + (F.array_position(matches, False) - 1) * stride
    return adjacent_pairs.withColumn("lcp", extended_lcp).drop(
        "before_blocks", "after_blocks"
    )
