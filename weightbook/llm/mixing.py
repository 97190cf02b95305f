"""Mixing sources to target weights by upsampling and downsampling their documents.

One pass sums the token counts of each source. The resulting sampling rates are joined back, and
each document's copy count is sampled independently, so no source is ever collected in one place.

Independent sampling can leave a source with few documents or skewed sizes far from its target. Such
a source is resampled with the next seed, as in rejective sampling (Hájek, 1964). Seeds are
evaluated on the documents' sizes and hashes, so they need no extra pass over the texts.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.llm.frames import join_lookup_table, store, uniform, join_annotations
from weightbook.llm.tokens import WORD_PATTERN
from weightbook.operators.running import add_row_numbers

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. ``None`` matches the null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.when(F.lit(False), 0.0)
        for name, value in weights.items():
            weight = weight.when(F.col("source").eqNullSafe(name), float(value))
        return sources.withColumn("weight", weight.otherwise(float(default)))

    return add_weights


def cycled_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a function that cycles ``pattern`` over sources in code point order, nulls last."""
    if not pattern or min(pattern) < 0:
        raise ValueError("The pattern needs at least one weight and no negative one")

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        numbered = add_row_numbers(flagged, [], ["unnamed", "source"], "place")
        weights = F.lit([float(weight) for weight in pattern])
        weight_index = ((F.col("place") - 1) % len(pattern)).cast("int")
        return numbered.select(
            *sources.columns, F.get(weights, weight_index).alias("weight")
        )

    return add_weights


def plan_copies(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    tolerance: float = 0.01,
    attempts: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add each row's ``size`` in words and ``copies``, and its ``source_size`` and ``target``.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is
    capped at ``max_repeats`` times its source's size, and the excess is redistributed to the other
    sources. With rate = target / source_size, a document gets floor(rate) copies, plus one if a
    hash of its id and text falls below the rate's fractional part. Sampling is therefore
    deterministic, and duplicate rows, which are all counted, get the same number of copies.

    Each source uses the first of ``attempts`` seeds whose relative error from the target is within
    ``tolerance``, falling back to the closest. With one attempt, all draws are strictly independent.

    A null text has size 0, null is a separate source, and a source without words gets no copies.
    Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    if budget < 0 or max_repeats < 0:
        raise ValueError("The budget and the number of repeats must not be negative")
    if tolerance < 0 or attempts < 1:
        raise ValueError(
            "Use at least one attempt and a tolerance that is not negative"
        )
    text = F.col(text_col).cast("string")
    source = F.col(source_col).cast("string")
    word_count = F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_hash = F.xxhash64(F.lit(seed), id_col, text)
    doc_stats = store(
        docs.select(source, word_count, doc_hash).toDF("source", "size", "ticket")
    )
    source_sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_targets(
        store(weight_fn(store(source_sizes))), budget, max_repeats
    )
    source_plans = store(
        _select_sampling_attempts(doc_stats, targets, attempts, tolerance)
    )

    def build_output_columns(source_plan: Column) -> dict[str, Column]:
        return {
            "size": word_count,
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "copies": _sample_copy_count(
                doc_hash, source_plan["rate"], source_plan["attempt"]
            ),
        }

    return join_annotations(
        docs, _source_key(source), source_plans, build_output_columns, fixed_width=True
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_copies`` to one row per copy, numbered from 1 in ``copy``."""
    sampled = plan.filter(F.col("copies") > 0)
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _source_key(source: Column) -> Column:
    """Hash the source name to a fixed-width join key. Only the null source gets an empty key."""
    return F.coalesce(F.unhex(F.sha2(source, 256)), F.lit(b""))


def _sample_copy_count(doc_hash: Column, rate: Column, attempt: Column) -> Column:
    has_extra_copy = uniform(doc_hash, attempt) < rate - F.floor(rate)
    return F.floor(rate) + has_extra_copy.cast("long")


def _select_sampling_attempts(
    doc_stats: DataFrame, targets: DataFrame, attempts: int, tolerance: float
) -> DataFrame:
    """Return the size, target, sampling ``rate`` and selected ``attempt`` per source ``key``."""
    key = _source_key(F.col("source")).alias("key")
    target = F.col("target")
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)).alias("rate")
    rates = targets.select(key, "source_size", "target", rate)
    sampled_size = F.sum(
        F.col("size")
        * _sample_copy_count(F.col("ticket"), F.col("rate"), F.col("attempt"))
    )
    return (
        join_lookup_table(doc_stats.select(key, "size", "ticket"), rates, ["key"])
        .withColumn("attempt", F.explode(F.sequence(F.lit(1), F.lit(attempts))))
        .groupBy(*rates.columns, "attempt")
        .agg(F.greatest(F.abs(sampled_size - target), tolerance * target).alias("miss"))
        .groupBy(*rates.columns)
        .agg(F.min_by("attempt", F.struct("miss", "attempt")).alias("attempt"))
    )


def _allocate_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate targets by raising the words per unit weight until no more sources hit their cap."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (F.sum("source_size") * float(budget)).alias("wanted"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)).alias("given"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = (totals.wanted - totals.given) / totals.open_weight
        n_capped = totals.n_full
