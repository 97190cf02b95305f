"""Exact order statistics for groups of any size.

Values are pre-aggregated into counts before the shuffle and ranked with a sliced running total,
so no single task has to collect all of a group's values.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.functions.statistics import mean_and_stddev, statistic_names
from weightbook.operators.joins import join_per_key
from weightbook.operators.running import add_running_totals
from weightbook.workspace import materialize

WEIGHT_COL = "weight"

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with their counts in ``WEIGHT_COL``."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias(WEIGHT_COL))


def values_at_positions(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return each group's size ``n`` and its values at the 1-based ranks from ``positions(n)``.

    Ranks are clamped to 1..n, and fractional ranks are linearly interpolated.
    """
    rank_weights = {"_last_rank": F.col(WEIGHT_COL)}
    ranked_df = add_running_totals(
        counts_df, keys, [value_col], rank_weights, totals={"n": "_last_rank"}
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_last_rank") >= rank, F.col(value_col)))

    def interpolate(position: Column) -> Column:
        position = F.least(F.greatest(position, F.lit(1)), F.col("n"))
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    stats = [
        interpolate(rank).alias(name) for name, rank in positions(F.col("n")).items()
    ]
    return ranked_df.groupBy(*keys, "n").agg(*stats)


def summary_statistics(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, name_template: str
) -> DataFrame:
    """Compute ``n``, mean, median, stddev, max and min per group. Keys must not be null."""
    medians_df = values_at_positions(
        counts_df, keys, value_col, lambda n: {"_median": F.ceil(n / 2)}
    )
    offset = F.col(value_col) - F.col("_median")
    mean, stddev = mean_and_stddev(
        F.col("n"),
        F.col("_median"),
        F.sum(F.col(WEIGHT_COL) * offset),
        F.sum(F.col(WEIGHT_COL) * offset * offset),
    )
    stats = (mean, F.col("_median"), stddev, F.max(value_col), F.min(value_col))
    return (
        join_per_key(counts_df, medians_df, keys)
        .groupBy(*keys, "n", "_median")
        .agg(
            *(
                stat.alias(name)
                for name, stat in zip(statistic_names(name_template), stats)
            )
        )
        .drop("_median")
    )


def _quartiles(counts_df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute quartiles at rank ``n * p + 0.5``: definition 5 of Hyndman and Fan (1996)."""
    return values_at_positions(
        counts_df,
        [key],
        value_col,
        lambda n: {name: n * p + 0.5 for name, p in _QUARTILES.items()},
    )


def _outlier_side(value: Column) -> Column:
    fence_distance = _IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.when(
        (F.col("q1") - fence_distance) - value > _FENCE_TOLERANCE, "low"
    ).when(value - (F.col("q3") + fence_distance) > _FENCE_TOLERANCE, "high")


def box_statistics(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count of finite values per non-null key."""
    counts_df = materialize(value_counts(df, [key], value_col))
    is_inlier = _outlier_side(F.col(value_col)).isNull()
    return (
        join_per_key(counts_df, _quartiles(counts_df, key, value_col), [key])
        .groupBy(key, "n", *_QUARTILES)
        .agg(
            F.min(F.when(is_inlier, F.col(value_col))).alias("lower_whisker"),
            F.max(F.when(is_inlier, F.col(value_col))).alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col(WEIGHT_COL))).alias(
                "n_outliers"
            ),
        )
    )


def box_outliers(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the rows outside their group's whiskers, with ``side`` set to ``low`` or ``high``."""
    quartiles_df = _quartiles(
        materialize(value_counts(df, [key], value_col)), key, value_col
    )
    flagged_df = join_per_key(df, quartiles_df, [key]).withColumn(
        "side", _outlier_side(F.col(value_col))
    )
    return flagged_df.filter(F.col("side").isNotNull()).select(*df.columns, "side")
