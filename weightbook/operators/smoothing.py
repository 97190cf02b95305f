"""Exponential smoothing implemented with window sums to avoid row-by-row Python."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Within a block, terms are scaled up by at most ten to this power, far below overflow.
_BLOCK_DECADES = 100


def add_exponential_smoothing(
    df: DataFrame, key: str, order_by: str, value_col: str, alpha: float
) -> DataFrame:
    """Add ``smoothed_mean`` and ``smoothed_std`` of a non-null column, for groups of bounded size.

    With ``d = value - previous m``, each row sets ``m += alpha * d`` and
    ``v = (1 - alpha) * (v + alpha * d * d)``, starting from the first value and ``v = 0``.

    Both are sums of terms that decay by a constant factor per row: divide out the decay, take a
    running sum and reapply the decay. To avoid overflow, the sum restarts for each block of rows and
    carries over the previous block's sum. Earlier blocks have decayed below double precision.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"The weight must lie between 0 and 1, not {alpha}")
    decay = 1 - alpha
    block_size = math.floor(_BLOCK_DECADES / -math.log10(decay))
    index_in_block = F.pmod("_index", F.lit(block_size))
    series_window = Window.partitionBy(key).orderBy("_block", order_by)
    block_window = Window.partitionBy(key, "_block").orderBy(order_by)

    def add_decayed_sum(
        input_df: DataFrame, output_col: str, term: Column
    ) -> DataFrame:
        scaled_sum = F.sum(term / F.col("_decay")).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        carryover = F.last(
            F.when(index_in_block == block_size - 1, F.col(output_col)),
            ignorenulls=True,
        ).over(series_window.rowsBetween(Window.unboundedPreceding, -1))
        return input_df.withColumn(output_col, scaled_sum * F.col("_decay")).withColumn(
            output_col,
            F.col(output_col)
            + F.coalesce(carryover, F.lit(0.0)) * decay * F.col("_decay"),
        )

    indexed_df = (
        df.withColumn(
            "_index", F.row_number().over(Window.partitionBy(key).orderBy(order_by)) - 1
        )
        .withColumn("_block", F.floor(F.col("_index") / block_size))
        .withColumn("_decay", F.pow(F.lit(decay), index_in_block))
    )
    row_weight = F.when(F.col("_index") == 0, 1.0).otherwise(alpha)
    mean_df = add_decayed_sum(
        indexed_df, "smoothed_mean", row_weight * F.col(value_col)
    )
    residual = F.coalesce(
        F.col(value_col) - F.lag("smoothed_mean").over(series_window), F.lit(0.0)
    )
    variance_df = add_decayed_sum(
        mean_df.withColumn("_surprise", residual),
        "_variance",
        decay * alpha * F.col("_surprise") * F.col("_surprise"),
    )
    return variance_df.select(
        *df.columns, "smoothed_mean", F.sqrt("_variance").alias("smoothed_std")
    )
