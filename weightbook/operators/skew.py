"""Detect keys with too many rows for one task, and mitigate the skew by pre-aggregation or salting."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.operators.cleaning import quoted

MAX_GROUP_ROWS_KEY = "spark.weightbook.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

MAX_TASK_ROWS_KEY = "spark.weightbook.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 500_000

# Approximate limit on the number of splits across hot groups; beyond it, the splits grow instead.
# This bounds all per-key and per-split state regardless of data volume.
MAX_SPLITS = 16_384

# Expected sample count for a key at the size limit, which estimates its size to about 5 percent.
_SAMPLES_AT_LIMIT = 400


@dataclass(frozen=True)
class HotKeys:
    """Detected hot keys. ``test`` is a non-null predicate matching keys larger than ``piece_rows``."""

    test: Column
    piece_rows: int
    largest_rows: int


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is never split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling the key columns. If ``keys`` is empty, all rows form one group.

    The estimated counts only affect how work is distributed, never the results. Small files are
    sampled too, since millions of identical rows compress to almost nothing.
    """
    max_group_rows = get_max_group_rows(df.sparkSession)
    key_hash_sql = f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"
    fraction = min(_SAMPLES_AT_LIMIT / max_group_rows, 1.0)
    largest_groups = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(F.expr(key_hash_sql))
        .agg(F.ceil(F.count("*") / fraction).alias("size"))
        .filter(F.col("size") > max_group_rows)
        .orderBy(F.desc("size"))
        .take(MAX_SPLITS)
    )
    # Any key not collected is below the average of those that were, so it fits in one split.
    rows_per_split = max(
        max_group_rows, sum(size for _, size in largest_groups) // MAX_SPLITS
    )
    hot_hashes = [
        f"{key_hash}L" for key_hash, size in largest_groups if size > rows_per_split
    ]
    if not hot_hashes:
        return None
    # Build the predicate in SQL, since ``isin`` would make a JVM call for each of thousands of values.
    is_hot = F.expr(f"{key_hash_sql} IN ({', '.join(hot_hashes)})")
    return HotKeys(is_hot, rows_per_split, largest_groups[0]["size"])


def preaggregate_hot_keys(
    df: DataFrame,
    hot_keys: HotKeys | None,
    preaggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pre-aggregate only the hot keys, so that a single shuffle by key can handle every group."""
    if hot_keys is None:
        return df
    return preaggregate(df.filter(hot_keys.test)).unionByName(df.filter(~hot_keys.test))


def repartition_by_key(
    df: DataFrame,
    keys: Sequence[str],
    preaggregate: Callable[[DataFrame], DataFrame],
    probe_df: DataFrame,
) -> DataFrame:
    """Pre-aggregate hot keys and repartition by key, sizing the partitions by row count.

    Spark sizes tasks by compressed bytes, which can put millions of narrow rows in one task.
    ``probe_df`` is used to count rows and detect hot keys; pass ``df`` or a cheaper superset.
    """
    spark = df.sparkSession
    preaggregated_df = preaggregate_hot_keys(
        df, find_hot_keys(probe_df, keys), preaggregate
    )
    max_task_rows = int(spark.conf.get(MAX_TASK_ROWS_KEY, str(DEFAULT_MAX_TASK_ROWS)))
    num_tasks = math.ceil(probe_df.count() / max_task_rows)
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks <= num_cores:
        return preaggregated_df.repartition(*keys)
    return preaggregated_df.repartition(
        math.ceil(num_tasks / num_cores) * num_cores, *keys
    )


def salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt below ``num_buckets`` that spreads even identical rows and is stable on retry."""
    hashable_cols = (quoted(name) for name, dtype in df.dtypes if "map<" not in dtype)
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols), F.lit(num_buckets)
    )
