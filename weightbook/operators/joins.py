"""Skew-resistant joins for data where a few hot keys hold most of the rows.

Adaptive query execution (AQE) does not optimise a skewed join if one side is aggregated on the join
key, or if a downstream step reuses the partitioning. Both are common in this project, so these
joins use explicit salting.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.operators.cleaning import quoted
from weightbook.operators.skew import find_hot_keys, salt

MAX_BROADCAST_ROWS = 1_000_000
MAX_INLINE_VALUES = 1_000
LOOKUP_SALT_BUCKETS = 64

_SALT_COL = "_salt"


def join_per_key(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a table that has one row per key, preserving the column order of ``rows``.

    ``per_key`` is broadcast if it is known to be small. Otherwise hot keys are salted in ``rows``,
    and only those keys are replicated in ``per_key``.
    """
    left_cols = rows.columns
    join_keys = list(keys)
    salt_col = _SALT_COL
    while salt_col in (name.lower() for name in (*left_cols, *per_key.columns)):
        salt_col += "_"
    if _within_broadcast_threshold(per_key):
        per_key = F.broadcast(per_key)
    elif hot_keys := find_hot_keys(rows, keys):
        n_buckets = F.when(
            hot_keys.test, math.ceil(hot_keys.largest_rows / hot_keys.piece_rows)
        ).otherwise(1)
        rows = rows.withColumn(salt_col, salt(rows, n_buckets))
        per_key = per_key.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        join_keys.append(salt_col)
    joined = rows.join(per_key, join_keys, how).drop(salt_col)
    added_cols = (name for name in joined.columns if name not in left_cols)
    return joined.select(*map(quoted, (*left_cols, *added_cols)))


def filter_by_values(rows: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` value appears in the single-column ``values_df``.

    Short lists use an ``isin`` filter, which enables partition and row group pruning. Long lists
    use a semi join.
    """
    values = [value for (value,) in values_df.take(MAX_INLINE_VALUES + 1)]
    if len(values) <= MAX_INLINE_VALUES:
        return rows.filter(F.col(column).isin(values))
    return join_per_key(rows, values_df.toDF(column).distinct(), [column], "left_semi")


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with a narrow, usually small lookup table on low-cardinality keys.

    Runs a count on the lookup, then broadcasts it if small or replicates it for every salt bucket.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys))
    salted = rows.withColumn(_SALT_COL, salt(rows, LOOKUP_SALT_BUCKETS))
    replicated = lookup.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*keys, _SALT_COL]).drop(_SALT_COL)


def _within_broadcast_threshold(rows: DataFrame) -> bool:
    """Check the optimizer's size estimate against the auto-broadcast threshold.

    The estimate does not trigger a job and assumes that filters remove no rows.
    """
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()
