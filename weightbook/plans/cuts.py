"""The earliest change date of each security's series, in a table small enough to broadcast.

Codes are hashed into a fixed number of buckets, and each bucket's cutoff is the earliest change
among its codes. A collision can only move a cutoff earlier, which adds work but changes no results.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.operators.cleaning import filter_not_null
from weightbook.operators.joins import MAX_BROADCAST_ROWS
from weightbook.workspace import materialize

CHANGED_SINCE_COL = "changed_since"


@dataclass(frozen=True)
class ChangeCutoffs:
    """Cutoff dates by hash bucket.

    ``rows`` holds the ``CHANGED_SINCE_COL`` date string for each changed bucket (``slot``), and
    ``slots`` is the total number of buckets.
    """

    rows: DataFrame
    slots: int

    def added_to(self, df: DataFrame, code: str = "code") -> DataFrame:
        """Add ``CHANGED_SINCE_COL`` to ``df`` without a shuffle. It is null for unchanged buckets."""
        join_condition = _hash_bucket(code, self.slots) == F.col("slot")
        return df.join(F.broadcast(self.rows), join_condition, "left").drop("slot")


def compute_change_cutoffs(changed: DataFrame) -> ChangeCutoffs:
    """Compute cutoffs from added and removed raw rows. A null date gives a cutoff before all dates."""
    bucket = _hash_bucket("cod", MAX_BROADCAST_ROWS).alias("slot")
    earliest_change = F.min(F.coalesce("date", F.lit(""))).alias(CHANGED_SINCE_COL)
    cutoffs_df = filter_not_null(changed, "cod").groupBy(bucket).agg(earliest_change)
    return ChangeCutoffs(materialize(cutoffs_df), MAX_BROADCAST_ROWS)


def _hash_bucket(code: str, slots: int) -> Column:
    return F.pmod(F.xxhash64(code), F.lit(slots))
