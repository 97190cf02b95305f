"""Range-partition hot groups into ordered slices, so that no window spans an entire hot group.

A window processes each group in a single task. One security can hold a third of all rows, and even
one of its days can be too large, so hot groups are split at boundaries sampled from their sort
keys. The boundaries are literals in the plan, so a row's slice depends only on the row and is
stable across task retries. Sampling only affects how balanced the slices are, never the results.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import ge, gt

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from weightbook.operators.skew import MAX_SPLITS, find_hot_keys
from weightbook.workspace import materialize

SLICE_COL = "_slice"
OVERLAP_COL = "_borrowed"

_COPY_COL = "_copy"
_SORT_KEY_COL = "_sort_key"
_SAMPLES_PER_SLICE = 256
_MAX_DUPLICATE_BOUNDARIES = 2


@dataclass(frozen=True)
class SlicedGroups:
    """Rows with a ``SLICE_COL`` index that is non-decreasing in each group's sort order.

    Rows copied into a later slice are flagged in ``OVERLAP_COL``. ``hot`` is a predicate matching
    the groups that were split, or ``None`` if there are none.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: Column | None = None

    @property
    def window(self) -> WindowSpec:
        """The ordered window partitioned by group and slice."""
        return Window.partitionBy(*self.keys, SLICE_COL).orderBy(*self.order)


def drop_slice_overlap(df: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns added by slicing."""
    return df.filter(~F.col(OVERLAP_COL)).drop(SLICE_COL, OVERLAP_COL, _COPY_COL)


def slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lead_in: int = 0,
    detect_skew: bool = True,
) -> SlicedGroups:
    """Split each hot group into slices by ``order_by`` (ascending, nulls first).

    If ``keys`` is empty, all rows form one group. Each slice also includes at least ``lead_in``
    preceding rows as overlap. The input is scanned more than once, so materialize it first if it is
    expensive or non-deterministic. Callers that already know the group sizes can skip hot key
    detection with ``detect_skew=False``.
    """
    hot_keys = find_hot_keys(df, keys) if detect_skew else None
    if hot_keys is None:
        single_slice_df = df.withColumns(
            {SLICE_COL: F.lit(0), OVERLAP_COL: F.lit(False)}
        )
        return SlicedGroups(single_slice_df, keys, order_by)

    hot_df = df.filter(hot_keys.test)
    bounds = _sample_slice_boundaries(
        hot_df, keys, order_by, hot_keys.piece_rows, lead_in
    )
    if (
        max(Counter(bound.end for bound in bounds).values(), default=0)
        > _MAX_DUPLICATE_BOUNDARIES
    ):
        # Rows with the same sort key span several slices. Add a tiebreaker ID and materialize it
        # so that it is stable across scans and retries.
        hot_df = materialize(
            hot_df.withColumn(_COPY_COL, F.monotonically_increasing_id())
        )
        df = hot_df.unionByName(df.filter(~hot_keys.test), allowMissingColumns=True)
        order_by = [*order_by, _COPY_COL]
        bounds = _sample_slice_boundaries(
            hot_df, keys, order_by, hot_keys.piece_rows, lead_in
        )

    keyed_df = df.withColumn(
        _SORT_KEY_COL, F.when(hot_keys.test, F.struct(*keys, *order_by))
    )
    keyed_df = _add_bucket_index(keyed_df, [bound.end for bound in bounds], gt, "_own")
    slice_index = F.col("_own")
    if lead_in:
        keyed_df = _add_bucket_index(
            keyed_df, [bound.lend_from for bound in bounds], ge, "_last"
        )
        slice_index = F.explode(F.sequence("_own", "_last"))
    sliced_df = keyed_df.withColumn(SLICE_COL, slice_index).withColumn(
        OVERLAP_COL, F.col(SLICE_COL) > F.col("_own")
    )
    return SlicedGroups(
        sliced_df.select(*df.columns, SLICE_COL, OVERLAP_COL),
        keys,
        order_by,
        hot_keys.test,
    )


def _sample_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_slice: int,
    lead_in: int,
) -> list[Row]:
    """Return sorted JSON sort keys for each slice's ``end`` and overlap start (``lend_from``).

    Samples are actual rows, so starting the overlap at a slice's ``lead_in``-th last sample gives
    the next slice at least that many rows, without an extra scan to find the exact ones.
    """
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    # Unlike ``sample``, a filter is pushed down below any parsing, so only sampled rows are parsed.
    sample_df = df.filter(F.rand(seed=0) < stride / rows_per_slice).select(
        *keys, *order_by
    )
    sort_key = F.struct(*keys, *order_by)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    bounds_df = sample_df.select(
        F.row_number().over(window).alias("rank"),
        sort_key.alias("end"),
        F.lag(sort_key, max(lead_in - 1, 0)).over(window).alias("lend_from"),
    ).filter(F.col("rank") % stride == 0)
    json_exprs = {name: F.to_json(name) for name in ("end", "lend_from")}
    for name, json_expr in json_exprs.items():
        # Skip boundaries that have too few preceding samples or do not round-trip through JSON.
        bounds_df = bounds_df.filter(
            F.from_json(json_expr, sample_df.schema) == F.col(name)
        )
    return bounds_df.orderBy("end", "rank").withColumns(json_exprs).take(2 * MAX_SPLITS)


def _add_bucket_index(
    df: DataFrame,
    bounds: Sequence[str],
    compare: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    """Add the number of ascending ``bounds`` that satisfy ``compare(sort_key, bound)``.

    Null sort keys get 0. This is a binary search with one projection per level, which Spark compiles.
    """
    level_type = ArrayType(df.schema[_SORT_KEY_COL].dataType)
    df = df.withColumn(output_col, F.lit(0))
    index = F.col(output_col)
    for power in reversed(range(len(bounds).bit_length())):
        step = 1 << power
        level_bounds = F.from_json(
            F.lit(f"[{','.join(bounds[step - 1 :: 2 * step])}]"), level_type
        )
        is_past_bound = compare(
            F.col(_SORT_KEY_COL), F.get(level_bounds, F.shiftright(index, power + 1))
        )
        df = df.withColumn(
            output_col, F.when(is_past_bound, index + step).otherwise(index)
        )
    return df
