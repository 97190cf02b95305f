"""Row numbers and running totals for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.operators.slicing import (
    SLICE_COL,
    SlicedGroups,
    slice_groups,
    drop_slice_overlap,
)

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Number each group's rows consecutively from 1, optionally adding its size as ``size_col``."""
    return add_running_totals(
        df,
        keys,
        order_by,
        {output_col: F.lit(1)},
        {size_col: output_col} if size_col else None,
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum column for each entry in ``amounts``.

    Amounts must not be negative or null. ``totals`` maps additional column names to entries of
    ``amounts`` to sum over the whole group. If ``keys`` is empty, all rows form one group.
    """
    return drop_slice_overlap(
        sum_across_slices(slice_groups(df, keys, order_by), amounts, totals)
    )


def sum_across_slices(
    groups: SlicedGroups,
    amounts: Mapping[str, Column],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute running totals within each slice, then add the sums of the preceding slices."""
    totals = totals or {}
    cumulative_window = groups.window.rowsBetween(*_CUMULATIVE_FRAME)
    unbounded_window = groups.window.rowsBetween(*_UNBOUNDED_FRAME)
    local_sums = {
        name: F.sum(amount).over(cumulative_window) for name, amount in amounts.items()
    }
    local_sums |= {
        name: F.sum(amounts[source]).over(unbounded_window)
        for name, source in totals.items()
    }
    local_sums_df = groups.rows.withColumns(local_sums)
    if groups.hot is None:
        return local_sums_df

    # Cap at the next slice's offset to keep floating-point sums monotonic across slice boundaries.
    group_sums = {
        name: F.least(
            F.col(name) + F.coalesce(f"_before.{name}", F.lit(0)),
            F.col(f"_through.{name}"),
        )
        for name in amounts
    }
    group_sums |= {
        name: F.coalesce(f"_total.{source}", name) for name, source in totals.items()
    }
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_of.{name}"))
        for name in (*groups.keys, SLICE_COL)
    ]
    joined_df = local_sums_df.join(
        F.broadcast(_slice_offsets(groups, amounts)), join_condition, "left"
    )
    return joined_df.withColumns(group_sums).select(local_sums_df.columns)


def _slice_offsets(groups: SlicedGroups, amounts: Mapping[str, Column]) -> DataFrame:
    """Return one row of offsets per slice of a hot group, so ``skew.MAX_SPLITS`` bounds the size."""
    slice_sums_df = (
        groups.rows.filter(groups.hot)
        .groupBy(*groups.keys, SLICE_COL)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    )

    def sum_over_frame(start: int, end: int) -> Column:
        window = (
            Window.partitionBy(*groups.keys).orderBy(SLICE_COL).rowsBetween(start, end)
        )
        return F.struct(*(F.sum(name).over(window).alias(name) for name in amounts))

    return slice_sums_df.select(
        F.struct(*groups.keys, SLICE_COL).alias("_of"),
        sum_over_frame(Window.unboundedPreceding, -1).alias("_before"),
        sum_over_frame(*_CUMULATIVE_FRAME).alias("_through"),
        sum_over_frame(*_UNBOUNDED_FRAME).alias("_total"),
    )
