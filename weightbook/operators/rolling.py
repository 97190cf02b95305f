"""Exact rolling statistics over trailing row-based window frames."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from weightbook.functions.statistics import mean_and_stddev, statistic_names
from weightbook.operators.slicing import SLICE_COL, slice_groups, drop_slice_overlap

# Increases within a group, with gaps. Breaks ties between rows that differ only in their statistics.
ORDINAL_COL = "series_ordinal"

_ROW_NUMBER_BITS = 32
_MAX_UNROLLED_TERMS = 7


def compute_array_statistics(
    df: DataFrame, array_col: str, name_template: str, max_size: int | None = None
) -> DataFrame:
    """Replace an array column with its mean, median, stddev, max and min.

    The arrays must not contain nulls. ``name_template`` names the outputs, e.g. ``{}_part``.

    Sums over short arrays are unrolled because Spark generates code for plain expressions but
    interprets ``aggregate``. A small ``max_size`` omits ``aggregate`` from the plan entirely.
    """
    count = F.size(array_col)
    median = F.col("_median")

    def sum_terms(term: Callable[[Column], Column]) -> Column:
        unrolled_sum = sum(
            F.zeroifnull(term(F.get(array_col, i))) for i in range(_MAX_UNROLLED_TERMS)
        )
        if max_size and max_size <= _MAX_UNROLLED_TERMS:
            return unrolled_sum
        aggregate_sum = F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + term(x))
        return F.when(count <= _MAX_UNROLLED_TERMS, unrolled_sum).otherwise(
            aggregate_sum
        )

    mean, stddev = mean_and_stddev(count, median, F.col("_offsets"), F.col("_squares"))
    stats = F.struct(
        mean, median, stddev, F.get(array_col, count - 1), F.get(array_col, 0)
    )
    # Emit the statistics from a generator so Spark does not recompute them for each filter on them.
    stat_columns = F.inline(F.array(stats)).alias(*statistic_names(name_template))
    return (
        df.withColumn(array_col, F.sort_array(array_col))
        .withColumn("_median", F.get(array_col, F.shiftright(count - 1, 1)))
        .withColumn("_offsets", sum_terms(lambda x: x - median))
        .withColumn("_squares", sum_terms(lambda x: F.pow(x - median, 2)))
        .select(*df.drop(array_col).columns, stat_columns)
    )


def add_frame_statistics(
    df: DataFrame,
    window: WindowSpec,
    value_col: str,
    frame_size: int,
    name_template: str,
) -> DataFrame:
    """Add statistics over a trailing frame of ``frame_size`` rows, for series of bounded size."""
    if frame_size < 1:
        raise ValueError(f"A frame needs at least one row, not {frame_size}")
    # Use a single aggregate, since Spark recomputes every sliding-frame aggregate for each row.
    frame_values = F.collect_list(value_col).over(window.rowsBetween(1 - frame_size, 0))
    return compute_array_statistics(
        df.withColumn("_frame", frame_values), "_frame", name_template, frame_size
    )


def add_rolling_statistics(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    frame_size: int,
    name_template: str,
    detect_skew: bool = True,
) -> DataFrame:
    """Add frame statistics and ``ORDINAL_COL`` for groups of any size, in one shuffle and one sort."""
    groups = slice_groups(df, keys, order_by, frame_size - 1, detect_skew)
    slice_offset = F.shiftleft(F.col(SLICE_COL).cast("long"), _ROW_NUMBER_BITS)
    numbered_df = groups.rows.withColumn(
        ORDINAL_COL, slice_offset + F.row_number().over(groups.window)
    )
    return drop_slice_overlap(
        add_frame_statistics(
            numbered_df, groups.window, value_col, frame_size, name_template
        )
    )
