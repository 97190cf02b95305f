"""Rolling statistics for window frames spanning dozens of rows.

Spark's sliding window iterates over every row in a frame, so its cost grows with frame length.
Here Spark still partitions, sorts and numbers the rows, while NumPy vectorises the statistics over
a whole batch of frames. This is about four times as fast for frames of 21 and 63 rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.functions.statistics import statistic_names
from weightbook.operators.running import sum_across_slices
from weightbook.operators.slicing import (
    OVERLAP_COL,
    SLICE_COL,
    slice_groups,
    drop_slice_overlap,
)

Batches = Iterator[pa.RecordBatch]


def add_long_frame_statistics(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    frame_templates: Mapping[int, str],
    row_number_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group and five rolling statistics per frame length.

    ``frame_templates`` maps each frame length to a column name template, such as ``{21: "{}_21"}``.
    All lengths share one shuffle and one sort. Both NaN and null values are ignored.
    """
    if min(frame_templates) < 1:
        raise ValueError(f"A frame needs at least one row, not {min(frame_templates)}")
    cols_by_length = {
        length: statistic_names(template)
        for length, template in frame_templates.items()
    }
    added_cols = [name for stat_cols in cols_by_length.values() for name in stat_cols]
    groups = slice_groups(df, keys, order_cols, lead_in=max(frame_templates) - 1)
    sorted_df = (
        sum_across_slices(groups, {row_number_col: (~F.col(OVERLAP_COL)).cast("int")})
        .sortWithinPartitions(*keys, SLICE_COL, *groups.order)
        .select(*df.columns, row_number_col, OVERLAP_COL)
    )
    schema = ", ".join(
        [sorted_df.schema.toDDL(), *(f"`{name}` double" for name in added_cols)]
    )
    return drop_slice_overlap(
        sorted_df.mapInArrow(
            _make_frame_mapper(value_col, row_number_col, cols_by_length), schema
        )
    )


def _make_frame_mapper(
    value_col: str, row_number_col: str, cols_by_length: Mapping[int, list[str]]
) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure so executors do not need this package."""

    def summarize(frames: np.ndarray) -> list[pa.Array]:
        sorted_frames = np.sort(frames)
        row_idx = np.arange(len(frames))
        missing = np.isnan(sorted_frames)
        count = frames.shape[1] - missing.sum(axis=1)
        median = sorted_frames[row_idx, (count - 1) // 2]
        with np.errstate(all="ignore"):
            centred = np.where(missing, 0.0, sorted_frames - median[:, None])
            total = centred.sum(axis=1)
            sum_squares = np.einsum("ij,ij->i", centred, centred)
            mean = median + total / count
            stddev = np.sqrt((sum_squares - total**2 / count) / (count - 1))
        stats = (
            mean,
            median,
            stddev,
            sorted_frames[row_idx, count - 1],
            sorted_frames[:, 0],
        )
        min_counts = (1, 1, 2, 1, 1)
        return [pa.array(stat, mask=count < n) for stat, n in zip(stats, min_counts)]

    def add_statistics(batches: Batches) -> Batches:
        lookback = np.full(max(cols_by_length) - 1, np.nan)
        for batch in batches:
            values = np.concatenate(
                [lookback, batch[value_col].to_numpy(zero_copy_only=False)]
            )
            lookback = values[len(batch) :]
            for length, stat_cols in cols_by_length.items():
                frames = sliding_window_view(values, length)[-len(batch) :]
                in_same_group = (
                    np.arange(length, 0, -1)
                    <= batch[row_number_col].to_numpy()[:, None]
                )
                for name, stat in zip(
                    stat_cols, summarize(np.where(in_same_group, frames, np.nan))
                ):
                    batch = batch.append_column(name, stat)
            yield batch

    return add_statistics
