"""Determine which parts of the refined table are affected by added and removed raw rows.

Each row is in the window frames of the next six rows of its series. The impact is computed on one
row per security and date, so the number of dates bounds the size of every window here.
"""

from collections.abc import Collection, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.paths import HIVE_DEFAULT_PARTITION
from weightbook.functions.statistics import round_to_six_decimals
from weightbook.operators.cleaning import filter_not_null
from weightbook.operators.joins import (
    MAX_BROADCAST_ROWS,
    join_per_key,
    filter_by_values,
)
from weightbook.plans.cuts import CHANGED_SINCE_COL, compute_change_cutoffs
from weightbook.plans.ranges import refine_dates
from weightbook.plans.refine import (
    ESSENTIAL_COLUMNS,
    FRAME_ROWS,
    SERIES_ORDER,
    STATISTIC_COLUMNS,
    RawProfile,
    add_statistics,
    coded_rows,
)
from weightbook.plans.series import SERIES_DAY_KEYS, daily_window, aggregate_by_day
from weightbook.plans.uploads import ADDED, MERGE_ACTION_COL, REPLACED, UploadMerge
from weightbook.sources.folders import (
    build_partition_filter,
    build_partition_filter_from_df,
)
from weightbook.sources.inputs import create_local_df
from weightbook.workspace import materialize

_LOOKBACK_ROWS = FRAME_ROWS - 1
# Above this ratio of restated securities to rows, refining the entire date is just as cheap.
_SPARSE_FRACTION = 0.25


class StalePartitions(NamedTuple):
    """The ``partitions`` affected by changes, flagged as ``filled`` if they still contain rows.

    When partitioning by date, ``reached`` holds the restated series days on dates with no raw changes.
    """

    partitions: DataFrame
    reached: DataFrame | None = None


def flag_affected_series_days(raw: DataFrame, changed: DataFrame) -> DataFrame:
    """Return ``row_count``, the preceding row count (``before``) and ``affected`` per security and date.

    ``changed`` holds the ``cod`` and ``date`` of every added or removed row. A date is affected if
    it changed, or if a changed date falls within the lookback of its first row.
    """
    current_df = raw.select(
        "cod", "date", F.lit(1).alias("row_count"), F.lit(False).alias("changed")
    )
    combined_df = current_df.union(changed.select("cod", "date", F.lit(0), F.lit(True)))
    valid_df = filter_not_null(
        combined_df.toDF(*SERIES_DAY_KEYS, "row_count", "changed"), "code"
    )
    daily_df = aggregate_by_day(valid_df, {"row_count": F.sum, "changed": F.bool_or})
    cumulative_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    change_end = F.max(
        F.when(F.col("changed"), F.col("before") + F.col("row_count"))
    ).over(cumulative_window)
    return (
        daily_df.withColumn(
            "before", F.sum("row_count").over(cumulative_window) - F.col("row_count")
        )
        .withColumn(
            "affected",
            F.coalesce(F.col("before") - change_end < _LOOKBACK_ROWS, F.lit(False)),
        )
        .drop("changed")
    )


def find_changed_series_days(raw: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the ``cod`` and ``date`` pairs where raw rows differ from the stored refined rows.

    Rows are compared by a 64-bit hash within each security and date.
    """
    # xxhash64 skips nulls, so hash each column's null indicator too.
    row_hash = F.xxhash64(*SERIES_ORDER, *map(F.isnull, SERIES_ORDER)).alias("digest")
    expected_df = coded_rows(raw).select(
        *SERIES_DAY_KEYS, row_hash, F.lit(1).alias("surplus")
    )
    combined_df = expected_df.union(
        stored_df.select(*SERIES_DAY_KEYS, row_hash, F.lit(-1))
    )
    diff_df = combined_df.groupBy(*SERIES_DAY_KEYS, "digest").sum("surplus")
    return (
        diff_df.filter(F.col("sum(surplus)") != 0)
        .select(*SERIES_DAY_KEYS)
        .toDF("cod", "date")
    )


def find_stale_partitions(
    raw: DataFrame,
    changed: DataFrame,
    dates: Collection[str | None],
    partition_keys: Sequence[str],
    profile: RawProfile,
) -> StalePartitions:
    """Find the partitions invalidated by changes on ``dates``.

    Dates before the first change are not read. When partitioning by date, only unchanged dates need
    checking, so each code is scanned from its first change through the last unchanged date.
    """
    start_date = min((date or "" for date in dates), default=None)
    recent_df = raw.filter(F.col("date") >= start_date)
    if "code" in partition_keys:
        affected_df = _affected_days(recent_df, changed)
        return StalePartitions(
            materialize(
                affected_df.select(
                    *partition_keys, (F.col("row_count") > 0).alias("filled")
                )
            )
        )

    stale_dates, nonempty_dates, restated_df = (
        set(dates) - {None},
        profile.refined_dates,
        None,
    )
    if unchanged_dates := [
        date for date in nonempty_dates - stale_dates if dates and date >= start_date
    ]:
        in_range = F.col("date").isNull() | (F.col("date") <= max(unchanged_dates))
        prior_changes_df = changed.filter(in_range)
        with_cutoffs_df = compute_change_cutoffs(prior_changes_df).added_to(
            recent_df.filter(in_range), "cod"
        )
        affected_df = _affected_days(
            with_cutoffs_df.filter(F.col("date") >= F.col(CHANGED_SINCE_COL)),
            prior_changes_df,
        )
        indirectly_affected_df = affected_df.filter(
            ~build_partition_filter("reference_date", stale_dates)
        )
        restated_df = materialize(indirectly_affected_df.select(*SERIES_DAY_KEYS))
        stale_dates.update(
            date
            for (date,) in restated_df.select("reference_date").distinct().collect()
        )
    rows = [(date, date in nonempty_dates) for date in stale_dates]
    partitions_df = create_local_df(
        raw.sparkSession, rows, "reference_date string, filled boolean"
    )
    return StalePartitions(partitions_df, restated_df)


def find_sparsely_affected_dates(
    restated_df: DataFrame, profile: RawProfile
) -> set[str]:
    """Select dates with few restated series days, fewest first, up to the broadcast row limit."""
    # Exclude the empty string and the Hive default partition, which share a directory name.
    candidates_df = restated_df.filter(
        build_partition_filter(
            "reference_date", profile.refined_dates - {"", HIVE_DEFAULT_PARTITION}
        )
    )
    sparse_counts = sorted(
        (count, date)
        for date, count in candidates_df.groupBy("reference_date").count().collect()
        if count <= _SPARSE_FRACTION * profile.dates[date].coded_rows
    )
    running_totals = accumulate(count for count, _ in sparse_counts)
    return {
        date
        for (_, date), total in zip(sparse_counts, running_totals)
        if total <= MAX_BROADCAST_ROWS
    }


def _affected_days(raw: DataFrame, changed: DataFrame) -> DataFrame:
    return filter_not_null(
        flag_affected_series_days(raw, changed), "reference_date"
    ).filter("affected")


def refine_partitions(
    raw: DataFrame, partitions_df: DataFrame, profile: RawProfile
) -> DataFrame:
    """Compute the refined rows for the given partitions, keyed by date or by code and date."""
    date_filter = build_partition_filter_from_df(partitions_df, "reference_date")
    if "code" not in partitions_df.columns:
        return refine_dates(raw, date_filter, profile)
    history_df = filter_by_values(raw, "cod", partitions_df.select("code").distinct())
    refined_df = refine_dates(history_df, date_filter, profile)
    return join_per_key(refined_df, partitions_df, SERIES_DAY_KEYS, "left_semi")


def compute_change_set(merge: UploadMerge) -> DataFrame:
    """Return the (code, date) partitions that a merge adds, removes or restates.

    Only affected days are refined, with the old and new versions computed together.
    ``initial_date`` is not compared.
    """
    combined_df = merge.touched.unionByName(merge.untouched, allowMissingColumns=True)
    valid_df = coded_rows(combined_df.select(*ESSENTIAL_COLUMNS, MERGE_ACTION_COL))
    with_lookback_df = materialize(
        _filter_affected_with_lookback(
            valid_df, flag_affected_series_days(merge.merged, merge.changed)
        )
    )
    versions = (
        F.when(F.col(MERGE_ACTION_COL) == ADDED, F.lit([True]))
        .when(F.col(MERGE_ACTION_COL) == REPLACED, F.lit([False]))
        .otherwise(F.lit([False, True]))
    )
    rounded_metrics = [
        round_to_six_decimals(F.col(name)) for name in ("part", *STATISTIC_COLUMNS)
    ]
    version_counts_df = (
        add_statistics(
            with_lookback_df.withColumn("is_new", F.explode(versions)), "is_new"
        )
        .filter("affected")
        .groupBy(*SERIES_DAY_KEYS, "ticker", "type", "theoricalQty", *rounded_metrics)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    change_type = (
        F.when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .when(F.bool_or(F.col("old") != F.col("new")), "restated")
    )
    partitions_df = version_counts_df.groupBy(*SERIES_DAY_KEYS).agg(
        change_type.alias("change"),
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
    )
    return filter_not_null(partitions_df, "change")


def _filter_affected_with_lookback(df: DataFrame, days: DataFrame) -> DataFrame:
    """Keep rows on affected series days and their lookback days, adding the ``affected`` flag."""
    descending_window = Window.partitionBy("code").orderBy(F.desc("reference_date"))
    lookahead_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_affected_start = F.min(F.when(F.col("affected"), F.col("before"))).over(
        lookahead_window
    )
    required_days_df = materialize(
        days.withColumn(
            "rows_between", next_affected_start - F.col("before") - F.col("row_count")
        )
        .filter(F.col("rows_between") < _LOOKBACK_ROWS)
        .select(*SERIES_DAY_KEYS, "affected")
    )
    # A struct join key also matches null dates, which sort first in their series.
    join_key = F.struct(*SERIES_DAY_KEYS).alias("series_day")
    keyed_df = df.filter(
        build_partition_filter_from_df(required_days_df, "reference_date")
    ).select("*", join_key)
    return join_per_key(
        keyed_df, required_days_df.select(join_key, "affected"), ["series_day"]
    ).drop("series_day")
