"""Incrementally refine selected dates without shuffling the full history.

A lookback of ten dates before a range fills the first window frames of most securities. Older
history is scanned, with no lower bound, only for the few securities that are new or have gaps.
"""

import logging
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.operators.joins import filter_by_values
from weightbook.operators.ranking import last_n_per_group
from weightbook.operators.rolling import ORDINAL_COL
from weightbook.operators.skew import get_max_group_rows
from weightbook.plans.cuts import CHANGED_SINCE_COL, ChangeCutoffs
from weightbook.plans.refine import (
    FRAME_ROWS,
    STATISTIC_COLUMNS,
    RawProfile,
    add_statistics,
    coded_rows,
    select_declared_columns,
    profile,
    get_series_sort_columns,
)
from weightbook.sources.inputs import create_local_df
from weightbook.workspace import materialize

log = logging.getLogger(__name__)

_DEFAULT_LOOKBACK_DATES = 10
# Above this limit, adjacent ranges are merged. This reads more data but keeps the filters short.
_MAX_RANGES = 16


@dataclass
class DateRange:
    """An inclusive range of dates, compared as strings, whose lookback starts at ``lead_in``."""

    lead_in: str
    first: str
    last: str


def refine_dates(
    raw: DataFrame, predicate: Column, raw_profile: RawProfile | None = None
) -> DataFrame:
    """Return refined rows, in storage layout, whose ``reference_date`` string matches a predicate.

    Given the full table's ``raw_profile``, other dates are read only as far back as frames require.
    """
    raw_profile = raw_profile or profile(raw)
    ranges = build_covering_ranges(
        evaluate_date_predicate(raw.sparkSession, raw_profile, predicate)
    )
    log.info("Refining %s", ranges or "no dates")
    df = coded_rows(select_declared_columns(raw).drop(*raw_profile.empty_columns))
    input_rows, may_be_hot = (
        _select_rows_with_lookback(df, ranges)
        if ranges
        else (df.filter(F.lit(False)), False)
    )
    return _refine_selected_rows(input_rows, predicate, raw_profile, may_be_hot)


def refine_since(
    raw: DataFrame, cutoffs: ChangeCutoffs, raw_profile: RawProfile
) -> DataFrame:
    """Return refined rows, in storage layout, for each changed series from its cutoff onward."""
    dates = ["", *sorted(raw_profile.refined_dates)]
    reference_date = F.col("reference_date")
    lookback_starts = [
        (cutoff, dates[max(bisect_left(dates, cutoff) - _DEFAULT_LOOKBACK_DATES, 0)])
        for (cutoff,) in cutoffs.rows.select(CHANGED_SINCE_COL).distinct().collect()
    ]
    lookbacks = create_local_df(
        raw.sparkSession,
        lookback_starts,
        f"{CHANGED_SINCE_COL} string, _lead_in string",
    )
    df = coded_rows(select_declared_columns(raw).drop(*raw_profile.empty_columns))
    changed_series = (
        cutoffs.added_to(df)
        .join(F.broadcast(lookbacks), CHANGED_SINCE_COL)
        .withColumn("_range", F.lit(0))
    )
    in_range = reference_date >= F.col(CHANGED_SINCE_COL)
    in_extended_range = reference_date >= F.col("_lead_in")
    input_rows, may_be_hot = _extend_lookback(
        changed_series, in_range, in_extended_range, ~in_extended_range, 1
    )
    flagged = input_rows.select(*df.columns, in_range.alias("_wanted"))
    return _refine_selected_rows(
        flagged, F.col("_wanted"), raw_profile, may_be_hot
    ).drop("_wanted")


def evaluate_date_predicate(
    spark: SparkSession, raw_profile: RawProfile, predicate: Column
) -> dict[str, bool]:
    """Evaluate a ``reference_date`` predicate for each date that produces refined rows."""
    dates = create_local_df(
        spark, zip(raw_profile.refined_dates), "reference_date string"
    )
    return dict(dates.select("reference_date", predicate).collect())


def build_covering_ranges(
    is_selected: Mapping[str, bool], lookback: int = _DEFAULT_LOOKBACK_DATES
) -> list[DateRange]:
    """Build sorted, disjoint ranges covering the selected dates, given a flag per table date."""
    dates, ranges = sorted(is_selected), []
    for index, date in enumerate(dates):
        if not is_selected[date]:
            continue
        lookback_start = dates[max(index - lookback, 0)]
        if ranges and lookback_start <= ranges[-1].last:
            ranges[-1].last = date
        else:
            ranges.append(DateRange(lookback_start, date, date))
    return (
        ranges
        if len(ranges) <= _MAX_RANGES
        else build_covering_ranges(is_selected, 2 * lookback)
    )


def _refine_selected_rows(
    df: DataFrame, predicate: Column, raw_profile: RawProfile, may_be_hot: bool
) -> DataFrame:
    """Refine matching rows. Lookback rows keep only keys and weights, to reduce shuffle size."""
    detail_columns = df.drop("code", "reference_date", "part").columns
    masked = df.withColumns(
        {name: F.when(predicate, F.col(name)) for name in detail_columns}
    )
    initial_date = F.lit(raw_profile.initial_date).cast("string").alias("initial_date")
    enriched = add_statistics(masked, may_be_hot=may_be_hot).filter(predicate)
    return enriched.select(*df.columns, initial_date, *STATISTIC_COLUMNS, ORDINAL_COL)


def _select_rows_with_lookback(
    df: DataFrame, ranges: Sequence[DateRange]
) -> tuple[DataFrame, bool]:
    """Return the rows in the ranges plus their lookback rows, and a flag for possible hot keys."""
    reference_date = F.col("reference_date")
    in_range = _any_of(
        reference_date.between(bounds.first, bounds.last) for bounds in ranges
    )
    in_extended_range = _any_of(
        reference_date.between(bounds.lead_in, bounds.last) for bounds in ranges
    )
    range_index = sum(
        F.when(reference_date > bounds.last, 1).otherwise(0) for bounds in ranges
    )
    indexed = df.withColumn("_range", range_index)
    before_lookback = ~in_extended_range & (reference_date < ranges[-1].lead_in)
    return _extend_lookback(
        indexed, in_range, in_extended_range, before_lookback, len(ranges)
    )


def _extend_lookback(
    indexed: DataFrame,
    in_range: Column,
    in_extended_range: Column,
    before_lookback: Column,
    num_ranges: int,
) -> tuple[DataFrame, bool]:
    """Select ``in_extended_range`` rows, plus older ones where a ``_range`` lacks enough lookback.

    Also return a flag for possible hot keys.
    """
    df = indexed.drop("_range")
    has_short_lookback = F.bool_or(in_range) & (F.count_if(~in_range) < FRAME_ROWS - 1)
    is_hot_key = (F.count("*") + FRAME_ROWS) * num_ranges > get_max_group_rows(
        df.sparkSession
    )
    flagged_groups = materialize(
        indexed.filter(in_extended_range)
        .groupBy("code", "_range")
        .agg(has_short_lookback.alias("is_short"), is_hot_key.alias("is_hot"))
        .filter("is_short OR is_hot")
    )
    any_short_lookback, any_hot_key = flagged_groups.agg(
        F.bool_or("is_short"), F.bool_or("is_hot")
    ).first()
    if not any_short_lookback:
        return df.filter(in_extended_range), bool(any_hot_key)

    history = indexed.filter(F.col("reference_date").isNull() | before_lookback)
    history = filter_by_values(
        history, "code", flagged_groups.filter("is_short").select("code")
    )
    extra_lookback = last_n_per_group(
        history, ["code", "_range"], get_series_sort_columns(df), FRAME_ROWS - 1
    )
    return (
        df.filter(in_extended_range).unionByName(extra_lookback.drop("_range")),
        any_hot_key,
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
