"""Refine raw snapshots by cleaning them and computing rolling statistics per security.

A security's series is its rows sorted by ``SERIES_ORDER``, nulls first. A window frame covers the
current row and up to six preceding rows, regardless of date gaps. Rows with a null date sort first
and contribute to the first frames of their series, but are excluded from the output.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from weightbook import schemas
from weightbook.functions.parsing import parse_day, parse_decimal_comma
from weightbook.functions.statistics import statistic_names
from weightbook.operators.cleaning import (
    filter_computed,
    filter_not_null,
    require_columns,
)
from weightbook.operators.rolling import add_frame_statistics, add_rolling_statistics

REQUIRED_COLUMNS = ("cod", "part", "date")
# Raw columns that are kept even when all their values are null.
ESSENTIAL_COLUMNS = ("cod", "asset", "type", "part", "theoricalQty", "date")
REFINED_COLUMN_MAPPING = {"cod": "code", "asset": "ticker", "date": "reference_date"}

SERIES_ORDER = ("reference_date", "part", "ticker", "type", "theoricalQty")
FRAME_ROWS = 7
STATISTIC_TEMPLATE = "{}_part_7_days"
STATISTIC_COLUMNS = statistic_names(STATISTIC_TEMPLATE)
MEAN, MEDIAN, STD, MAX, MIN = STATISTIC_COLUMNS


class DateSummary(NamedTuple):
    """Row count, non-null code count and populated optional columns for one date string."""

    rows: int
    coded_rows: int
    filled_columns: Sequence[str]


@dataclass(frozen=True)
class RawProfile:
    """Statistics about the full input that a job needs before writing any output.

    There is one entry per raw partition, so only changed dates need to be profiled again.
    """

    dates: Mapping[str | None, DateSummary]

    @property
    def refined_dates(self) -> set[str]:
        """The dates that produce refined rows."""
        return {
            date
            for date, summary in self.dates.items()
            if date is not None and summary.coded_rows
        }

    @property
    def has_refinable_rows(self) -> bool:
        return bool(self.refined_dates)

    @property
    def initial_date(self) -> str | None:
        """The minimum date string across all rows, including those with a null code."""
        return min((date for date in self.dates if date is not None), default=None)

    @property
    def dated_rows(self) -> int:
        return sum(
            summary.rows for date, summary in self.dates.items() if date is not None
        )

    @property
    def empty_columns(self) -> set[str]:
        """The optional columns with no non-null values."""
        populated_columns = (summary.filled_columns for summary in self.dates.values())
        return set(schemas.RAW_SCHEMA.names).difference(
            ESSENTIAL_COLUMNS, *populated_columns
        )

    def updated(
        self, dates: Collection[str | None], partial_profile: "RawProfile"
    ) -> "RawProfile":
        """Return a copy with ``dates`` replaced from ``partial_profile``, dropping any now empty."""
        unchanged = {
            date: summary for date, summary in self.dates.items() if date not in dates
        }
        return RawProfile(unchanged | dict(partial_profile.dates))


def select_declared_columns(raw: DataFrame) -> DataFrame:
    """Select the columns declared in the raw schema, dropping upload metadata."""
    return raw.select(
        *(name for name in raw.columns if name in schemas.RAW_SCHEMA.names)
    )


def profile(raw: DataFrame) -> RawProfile:
    """Compute a ``RawProfile`` in a single pass."""
    require_columns(raw, REQUIRED_COLUMNS)
    optional_columns = select_declared_columns(raw).drop(*ESSENTIAL_COLUMNS).columns
    counts_by_date = (
        raw.groupBy("date")
        .agg(*map(F.count, ("*", "cod", *optional_columns)))
        .collect()
    )
    return RawProfile(
        {
            date: DateSummary(
                row_count,
                coded_row_count,
                [name for name, n in zip(optional_columns, counts) if n],
            )
            for date, row_count, coded_row_count, *counts in counts_by_date
        }
    )


def standardize(raw: DataFrame) -> DataFrame:
    """Rename columns to their refined names and parse ``part`` as a number."""
    require_columns(raw, REQUIRED_COLUMNS)
    return raw.withColumnsRenamed(REFINED_COLUMN_MAPPING).withColumn(
        "part", parse_decimal_comma("part")
    )


def coded_rows(raw: DataFrame) -> DataFrame:
    """Return standardized rows with a non-null security code."""
    return filter_not_null(standardize(raw), "code")


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Parse ``reference_date`` as a date and drop rows where it is null or invalid."""
    parsed = df.withColumn("reference_date", parse_day("reference_date"))
    return filter_computed(parsed, "reference_date", F.isnotnull)


def earliest_date(raw: DataFrame) -> Column:
    """Return a scalar subquery for the minimum date string, which is null if there are no dates.

    Rows with a null code are included.
    """
    return raw.agg(F.min("date")).scalar()


def get_series_sort_columns(df: DataFrame) -> list[str]:
    """Return the ``SERIES_ORDER`` columns present in ``df``."""
    return [name for name in SERIES_ORDER if name in df.columns]


def add_statistics(
    df: DataFrame, *extra_keys: str, may_be_hot: bool = True
) -> DataFrame:
    """Add the five rolling statistics and ``ORDINAL_COL`` to standardized rows.

    Rows with a null code or date are dropped. ``extra_keys`` are additional partition columns,
    used to process multiple versions of a series independently.
    """
    partition_keys = ["code", *extra_keys]
    valid_rows = filter_not_null(df, "code")
    enriched = add_rolling_statistics(
        valid_rows,
        partition_keys,
        get_series_sort_columns(df),
        "part",
        FRAME_ROWS,
        STATISTIC_TEMPLATE,
        may_be_hot,
    )
    return filter_not_null(enriched, "reference_date")


def add_statistics_over(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the five rolling statistics for series known to be short, such as one row per day."""
    return add_frame_statistics(df, window, "part", FRAME_ROWS, STATISTIC_TEMPLATE)


def refine(
    raw: DataFrame, initial_date: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return refined rows with the extra columns in ``keep`` (``ORDINAL_COL`` or input columns).

    If ``raw`` is a subset of the table, pass the full table's ``initial_date``.
    """
    if initial_date is None:
        initial_date = earliest_date(raw)
    columns = standardize(select_declared_columns(raw)).columns
    return add_statistics(standardize(raw)).select(
        *columns, initial_date.alias("initial_date"), *STATISTIC_COLUMNS, *keep
    )
