"""Daily time series with one row per security and day, and the histories derived from them.

After aggregating by day, each security's row count is bounded by the calendar, regardless of how
many portfolios hold it. The windows in this module therefore need no extra skew handling.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weightbook.functions.parsing import is_percentage, parse_quantity
from weightbook.operators.cleaning import filter_computed, filter_not_null
from weightbook.operators.skew import repartition_by_key
from weightbook.operators.smoothing import add_exponential_smoothing
from weightbook.plans.refine import coded_rows, filter_valid_dates

SERIES_DAY_KEYS = ("code", "reference_date")

# Deduplication keeps the valid row that sorts last by these columns for each security and day.
_DEDUP_ORDER = ("landed_at", "part", "ticker", "type", "theoricalQty")


def daily_window(key: str = "code") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by reference date."""
    return Window.partitionBy(key).orderBy("reference_date")


def dated_rows(raw: DataFrame) -> DataFrame:
    """Return standardized rows that have a code and a valid date."""
    return filter_valid_dates(coded_rows(raw))


def filter_valid_weights(raw: DataFrame) -> DataFrame:
    """Return standardized rows that have a code and a weight from 0 to 100."""
    return filter_computed(coded_rows(raw), "part", is_percentage)


def aggregate_by_day(
    df: DataFrame,
    aggregates: Mapping[str, Callable[[str], Column]],
    unparsed_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate columns by security and date, sharing one shuffle with ``daily_window``.

    Each aggregate must be able to merge its own partial results, as ``sum`` and ``max`` can.
    ``unparsed_df`` is a cheaper-to-compute superset of ``df``, used to detect hot keys.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in aggregates.items()
        )
        return input_df.groupBy(*SERIES_DAY_KEYS).agg(*agg_exprs)

    probe_df = df if unparsed_df is None else unparsed_df
    return aggregate(
        repartition_by_key(
            df.select(*SERIES_DAY_KEYS, *aggregates), ["code"], aggregate, probe_df
        )
    )


def daily_row_counts(raw: DataFrame) -> DataFrame:
    """Compute ``row_count`` per security and date string, including null and malformed dates."""
    return aggregate_by_day(
        coded_rows(raw).withColumn("row_count", F.lit(1)), {"row_count": F.sum}
    )


def daily_series(raw: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to the latest valid row per security and day, with the ``candidates`` count.

    A valid row has a code, a valid date and a weight from 0 to 100. Pass only the required
    ``columns`` to keep lower-priority tie-breakers out of the shuffle.
    """
    columns = columns or ("ticker", "type", "part", "theoricalQty", "landed_at")
    order_cols = _DEDUP_ORDER[: max(map(_DEDUP_ORDER.index, columns)) + 1]
    valid_rows = filter_valid_dates(filter_valid_weights(raw)).withColumns(
        {"winner": F.struct(*order_cols), "candidates": F.lit(1)}
    )
    daily_rows = aggregate_by_day(
        valid_rows, {"winner": F.max, "candidates": F.sum}, coded_rows(raw)
    )
    return daily_rows.select(
        *SERIES_DAY_KEYS, *(f"winner.{name}" for name in columns), "candidates"
    )


def trading_calendar(df: DataFrame) -> DataFrame:
    """Build a calendar of distinct valid dates with zero-based ``day_no`` and ``last_day_no``.

    Four-digit years allow under 3.7 million days, so the calendar is always safe to broadcast.
    """
    valid_dates = filter_valid_dates(df.select("reference_date").distinct())
    sorted_dates = valid_dates.agg(
        F.sort_array(F.collect_list("reference_date")).alias("days")
    )
    return sorted_dates.select(
        F.posexplode("days").alias("day_no", "reference_date"),
        (F.size("days") - 1).alias("last_day_no"),
    )


def join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Broadcast join the trading calendar to add each row's trading day index."""
    return df.join(F.broadcast(calendar), "reference_date")


def attribute_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each security's issuer name and share class."""
    daily_rows = filter_not_null(daily_series(raw, "ticker", "type"), "ticker", "type")
    attributes = F.struct("ticker", "type")
    has_changed = ~attributes.eqNullSafe(F.lag(attributes).over(daily_window()))
    versions = (
        daily_rows.withColumn("changed", has_changed.cast("int"))
        .withColumn("version", F.sum("changed").over(daily_window()))
        .groupBy("code", "version", "ticker", "type")
        .agg(
            F.min("reference_date").alias("valid_from"),
            F.count("*").alias("observations"),
        )
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("code").orderBy("version"))
    return versions.withColumn("valid_to", valid_to).select(
        "code", "version", "ticker", "type", "valid_from", "valid_to", "observations"
    )


def smoothed_participation(raw: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Compute the exponentially weighted mean and standard deviation (default span: 7 rows)."""
    daily_weights = daily_series(raw, "part").drop("candidates")
    return add_exponential_smoothing(
        daily_weights, "code", "reference_date", "part", alpha
    )


def membership_spells(raw: DataFrame) -> DataFrame:
    """Find each security's runs of consecutive trading days and the gaps between them."""
    observed_days = join_calendar(
        filter_valid_dates(daily_row_counts(raw)), trading_calendar(coded_rows(raw))
    )
    # Gaps and islands: the cumulative missed-day count is constant in a run and grows at each gap.
    missed_days = F.col("day_no") - F.row_number().over(daily_window())
    runs = (
        observed_days.withColumn("missed", missed_days.cast("long"))
        .groupBy("code", "missed")
        .agg(
            F.min("reference_date").alias("first_date"),
            F.max("reference_date").alias("last_date"),
            F.count("*").alias("trading_days"),
            F.bool_or(F.col("day_no") == F.col("last_day_no")).alias("is_current"),
        )
    )
    gap = F.col("missed") - F.lag("missed").over(
        Window.partitionBy("code").orderBy("missed")
    )
    return runs.select(
        "code",
        "first_date",
        "last_date",
        "trading_days",
        gap.alias("gap_before"),
        "is_current",
    )


def filled_daily_panel(raw: DataFrame) -> DataFrame:
    """Forward-fill each security's weight over missing trading days between observations."""
    calendar = trading_calendar(filter_valid_weights(raw))
    observations = join_calendar(daily_series(raw, "part"), calendar)
    fill_end_day = F.coalesce(
        F.lead("day_no").over(daily_window()) - 1, F.col("day_no")
    )
    filled_rows = observations.withColumn("holds_until", fill_end_day).select(
        "code",
        "part",
        F.col("reference_date").alias("observed_date"),
        F.explode(F.sequence("day_no", "holds_until")).alias("day_no"),
    )
    is_filled = F.col("reference_date") != F.col("observed_date")
    return filled_rows.join(F.broadcast(calendar), "day_no").select(
        "code", "reference_date", "part", "observed_date", is_filled.alias("carried")
    )


def monthly_participation(raw: DataFrame) -> DataFrame:
    """Compute each security's first, last, max, min and mean weight per calendar month."""
    return (
        daily_series(raw, "part")
        .groupBy("code", F.trunc("reference_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("observations"),
            F.min_by("part", "reference_date").alias("first_part"),
            F.max_by("part", "reference_date").alias("last_part"),
            F.max("part").alias("max_part"),
            F.min("part").alias("min_part"),
            F.avg("part").alias("mean_part"),
        )
    )


def quantity_changes(raw: DataFrame) -> DataFrame:
    """Find the days on which a security's theoretical quantity changed (rebalances and splits)."""
    quantities = daily_series(raw, "theoricalQty").select(
        "code", "reference_date", parse_quantity("theoricalQty").alias("quantity")
    )
    return (
        filter_computed(quantities, "quantity", F.isnotnull)
        .withColumn("previous_date", F.lag("reference_date").over(daily_window()))
        .withColumn("previous_quantity", F.lag("quantity").over(daily_window()))
        .filter(F.col("quantity") != F.col("previous_quantity"))
        .withColumn("ratio", F.try_divide("quantity", "previous_quantity"))
    )
