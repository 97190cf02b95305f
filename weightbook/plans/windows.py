"""Rolling statistics over alternative window frames and keys, and reports derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weightbook import schemas
from weightbook.functions.parsing import is_finite, is_percentage, parse_day
from weightbook.functions.statistics import round_to_six_decimals
from weightbook.operators import quantiles
from weightbook.operators.cleaning import filter_not_null
from weightbook.operators.joins import join_per_key
from weightbook.operators.long_frames import add_long_frame_statistics
from weightbook.operators.ranking import last_n_per_group, top_n_per_group
from weightbook.operators.rolling import ORDINAL_COL, compute_array_statistics
from weightbook.operators.skew import (
    find_hot_keys,
    get_max_group_rows,
    preaggregate_hot_keys,
)
from weightbook.plans.refine import (
    FRAME_ROWS,
    MAX,
    MEAN,
    MIN,
    SERIES_ORDER,
    STATISTIC_COLUMNS,
    STD,
    add_statistics_over,
    coded_rows,
    earliest_date,
    filter_valid_dates,
)
from weightbook.plans.series import (
    SERIES_DAY_KEYS,
    daily_window,
    daily_series,
    dated_rows,
)
from weightbook.sources.folders import build_partition_filter_from_df
from weightbook.workspace import materialize

_PERIOD_TEMPLATE = "{}_part"
_MAX_ARRAY_ROWS = 4096
_BAND_TOLERANCE = 1e-9


def _select_series_rows(raw: DataFrame) -> DataFrame:
    return coded_rows(raw).select("code", *SERIES_ORDER)


def _series_window() -> WindowSpec:
    return Window.partitionBy("code").orderBy(*SERIES_ORDER)


def _add_short_series_statistics(df: DataFrame) -> DataFrame:
    """Add the refined rolling statistics to series already reduced to a few rows per date."""
    return add_statistics_over(
        df.withColumn(ORDINAL_COL, F.row_number().over(_series_window())),
        _series_window(),
    )


def preview(raw: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first refined rows by date and code, without refining the full dataset.

    These rows start their series, so their window frames contain only preview and null-date rows.
    """
    series_rows = _select_series_rows(raw)
    has_date = F.col("reference_date").isNotNull()
    dates = (
        series_rows.filter(has_date)
        .select("reference_date")
        .distinct()
        .orderBy("reference_date")
    )
    candidate_rows = series_rows.filter(
        build_partition_filter_from_df(dates.limit(num_rows), "reference_date")
    )
    preview_rows = materialize(
        candidate_rows.orderBy("reference_date", "code", *SERIES_ORDER).limit(num_rows)
    )
    null_date_rows = series_rows.filter(~has_date).join(
        F.broadcast(preview_rows), "code", "left_semi"
    )
    lookback_rows = last_n_per_group(
        null_date_rows, ["code"], SERIES_ORDER, FRAME_ROWS - 1
    )
    rolling_stats = _add_short_series_statistics(
        preview_rows.unionByName(lookback_rows)
    ).filter(has_date)
    ranked_rows = top_n_per_group(
        rolling_stats, [], ["reference_date", "code", ORDINAL_COL], num_rows
    )
    with_initial_date = ranked_rows.withColumn("initial_date", earliest_date(raw))
    return with_initial_date.select("position", *schemas.REFINED_SCHEMA.names)


def statistics_as_of(raw: DataFrame, as_of: date) -> DataFrame:
    """Return each security's latest refined row with a valid date before ``as_of``, of any age.

    That row's window frame can only include the last seven rows with valid dates and the last seven
    of each malformed date, which may sort between them. Only those rows are windowed.
    """
    reference_date = F.col("reference_date")
    prior_rows = _select_series_rows(raw).filter(
        reference_date.isNull() | (reference_date < as_of.isoformat())
    )
    recent_rows = last_n_per_group(
        prior_rows.withColumn(
            "malformed_date", F.when(parse_day(reference_date).isNull(), reference_date)
        ),
        ["code", "malformed_date"],
        SERIES_ORDER,
        FRAME_ROWS,
    )
    latest_rows = last_n_per_group(
        filter_valid_dates(_add_short_series_statistics(recent_rows)),
        ["code"],
        [ORDINAL_COL],
        1,
    )
    age_days = F.datediff(F.lit(as_of), reference_date).cast("long").alias("age_days")
    return latest_rows.select(
        "code", reference_date, age_days, "ticker", "part", *STATISTIC_COLUMNS
    )


def long_window_statistics(
    raw: DataFrame, window_sizes: Sequence[int] = (21, 63)
) -> DataFrame:
    """Compute the five rolling statistics for each window size, with each row's series position."""
    series_rows = coded_rows(raw).select("code", "reference_date", "part")
    column_templates = {size: f"{{}}_{size}" for size in window_sizes}
    order_cols = ["reference_date", "part"]
    rolling_stats = add_long_frame_statistics(
        series_rows, ["code"], order_cols, "part", column_templates, "place"
    )
    dated_stats = filter_not_null(rolling_stats, "reference_date")
    return dated_stats.select(
        "code", "place", *dated_stats.drop("code", "place").columns
    )


def issuer_rolling_statistics(raw: DataFrame) -> DataFrame:
    """Compute rolling statistics of each issuer's daily weight, summed over its share classes."""
    issuer_daily_weights = (
        filter_not_null(daily_series(raw, "ticker", "part"), "ticker")
        .groupBy("ticker", "reference_date")
        .agg(
            F.count("*").alias("code_count"),
            round_to_six_decimals(F.sum("part")).alias("part"),
        )
    )
    return add_statistics_over(issuer_daily_weights, daily_window("ticker"))


def calendar_statistics(raw: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute statistics of finite weights per security and day over the trailing ``window_days``.

    A calendar window has no row limit. Most securities' weights are collected into arrays, while
    those of hot keys are ranked across tasks instead. Both methods are exact.
    """
    finite_part = F.when(is_finite(F.col("part")), F.col("part"))
    series_rows = dated_rows(raw).select(
        "code", "reference_date", finite_part.alias("part")
    )
    row_counts = coded_rows(raw).groupBy("code").count()
    max_rows = min(_MAX_ARRAY_ROWS, get_max_group_rows(raw.sparkSession))
    hot_keys = materialize(row_counts.filter(F.col("count") > max_rows))
    if hot_keys.isEmpty():
        return _period_statistics_from_arrays(series_rows, window_days)
    regular_key_stats = _period_statistics_from_arrays(
        join_per_key(series_rows, hot_keys, ["code"], "left_anti"), window_days
    )
    hot_key_stats = _period_statistics_from_ranks(
        join_per_key(series_rows, hot_keys, ["code"], "left_semi"), window_days
    )
    return regular_key_stats.unionByName(hot_key_stats)


def _period_statistics_from_arrays(df: DataFrame, window_days: int) -> DataFrame:
    window_spec = Window.partitionBy("code").orderBy("day_number")
    weights = F.collect_list("part").over(window_spec.rangeBetween(1 - window_days, 0))
    next_day = F.lead("reference_date").over(window_spec)
    periods = (
        df.withColumn("day_number", F.unix_date("reference_date"))
        .withColumns({"parts": weights, "next_day": next_day})
        .filter(~F.col("next_day").eqNullSafe(F.col("reference_date")))
        .select(*SERIES_DAY_KEYS, F.size("parts").cast("long").alias("n"), "parts")
    )
    return compute_array_statistics(periods, "parts", _PERIOD_TEMPLATE)


def _period_statistics_from_ranks(df: DataFrame, window_days: int) -> DataFrame:
    keys = list(SERIES_DAY_KEYS)
    daily_counts = materialize(quantiles.value_counts(df, keys, "part"))
    period_ends = F.sequence(
        "reference_date", F.date_add("reference_date", window_days - 1)
    )
    period_counts = materialize(
        filter_not_null(daily_counts, "part")
        .withColumn("reference_date", F.explode(period_ends))
        .groupBy(*keys, "part")
        .agg(F.sum(quantiles.WEIGHT_COL).alias(quantiles.WEIGHT_COL))
    )
    period_stats = quantiles.summary_statistics(
        period_counts, keys, "part", _PERIOD_TEMPLATE
    )
    return (
        daily_counts.select(*keys)
        .distinct()
        .join(period_stats, keys, "left")
        .fillna({"n": 0})
    )


def band_breakouts(refined: DataFrame, num_stddevs: float = 1.0) -> DataFrame:
    """Find weights more than ``num_stddevs`` standard deviations from their rolling mean."""
    part, stddev = F.col("part"), F.col(STD)
    deviation = part - F.col(MEAN)
    has_valid_stats = is_finite(part) & is_finite(stddev) & (stddev > 0)
    is_outside_band = F.abs(deviation) > num_stddevs * stddev + _BAND_TOLERANCE
    return filter_valid_dates(refined.filter(has_valid_stats & is_outside_band)).select(
        "code",
        "reference_date",
        "ticker",
        "part",
        MEAN,
        STD,
        F.when(deviation > 0, "above").otherwise("below").alias("side"),
        F.try_divide(deviation, stddev).alias("z_score"),
    )


def volatility_ranking(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the most volatile securities per day, using each security's last row of the day.

    Those window frames need at most the last seven rows per date, so hot keys are pruned to them.
    Frames with a weight outside 0 to 100 are excluded as data entry errors, not volatility.
    """
    series_rows = _select_series_rows(raw)
    series_rows = preaggregate_hot_keys(
        series_rows,
        find_hot_keys(series_rows, ["code"]),
        lambda hot_rows: last_n_per_group(
            hot_rows, SERIES_DAY_KEYS, SERIES_ORDER, FRAME_ROWS
        ),
    )
    is_last = (
        ~F.lead("reference_date")
        .over(_series_window())
        .eqNullSafe(F.col("reference_date"))
    )
    end_of_day_stats = _add_short_series_statistics(
        series_rows.withColumn("is_last", is_last)
    ).filter("is_last")
    valid_stats = end_of_day_stats.filter(
        F.col(STD).isNotNull() & is_percentage(F.col(MIN)) & is_percentage(F.col(MAX))
    )
    volatility_order = [round_to_six_decimals(F.col(STD)).desc(), "code"]
    ranked_rows = top_n_per_group(
        filter_valid_dates(valid_stats), ["reference_date"], volatility_order, top_n
    )
    return ranked_rows.select("reference_date", "position", "code", "ticker", MEAN, STD)
