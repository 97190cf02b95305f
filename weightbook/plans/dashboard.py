"""Build the datasets for the trend, band, box and scatter charts from refined rows.

Datasets with row numbers scan their input more than once, which is cheap on a stored table.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.functions.parsing import day_before, is_finite
from weightbook.functions.statistics import band_bounds
from weightbook.operators import quantiles
from weightbook.operators.cleaning import filter_computed, filter_not_null
from weightbook.operators.joins import join_per_key, filter_by_values
from weightbook.operators.rolling import ORDINAL_COL
from weightbook.operators.running import add_row_numbers, add_running_totals
from weightbook.plans.refine import MEAN, STD, filter_valid_dates
from weightbook.workspace import materialize

Watchlist = DataFrame | Sequence[str]

# Securities shown in the trend and band charts when no watchlist is provided.
DEFAULT_WATCHLIST = ("ITUB4", "BPAC11", "PETR4", "VALE3", "BBAS3")

_CHART_ORDER = ("reference_date", "ticker", "code")


def filter_watchlist(
    df: DataFrame, watchlist: Watchlist, code_col: str = "code"
) -> DataFrame:
    """Keep the rows for securities on the watchlist."""
    if isinstance(watchlist, DataFrame):
        return filter_by_values(df, code_col, watchlist.select("code"))
    return df.filter(F.col(code_col).isin(list(watchlist)))


def filter_previous_day(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Keep the rows for the calendar day before ``as_of``, with no fallback if that day is empty."""
    return df.filter(F.col("reference_date") == day_before(as_of))


def participation_history(watched_df: DataFrame) -> DataFrame:
    """Build the trend chart data: watched securities' participation over time, numbered in chart order."""
    history_df = filter_not_null(watched_df, "ticker").select(
        "code", "reference_date", "part", "ticker"
    )
    points_df = materialize(
        filter_valid_dates(filter_computed(history_df, "part", F.isnotnull))
    )
    numbered_df = add_row_numbers(points_df, [], [*_CHART_ORDER, "part"], "position")
    return numbered_df.select("position", *points_df.columns)


def band_points(watched_df: DataFrame) -> DataFrame:
    """Select the band datasets' shared input: watched rows with a valid date, ticker, mean and stddev.

    The input must have ``ORDINAL_COL``, which becomes ``turn`` and orders a security's rows within a day.
    """
    points_df = filter_valid_dates(filter_not_null(watched_df, "ticker", MEAN, STD))
    ordinal = F.coalesce(
        ORDINAL_COL,
        F.raise_error(f"The rows lack {ORDINAL_COL}; refresh the table first"),
    )
    return points_df.select(
        "code", "reference_date", "ticker", MEAN, STD, ordinal.alias("turn")
    )


def volatility_bands(points_df: DataFrame) -> DataFrame:
    """Build the band chart data: rolling mean plus and minus one stddev, numbered in chart order."""
    numbered_df = add_row_numbers(points_df, [], [*_CHART_ORDER, "turn"], "position")
    return _add_band_bounds(
        numbered_df.select("position", *points_df.drop("turn").columns)
    )


def _add_band_bounds(points_df: DataFrame) -> DataFrame:
    return points_df.withColumns(band_bounds(F.col(MEAN), F.col(STD)))


def _number_points_per_ticker(points_df: DataFrame) -> DataFrame:
    return add_row_numbers(
        points_df, ["ticker"], ["reference_date", "code", "turn"], "point", "points"
    )


def band_outline(points_df: DataFrame) -> DataFrame:
    """Build each ticker's band polygon: upper-bound vertices in order, then lower-bound ones in reverse."""
    upper_vertex = F.struct(
        F.col("point").alias("vertex"), F.col("upper").alias("value")
    )
    lower_vertex = F.struct(
        (2 * F.col("points") + 1 - F.col("point")).alias("vertex"),
        F.col("lower").alias("value"),
    )
    return (
        _add_band_bounds(_number_points_per_ticker(points_df))
        .select(
            "ticker", "reference_date", F.inline(F.array(upper_vertex, lower_vertex))
        )
        .select("ticker", "vertex", "reference_date", "value")
    )


def band_tickers(points_df: DataFrame) -> DataFrame:
    """Return the tickers that have a band chart, numbered by first appearance."""
    first_dates_df = points_df.groupBy("ticker").agg(
        F.min("reference_date").alias("first_date")
    )
    numbered_df = add_row_numbers(
        materialize(first_dates_df), [], ["first_date", "ticker"], "position"
    )
    return numbered_df.select("ticker", "position", "first_date")


def ticker_mean_series(points_df: DataFrame, ticker: str | None = None) -> DataFrame:
    """Return the numbered rolling mean series for ``ticker``, or for all tickers if omitted."""
    if ticker is not None:
        points_df = points_df.filter(F.col("ticker") == ticker)
    return _number_points_per_ticker(points_df).select(
        "ticker", "point", "code", "reference_date", MEAN
    )


def previous_day_distribution(
    refined_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build the box plot input: each security's participation on the previous day."""
    columns = ("part", "ticker", "code")
    return filter_not_null(filter_previous_day(refined_df, as_of), *columns).select(
        *columns
    )


def mean_vs_volatility(refined_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build the scatter plot data: the previous day's rolling mean versus rolling stddev."""
    columns = (MEAN, STD, "ticker")
    return filter_not_null(filter_previous_day(refined_df, as_of), *columns).select(
        *columns
    )


def build_chart_rows(
    refined_df: DataFrame, watchlist: Watchlist, as_of: date | None = None
) -> DataFrame:
    """Union the trend, band, box and scatter data, labeled by ``chart``, using only declared columns.

    In the trend and band charts, ``position`` is the rank by date and ticker; ties share a rank.
    """
    label_cols = ["code", "reference_date", "ticker"]
    watched_df = filter_watchlist(refined_df, watchlist)
    previous_day_df = filter_previous_day(refined_df, as_of)

    def select_points(df: DataFrame, *metric_cols: str) -> DataFrame:
        return filter_valid_dates(
            filter_not_null(df, "ticker", *metric_cols).select(
                *label_cols, *metric_cols
            )
        )

    charts = {
        "participation_history": _rank_points(select_points(watched_df, "part")),
        "volatility_bands": _add_band_bounds(
            _rank_points(select_points(watched_df, MEAN, STD))
        ),
        "previous_day_distribution": select_points(previous_day_df, "part"),
        "mean_vs_volatility": select_points(previous_day_df, MEAN, STD),
    }
    labeled_dfs = (
        df.select(F.lit(name).alias("chart"), "*") for name, df in charts.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def _rank_points(points_df: DataFrame) -> DataFrame:
    """Rank points by date and ticker, aggregating ties first so that only their counts are sorted."""
    rank_keys = ["reference_date", "ticker"]
    tie_count = F.col("count")
    counts_df = add_running_totals(
        materialize(points_df.groupBy(*rank_keys).count()),
        [],
        rank_keys,
        {"through": tie_count},
    )
    ranks_df = counts_df.select(
        *rank_keys, (F.col("through") - tie_count + 1).alias("position")
    )
    return join_per_key(points_df, ranks_df, rank_keys).select(
        "position", *points_df.columns
    )


def _filter_plottable(distribution_df: DataFrame) -> DataFrame:
    return filter_computed(
        filter_not_null(distribution_df, "ticker"), "part", is_finite
    )


def box_statistics(distribution_df: DataFrame) -> DataFrame:
    """Compute the box plot's quartiles, whiskers and outlier count per ticker."""
    return quantiles.box_statistics(
        _filter_plottable(distribution_df), "ticker", "part"
    )


def box_outliers(distribution_df: DataFrame) -> DataFrame:
    """Return the individual points outside the whiskers, with their security code."""
    outliers_df = quantiles.box_outliers(
        _filter_plottable(distribution_df), "ticker", "part"
    )
    return outliers_df.select("ticker", "code", "part", "side")
