"""Analytical reports and models built on security time series."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook import schemas
from weightbook.functions.parsing import utc_literal
from weightbook.models import clusters, forecast, regimes
from weightbook.plans import market, series, windows
from weightbook.plans.refine import refine
from weightbook.queries.sandbox import Sandbox
from weightbook.sources.inputs import read_raw, read_table


def preview_refined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five refined rows, ordered by date and code."""
    return windows.preview(read_raw(spark, data_dir))


def refined_as_known_at(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2023, 12, 1)
) -> DataFrame:
    """Return point-in-time refined rows, using only files that landed before ``cutoff`` (UTC)."""
    rows_before_cutoff = read_raw(spark, data_dir).filter(
        F.col("landed_at") < utc_literal(cutoff)
    )
    return refine(rows_before_cutoff).select(*schemas.REFINED_SCHEMA.names)


def statistics_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 29)
) -> DataFrame:
    """Return each security's latest statistics before ``as_of``, with their age in days."""
    return windows.statistics_as_of(read_raw(spark, data_dir), as_of)


def calendar_week_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five rolling statistics over seven calendar days instead of seven rows."""
    return windows.calendar_statistics(read_raw(spark, data_dir))


def long_window_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five rolling statistics over 21-row (month) and 63-row (quarter) windows."""
    return windows.long_window_statistics(read_raw(spark, data_dir))


def issuer_rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five rolling statistics per issuer, summing weights across share classes."""
    return windows.issuer_rolling_statistics(read_raw(spark, data_dir))


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations outside their volatility band."""
    return windows.band_breakouts(refine(read_raw(spark, data_dir)))


def daily_volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most volatile securities per day."""
    return windows.volatility_ranking(read_raw(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the most recently delivered valid row per security and day."""
    return series.daily_series(read_raw(spark, data_dir))


def security_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each security's issuer name and share class."""
    return series.attribute_history(read_raw(spark, data_dir))


def smoothed_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted mean and standard deviation of each security's weight."""
    return series.smoothed_participation(read_raw(spark, data_dir))


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's continuous membership periods and the gaps between them."""
    return series.membership_spells(read_raw(spark, data_dir))


def filled_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each security's weight over missing trading days."""
    return series.filled_daily_panel(read_raw(spark, data_dir))


def monthly_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's first, last, max, min and mean weight per month."""
    return series.monthly_participation(read_raw(spark, data_dir))


def quantity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a security's theoretical quantity changed."""
    return series.quantity_changes(read_raw(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest weight gains and losses per trading day."""
    return market.top_movers(read_raw(spark, data_dir))


def accumulated_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the holdings in each portfolio file by weight and compute the cumulative weight."""
    return market.accumulated_participation(read_raw(spark, data_dir))


def daily_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weight concentration per day."""
    return market.concentration(read_raw(spark, data_dir))


def daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits and weight turnover between consecutive trading days."""
    return market.turnover(read_raw(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every security's daily changes with those of each watchlist security."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return market.watchlist_correlations(read_raw(spark, data_dir), watchlist)


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weight quantiles per day."""
    return market.approx_daily_quantiles(read_raw(spark, data_dir))


def issuer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related securities across issuer name and symbol changes."""
    return market.issuer_lineage(read_raw(spark, data_dir))


def volatility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster securities into four groups by weight level and volatility."""
    return clusters.cluster_profiles(
        clusters.build_security_profiles(read_raw(spark, data_dir))
    )


def forecast_next_participation(
    spark: SparkSession, data_dir: str, split: date = date(2024, 1, 1)
) -> DataFrame:
    """Train and save a linear model on dates before ``split``, then forecast from that date on."""
    return forecast.backtest(
        read_raw(spark, data_dir), split, Sandbox(spark).path("model")
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each security's days as calm or turbulent using a hidden Markov model."""
    return regimes.volatility_regimes(read_raw(spark, data_dir))
