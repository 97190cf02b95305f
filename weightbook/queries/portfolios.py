"""Per-portfolio reports that join uploads with the senders' file-to-portfolio mapping."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weightbook.jobs.holdings import write_holdings
from weightbook.plans import portfolios
from weightbook.queries.sandbox import Sandbox
from weightbook.sources.inputs import read_raw, read_table
from weightbook.workspace import materialize


def portfolio_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each portfolio's daily holdings, using its latest upload for each day."""
    portfolio_files = read_table(spark, data_dir, "portfolio_files")
    return write_holdings(
        read_raw(spark, data_dir), portfolio_files, Sandbox(spark).path("holdings")
    )


def missing_uploads(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 2, 1)
) -> DataFrame:
    """Find the trading days on which a portfolio has no existing or incoming upload."""
    uploads = read_raw(spark, data_dir).union(
        read_table(spark, data_dir, "incoming_snapshots")
    )
    portfolio_files = read_table(spark, data_dir, "portfolio_files")
    calendar = read_table(spark, data_dir, "trading_calendar")
    return portfolios.find_missing_uploads(uploads, portfolio_files, calendar, as_of)


def portfolio_overlap(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 31)
) -> DataFrame:
    """For each portfolio, return the five others with the largest weight overlap."""
    portfolio_files = read_table(spark, data_dir, "portfolio_files")
    holdings = materialize(
        portfolios.build_holdings(read_raw(spark, data_dir), portfolio_files)
    )
    return portfolios.find_nearest_portfolios(
        portfolios.get_latest_holdings(holdings, as_of)
    )
