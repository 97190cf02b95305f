"""Dashboard datasets computed from the raw snapshots."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook import schemas
from weightbook.functions.parsing import day_before
from weightbook.functions.paths import unescape_folder_value
from weightbook.jobs.load import sync_partitions
from weightbook.jobs.publish import (
    export_watchlist,
    publish_dashboard,
    query_dashboard,
    serve_watchlist,
)
from weightbook.jobs.refresh import refresh
from weightbook.jobs.transform import transform
from weightbook.operators.cleaning import filter_not_null
from weightbook.operators.joins import join_per_key
from weightbook.operators.rolling import ORDINAL_COL
from weightbook.plans import dashboard
from weightbook.plans.ranges import refine_dates
from weightbook.plans.refine import refine, standardize
from weightbook.plans.uploads import merge_uploads
from weightbook.queries.sandbox import Sandbox
from weightbook.sources.inputs import read_raw, read_table
from weightbook.sources.tables import get_refined_dataset
from weightbook.workspace import materialize

# Default as-of date for the dashboard queries. The jobs and plans default to today.
AS_OF = date(2024, 1, 31)


def _read_watchlist_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    watchlist = read_table(spark, data_dir, "watchlist")
    return dashboard.filter_watchlist(read_raw(spark, data_dir), watchlist, "cod")


def _load_band_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute band points. Windows are per security, so only watchlist rows need refining."""
    return dashboard.band_points(
        refine(_read_watchlist_raw(spark, data_dir), keep=[ORDINAL_COL])
    )


def participation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return participation over time for watchlist securities, sorted for the trend chart."""
    return dashboard.participation_history(
        standardize(_read_watchlist_raw(spark, data_dir))
    )


def volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean plus and minus one standard deviation for watchlist securities."""
    return dashboard.volatility_bands(materialize(_load_band_points(spark, data_dir)))


def band_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polygon vertices of each ticker's shaded band."""
    return dashboard.band_outline(materialize(_load_band_points(spark, data_dir)))


def band_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that have a band chart, in order of first appearance."""
    return dashboard.band_tickers(_load_band_points(spark, data_dir))


def ticker_mean_series(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return the band chart's sorted rolling mean series for one ticker, or for all tickers."""
    return dashboard.ticker_mean_series(
        materialize(_load_band_points(spark, data_dir)), ticker
    )


def previous_day_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each security's participation on the day before ``as_of``, for the box plot."""
    return dashboard.previous_day_distribution(
        standardize(read_raw(spark, data_dir)), as_of
    )


def box_statistics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute per-ticker quartiles, whiskers and outlier counts of previous-day participation."""
    return dashboard.box_statistics(previous_day_distribution(spark, data_dir, as_of))


def box_outliers(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the previous day's points that fall outside the box plot whiskers."""
    return dashboard.box_outliers(previous_day_distribution(spark, data_dir, as_of))


def history_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics per ticker over the full history."""
    standardized_df = standardize(read_raw(spark, data_dir))
    return dashboard.box_statistics(
        filter_not_null(standardized_df, "code", "reference_date")
    )


def mean_vs_volatility(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the previous day's rolling mean and standard deviation for the scatter plot."""
    refined_df = refine_dates(
        read_raw(spark, data_dir), F.col("reference_date") == day_before(as_of)
    )
    return dashboard.mean_vs_volatility(refined_df, as_of)


def export_watchlist_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export watchlist securities partitioned by code and date, then read them back by path."""
    dataset = get_refined_dataset(
        spark, Sandbox(spark).path("export"), schemas.PARTITION_BY_CODE_AND_DATE
    )
    export_watchlist(
        read_raw(spark, data_dir), read_table(spark, data_dir, "watchlist"), dataset
    )
    return dataset.read()


def query_watchlist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read watchlist securities from the catalog after a second run merges the incoming uploads.

    ``added`` flags rows in partitions that the first run did not register.
    """
    table = Sandbox(spark).refined_table(schemas.PARTITION_BY_CODE_AND_DATE)
    keys = schemas.PARTITION_BY_CODE_AND_DATE
    raw_df = read_raw(spark, data_dir)
    watchlist = read_table(spark, data_dir, "watchlist")
    serve_watchlist(raw_df, watchlist, table).raise_if_incomplete()
    key_cols = (unescape_folder_value(F.col(key)).alias(key) for key in keys)
    initial_partitions = materialize(
        table.partitions().select(*key_cols, F.lit(False).alias("added"))
    )

    merge_result = merge_uploads(
        raw_df, read_table(spark, data_dir, "incoming_snapshots")
    ).materialized()
    serve_watchlist(merge_result.merged, watchlist, table).raise_if_incomplete()
    return join_per_key(table.read(), initial_partitions, keys, "left").fillna(
        {"added": True}
    )


def dashboard_from_refined_table(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Refresh from raw date partitions, then run the four chart queries on the catalog table."""
    sandbox = Sandbox(spark)
    raw_table = sandbox.raw_table()
    refined_table = sandbox.refined_table()
    raw_table.folder.copy_in(
        read_raw(spark, data_dir).select(*schemas.RAW_SCHEMA.names)
    )
    refresh(raw_table, refined_table)
    watchlist = read_table(spark, data_dir, "watchlist")
    return query_dashboard(spark, refined_table.qualified_name, watchlist, as_of)


def publish_dashboard_datasets(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the refined table, publish all six chart datasets and count their rows and tickers."""
    sandbox = Sandbox(spark)
    table = sandbox.refined_table()
    transform(read_raw(spark, data_dir), table.folder)
    sync_partitions(table)

    watchlist = read_table(spark, data_dir, "watchlist")
    output_path = sandbox.path("charts")
    datasets = publish_dashboard(
        spark, table.qualified_name, output_path, watchlist, as_of
    )
    summaries = (
        df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.count_distinct("ticker").alias("ticker_count"),
        )
        for name, df in datasets.items()
    )
    return reduce(DataFrame.union, summaries)
