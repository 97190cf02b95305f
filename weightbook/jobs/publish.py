"""Publish refined data to downstream consumers as dashboard datasets and watchlist exports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weightbook import schemas
from weightbook.jobs.load import load
from weightbook.operators.rolling import ORDINAL_COL
from weightbook.plans import dashboard
from weightbook.plans.refine import earliest_date, refine, standardize
from weightbook.session import run_concurrently
from weightbook.sources.catalog import (
    ExternalTable,
    RegistrationResult,
    get_table_location,
)
from weightbook.sources.folders import PartitionedDataset
from weightbook.sources.tables import restore_empty_keys
from weightbook.workspace import materialize, scope


def publish_dashboard(
    spark: SparkSession,
    table_name: str,
    target_path: str,
    watchlist: dashboard.Watchlist = dashboard.DEFAULT_WATCHLIST,
    as_of: date | None = None,
) -> dict[str, DataFrame]:
    """Query the refined table, overwrite each dashboard dataset and read them back.

    The datasets are independent and small relative to the cluster, so they are written in parallel.
    """
    refined_df = restore_empty_keys(spark.table(table_name))
    # Resolve the date once, so all charts show the same day even if the run crosses midnight.
    as_of = as_of or spark.sql("SELECT current_date()").first()[0]
    with scope():
        watchlist_df = dashboard.filter_watchlist(refined_df, watchlist)
        with_ordinal_df = dashboard.filter_watchlist(
            _read_with_ordinal(spark, table_name), watchlist
        )
        band_points_df = materialize(dashboard.band_points(with_ordinal_df))
        previous_day_df = dashboard.previous_day_distribution(refined_df, as_of)
        dataset_builders = {
            "participation_history": lambda: dashboard.participation_history(
                watchlist_df
            ),
            "volatility_bands": lambda: dashboard.volatility_bands(band_points_df),
            "band_outline": lambda: dashboard.band_outline(band_points_df),
            "previous_day_distribution": lambda: previous_day_df,
            "box_statistics": lambda: dashboard.box_statistics(previous_day_df),
            "mean_vs_volatility": lambda: dashboard.mean_vs_volatility(
                refined_df, as_of
            ),
        }

        def publish_dataset(name: str) -> DataFrame:
            df = dataset_builders[name]()
            location = f"{target_path.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(location)
            return spark.read.schema(df.schema).parquet(location)

        return run_concurrently(
            spark, {name: partial(publish_dataset, name) for name in dataset_builders}
        )


def export_watchlist(
    raw_df: DataFrame, watchlist: dashboard.Watchlist, target: PartitionedDataset
) -> bool:
    """Overwrite the target with the refined rows for the watchlist, unless there are none.

    Rows with an empty code or date are dropped, since a partition path cannot represent them.
    """
    watchlist_df = dashboard.filter_watchlist(raw_df, watchlist, "cod")
    has_partition_keys = (F.col("code") != "") & (F.col("reference_date") != "")
    with scope():
        refined_df = (
            refine(watchlist_df, earliest_date(raw_df))
            .filter(has_partition_keys)
            .select(*target.schema.names)
        )
        return target.replace_unless_empty(
            refined_df, probe=standardize(watchlist_df).filter(has_partition_keys)
        )


def serve_watchlist(
    raw_df: DataFrame, watchlist: dashboard.Watchlist, table: ExternalTable
) -> RegistrationResult:
    """Export the refined rows for the watchlist and register their partitions in the catalog."""
    export_watchlist(raw_df, watchlist, table.folder)
    return load(table)


def query_dashboard(
    spark: SparkSession,
    table_name: str,
    watchlist: dashboard.Watchlist = dashboard.DEFAULT_WATCHLIST,
    as_of: date | None = None,
) -> DataFrame:
    """Return the rows for all four charts from the named refined table."""
    return dashboard.build_chart_rows(
        restore_empty_keys(spark.table(table_name)), watchlist, as_of
    )


def _read_with_ordinal(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a table with ``ORDINAL_COL``, which is in its files but not in its catalog schema."""
    schema = StructType([*schemas.REFINED_SCHEMA, StructField(ORDINAL_COL, LongType())])
    partition_keys = [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ]
    dataset = PartitionedDataset(
        spark, get_table_location(spark, table_name), schema, partition_keys
    )
    return restore_empty_keys(dataset.read())
