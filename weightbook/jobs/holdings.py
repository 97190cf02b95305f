"""Holdings job: build the daily portfolio holdings table."""

from pyspark.sql import DataFrame

from weightbook import schemas
from weightbook.plans.portfolios import build_holdings
from weightbook.sources.folders import PartitionedDataset
from weightbook.workspace import scope


def write_holdings(
    raw_df: DataFrame, portfolio_files_df: DataFrame, root: str
) -> DataFrame:
    """Overwrite the date-partitioned holdings table and read it back."""
    dataset = PartitionedDataset(
        raw_df.sparkSession, root, schemas.HOLDINGS_SCHEMA, schemas.PARTITION_BY_DATE
    )
    with scope():
        dataset.replace(build_holdings(raw_df, portfolio_files_df))
    return dataset.read()
