"""Readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weightbook import schemas

INPUT_SCHEMAS = {
    "raw_snapshots": schemas.UPLOADED_SCHEMA,
    "incoming_snapshots": schemas.UPLOADED_SCHEMA,
    "raw_objects": schemas.OBJECT_LISTING_SCHEMA,
    "refined_objects": schemas.OBJECT_LISTING_SCHEMA,
    "raw_partitions": schemas.RAW_PARTITIONS_SCHEMA,
    "refined_partitions": schemas.REFINED_PARTITIONS_SCHEMA,
    "arrival_events": schemas.NOTIFICATIONS_SCHEMA,
    "watchlist": schemas.WATCHLIST_SCHEMA,
    "portfolio_files": schemas.PORTFOLIO_FILES_SCHEMA,
    "trading_calendar": schemas.TRADING_CALENDAR_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshots, the input to most reports."""
    return read_table(spark, data_dir, "raw_snapshots")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python workers that a list would need."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
