"""Intermediate results of individual refresh steps, for debugging the refined table."""

from pyspark.sql import DataFrame, SparkSession

from weightbook import schemas
from weightbook.jobs.extract import extract
from weightbook.operators import cleaning
from weightbook.plans.refine import (
    ESSENTIAL_COLUMNS,
    select_declared_columns,
    profile,
    standardize,
)
from weightbook.plans.storage import extract_partitions, extract_raw_partitions
from weightbook.queries.sandbox import Sandbox
from weightbook.sources.inputs import create_local_df, read_raw, read_table


def _read_declared_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_declared_columns(read_raw(spark, data_dir))


def discover_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the extract job: return the partition dates and locations in the raw listing."""
    return extract_raw_partitions(read_table(spark, data_dir, "raw_objects"))


def discover_nested_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load job: return the code and date partitions in the refined listing."""
    listing = read_table(spark, data_dir, "refined_objects")
    return extract_partitions(listing, schemas.PARTITION_BY_CODE_AND_DATE)


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows visible in the raw table after extract. A refresh reads only these rows."""
    table = Sandbox(spark).raw_table()
    table.folder.append(_read_declared_raw_columns(spark, data_dir))
    extract(table)
    return table.read()


def count_non_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the non-null count of each raw column."""
    return cleaning.non_null_counts(_read_declared_raw_columns(spark, data_dir))


def drop_all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop optional raw columns that contain only nulls."""
    return cleaning.drop_all_null_columns(
        _read_declared_raw_columns(spark, data_dir), ESSENTIAL_COLUMNS
    )


def standardize_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling window input: columns renamed, weights parsed and no rows filtered yet."""
    return standardize(_read_declared_raw_columns(spark, data_dir))


def get_earliest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum date string (stored on every refined row) and the count of dated rows."""
    stats = profile(read_raw(spark, data_dir))
    schema = "initial_date string, dated_row_count bigint"
    return create_local_df(spark, [(stats.initial_date, stats.dated_rows)], schema)
