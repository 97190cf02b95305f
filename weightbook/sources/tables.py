"""Dataset definitions and readers for the raw and refined tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from weightbook import schemas
from weightbook.functions.parsing import as_utc
from weightbook.functions.paths import partition_path_pattern, unescape_folder_value
from weightbook.sources.folders import PartitionedDataset


def get_raw_dataset(spark: SparkSession, root: str) -> PartitionedDataset:
    """Return the dataset of portfolio files as uploaded, partitioned by date."""
    return PartitionedDataset(
        spark, root, schemas.RAW_SCHEMA, schemas.RAW_PARTITION_KEYS
    )


def get_uploads_dataset(spark: SparkSession, root: str) -> PartitionedDataset:
    """Return raw rows by date with upload lineage, so that a corrected file can replace them."""
    return PartitionedDataset(
        spark, root, schemas.UPLOADED_SCHEMA, schemas.RAW_PARTITION_KEYS
    )


def get_refined_dataset(
    spark: SparkSession,
    root: str,
    layout: Sequence[str] = schemas.PARTITION_BY_CODE_AND_DATE,
) -> PartitionedDataset:
    """Return the refined dataset, partitioned either by code and date or by date alone."""
    if tuple(layout) not in (
        schemas.PARTITION_BY_CODE_AND_DATE,
        schemas.PARTITION_BY_DATE,
    ):
        raise ValueError(f"The refined table cannot be partitioned by {tuple(layout)}")
    return PartitionedDataset(spark, root, schemas.REFINED_SCHEMA, tuple(layout))


def restore_empty_keys(refined_df: DataFrame) -> DataFrame:
    """Restore empty partition values that were read back as null. Refined keys are never null."""
    return refined_df.fillna("", list(schemas.PARTITION_BY_CODE_AND_DATE))


def scan_uploads(
    dataset: PartitionedDataset,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Read every non-hidden file under a raw root, adding its object key and landing time.

    As in the raw table, files are read as Parquet regardless of name; other formats fail the read.
    Misplaced uploads are included, with a null date if their path has no date partition. Pass a
    stream reader to get a streaming DataFrame instead of a batch one.
    """
    reader = (reader or dataset.spark.read).schema(schemas.RAW_SCHEMA)
    raw_df = reader.parquet(dataset.root, recursiveFileLookup=True)
    escaped_date = F.regexp_extract(
        "object_key", rf"(?:\A|/){partition_path_pattern(dataset.keys)}", 1
    )
    return raw_df.select(
        "*",
        dataset.object_key().alias("object_key"),
        as_utc(F.col("_metadata.file_modification_time")).alias("landed_at"),
    ).withColumn("date", unescape_folder_value(F.nullif(escaped_date, F.lit(""))))
